"""Session settings and shared working folders.

Jobs in this package never pick a machine-local folder on their own. Streaming
checkpoints, sink tables and quarantines live under the folder that the
cluster names in ``spark.checkpoint.dir``; only when a session has no such
setting (a laptop or a unit test) is a private temporary folder chosen and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job over keyed event data wants on any cluster: UTC session time
# (event times are UTC), adaptive execution with skew-join splitting and
# partition coalescing, and Arrow batches for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "keyedflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset does
    this choose a private temporary folder and register it, which is what a
    single-machine test run needs.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="keyedflow-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/keyedflow/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
