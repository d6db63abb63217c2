import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from keyedflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="keyedflow-tests-")
    session = build_session(
        "local[4]", app_name="keyedflow-tests", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false",
               "spark.sql.streaming.stateStore.providerClass":
                   "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def pytest_collection_modifyitems(session, config, items):
    """Ship test-module helpers (fake clients, functions) to executors by value."""
    from pyspark import cloudpickle

    for module in {item.module for item in items}:
        cloudpickle.register_pickle_by_value(module)
