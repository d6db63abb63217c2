"""keyedflow: keyed event analytics on Spark, one set of DataFrame functions for tables and streams.

Subpackages:

- ``functions``: column expressions (strict parsing, word splitting, reply fields);
- ``operators``: DataFrame -> DataFrame steps (parsing, running aggregates,
  windows, enrichment, partitioning);
- ``sources``: text folders, landed topics, broker subscriptions, file tailing;
- ``sinks``: keyed stores with last-write-wins upserts and batch ledgers;
- ``streaming``: streaming jobs, user-managed keyed state, restartable runs;
- ``plans``: the end-to-end jobs, each a function of ``(spark, base_dir)``.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's Python functions inside the task closures.

    Executors then run ``mapInPandas`` and state functions without the
    package being installed on them; where it is installed nothing changes.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
