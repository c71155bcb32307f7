"""linework: inventory-report and text-corpus jobs on Apache Spark.

Raw report files and text files arrive as lines.  The library turns them into keyed,
event-time results with plain ``DataFrame -> DataFrame`` functions:

* ``linework.functions``  column expressions (ID filter, CSV split, integer and time parsing,
  word extraction, text rendering);
* ``linework.operators``  record parsing, aggregates, ordered folds, word statistics,
  validation with quarantine, user-function hooks;
* ``linework.sources``    table readers with explicit schemas, text scan and text sink;
* ``linework.plans``      end-to-end batch jobs (reports, ingest, upserts);
* ``linework.streaming``  the same work on Structured Streaming with checkpoints.
"""

__version__ = "0.1.0"


def _ship_package_by_value() -> None:
    """Let Python workers run this package's functions without it being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_package_by_value()
