"""pulsewire: content-engagement analytics on Apache Spark.

The library turns a content catalogue, engagement events and the change-data-capture
topics of both into enriched events, leaderboards, audits and bulk loads. Every operator
is a plain ``DataFrame -> DataFrame`` function that works the same in batch and in
Structured Streaming; readers and writers sit at the edges.

Layout:

* ``pulsewire.functions`` -- column expressions (JSON access, ISO-8601 parsing, metrics, checks)
* ``pulsewire.sources``   -- table and topic-log readers
* ``pulsewire.operators`` -- the operators (decoding, joins, leaderboards, audits, loads)
* ``pulsewire.plans``     -- named jobs over a folder of tables, ``job(spark, folder)``
* ``pulsewire.streaming`` -- streaming runners and sinks
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to executors inside the task, so Python workers need
    no installed copy of it (pandas functions in ``mapInPandas``/``applyInPandas``)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
