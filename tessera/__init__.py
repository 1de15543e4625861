"""tessera: table profiling, repair, segmentation and regression on Spark.

The library turns raw tables into reports, segments and forecasts with the
DataFrame, SQL and MLlib APIs.  Every operator is a plain function from
DataFrames to a DataFrame, so Catalyst plans the work and it runs on any
cluster size.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so pandas UDFs
    and grouped maps work on executors where the package is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
