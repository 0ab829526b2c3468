"""beamline: Spark-native analytics for logged machine and sensor signals.

Signals are named time series (variables) of scalars, text, vectors and
matrices, stamped in nanoseconds.  Every operator is a plain function from
DataFrames to a DataFrame, so operators compose into one lazy plan that
Catalyst optimises and Spark executes at cluster scale.

Layout:

- ``sources``    readers with declared schemas, text exports, the archive
- ``functions``  column expressions: times, bit masks, profiles, physics
- ``operators``  catalog search, scans, as-of joins, resampling, intervals,
                 windows, waveforms, fits, beam-size and wire-scan analyses
- ``streaming``  continuous ingest and arrival monitoring
- ``plans``      ready-made jobs over a folder of tables, one per named query
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Functions of this package used in pandas UDFs are pickled by value.

    Python workers then run them without the package being installed on the
    executors; only NumPy, pandas and PyArrow need to be present there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
