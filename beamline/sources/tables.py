"""Declared schemas of the signal tables and a reader that enforces them.

Reading with a declared schema avoids schema inference over many files and
fails early when a feed changes shape.  All times are BIGINT nanoseconds
since 1970 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from beamline.session import ensure_utc

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "readings": _schema(
        ("variable", _S), ("ts_ns", _L), ("received_ns", _L), ("tier", _S),
        ("v_double", _D), ("v_long", _L), ("v_text", _S),
    ),
    "waveforms": _schema(
        ("variable", _S), ("ts_ns", _L), ("received_ns", _L),
        ("v_doubles", T.ArrayType(_D)), ("v_longs", T.ArrayType(_L)),
        ("v_texts", T.ArrayType(_S)), ("v_matrix", T.ArrayType(T.ArrayType(_D))),
    ),
    "signal_catalog": _schema(
        ("variable", _S), ("datatype", _S), ("unit", _S), ("description", _S), ("system", _S),
    ),
    "label_versions": _schema(("variable", _S), ("ts_ns", _L), ("labels", T.ArrayType(_S))),
    "tree_nodes": _schema(
        ("path", _S), ("parent_path", _S), ("name", _S), ("description", _S),
        ("variables", T.ArrayType(_S)),
    ),
    "cycle_marks": _schema(("name", _S), ("ts_ns", _L)),
    "beam_fills": _schema(("fill", _L), ("start_ns", _L), ("end_ns", _L)),
    "fill_phases": _schema(("fill", _L), ("mode", _S), ("start_ns", _L), ("end_ns", _L)),
    "device_entities": _schema(("entity_id", _L), ("system", _S), ("keys", T.MapType(_S, _S))),
    "device_records": _schema(
        ("entity_id", _L), ("ts_ns", _L), ("cycle_ns", _L), ("selector", _S), ("reading", _D),
        ("raw", T.StructType([T.StructField("elements", T.ArrayType(_D), True)])),
    ),
    "export_texts": _schema(("file_name", _S), ("body", _S)),
    "wire_scans": _schema(
        ("scan_id", _L), ("ts_ns", _L), ("beam", _S), ("plane", _S), ("direction", _S),
        ("wire", _I), ("gain", _D), ("bunch_mask", T.ArrayType(_L)),
        ("positions", T.ArrayType(_D)), ("amplitudes", T.ArrayType(_D)),
        ("emit_logged", T.ArrayType(_D)),
    ),
    "bunch_intensities": _schema(("variable", _S), ("ts_ns", _L), ("received_ns", _L), ("v_doubles", T.ArrayType(_D))),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).readings``."""

    def __init__(self, spark: SparkSession, root: str):
        # Text and calendar functions render instants in the session time zone; the jobs state
        # their zones explicitly and expect the session itself in UTC.
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
