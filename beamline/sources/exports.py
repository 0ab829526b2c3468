"""Reader for sectioned text exports (CSV or TSV bodies stored one file per row).

A file is a preamble, then sections: ``VARIABLE: NAME``, a blank line, a
header ``Timestamp (UNIX Format|LOCAL_TIME|UTC_TIME)<sep>...``, data lines
and a blank line.  A line's meaning depends on the last header above it.
The state is carried from line to line within each stored body.

Rules (the state machine of the export format):

- lines split at LF, a trailing CR removed; ``line_no`` counts from 1;
- a line starting ``VARIABLE`` opens a section named by its second
  white-space-separated token and ends any data;
- a line starting ``Timestamp`` starts data; its text picks the time format:
  ``UNIX Format`` (milliseconds), ``UTC_TIME`` (UTC wall clock), otherwise
  local wall clock in ``zone``;
- an empty line ends data; other lines outside data are ignored;
- a data line is split by the separator (tab for ``.tsv`` files, else
  comma), fields stripped; the first is the time, the rest the values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_MS, parse_local_ns

DEFAULT_ZONE = "Europe/Zurich"
LINES_PER_BATCH = 20_000
# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


_NAME = re.compile(r"\S*\s+(\S+)", re.ASCII)


def time_format(header: str) -> str:
    return "unix" if "UNIX Format" in header else "utc" if "UTC_TIME" in header and "LOCAL_TIME" not in header else "local"


def data_lines(body: str) -> Iterator[tuple[int, str | None, str, str]]:
    """``(line_no, variable, time_format, line)`` of a file's data lines, by the rules above."""
    variable = fmt = None
    for number, line in enumerate(body.split("\n"), 1):
        line = line.removesuffix("\r")
        if line.startswith("VARIABLE"):
            found, fmt = _NAME.match(line), None
            variable = found[1] if found else ""
        elif line.startswith("Timestamp"):
            fmt = time_format(line)
        elif not line:
            fmt = None
        elif fmt:
            yield number, variable, fmt, line


def export_lines(texts: DataFrame) -> DataFrame:
    """Every data line: ``file_name, line_no, variable, time_format, time_text, fields``.

    ``fields`` are the stripped value texts, unparsed.  ``time_format`` is
    ``unix``, ``utc`` or ``local``.  A file's lines are read in order within
    its own row, so nothing is shuffled or stored on the way.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file_name", "line_no", "variable", "time_format", "line"]
        kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            for file_name, body in zip(*(c.to_pylist() for c in batch.columns)):
                lines = data_lines(body or "")
                while some := list(islice(lines, LINES_PER_BATCH)):
                    columns = [[file_name] * len(some), *zip(*some)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "file_name string, line_no int, variable string, time_format string, line string"
    data = texts.select("file_name", "body").mapInArrow(read, schema)
    sep = F.when(F.col("file_name").endswith(".tsv"), F.lit("\t")).otherwise(F.lit(","))
    fields = F.transform(F.split(F.col("line"), sep), _strip)
    return data.select(
        "file_name", "line_no", "variable", "time_format",
        F.get(fields, 0).alias("time_text"), F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))).alias("fields"),
    )


def time_ns(fmt: Column, text: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Nanoseconds of a time field under its section's format; null when it does not parse."""
    unix_ms = text.try_cast("decimal(38,6)")
    unix = F.floor(unix_ms * F.lit(NS_PER_MS)).cast("long")
    return (
        F.when(fmt == "unix", unix)
        .when(fmt == "utc", parse_local_ns(text, "UTC"))
        .otherwise(parse_local_ns(text, zone))
    )


def is_decimal(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def cast_records(lines: DataFrame) -> DataFrame:
    """Acceptance of each data line: ``ok``, ``is_vector``, ``scalar``, ``bad_field`` and parsed ``values``.

    A line is rejected when any value field is empty or not a decimal
    number; ``bad_field`` is the first such field.
    """
    bad = F.filter(F.col("fields"), lambda f: ~is_decimal(f))
    ok = F.size(bad) == 0
    values = F.transform(F.col("fields"), lambda f: f.cast("double"))
    n = F.size(F.col("fields"))
    return lines.select(
        "*", ok.alias("ok"),
        F.when(ok, n > 1).alias("is_vector"),
        F.when(ok & (n == 1), F.get(values, 0)).alias("scalar"),
        F.when(~ok, F.get(bad, 0)).alias("bad_field"),
        F.when(ok, values).alias("values"),
    )


def parse_exports(texts: DataFrame, zone: str = DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """``(samples, rejects)`` of a table of export files.

    samples: ``file_name, line_no, variable, ts_ns, value, n_values, values``
    (``value`` set only for one-value lines); rejects: ``file_name, line_no,
    variable, time_text, bad_field``.
    """
    cast = cast_records(export_lines(texts))
    good = cast.filter(F.col("ok")).select(
        "file_name", "line_no", "variable", time_ns(F.col("time_format"), F.col("time_text"), zone).alias("ts_ns"),
        F.when(F.size("values") == 1, F.get(F.col("values"), 0)).alias("value"),
        F.size("values").cast("int").alias("n_values"), "values",
    )
    bad = cast.filter(~F.col("ok")).select("file_name", "line_no", "variable", "time_text", "bad_field")
    return good, bad


def write_exports(texts: DataFrame, path: str, zone: str = DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """Parses the exports in one pass into ``path`` and returns ``(samples, rejects)`` read back from it.

    Every data line is written once, partitioned by ``accepted``: accepted
    lines carry the parsed sample, rejected ones the first failing field.
    """
    cast = cast_records(export_lines(texts))
    rows = cast.select(
        "file_name", "line_no", "variable",
        F.when(F.col("ok"), time_ns(F.col("time_format"), F.col("time_text"), zone)).alias("ts_ns"),
        F.when(F.size("values") == 1, F.get(F.col("values"), 0)).alias("value"),
        F.size("values").cast("int").alias("n_values"), "values", "time_text", "bad_field",
        F.col("ok").alias("accepted"),
    )
    rows.write.mode("overwrite").partitionBy("accepted").parquet(path)
    stored = texts.sparkSession.read.parquet(path)
    accepted = F.col("accepted").cast("boolean")
    samples = stored.filter(accepted).select(
        "file_name", "line_no", "variable", "ts_ns", "value", F.col("n_values").cast("int").alias("n_values"), "values"
    )
    rejects = stored.filter(~accepted).select("file_name", "line_no", "variable", "time_text", "bad_field")
    return samples, rejects
