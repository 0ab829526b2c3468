"""A day-partitioned Parquet archive of scalar samples with upsert, delete, purge and compaction.

Layout under the archive folder (all Parquet, partitioned by UTC ``day``):

- ``data``        one row per ``(variable, ts_ns)``: the winning sample;
- ``history``     every accepted feed row, also by ``batch``; replaced rows
                  are the archive's soft-deleted versions;
- ``quarantine``  rejected rows with a reason, by ``batch``;
- ``digests``     a row count and an order-free checksum per variable and day,
                  recorded whenever a day is written;
- ``backfilled``  the archived samples with those of text exports over them.

The winner of a key is the row greatest in ``(received_ns, v_double,
v_long, v_text, tier)``, nulls lowest: a maximum, so merging batches in any
order or replaying a batch gives the same archive.  Writes stage the new
content of the touched days and then overwrite exactly those partitions;
a day left with no rows is overwritten with an empty file.  The archive is
single-writer; it is not atomic across days.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beamline.functions.times import ns_to_day
from beamline.operators.joins import checked_broadcast, join_small
from beamline.operators.ranking import global_row_number, series_prefix_sum
from beamline.operators.samples import VALUE_COLUMNS, dedup_samples
from beamline.sources.tables import SCHEMAS

SCALAR_TYPES = ("NUMERIC", "TEXTUAL")
ARCHIVE_COLUMNS = ("variable", "ts_ns", "day", "v_double", "v_long", "v_text", "received_ns", "tier")
TARGET_FILE_BYTES = 16 * 1024 * 1024
STORED_ROW_BYTES = 32  # at most, of a row in a sorted file, its text apart
VERSION_ORDER = ("received_ns", "v_double", "v_long", "v_text", "tier")


def _schema(extra: Sequence[tuple[str, T.DataType]] = ()) -> T.StructType:
    base = SCHEMAS["readings"]
    fields = [f for f in base.fields] + [T.StructField(n, t, True) for n, t in extra]
    return T.StructType(fields)


DATA_SCHEMA = _schema([("day", T.DateType())])
HISTORY_SCHEMA = _schema([("batch", T.StringType()), ("day", T.DateType())])
QUARANTINE_SCHEMA = _schema([("reason", T.StringType()), ("batch", T.StringType())])
DIGEST_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("digest", T.DecimalType(38, 0)), T.StructField("day", T.DateType()),
])


EXPORT_KEY = ("file_name", "line_no", "variable", "ts_ns")
BACKFILL_SCHEMA = (
    T.StructType().add("variable", "string").add("ts_ns", "long")
    .add("feed", T.StructType().add("v_double", "double").add("v_long", "long").add("v_text", "string"))
    .add("export", T.StructType().add("file_name", "string").add("line_no", "integer").add("v_double", "double"))
    .add("day", "date")
)


def classify(readings: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: rows of catalogued scalar variables, and the others with a ``reason``.

    Names match the catalog exactly (case and white space significant).  The
    catalog is joined by a checked broadcast, so a busy variable stays spread.
    """
    types = catalog.select("variable", F.col("datatype").alias("_type"))
    joined = readings.join(checked_broadcast(types), "variable", "left")
    reason = (
        F.when(F.col("_type").isNull(), F.lit("unknown variable"))
        .when(~F.col("_type").isin(*SCALAR_TYPES), F.concat(F.lit("not a scalar type: "), F.col("_type")))
    )
    tagged = joined.withColumn("reason", reason)
    cols = list(SCHEMAS["readings"].fieldNames())
    return tagged.filter(F.col("reason").isNull()).select(*cols), tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")


def row_digest(columns: Sequence[str]) -> Column:
    """A 64-bit hash of the row, widened so that sums of many rows cannot overflow."""
    return F.xxhash64(*[F.col(c) for c in columns]).cast("decimal(38,0)")


def digests(rows: DataFrame) -> DataFrame:
    """Per variable and day: row count and the sum of row hashes (independent of row order and files)."""
    return rows.groupBy("variable", "day").agg(
        F.count("*").alias("n_rows"), F.sum(row_digest([c for c in ARCHIVE_COLUMNS if c != "day"])).alias("digest")
    ).select("variable", "n_rows", "digest", "day")


def version_chain(history: DataFrame) -> DataFrame:
    """History rows with ``deleted_ns``: the ``received_ns`` of the row that replaced them (null for the live row).

    Rows of a key are taken in ingestion order, ``(received_ns, v_double,
    v_long, v_text, tier)`` ascending with nulls first; each row is replaced
    by the next.  Groups are keys, so a busy variable is spread by time.
    """
    order = [F.col(c).asc_nulls_first() for c in VERSION_ORDER]
    w = Window.partitionBy("variable", "ts_ns").orderBy(*order)
    return history.withColumn("deleted_ns", F.lead("received_ns").over(w))


class Archive:
    """The archive under ``root`` (a folder the caller owns, for example in the shared checkpoint folder)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.history_path = f"{self.root}/history"
        self.quarantine_path = f"{self.root}/quarantine"
        self.digest_path = f"{self.root}/digests"
        self.backfill_path = f"{self.root}/backfilled"

    # -- reading -------------------------------------------------------------

    @staticmethod
    def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], schema)
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        """Archived samples in the archive's column order (deleted versions never appear)."""
        return self._read(spark, self.data_path, DATA_SCHEMA).select(*ARCHIVE_COLUMNS)

    def history(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.history_path, HISTORY_SCHEMA)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def recorded_digests(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.digest_path, DIGEST_SCHEMA)

    def deleted_versions(self, spark: SparkSession) -> DataFrame:
        """Every replaced (soft-deleted) version with its ``deleted_ns``."""
        chain = version_chain(self.history(spark))
        return chain.filter(F.col("deleted_ns").isNotNull()).select(
            "variable", "ts_ns", "received_ns", "v_double", "v_long", "v_text", "tier", "deleted_ns"
        )

    @staticmethod
    def _stored_days(spark: SparkSession, path: str) -> set[str]:
        """Day partitions present under ``path``, listed through the cluster's file system."""
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return set()
        names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
        return {n.split("=", 1)[1] for n in names if n.startswith("day=")}

    # -- writing -------------------------------------------------------------

    @contextmanager
    def _staged(self, df: DataFrame, partition: Sequence[str], max_records: int = 0) -> Iterator[DataFrame]:
        """A written copy of ``df``, removed after use; if its use fails it stays, as it may be the only whole copy."""
        spark, path = df.sparkSession, f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition).option("maxRecordsPerFile", max_records).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    @staticmethod
    def _overwrite(df: DataFrame, path: str, partition: Sequence[str], max_records: int | None = None,
                   rebalance: bool = True) -> None:
        # The rebalance hint lets adaptive execution group rows by partition before writing: small
        # partitions are merged into few files and a very large one (a hot day) is split over tasks.
        out = df.hint("rebalance", *partition) if rebalance else df
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition)
        if max_records:
            writer = writer.option("maxRecordsPerFile", int(max_records))
        writer.parquet(path)

    @staticmethod
    def _empty_partitions(spark: SparkSession, path: str, schema: T.StructType, partitions: Sequence[dict]) -> None:
        """Clears partitions left without rows by overwriting each with an empty file."""
        for spec in partitions:
            sub = "/".join(f"{k}={v}" for k, v in spec.items())
            cols = [f for f in schema.fields if f.name not in spec]
            spark.createDataFrame([], T.StructType(cols)).write.mode("overwrite").parquet(f"{path}/{sub}")

    def _write_days(self, spark: SparkSession, new_rows: DataFrame, touched_days: list) -> None:
        """Replaces the touched days of ``data`` (and their digests) with ``new_rows``."""
        with self._staged(new_rows.select(*DATA_SCHEMA.fieldNames()), ["day"]) as staged:
            self._overwrite(staged, self.data_path, ["day"])
            self._overwrite(digests(staged), self.digest_path, ["day"])
            kept = {r["day"] for r in staged.select("day").distinct().collect()}
        emptied = [{"day": d} for d in touched_days if d not in kept]
        self._empty_partitions(spark, self.data_path, DATA_SCHEMA, emptied)
        self._empty_partitions(spark, self.digest_path, DIGEST_SCHEMA, emptied)

    def ingest(self, spark: SparkSession, batch: DataFrame, catalog: DataFrame, batch_id: str | None = None) -> None:
        """Quarantines bad rows, records history, and upserts the batch's winners into the archive.

        Replaying a batch with the same ``batch_id`` changes nothing: its
        history and quarantine partitions are overwritten and the merge is a
        maximum.
        """
        batch_id = batch_id or uuid.uuid4().hex
        good, bad = classify(batch, catalog)
        self._overwrite(bad.withColumn("batch", F.lit(batch_id)), self.quarantine_path, ["batch"])
        good = good.withColumn("batch", F.lit(batch_id)).withColumn("day", ns_to_day(F.col("ts_ns")))
        self._overwrite(good, self.history_path, ["batch", "day"])
        accepted = self.history(spark).filter(F.col("batch") == batch_id).drop("batch")
        self.upsert(spark, accepted)

    def upsert(self, spark: SparkSession, rows: DataFrame) -> None:
        """Merges rows into the archive; for each key the winning row is kept."""
        rows = rows.withColumn("day", ns_to_day(F.col("ts_ns")))
        # De-duplication keeps every day, so the touched days come from the input (one column),
        # not from the de-duplicated rows, which would be computed twice.
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        winners = dedup_samples(rows)
        if not days:
            return
        new_rows = winners.select(*DATA_SCHEMA.fieldNames())
        stored = self._stored_days(spark, self.data_path)
        if not any(str(d) in stored for d in days):
            # No touched day is stored yet: the winners are the new days as they are.
            self._overwrite(new_rows, self.data_path, ["day"])
            written = self._read(spark, self.data_path, DATA_SCHEMA).filter(F.col("day").isin(days))
            self._overwrite(digests(written), self.digest_path, ["day"])
            return
        existing = self._read(spark, self.data_path, DATA_SCHEMA).filter(F.col("day").isin(days))
        merged = dedup_samples(existing.unionByName(new_rows))
        self._write_days(spark, merged, days)

    def delete_variable(self, spark: SparkSession, name: str) -> None:
        """Removes every sample of ``name`` (exact match) and its history, rewriting only the days that held it."""
        data, own = self._read(spark, self.data_path, DATA_SCHEMA), F.col("variable").eqNullSafe(name)
        days = [r["day"] for r in data.filter(own).select("day").distinct().collect()]
        if days:
            self._write_days(spark, data.filter(F.col("day").isin(days) & ~own), days)
        history = self.history(spark)
        parts = [r.asDict() for r in history.filter(own).select("batch", "day").distinct().collect()]
        if parts:
            keys = spark.createDataFrame(parts, "batch string, day date")
            self._write_history(spark, history.filter(~own).join(checked_broadcast(keys), ["batch", "day"], "left_semi"), parts)

    def purge(self, spark: SparkSession, cutoff_ns: int) -> None:
        """Drops soft-deleted versions deleted before ``cutoff_ns``; live rows and later deletions stay.

        Only history partitions holding such versions are rewritten; a
        partition left empty is cleared.  Purging removes a prefix of each
        key's chain, so the remaining versions keep their deletion times.
        """
        chain = version_chain(self.history(spark))
        doomed = chain.filter(F.col("deleted_ns") < cutoff_ns)
        parts = [r.asDict() for r in doomed.select("batch", "day").distinct().collect()]
        if not parts:
            return
        keys = spark.createDataFrame(parts, "batch string, day date")
        # A key's versions all lie in one day, so the chains of the touched days are rebuilt from
        # those day partitions alone.
        days = sorted({p["day"] for p in parts})
        day_chain = version_chain(self.history(spark).filter(F.col("day").isin(days)))
        touched = day_chain.join(checked_broadcast(keys), ["batch", "day"], "left_semi")
        keep = touched.filter(F.col("deleted_ns").isNull() | (F.col("deleted_ns") >= cutoff_ns)).drop("deleted_ns")
        self._write_history(spark, keep, parts)

    def _write_history(self, spark: SparkSession, rows: DataFrame, parts: Sequence[dict]) -> None:
        """Replaces the partitions ``parts`` (batch and day) of the history with ``rows``."""
        with self._staged(rows.select(*HISTORY_SCHEMA.fieldNames()), ["batch", "day"]) as staged:
            self._overwrite(staged, self.history_path, ["batch", "day"])
            kept = {(r["batch"], r["day"]) for r in staged.select("batch", "day").distinct().collect()}
        emptied = [p for p in parts if (p["batch"], p["day"]) not in kept]
        self._empty_partitions(spark, self.history_path, HISTORY_SCHEMA, emptied)

    def compact(self, spark: SparkSession, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrites ``data`` into files sorted by variable and time, none above ``target_bytes``.

        A day's rows are cut into files where their running size in sorted
        order passes half the target, so a file holds at most that and one
        more row; a row of over half the target gets a file of its own.  Files
        of a day never overlap.  Per-day row counts of the staged copy must
        equal the archive's before any partition is replaced.
        """
        data = self._read(spark, self.data_path, DATA_SCHEMA)
        before = {r["day"]: r["n"] for r in data.groupBy("day").agg(F.count("*").alias("n")).collect()}
        if not before:
            return
        half = max(1, target_bytes // 2)
        placed = series_prefix_sum(data.withColumn("_size", STORED_ROW_BYTES + F.coalesce(F.octet_length("v_text"), F.lit(0))), ["day", "variable"], "_size", name="_own")
        sizes = placed.groupBy("day", "variable").agg(F.sum("_size").alias("_sum"))
        earlier = Window.partitionBy("day").orderBy("variable").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select("day", "variable", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
        cut = F.floor((F.col("_before") + F.col("_own")) / half).alias("_cut")
        # A large row ends beyond its cut, so it is the last there and can stand alone.
        rows = join_small(placed, offsets, ["day", "variable"]).select(*DATA_SCHEMA.fieldNames(), cut, (F.col("_size") > half).alias("_alone"))
        with self._staged(rows, ["day"]) as staged:
            after = {r["day"]: r["n"] for r in staged.groupBy("day").agg(F.count("*").alias("n")).collect()}
            if after != before:
                raise RuntimeError("compaction changed per-day row counts; the archive was left as it was")
            key = ["day", "_cut", "_alone"]
            files = global_row_number(staged.select(*key).distinct(), key, "_file")
            numbered = join_small(staged, files, key)
            one_each = numbered.repartitionById(files.count(), F.col("_file") - 1).sortWithinPartitions("day", "variable", "ts_ns")
            self._overwrite(one_each.select(*DATA_SCHEMA.fieldNames()), self.data_path, ["day"], rebalance=False)

    def backfill(self, spark: SparkSession, records: DataFrame, catalog: DataFrame) -> None:
        """Merges numeric ``records`` of text exports over the archived feed, into a table of its own.

        ``records`` has ``file_name, line_no, variable, ts_ns, value,
        n_values``.  Those with several values are left out; those without a
        time or a numeric catalog entry go to quarantine.  Of records with one
        key the greatest file, then line wins, earlier backfills included, so
        loading the same exports again changes nothing.
        """
        numeric = catalog.where("datatype = 'NUMERIC'").select("variable", F.lit(True).alias("known"))
        single = records.where("n_values = 1").join(checked_broadcast(numeric), "variable", "left")
        good = F.coalesce(F.col("known"), F.lit(False)) & F.col("ts_ns").isNotNull()
        single.where(~good).select(*EXPORT_KEY, "value").write.mode("overwrite").parquet(f"{self.root}/export_quarantine")

        place = F.struct(F.col("file_name"), F.col("line_no").cast("int").alias("line_no"), F.col("value").alias("v_double"))
        new = single.where(good).select("variable", "ts_ns", place.alias("export"))
        old = self.backfilled(spark).where("export is not null").select("variable", "ts_ns", "export")
        exports = new.unionByName(old).groupBy("variable", "ts_ns").agg(F.max("export").alias("export"))
        feed = self.read(spark).select("variable", "ts_ns", F.struct(*VALUE_COLUMNS).alias("feed"))
        merged = feed.join(exports, ["variable", "ts_ns"], "full").withColumn("day", ns_to_day(F.col("ts_ns")))
        with self._staged(merged, ["day"]) as staged:
            self._overwrite(staged, self.backfill_path, ["day"])

    def backfilled(self, spark: SparkSession) -> DataFrame:
        """``variable, ts_ns, feed, export`` of every key: what the feed and what exports hold for it."""
        return self._read(spark, self.backfill_path, BACKFILL_SCHEMA)

    def read_backfilled(self, spark: SparkSession) -> DataFrame:
        """The merged samples with their ``origin``, and whether an export replaced a feed sample."""
        rows, added = self.backfilled(spark), F.col("export").isNotNull()
        values = [F.when(added, F.col("export.v_double")).otherwise(F.col("feed.v_double")).alias("v_double")]
        values += [F.when(~added, F.col(f"feed.{c}")).alias(c) for c in ("v_long", "v_text")]
        origin = F.when(added, "export").otherwise("feed").alias("origin")
        return rows.select("variable", "ts_ns", *values, origin, (added & F.col("feed").isNotNull()).alias("replaced"))

    def audit(self, spark: SparkSession) -> DataFrame:
        """Per variable and day: recorded and actual row counts and digests, and a status.

        ``ok`` when both match, ``changed`` when they differ, ``unrecorded``
        for data without a digest, ``missing`` for a digest without data.
        """
        actual = digests(self.read(spark)).withColumnRenamed("n_rows", "n_actual").withColumnRenamed("digest", "d_actual")
        recorded = self.recorded_digests(spark).filter(F.col("n_rows") > 0).withColumnRenamed(
            "n_rows", "n_recorded").withColumnRenamed("digest", "d_recorded")
        joined = actual.join(recorded, ["variable", "day"], "full")
        status = (
            F.when(F.col("n_recorded").isNull(), F.lit("unrecorded"))
            .when(F.col("n_actual").isNull(), F.lit("missing"))
            .when((F.col("n_actual") == F.col("n_recorded")) & (F.col("d_actual") == F.col("d_recorded")), F.lit("ok"))
            .otherwise(F.lit("changed"))
        )
        return joined.select("variable", "day", "n_recorded", "n_actual",
                             F.col("d_recorded").cast("string").alias("digest_recorded"),
                             F.col("d_actual").cast("string").alias("digest_actual"), status.alias("status"))
