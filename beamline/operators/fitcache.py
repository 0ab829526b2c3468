"""A table of growth fits keyed by beam, slot, plane and window, refreshed incrementally.

Each refresh fits only the requested keys that the table lacks (or all
requested keys when forced) and adds the new fits in a folder of their own;
what is stored already is not written again.  Readers take each key from the
newest complete run that holds it, so a failed refresh leaves the table as it
was.  Runs live in a folder the caller chooses (the cluster's shared checkpoint
folder in the jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beamline.operators.bsrt import GROWTH_SCHEMA, fit_growth_windows

KEY = ["beam", "slot", "plane", "t1_ns", "t2_ns"]
SCHEMA = T.StructType([*GROWTH_SCHEMA.fields, T.StructField("run", T.IntegerType())])


class FitCache:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _versions(self, spark: SparkSession) -> list[int]:
        """Complete versions, listed through the cluster's file system."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path(self.path)):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path(self.path)) if s.isDirectory()]
        return sorted(int(n[1:]) for n in names if n[:1] == "v" and fs.exists(path(f"{self.path}/{n}/_SUCCESS")))

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest fit of every key (empty with the fit schema when nothing is stored)."""
        versions = self._versions(spark)
        if not versions:
            return spark.createDataFrame([], SCHEMA)
        rows = spark.read.schema(SCHEMA).parquet(*(f"{self.path}/v{v}" for v in versions))
        newest = rows.groupBy(*KEY).agg(F.max_by(F.struct(*rows.columns), "run").alias("fit"))
        return newest.select("fit.*").where("status IS NOT NULL")

    def refresh(self, spark: SparkSession, points: DataFrame, requests: DataFrame, force: bool = False) -> int:
        """Fits missing (or, forced, all) requested keys; returns the number of this run.

        A forced key that has no points any more is stored without a status,
        which hides its earlier fit.
        """
        versions = self._versions(spark)
        run = (versions[-1] + 1) if versions else 1
        todo = requests.select(*KEY).distinct()
        if not force:
            todo = todo.join(self.read(spark).select(*KEY), KEY, "left_anti")
        fitted = fit_growth_windows(points, todo)
        if force:
            fitted = todo.join(fitted, KEY, "left")
        fitted.withColumn("run", F.lit(run)).select(*SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v{run}")
        return run
