"""Calibration lookup: the latest logged value of several named series at each probe time.

Probes (wire scans, beam-size acquisitions) need a handful of calibration
values each (energy, beta, line-spread), every one from a series whose name
may depend on the probe (its beam or plane).  All lookups run as a single
bucketed as-of join keyed by series name: each probe is listed once per
role (a small fixed fan-out), matched, and folded back into columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.operators.asof import asof_backward
from beamline.operators.samples import dedup_samples, is_number


def calibration_samples(readings: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(variable, ts_ns, value)``: de-duplicated ``v_double`` samples of ``names``.

    Null and NaN values are dropped, so the latest valid one before them counts.
    """
    s = dedup_samples(readings.filter(F.col("variable").isin(list(names)))).select(
        "variable", "ts_ns", F.col("v_double").alias("value")
    )
    return s.filter(is_number(F.col("value")))


def attach_calibrations(
    probes: DataFrame,
    keys: Sequence[str],
    roles: Mapping[str, Column],
    samples: DataFrame,
    horizon_ns: int,
) -> DataFrame:
    """``probes`` plus, per role ``r``, columns ``r`` and ``r_ns``: value and time of the latest sample.

    ``roles`` maps an output name to an expression naming the series for
    each probe row.  ``keys`` identify a probe; matches older than
    ``horizon_ns`` before the probe, or absent, give nulls.  Only the probe
    keys and series names travel through the as-of join (one narrow row per
    probe and role); the calibrations are then joined back to the probes
    once, so wide probe columns such as arrays are shuffled a single time.
    """
    keys = list(keys)
    group = keys + ([] if "ts_ns" in keys else ["ts_ns"])
    listed = probes.select(
        *group,
        F.explode(F.array(*[F.struct(F.lit(r).alias("role"), v.alias("variable")) for r, v in roles.items()])).alias("_r"),
    ).select(*group, F.col("_r.role").alias("_role"), F.col("_r.variable").alias("variable"))
    matched = asof_backward(listed, samples, ["variable"], ["value"], horizon_ns=horizon_ns, match_ts="_at")
    aggs = []
    for r in roles:
        aggs.append(F.first(F.when(F.col("_role") == r, F.col("value")), ignorenulls=True).alias(r))
        aggs.append(F.first(F.when(F.col("_role") == r, F.col("_at")), ignorenulls=True).alias(f"{r}_ns"))
    folded = matched.groupBy(*group).agg(*aggs)
    rest = [c for c in probes.columns if c not in group]
    return probes.join(folded, group, "left").select(*group, *rest, *[c for r in roles for c in (r, f"{r}_ns")])
