"""Synchrotron-light beam-size analysis: acquisitions, calibrations, emittance, growth fits.

Per beam, an acquisition is a time at which the horizontal and vertical
beam-size vectors and the gated-slot vector were all logged with equal
lengths.  The three series are combined in one grouped aggregation on
``(beam, ts_ns)``; calibrations are attached per acquisition (before the
per-slot explode) by one as-of join; emittance is column arithmetic; growth
fits run per ``(beam, slot, plane, window)`` group in ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beamline.functions.physics import beta_gamma
from beamline.functions.times import NS_PER_S, to_ns
from beamline.operators.calibration import attach_calibrations, calibration_samples
from beamline.operators.fitting import fit_growth
from beamline.operators.joins import materialized_broadcast

ENERGY = "RING.ENERGY:E_GEV"
BEAMS = ("B1", "B2")
CALIBRATIONS = ("LSF_H", "LSF_V", "BETA_H", "BETA_V")
# From this instant on the monitor logs line-spread corrections in micrometres, not millimetres.
UNIT_CHANGE_NS = to_ns("2018-01-01 00:00", "Europe/Zurich")


def acquisitions(waveforms: DataFrame, beams: Sequence[str] = BEAMS) -> DataFrame:
    """Per (beam, ts_ns) with any of the three series: the latest arrays, their sizes and ``matched``.

    When a series repeats a time, the row with the greatest ``received_ns``
    wins (then the larger array).  ``matched`` is true when all three
    arrays are present with equal sizes.
    """
    roles = {"SIGMA_H": "h", "SIGMA_V": "v", "GATE_SLOTS": "s"}
    names = [f"BSRT.{b}:{r}" for b in beams for r in roles]
    rows = waveforms.filter(F.col("variable").isin(names)).select(
        F.regexp_extract("variable", r"^BSRT\.([^:]+):", 1).alias("beam"),
        F.regexp_extract("variable", r":(.*)$", 1).alias("_role"),
        "ts_ns", "received_ns", "v_doubles", "v_longs",
    )

    def latest(role: str, col: str) -> Column:
        order = F.when(F.col("_role") == role, F.struct("received_ns", F.size(col).alias("n")))
        return F.max_by(F.col(col), order)

    agg = rows.groupBy("beam", "ts_ns").agg(
        latest("SIGMA_H", "v_doubles").alias("sigma_h"),
        latest("SIGMA_V", "v_doubles").alias("sigma_v"),
        latest("GATE_SLOTS", "v_longs").alias("slots"),
    )
    n_h, n_v, n_s = (F.size(c) for c in ("sigma_h", "sigma_v", "slots"))
    matched = F.coalesce((n_h == n_v) & (n_h == n_s), F.lit(False))
    return agg.withColumn("matched", matched)


def explode_elements(acq: DataFrame) -> DataFrame:
    """Matched acquisitions as one row per element ``i``: slot and both beam sizes."""
    z = acq.filter("matched").select(
        "*", F.posexplode(F.arrays_zip("slots", "sigma_h", "sigma_v")).alias("i", "_e")
    )
    rest = [c for c in acq.columns if c not in ("slots", "sigma_h", "sigma_v", "matched")]
    return z.select(*rest, F.col("i").cast("int").alias("i"), F.col("_e.slots").alias("slot"),
                    F.col("_e.sigma_h").alias("sigma_h"), F.col("_e.sigma_v").alias("sigma_v"))


def calibration_roles() -> dict[str, Column]:
    roles = {c.lower(): F.concat(F.lit("BSRT."), F.col("beam"), F.lit(f":{c}")) for c in CALIBRATIONS}
    roles["energy"] = F.lit(ENERGY)
    return roles


def measurements(waveforms: DataFrame, readings: DataFrame, horizon_ns: int, acq: DataFrame | None = None) -> DataFrame:
    """One row per matched acquisition element with beam sizes and the five calibrations (and their times).

    ``acq`` may pass acquisitions already computed by :func:`acquisitions`.
    """
    acq = (acquisitions(waveforms) if acq is None else acq).filter("matched").drop("matched")
    names = [f"BSRT.{b}:{c}" for b in BEAMS for c in CALIBRATIONS] + [ENERGY]
    calibrated = attach_calibrations(acq, ["beam", "ts_ns"], calibration_roles(), calibration_samples(readings, names), horizon_ns)
    return explode_elements(calibrated.withColumn("matched", F.lit(True)))


def _finite(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def emittance(rows: DataFrame, unit_change_ns: int = UNIT_CHANGE_NS) -> DataFrame:
    """Normalised emittance per (beam, ts_ns, slot) from calibrated elements.

    Per plane ``(sigma^2 - (lsf/k)^2) / beta`` with ``k`` 1 before the unit
    change and 1000 from then; repeated slots of an acquisition are averaged
    (nulls skipped), then scaled by ``sqrt(gamma^2 - 1)``.  NaN results are
    null.
    """
    k = F.when(F.col("ts_ns") < F.lit(unit_change_ns), F.lit(1.0)).otherwise(F.lit(1000.0))

    def plane(sig: str, lsf: str, beta: str) -> Column:
        return _finite(F.try_divide(F.col(sig) * F.col(sig) - (F.col(lsf) / k) * (F.col(lsf) / k), F.col(beta)))

    per_element = rows.select("beam", "ts_ns", "slot", "energy",
                              plane("sigma_h", "lsf_h", "beta_h").alias("_eh"),
                              plane("sigma_v", "lsf_v", "beta_v").alias("_ev"))
    mean = per_element.groupBy("beam", "ts_ns", "slot").agg(
        F.avg("_eh").alias("_eh"), F.avg("_ev").alias("_ev"), F.first("energy").alias("energy")
    )
    bg = beta_gamma(F.col("energy"))
    return mean.select("beam", "ts_ns", "slot", _finite(F.col("_eh") * bg).alias("emit_h"),
                       _finite(F.col("_ev") * bg).alias("emit_v"), "energy")


def override(rows: DataFrame, in_range: Column, values: dict[str, float]) -> DataFrame:
    """Replaces calibration columns by constants where ``in_range`` holds (raw rows in, so never cumulative)."""
    for col, v in values.items():
        rows = rows.withColumn(col, F.when(in_range, F.lit(float(v))).otherwise(F.col(col)))
    return rows


def planes_long(emit: DataFrame) -> DataFrame:
    """``(beam, slot, plane, ts_ns, e)`` with non-null emittance, planes H and V."""
    both = emit.select("beam", "slot", "ts_ns", F.explode(F.array(
        F.struct(F.lit("H").alias("plane"), F.col("emit_h").alias("e")),
        F.struct(F.lit("V").alias("plane"), F.col("emit_v").alias("e")),
    )).alias("_p"))
    return both.select("beam", "slot", F.col("_p.plane").alias("plane"), "ts_ns", F.col("_p.e").alias("e")).filter(
        F.col("e").isNotNull()
    )


GROWTH_SCHEMA = T.StructType([
    T.StructField("beam", T.StringType()), T.StructField("slot", T.LongType()),
    T.StructField("plane", T.StringType()), T.StructField("t1_ns", T.LongType()),
    T.StructField("t2_ns", T.LongType()), T.StructField("t0_ns", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("a", T.DoubleType()),
    T.StructField("a_err", T.DoubleType()), T.StructField("tau", T.DoubleType()),
    T.StructField("tau_err", T.DoubleType()), T.StructField("status", T.StringType()),
])


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts_ns")
    t0 = int(pdf["ts_ns"].iloc[0])
    t = (pdf["ts_ns"].to_numpy() - t0) / float(NS_PER_S)
    a, a_err, tau, tau_err, status = fit_growth(t, pdf["e"].to_numpy(dtype=float))
    first = pdf.iloc[0]
    out = {
        "beam": first["beam"], "slot": int(first["slot"]), "plane": first["plane"],
        "t1_ns": int(first["t1_ns"]), "t2_ns": None if pd.isna(first["t2_ns"]) else int(first["t2_ns"]),
        "t0_ns": t0, "n": len(pdf), "a": a, "a_err": a_err, "tau": tau, "tau_err": tau_err, "status": status,
    }
    if "fill" in pdf.columns:
        out["fill"] = int(first["fill"])
    return pd.DataFrame([out])


def fit_growth_windows(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Fits ``a*exp(t/tau)`` per requested ``(beam, slot, plane, t1_ns, t2_ns)``.

    ``points`` is :func:`planes_long` output; each request takes the points
    of its key with ``t1_ns <= ts_ns <= t2_ns`` (an equi-join on the key and
    a range filter).  ``t`` counts seconds from the group's first point,
    recorded as ``t0_ns``.  Requests without points give no row.
    """
    keyed = points.join(requests, ["beam", "slot", "plane"]).filter(
        (F.col("ts_ns") >= F.col("t1_ns")) & (F.col("ts_ns") <= F.col("t2_ns"))
    )
    groups = ["beam", "slot", "plane", "t1_ns", "t2_ns"]
    return keyed.groupBy(*groups).applyInPandas(_fit_group, GROWTH_SCHEMA)


def growth_fits_per_phase(emit: DataFrame, phases: DataFrame) -> DataFrame:
    """Growth fits of every (beam, slot, plane) over each phase (``fill, start_ns, end_ns``; null end: running).

    Points are assigned to phases by the bucketed interval join (no pairing
    of every point with every phase), then fitted per (beam, slot, plane,
    fill, phase start).  ``t1_ns`` and ``t2_ns`` are the phase bounds.
    """
    from beamline.operators.intervals import interval_join

    points = planes_long(emit)
    spans = phases.select("fill", F.col("start_ns").alias("t1_ns"), F.col("end_ns").alias("t2_ns"))
    assigned = interval_join(points, spans, start="t1_ns", end="t2_ns")
    schema = T.StructType(GROWTH_SCHEMA.fields + [T.StructField("fill", T.LongType())])
    return assigned.groupBy("beam", "slot", "plane", "t1_ns", "t2_ns", "fill").applyInPandas(_fit_group, schema)


def growth_fits(emit: DataFrame, t1: int, t2: int) -> DataFrame:
    """Growth fits of every (beam, slot, plane) over one window [t1, t2]."""
    points = planes_long(emit.filter(F.col("ts_ns").between(t1, t2)))
    requests = points.select("beam", "slot", "plane").distinct().withColumn("t1_ns", F.lit(t1)).withColumn(
        "t2_ns", F.lit(t2)
    )
    return fit_growth_windows(points, requests)


def evaluate_fits(emit: DataFrame, fits: DataFrame) -> DataFrame:
    """Emittance rows inside their fit window scored against the fitted curve (fits with status ok)."""
    good = fits.filter(F.col("status") == "ok").select("beam", "slot", "plane", "t1_ns", "t2_ns", "t0_ns", "a", "tau")
    rows = planes_long(emit).join(materialized_broadcast(good), ["beam", "slot", "plane"]).filter(
        (F.col("ts_ns") >= F.col("t1_ns")) & (F.col("ts_ns") <= F.col("t2_ns"))
    )
    t = (F.col("ts_ns") - F.col("t0_ns")).cast("double") / F.lit(float(NS_PER_S))
    fitted = F.col("a") * F.exp(t / F.col("tau"))
    return rows.select("beam", "slot", "plane", "ts_ns", F.col("e").alias("observed"), fitted.alias("fitted"),
                       (F.col("e") - fitted).alias("residual"))


def distinct_slots(waveforms: DataFrame, t1: int, t2: int, beams: Sequence[str] = BEAMS) -> DataFrame:
    """Per beam: every gated slot with data, its rank and the acquisitions holding it."""
    names = [f"BSRT.{b}:GATE_SLOTS" for b in beams]
    rows = waveforms.filter(F.col("variable").isin(names) & F.col("ts_ns").between(t1, t2)).select(
        F.regexp_extract("variable", r"^BSRT\.([^:]+):", 1).alias("beam"), "ts_ns", F.explode("v_longs").alias("slot")
    ).filter(F.col("slot").isNotNull())
    counts = rows.distinct().groupBy("beam", "slot").agg(F.count("*").alias("n_acquisitions"))
    rank = F.dense_rank().over(Window.partitionBy("beam").orderBy("slot")).cast("int")
    return counts.select("beam", "slot", rank.alias("rank"), "n_acquisitions")


def select_slots(loaded: DataFrame, beam: str, n_smallest: int | None, t1: int, t2: int,
                 loaded_t1: int, loaded_t2: int, slots: Sequence[int] | None = None) -> DataFrame:
    """Emittance rows of one beam for chosen slots inside a sub-window of the loaded range.

    Slots are ``slots`` if given, else the ``n_smallest`` smallest present
    for the beam, else all.  A sub-window outside the loaded range raises
    ``ValueError``.
    """
    if t1 < loaded_t1 or t2 > loaded_t2 or t1 > t2:
        raise ValueError("the sub-window must lie inside the loaded range")
    rows = loaded.filter((F.col("beam") == beam) & F.col("ts_ns").between(t1, t2))
    if slots is not None:
        rows = rows.filter(F.col("slot").isin(list(slots)))
    elif n_smallest is not None:
        present = loaded.filter(F.col("beam") == beam).select("beam", "slot").distinct()
        ranked = present.withColumn("_r", F.dense_rank().over(Window.partitionBy("beam").orderBy("slot")))
        chosen = ranked.filter(F.col("_r") <= n_smallest).select("slot")
        rows = rows.join(materialized_broadcast(chosen), "slot", "left_semi")
    return rows.select("slot", "ts_ns", "emit_h", "emit_v")
