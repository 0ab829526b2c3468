"""Synchrotron-light beam-size jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.functions.times import to_ns
from beamline.operators import bsrt, intervals, windows
from beamline.operators.fitcache import FitCache
from beamline.operators.wirescan import cross_check
from beamline.plans.common import DAY_T1, DAY_T2, ENERGY, NS_30_DAYS, SAMPLES_SQL, SPAN_T1, SPAN_T2, sql_ns
from beamline.session import new_work_dir
from beamline.sources.tables import Tables

MEASUREMENT_COLUMNS = (
    "beam", "ts_ns", "i", "slot", "sigma_h", "sigma_v", "lsf_h", "lsf_h_ns", "lsf_v", "lsf_v_ns",
    "beta_h", "beta_h_ns", "beta_v", "beta_v_ns", "energy", "energy_ns",
)


def explode_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every matched beam-size acquisition."""
    acq = bsrt.acquisitions(Tables(spark, root).waveforms)
    return bsrt.explode_elements(acq).select("beam", "ts_ns", "i", "slot", "sigma_h", "sigma_v")


def _acq_sql() -> str:
    names = ", ".join(f"'BSRT.{b}:{r}'" for b in ("B1", "B2") for r in ("SIGMA_H", "SIGMA_V", "GATE_SLOTS"))
    return rf"""
w AS (SELECT regexp_extract(variable, '^BSRT\.([^:]+):', 1) AS beam, regexp_extract(variable, ':(.*)$', 1) AS role,
    ts_ns, received_ns, v_doubles, v_longs FROM waveforms WHERE variable IN ({names})),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY beam, role, ts_ns ORDER BY received_ns DESC,
    len(CASE WHEN role = 'GATE_SLOTS' THEN CAST(v_longs AS DOUBLE[]) ELSE v_doubles END) DESC NULLS LAST) AS rn
    FROM w) WHERE rn = 1),
acq AS (SELECT beam, ts_ns, any_value(v_doubles) FILTER (WHERE role = 'SIGMA_H') AS sigma_h,
    any_value(v_doubles) FILTER (WHERE role = 'SIGMA_V') AS sigma_v,
    any_value(v_longs) FILTER (WHERE role = 'GATE_SLOTS') AS slots FROM best GROUP BY beam, ts_ns),
m AS (SELECT * FROM acq WHERE len(sigma_h) = len(sigma_v) AND len(sigma_h) = len(slots))"""


def _measurements_sql() -> str:
    roles = {"lsf_h": "LSF_H", "lsf_v": "LSF_V", "beta_h": "BETA_H", "beta_v": "BETA_V"}
    names = {r: f"'BSRT.' || beam || ':{c}'" for r, c in roles.items()}
    names["energy"] = f"'{ENERGY}'"
    cols = ", ".join(f"{expr} AS n_{r}" for r, expr in names.items())
    joins = " ".join(
        f"ASOF LEFT JOIN (SELECT variable AS v_{r}, ts_ns AS t_{r}, v_double AS x_{r} FROM cal) c_{r} "
        f"ON c_{r}.v_{r} = a.n_{r} AND c_{r}.t_{r} <= a.ts_ns" for r in names
    )
    picks = ", ".join(
        f"CASE WHEN t_{r} >= a.ts_ns - {NS_30_DAYS} THEN x_{r} END AS {r}, "
        f"CASE WHEN t_{r} >= a.ts_ns - {NS_30_DAYS} THEN t_{r} END AS {r}_ns" for r in names
    )
    return f"""{SAMPLES_SQL}, {_acq_sql()},
cal AS (SELECT variable, ts_ns, v_double FROM samples WHERE v_double IS NOT NULL AND NOT isnan(v_double)),
acqn AS (SELECT m.*, {cols} FROM m),
calib AS (SELECT a.beam, a.ts_ns, a.slots, a.sigma_h, a.sigma_v, {picks} FROM acqn a {joins}),
meas AS (SELECT beam, ts_ns, CAST(unnest(range(len(slots))) AS INTEGER) AS i, unnest(slots) AS slot,
    unnest(sigma_h) AS sigma_h, unnest(sigma_v) AS sigma_v, lsf_h, lsf_h_ns, lsf_v, lsf_v_ns, beta_h, beta_h_ns,
    beta_v, beta_v_ns, energy, energy_ns FROM calib)"""


_MEASUREMENTS_SQL = _measurements_sql()


EXPLODE_SLOTS_SQL = f"""
WITH {_acq_sql()}
SELECT beam, ts_ns, CAST(unnest(range(len(slots))) AS INTEGER) AS i, unnest(slots) AS slot,
  unnest(sigma_h) AS sigma_h, unnest(sigma_v) AS sigma_v FROM m
"""


def slot_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Beam sizes of every acquisition element with the five calibrations as of its time."""
    t = Tables(spark, root)
    return bsrt.measurements(t.waveforms, t.readings, NS_30_DAYS).select(*MEASUREMENT_COLUMNS)


SLOT_MEASUREMENTS_SQL = f"""
WITH {_MEASUREMENTS_SQL}
SELECT {', '.join(MEASUREMENT_COLUMNS)} FROM meas
"""


def _emittance_sql() -> str:
    k = f"CASE WHEN ts_ns < {bsrt.UNIT_CHANGE_NS} THEN 1.0 ELSE 1000.0 END"

    def plane(p: str) -> str:
        e = f"(sigma_{p} * sigma_{p} - (lsf_{p} / {k}) * (lsf_{p} / {k})) / beta_{p}"
        return f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END"

    return f"""
el AS (SELECT beam, ts_ns, slot, energy, {plane('h')} AS eh, {plane('v')} AS ev FROM meas),
mean AS (SELECT beam, ts_ns, slot, avg(eh) AS eh, avg(ev) AS ev, any_value(energy) AS energy,
    sqrt(((1000 * any_value(energy) + 938.272046) / 938.272046) ^ 2 - 1) AS bg FROM el GROUP BY beam, ts_ns, slot),
emit AS (SELECT beam, ts_ns, slot, CASE WHEN isnan(eh * bg) THEN NULL ELSE eh * bg END AS emit_h,
    CASE WHEN isnan(ev * bg) THEN NULL ELSE ev * bg END AS emit_v, energy FROM mean)"""


def emittance_rows(spark: SparkSession, root: str) -> DataFrame:
    """Emittance per beam, acquisition and slot, as a lazy plan (no tables written)."""
    t = Tables(spark, root)
    return bsrt.emittance(bsrt.measurements(t.waveforms, t.readings, NS_30_DAYS))


def bsrt_emittance(spark: SparkSession, root: str) -> DataFrame:
    """Writes the mismatched acquisitions and the emittance table; returns the emittance table."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "bsrt")
    # Acquisitions are computed once: the mismatch report and the emittance both read them.
    acq = bsrt.acquisitions(t.waveforms).checkpoint(eager=True)
    mismatches = acq.filter(~F.col("matched")).select(
        "beam", "ts_ns", F.size("sigma_h").alias("n_h"), F.size("sigma_v").alias("n_v"), F.size("slots").alias("n_slots")
    )
    mismatches.write.mode("overwrite").parquet(f"{out}/mismatches")
    rows = bsrt.measurements(t.waveforms, t.readings, NS_30_DAYS, acq=acq)
    bsrt.emittance(rows).write.mode("overwrite").parquet(f"{out}/emittance")
    return spark.read.parquet(f"{out}/emittance")


BSRT_EMITTANCE_SQL = f"""
WITH {_MEASUREMENTS_SQL}, {_emittance_sql()}
SELECT beam, ts_ns, slot, emit_h, emit_v, energy FROM emit
"""


def emittance_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """Every wire scan against the synchrotron-light emittance of its beam and plane within an hour."""
    return cross_check(Tables(spark, root).wire_scans, bsrt_emittance(spark, root))


EMITTANCE_CROSS_CHECK_SQL = f"""
WITH light AS ({BSRT_EMITTANCE_SQL}),
w AS (SELECT scan_id, beam, plane, ts_ns, list_avg(list_filter(emit_logged, lambda x: x IS NOT NULL AND NOT isnan(x))) AS wire_emit
  FROM wire_scans),
near AS (SELECT w.scan_id, CASE plane WHEN 'H' THEN emit_h WHEN 'V' THEN emit_v END AS e
  FROM w JOIN light l ON l.beam = w.beam AND l.ts_ns BETWEEN w.ts_ns - 3600000000000 AND w.ts_ns + 3600000000000),
n AS (SELECT scan_id, count(*) AS n_light, avg(e) AS light_emit FROM near WHERE e IS NOT NULL AND NOT isnan(e) GROUP BY scan_id)
SELECT scan_id, beam, plane, ts_ns, wire_emit, coalesce(n_light, 0) AS n_light, light_emit,
  CASE WHEN light_emit <> 0 THEN wire_emit / light_emit END AS ratio
FROM w LEFT JOIN n USING (scan_id)
"""


def select_slots(spark: SparkSession, root: str) -> DataFrame:
    """Emittance of the three smallest B1 slots between 2017-12-20 and 2017-12-27."""
    loaded = emittance_rows(spark, root).filter(F.col("ts_ns").between(SPAN_T1, SPAN_T2))
    return bsrt.select_slots(loaded, "B1", 3, to_ns("2017-12-20 00:00"), to_ns("2017-12-27 00:00"), SPAN_T1, SPAN_T2)


SELECT_SLOTS_SQL = f"""
WITH {_MEASUREMENTS_SQL}, {_emittance_sql()},
loaded AS (SELECT * FROM emit WHERE ts_ns BETWEEN {sql_ns('2017-12-11 00:00')} AND {sql_ns('2018-01-22 00:00')}),
chosen AS (SELECT DISTINCT slot FROM loaded WHERE beam = 'B1' ORDER BY slot LIMIT 3)
SELECT slot, ts_ns, emit_h, emit_v FROM loaded
WHERE beam = 'B1' AND slot IN (SELECT slot FROM chosen)
  AND ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-27 00:00')}
"""


def override_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Emittance with beta 200 (H), 180 (V) and 6500 GeV imposed on 2017-12-20."""
    t = Tables(spark, root)
    rows = bsrt.measurements(t.waveforms, t.readings, NS_30_DAYS)
    changed = bsrt.override(rows, F.col("ts_ns").between(DAY_T1, DAY_T2), {"beta_h": 200.0, "beta_v": 180.0, "energy": 6500.0})
    return bsrt.emittance(changed)


OVERRIDE_CALIBRATION_SQL = f"""
WITH {_MEASUREMENTS_SQL.replace('meas AS (', 'raw AS (')},
meas AS (SELECT * REPLACE (
    CASE WHEN ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')} THEN 200.0 ELSE beta_h END AS beta_h,
    CASE WHEN ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')} THEN 180.0 ELSE beta_v END AS beta_v,
    CASE WHEN ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')} THEN 6500.0 ELSE energy END AS energy)
  FROM raw), {_emittance_sql()}
SELECT beam, ts_ns, slot, emit_h, emit_v, energy FROM emit
"""


def rolling_stderr(spark: SparkSession, root: str) -> DataFrame:
    """Ten-acquisition rolling mean and standard error of horizontal emittance per slot."""
    emit = emittance_rows(spark, root).select("beam", "slot", "ts_ns", "emit_h")
    rolled = windows.rolling_stats(emit, ["beam", "slot"], 10, "emit_h")
    return rolled.select("beam", "slot", "ts_ns", F.col("_mean").alias("mean"),
                         (F.col("_std") / F.sqrt(F.lit(10.0))).alias("stderr"))


ROLLING_STDERR_SQL = f"""
WITH {_MEASUREMENTS_SQL}, {_emittance_sql()},
r AS (SELECT beam, slot, ts_ns, row_number() OVER w AS i, avg(emit_h) OVER f AS m, stddev_samp(emit_h) OVER f AS s
  FROM emit WINDOW w AS (PARTITION BY beam, slot ORDER BY ts_ns),
    f AS (PARTITION BY beam, slot ORDER BY ts_ns ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT beam, slot, ts_ns, CASE WHEN i >= 10 THEN m END AS mean, CASE WHEN i >= 10 THEN s / sqrt(10) END AS stderr FROM r
"""


def emittance_per_fill_mode(spark: SparkSession, root: str) -> DataFrame:
    """Mean emittance per beam, fill and beam mode."""
    t = Tables(spark, root)
    phases = t.fill_phases.select("fill", "mode", F.col("start_ns").alias("p_start"), F.col("end_ns").alias("p_end"))
    joined = intervals.interval_join(emittance_rows(spark, root), phases, start="p_start", end="p_end")
    return joined.groupBy("beam", "fill", "mode").agg(
        F.count("*").alias("n"), F.count_distinct("slot").alias("n_slots"),
        F.avg("emit_h").alias("mean_h"), F.avg("emit_v").alias("mean_v"),
    )


EMITTANCE_PER_FILL_MODE_SQL = f"""
WITH {_MEASUREMENTS_SQL}, {_emittance_sql()}
SELECT e.beam, p.fill, p.mode, count(*) AS n, count(DISTINCT e.slot) AS n_slots, avg(e.emit_h) AS mean_h,
  avg(e.emit_v) AS mean_v
FROM emit e JOIN fill_phases p ON e.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR e.ts_ns <= p.end_ns)
GROUP BY e.beam, p.fill, p.mode
"""


def distinct_slots(spark: SparkSession, root: str) -> DataFrame:
    """Gated slots with beam-size data per beam, ranked."""
    return bsrt.distinct_slots(Tables(spark, root).waveforms, SPAN_T1, SPAN_T2)


DISTINCT_SLOTS_SQL = rf"""
WITH g AS (SELECT DISTINCT regexp_extract(variable, '^BSRT\.([^:]+):', 1) AS beam, ts_ns, unnest(v_longs) AS slot
  FROM waveforms WHERE variable IN ('BSRT.B1:GATE_SLOTS', 'BSRT.B2:GATE_SLOTS')
    AND ts_ns BETWEEN {sql_ns('2017-12-11 00:00')} AND {sql_ns('2018-01-22 00:00')}),
c AS (SELECT beam, slot, count(*) AS n_acquisitions FROM g WHERE slot IS NOT NULL GROUP BY beam, slot)
SELECT beam, slot, CAST(dense_rank() OVER (PARTITION BY beam ORDER BY slot) AS INTEGER) AS rank, n_acquisitions FROM c
"""


def bsrt_growth_fits(spark: SparkSession, root: str) -> DataFrame:
    """Exponential growth fits of every beam, slot and plane on 2017-12-20."""
    fits = bsrt.growth_fits(emittance_rows(spark, root), DAY_T1, DAY_T2)
    return fits.drop("t0_ns")


def evaluate_fit(spark: SparkSession, root: str) -> DataFrame:
    """Emittance of 2017-12-20 against its fitted growth curve."""
    emit = emittance_rows(spark, root)
    fits = bsrt.growth_fits(emit, DAY_T1, DAY_T2)
    return bsrt.evaluate_fits(emit.filter(F.col("ts_ns").between(DAY_T1, DAY_T2)), fits)


def fit_cache_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A fit table refreshed twice: 2017-12-20, then 2017-12-20 and 2017-12-21; only missing keys are fitted."""
    emit = emittance_rows(spark, root)
    points = bsrt.planes_long(emit)
    keys = points.select("beam", "slot", "plane").distinct()
    day2 = (to_ns("2017-12-21 00:00"), to_ns("2017-12-22 00:00"))

    def requests(*windows_ns):
        parts = [keys.withColumn("t1_ns", F.lit(a)).withColumn("t2_ns", F.lit(b)) for a, b in windows_ns]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    cache = FitCache(new_work_dir(spark, "fit-cache"))
    cache.refresh(spark, points, requests((DAY_T1, DAY_T2)))
    cache.refresh(spark, points, requests((DAY_T1, DAY_T2), day2))
    return cache.read(spark)


def emittance_growth_per_fill(spark: SparkSession, root: str) -> DataFrame:
    """Exponential emittance growth of every beam, slot and plane within each STABLE phase of each fill."""
    t = Tables(spark, root)
    stable = t.fill_phases.filter(F.col("mode") == "STABLE").select("fill", "start_ns", "end_ns")
    fits = bsrt.growth_fits_per_phase(emittance_rows(spark, root), stable)
    return fits.select("beam", "fill", "slot", "plane", "t1_ns", "t2_ns", "n", "a", "a_err", "tau", "tau_err", "status")


def fill_emittance_blowup(spark: SparkSession, root: str) -> DataFrame:
    """Per STABLE phase, beam, slot and plane: emittance at the first and last acquisition and their ratio."""
    t = Tables(spark, root)
    stable = t.fill_phases.filter(F.col("mode") == "STABLE").select("fill", "start_ns", "end_ns")
    points = bsrt.planes_long(emittance_rows(spark, root))
    inside = intervals.interval_join(points, stable)
    edge = F.struct(F.col("ts_ns").alias("t"), F.col("e").alias("e"))
    ends = inside.groupBy("fill", "start_ns", "beam", "slot", "plane").agg(
        F.count("*").alias("n"), F.min_by(edge, F.col("ts_ns")).alias("_a"), F.max_by(edge, F.col("ts_ns")).alias("_b")
    )
    return ends.select(
        "fill", "start_ns", "beam", "slot", "plane", "n",
        F.col("_a.t").alias("first_ns"), F.col("_a.e").alias("first_emit"),
        F.col("_b.t").alias("last_ns"), F.col("_b.e").alias("last_emit"),
        F.try_divide(F.col("_b.e"), F.col("_a.e")).alias("blowup"),
    )


FILL_EMITTANCE_BLOWUP_SQL = f"""
WITH {_MEASUREMENTS_SQL}, {_emittance_sql()},
pts AS (SELECT beam, slot, 'H' AS plane, ts_ns, emit_h AS e FROM emit WHERE emit_h IS NOT NULL
  UNION ALL SELECT beam, slot, 'V', ts_ns, emit_v FROM emit WHERE emit_v IS NOT NULL),
j AS (SELECT p.fill, p.start_ns, x.* FROM pts x JOIN fill_phases p
  ON x.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR x.ts_ns <= p.end_ns) WHERE p.mode = 'STABLE')
SELECT fill, start_ns, beam, slot, plane, count(*) AS n, min(ts_ns) AS first_ns, arg_min(e, ts_ns) AS first_emit,
  max(ts_ns) AS last_ns, arg_max(e, ts_ns) AS last_emit,
  CASE WHEN arg_min(e, ts_ns) = 0 THEN NULL ELSE arg_max(e, ts_ns) / arg_min(e, ts_ns) END AS blowup
FROM j GROUP BY fill, start_ns, beam, slot, plane
"""
