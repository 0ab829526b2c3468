"""Bunch intensity jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamline.operators import bunches
from beamline.operators.bsrt import planes_long
from beamline.plans.bsrt import BSRT_EMITTANCE_SQL, emittance_rows
from beamline.sources.tables import Tables


def _stable(t: Tables) -> DataFrame:
    return t.fill_phases.where("mode = 'STABLE'").select("fill", "start_ns", "end_ns")


def slot_intensity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Intensity of every filled bunch slot at the start of every STABLE phase."""
    t = Tables(spark, root)
    return bunches.start_profile(t.bunch_intensities, _stable(t))


# Acquisitions within STABLE phases, one array per beam and time.
_IN_PHASE_SQL = """
acq AS (SELECT * FROM (SELECT CASE variable WHEN 'BCF.RING.B1:BUNCH_INTENSITY' THEN 'B1' ELSE 'B2' END AS beam, ts_ns, v_doubles,
    row_number() OVER (PARTITION BY variable, ts_ns ORDER BY received_ns DESC, v_doubles DESC NULLS LAST) AS rn
  FROM bunch_intensities WHERE variable IN ('BCF.RING.B1:BUNCH_INTENSITY', 'BCF.RING.B2:BUNCH_INTENSITY')) WHERE rn = 1 AND len(v_doubles) > 0),
inside AS (SELECT p.fill, p.start_ns AS phase_ns, a.beam, a.ts_ns, a.v_doubles
  FROM acq a JOIN fill_phases p ON a.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR a.ts_ns <= p.end_ns) WHERE p.mode = 'STABLE')"""
_PROFILE_SQL = f"""{_IN_PHASE_SQL},
early AS (SELECT * FROM inside QUALIFY row_number() OVER (PARTITION BY fill, phase_ns, beam ORDER BY ts_ns) = 1),
profile AS (SELECT * FROM (SELECT fill, phase_ns, beam, unnest(range(len(v_doubles))) AS slot, ts_ns, unnest(v_doubles) AS intensity FROM early)
  WHERE intensity > 0 AND NOT isnan(intensity))"""

SLOT_INTENSITY_PROFILE_SQL = f"""
WITH {_PROFILE_SQL}
SELECT fill, phase_ns, beam, slot, ts_ns, intensity FROM profile
"""


def bunch_loss_rates(spark: SparkSession, root: str) -> DataFrame:
    """Intensity loss rate of every bunch in every STABLE phase, with its place in its train."""
    t = Tables(spark, root)
    return bunches.loss_rates(t.bunch_intensities, _stable(t))


BUNCH_LOSS_RATES_SQL = f"""
WITH {_IN_PHASE_SQL},
pts AS (SELECT fill, phase_ns, beam, unnest(range(len(v_doubles))) AS slot, (ts_ns - phase_ns) / 3.6e12 AS h, unnest(v_doubles) AS x FROM inside),
rates AS (SELECT fill, phase_ns, beam, slot, count(*) AS n_points, 0.0 - regr_slope(ln(x), h) AS loss_rate FROM pts
  WHERE x > 0 AND isfinite(x) GROUP BY ALL HAVING count(*) > 1),
heads AS (SELECT *, coalesce(slot - lag(slot) OVER w > 10, true) AS head FROM rates WINDOW w AS (PARTITION BY fill, phase_ns, beam ORDER BY slot)),
trains AS (SELECT *, count(*) FILTER (WHERE head) OVER (PARTITION BY fill, phase_ns, beam ORDER BY slot) AS train FROM heads)
SELECT fill, phase_ns, beam, slot, n_points, loss_rate,
  row_number() OVER (PARTITION BY fill, phase_ns, beam, train ORDER BY slot) AS train_pos FROM trains
"""


def blowup_by_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Emittance blow-up of bunches against their intensity, per STABLE phase, beam and plane."""
    t = Tables(spark, root)
    stable = _stable(t)
    ratios = bunches.blowup(planes_long(emittance_rows(spark, root)), stable)
    return bunches.blowup_by_intensity(bunches.start_profile(t.bunch_intensities, stable), ratios)


BLOWUP_BY_INTENSITY_SQL = f"""
WITH {_PROFILE_SQL}, emit AS ({BSRT_EMITTANCE_SQL}),
pts AS (SELECT beam, slot, 'H' AS plane, ts_ns, emit_h AS e FROM emit UNION ALL SELECT beam, slot, 'V', ts_ns, emit_v FROM emit),
ends AS (SELECT p.fill, p.start_ns AS phase_ns, x.beam, x.plane, x.slot, arg_min(e, ts_ns) AS a, arg_max(e, ts_ns) AS b
  FROM pts x JOIN fill_phases p ON x.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR x.ts_ns <= p.end_ns)
  WHERE p.mode = 'STABLE' AND e IS NOT NULL AND NOT isnan(e) GROUP BY ALL HAVING count(DISTINCT ts_ns) > 1),
pairs AS (SELECT fill, phase_ns, beam, plane, b / a AS y, intensity AS x FROM ends JOIN profile USING (fill, phase_ns, beam, slot) WHERE a <> 0)
SELECT fill, phase_ns, beam, plane, count(*) AS n_slots, avg(y) AS mean_blowup,
  CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS corr
FROM pairs GROUP BY ALL
"""
