"""Per-bunch beam intensities: the profile at the start of a phase, loss rates, and how blow-up depends on charge.

An acquisition is one array with an element for each bunch slot, thousands
of numbers long.  Choosing acquisitions therefore works on keys alone, and
only the arrays that are needed move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_HOUR
from beamline.operators.intervals import interval_join, interval_semi_join
from beamline.operators.joins import materialized_broadcast
from beamline.operators.samples import is_number, latest_rows

BEAM_VARIABLES = {"BCF.RING.B1:BUNCH_INTENSITY": "B1", "BCF.RING.B2:BUNCH_INTENSITY": "B2"}
TRAIN_GAP = 10  # slots; a wider gap starts a new train
PHASE = ("fill", "phase_ns", "beam")


def _beam() -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in BEAM_VARIABLES.items() for x in pair)), F.col("variable"))


def beam_rows(intensities: DataFrame) -> DataFrame:
    """``beam, ts_ns, received_ns, v_doubles`` of the two bunch intensity variables."""
    rows = intensities.where(F.col("variable").isin(list(BEAM_VARIABLES)))
    return rows.select(_beam().alias("beam"), "ts_ns", "received_ns", "v_doubles")


def acquisitions(rows: DataFrame) -> DataFrame:
    """``beam, ts_ns, v_doubles``: the newest array per beam and time, the greatest of several; null and empty ones are dropped."""
    order = [F.col("received_ns").desc(), F.col("v_doubles").desc_nulls_last()]
    return latest_rows(rows, ["beam", "ts_ns"], order).where(F.size("v_doubles") > 0).drop("received_ns")


def filled_slots(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per element above 0: ``keys``, ``slot`` (from 0) and ``intensity``."""
    elements = arrays.select(*keys, F.posexplode("v_doubles").alias("slot", "intensity"))
    return elements.where(is_number(F.col("intensity")) & (F.col("intensity") > 0)).withColumn("slot", F.col("slot").cast("long"))


def start_profile(intensities: DataFrame, phases: DataFrame) -> DataFrame:
    """Per phase (``fill, start_ns, end_ns``) and beam, the intensity of every filled slot in its earliest acquisition.

    An array is at hand at a time if the newest row has one; among rows
    received together the greatest counts, which is never null or empty if
    another is not.  So the earliest time is found without comparing arrays.
    """
    rows = beam_rows(intensities)
    newest = F.max(F.struct("received_ns", (F.coalesce(F.size("v_doubles"), F.lit(0)) > 0).alias("filled")))
    times = rows.groupBy("beam", "ts_ns").agg(newest.alias("newest")).where("newest.filled").select("beam", "ts_ns")
    first = interval_join(times, phases).groupBy("fill", F.col("start_ns").alias("phase_ns"), "beam").agg(F.min("ts_ns").alias("ts_ns"))
    first = materialized_broadcast(first)
    chosen = acquisitions(rows.join(first.select("beam", "ts_ns"), ["beam", "ts_ns"], "left_semi"))
    return filled_slots(chosen.join(first, ["beam", "ts_ns"]), [*PHASE, "ts_ns"]).select(*PHASE, "slot", "ts_ns", "intensity")


def loss_rates(intensities: DataFrame, phases: DataFrame) -> DataFrame:
    """Per phase, beam and slot with two or more points: ``n_points``, ``loss_rate`` per hour and ``train_pos``.

    The rate is minus the slope of the logarithm of the intensity.  Its sums
    are built up next to the arrays, so that only one row per slot and task
    is shuffled.
    """
    inside = interval_join(acquisitions(interval_semi_join(beam_rows(intensities), phases)), phases)
    points = filled_slots(inside.withColumnRenamed("start_ns", "phase_ns"), [*PHASE, "ts_ns"]).where(F.col("intensity") < float("inf"))
    hours = (F.col("ts_ns") - F.col("phase_ns")) / F.lit(float(NS_PER_HOUR))
    slope = F.regr_slope(F.log("intensity"), hours)
    rates = points.groupBy(*PHASE, "slot").agg(F.count("*").alias("n_points"), (F.lit(0.0) - slope).alias("loss_rate")).where("n_points > 1")

    # A machine has a fixed number of slots, which bounds these windows.
    order = Window.partitionBy(*PHASE).orderBy("slot")
    gap = F.col("slot") - F.lag("slot").over(order)
    placed = rates.withColumn("at", F.row_number().over(order)).withColumn("head", F.when(gap.isNull() | (gap > TRAIN_GAP), F.col("at")))
    position = F.col("at") - F.last("head", ignorenulls=True).over(order) + 1
    return placed.select(*PHASE, "slot", "n_points", "loss_rate", position.cast("long").alias("train_pos"))


def blowup(points: DataFrame, phases: DataFrame) -> DataFrame:
    """Per phase, beam, plane and slot, the last emittance over the first; none for one time only or a first one of 0.

    ``points`` has ``beam, slot, plane, ts_ns, e``, with one row per time.
    """
    inside = interval_join(points, phases).withColumnRenamed("start_ns", "phase_ns")
    ends = inside.groupBy(*PHASE, "plane", "slot").agg(
        F.min_by("e", "ts_ns").alias("first"), F.max_by("e", "ts_ns").alias("last"), (F.min("ts_ns") < F.max("ts_ns")).alias("grown")
    )
    return ends.where("grown AND first <> 0").select(*PHASE, "plane", "slot", (F.col("last") / F.col("first")).alias("blowup"))


def blowup_by_intensity(profile: DataFrame, ratios: DataFrame) -> DataFrame:
    """Per phase, beam and plane: slots with both figures, their mean blow-up, and its slope and correlation with intensity."""
    both = ratios.join(profile.select(*PHASE, "slot", "intensity"), [*PHASE, "slot"])
    x, y = F.col("intensity"), F.col("blowup")
    sums = both.groupBy(*PHASE, "plane").agg(
        F.count("*").alias("n_slots"), F.avg(y).alias("mean_blowup"), F.covar_pop(x, y).alias("xy"),
        F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
        (F.min(x) < F.max(x)).alias("x_varies"), (F.min(y) < F.max(y)).alias("y_varies"),
    )
    slope = F.when(F.col("x_varies"), F.try_divide("xy", F.col("sx") * F.col("sx")))
    corr = F.when(F.col("x_varies") & F.col("y_varies"), F.try_divide("xy", F.col("sx") * F.col("sy")))
    return sums.select(*PHASE, "plane", "n_slots", "mean_blowup", slope.alias("slope"), corr.alias("corr"))
