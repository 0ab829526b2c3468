"""How signals behave: time spent in states, dependence on machine cycles, restated means, correlation, and departures before dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_DAY, NS_PER_HOUR, NS_PER_S, floor_div, ns_to_day
from beamline.operators.asof import asof_backward
from beamline.operators.intervals import interval_join
from beamline.operators.samples import is_number

LAST_WINDOW_NS = 600 * NS_PER_S
PUBLISHED_AFTER_NS = NS_PER_HOUR  # after the end of a day


def state_durations(samples: DataFrame) -> DataFrame:
    """Per variable, UTC day and state: ``held_ns``, the time the state held that day, and ``n_entered``.

    ``samples`` has ``variable, ts_ns, state``, one row per variable and time,
    no state null.  A state holds until the next sample.  Each sample looks
    back at the one before it, so a busy signal is spread over many tasks.
    """
    before = samples.select("variable", "ts_ns", F.col("state").alias("held"))
    steps = asof_backward(samples, before, ["variable"], ["held"], match_ts="since_ns", inclusive=False)

    def part(day: Column, state: Column, held: Column, entered: Column) -> Column:
        return F.struct(day.alias("d"), state.alias("state"), held.cast("long").alias("held_ns"), entered.cast("long").alias("n_entered"))

    def within(day: Column) -> Column:
        until = F.least("ts_ns", (day + 1) * NS_PER_DAY)
        return part(day, F.col("held"), until - F.greatest("since_ns", day * NS_PER_DAY), F.lit(0))

    today = floor_div(F.col("ts_ns"), NS_PER_DAY)
    held = F.transform(F.sequence(floor_div(F.col("since_ns"), NS_PER_DAY), today), within)
    entered = part(today, F.col("state"), F.lit(0), F.col("since_ns").isNull() | (F.col("held") != F.col("state")))
    parts = steps.select("variable", F.explode(F.when(F.col("since_ns").isNull(), F.array(entered)).otherwise(F.concat(held, F.array(entered)))).alias("p"))
    days = parts.select("variable", "p.*").groupBy("variable", ns_to_day(F.col("d") * NS_PER_DAY).alias("day"), "state")
    return days.agg(F.sum("held_ns").alias("held_ns"), F.sum("n_entered").alias("n_entered")).where("held_ns > 0 OR n_entered > 0")


def by_cycle(samples: DataFrame, marks: DataFrame) -> DataFrame:
    """Per variable and cycle running at its samples: count, mean, deviation, and the mean in all other cycles.

    The cycle at a time is the last one marked (``name, ts_ns``) until then,
    the least name of several.  Samples before the first mark are dropped.
    """
    running = marks.groupBy("ts_ns").agg(F.min("name").alias("cycle")).withColumn("machine", F.lit(0))
    timed = asof_backward(samples.withColumn("machine", F.lit(0)), running, ["machine"], ["cycle"]).where("cycle IS NOT NULL")
    x = F.col("value")
    found = timed.groupBy("variable", "cycle").agg(
        F.count("*").alias("n"), F.avg(x).alias("mean"), F.when(F.count("*") > 1, F.stddev_samp(x)).alias("sd"), F.sum(x).alias("total")
    )
    # Sums of the cycles before and after, rather than of all less its own, lose no digits.
    order = Window.partitionBy("variable").orderBy("cycle")
    sides = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    total, n = (sum(F.coalesce(F.sum(c).over(w), F.lit(0)) for w in sides) for c in ("total", "n"))
    return found.select("variable", "cycle", "n", "mean", "sd", F.try_divide(total, n).alias("other_mean"))


def restated_daily_means(readings: DataFrame) -> DataFrame:
    """Per variable and UTC day: samples and their mean when first published and now, and how many came, went or changed.

    One pass picks both winning rows of each time.  Texts never decide between
    rows of different numbers, so they are left out.
    """
    day = floor_div(F.col("ts_ns"), NS_PER_DAY)
    row = F.struct("received_ns", "v_double", "v_long")
    in_time = F.col("received_ns") <= (day + 1) * NS_PER_DAY + PUBLISHED_AFTER_NS
    best = readings.groupBy("variable", "ts_ns").agg(F.max(F.when(in_time, row)).alias("first"), F.max(row).alias("now"))

    def value(c: str) -> Column:
        x = F.coalesce(F.col(f"{c}.v_double"), F.col(f"{c}.v_long").cast("double"))
        return F.when(is_number(x), x).alias(c)

    first, now = F.col("first"), F.col("now")
    days = best.select("variable", "ts_ns", value("first"), value("now")).groupBy("variable", ns_to_day(F.col("ts_ns")).alias("day"))
    return days.agg(
        F.count(first).alias("n_first"), F.avg(first).alias("mean_first"), F.count(now).alias("n_now"), F.avg(now).alias("mean_now"),
        F.count_if(first.isNull() & now.isNotNull()).alias("n_added"), F.count_if(first.isNotNull() & now.isNull()).alias("n_removed"),
        F.count_if(first != now).alias("n_changed"),
    ).where("n_first + n_now > 0")


def hourly_means(samples: DataFrame) -> DataFrame:
    """``variable, hour, mean`` per UTC hour; equal values give exactly that mean."""
    low, high = F.min("value"), F.max("value")
    mean = F.when(low == high, low).otherwise(F.avg("value"))
    return samples.groupBy("variable", floor_div(F.col("ts_ns"), NS_PER_HOUR).alias("hour")).agg(mean.alias("mean"))


def correlations(samples: DataFrame, systems: DataFrame, least_hours: int = 3) -> DataFrame:
    """Pearson correlation of hourly means for every two variables of a system (``variable, system``) sharing enough hours.

    Variables meet hour by hour, and each task reduces its hours to one row
    per pair, so what is shuffled grows with the pairs, not with their hours.
    """
    means = hourly_means(samples).join(systems.where("system IS NOT NULL").select("variable", "system"), "variable")
    a, b = (means.select("system", "hour", F.col("variable").alias(f"variable_{k}"), F.col("mean").alias(k)) for k in "ab")
    pairs = a.join(b, ["system", "hour"]).where("variable_a < variable_b")
    found = pairs.groupBy("system", "variable_a", "variable_b").agg(
        F.count("*").alias("n_hours"), F.covar_pop("a", "b").alias("ab"), F.stddev_pop("a").alias("sa"), F.stddev_pop("b").alias("sb"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("vary"),
    ).where(F.col("n_hours") >= least_hours)
    corr = F.when(F.col("vary"), F.try_divide(F.try_divide("ab", "sa"), "sb"))
    return found.select("system", "variable_a", "variable_b", "n_hours", corr.alias("corr"))


def dump_precursors(samples: DataFrame, dumps: DataFrame) -> DataFrame:
    """Per dump (``fill, start_ns`` of the fill, ``dump_ns``) and variable: its last ten minutes against the fill before them.

    ``score`` is the difference of the means in standard deviations of the
    earlier samples, null if those are all equal.
    """
    last_ns = F.col("dump_ns") - LAST_WINDOW_NS
    spans = dumps.select("fill", "dump_ns", F.col("start_ns").alias("fill_ns"), F.least("start_ns", last_ns).alias("from_ns"), (F.col("dump_ns") - 1).alias("to_ns"))
    inside = interval_join(samples, spans.where("from_ns <= to_ns"), start="from_ns", end="to_ns")
    last = F.when(F.col("ts_ns") >= last_ns, F.col("value"))
    base = F.when((F.col("ts_ns") < last_ns) & (F.col("ts_ns") >= F.col("fill_ns")), F.col("value"))
    found = inside.groupBy("fill", "dump_ns", "variable").agg(
        F.count(last).alias("n_last"), F.avg(last).alias("mean_last"), F.count(base).alias("n_base"), F.avg(base).alias("mean_base"),
        F.when(F.count(base) > 1, F.stddev_samp(base)).alias("sd_base"), (F.min(base) < F.max(base)).alias("varies"),
    ).where("n_last > 0 AND n_base > 1")
    score = F.when(F.col("varies"), F.try_divide(F.col("mean_last") - F.col("mean_base"), "sd_base"))
    return found.select("fill", "dump_ns", "variable", "n_last", "mean_last", "n_base", "mean_base", "sd_base", score.alias("score"))
