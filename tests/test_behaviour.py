"""States, cycles, restated means, correlations, dumps, bunches and the hourly page, on small rows worked by hand.

All rows are made up for these tests.
"""

from __future__ import annotations

import math
import random
import tempfile

import pytest

from beamline.functions.times import NS_PER_DAY, NS_PER_HOUR, NS_PER_S
from beamline.operators import behaviour, bunches
from beamline.sources.tables import SCHEMAS
from beamline.streaming import ingest, rollup

READING = "variable string, ts_ns long, received_ns long, tier string, v_double double, v_long long, v_text string"
NAN = float("nan")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_a_state_is_split_at_midnight_and_entered_once(spark):
    d = NS_PER_DAY
    samples = [("a", d - 10, "on"), ("a", d - 4, "on"), ("a", 3 * d, ""), ("a", 3 * d + 5, "on"), ("b", 7, "x")]
    found = rows(behaviour.state_durations(spark.createDataFrame(samples, "variable string, ts_ns long, state string")), "variable", "day", "state")
    assert [(v, str(day), *r) for v, day, *r in found] == [
        ("a", "1970-01-01", "on", 10, 1),
        ("a", "1970-01-02", "on", d, 0),
        ("a", "1970-01-03", "on", d, 0),
        ("a", "1970-01-04", "", 5, 1),
        ("a", "1970-01-04", "on", 0, 1),
        ("b", "1970-01-01", "x", 0, 1),
    ]


def test_samples_belong_to_the_last_marked_cycle(spark):
    marks = spark.createDataFrame([("B", 10), ("A", 10), ("A", 10), ("C", 20)], "name string, ts_ns long")
    samples = [("s", 9, 1e6), ("s", 10, 1.0), ("s", 19, 3.0), ("s", 20, 7.0), ("t", 10**12, 2.0)]
    found = rows(behaviour.by_cycle(spark.createDataFrame(samples, "variable string, ts_ns long, value double"), marks), "variable", "cycle")
    assert found == [("s", "A", 2, 2.0, pytest.approx(math.sqrt(2)), 7.0), ("s", "C", 1, 7.0, None, 2.0), ("t", "C", 1, 2.0, None, None)]


def test_means_are_restated_by_late_changed_and_withdrawn_samples(spark):
    due = NS_PER_DAY + NS_PER_HOUR
    feed = [(1, 5, 1.0), (1, due + 1, 4.0), (2, due, 3.0), (3, due + 1, 8.0), (4, 9, 6.0), (4, due + 9, NAN), (5, 5, 2.0), (5, due + 7, 2.0)]
    table = spark.createDataFrame([("a", t, r, "LDB", x, None, None) for t, r, x in feed], READING)
    assert rows(behaviour.restated_daily_means(table), "day")[0][2:] == (4, 3.0, 4, 4.25, 1, 1, 1)


def test_correlation_needs_three_shared_hours_and_changing_means(spark):
    values = {"a": [1, 2, 4, 8], "b": [3, 5, 9, 17], "c": [0.1, 0.1, 0.1, 0.1], "d": [5, 3], "e": [1, 2, 4, 8], "f": [-1, -2, -4, -8]}
    samples = [(v, h * NS_PER_HOUR + i, float(x)) for v, xs in values.items() for h, x in enumerate(xs) for i in range(3)]
    systems = spark.createDataFrame([(v, None if v == "e" else "S") for v in values], "variable string, system string")
    found = rows(behaviour.correlations(spark.createDataFrame(samples, "variable string, ts_ns long, value double"), systems), "variable_a", "variable_b")
    ab, ac, af, bc, bf, cf = [r[1:] for r in found]
    assert ab == ("a", "b", 4, pytest.approx(1)) and af == ("a", "f", 4, pytest.approx(-1)) and bf[3] == pytest.approx(-1)
    assert [ac[3], bc[3], cf[3]] == [None] * 3


def test_a_signal_that_departs_before_the_dump_scores_high(spark):
    minute = 60 * NS_PER_S
    dumps = spark.createDataFrame([(1, 0, 60 * minute), (2, 58 * minute, 60 * minute)], "fill long, start_ns long, dump_ns long")
    samples = [("s", m * minute, float(x)) for m, x in [(0, 1), (49, 3), (50, 10), (59, 12), (60, 99)]] + [("flat", m * minute, 2.0) for m in (1, 2, 55)]
    found = rows(behaviour.dump_precursors(spark.createDataFrame(samples, "variable string, ts_ns long, value double"), dumps), "variable")
    assert found[0][2:] == ("flat", 1, 2.0, 2, 2.0, 0.0, None)
    assert found[1] == (1, 60 * minute, "s", 2, 11.0, 2, 2.0, pytest.approx(math.sqrt(2)), pytest.approx(9 / math.sqrt(2)))
    assert len(found) == 2


def test_profiles_and_loss_rates_of_bunches(spark):
    b1, b2 = bunches.BEAM_VARIABLES
    h = NS_PER_HOUR
    train = lambda x: [x, None, 2 * x, NAN] + [0.0] * 9 + [x, -1.0]  # slots 0 and 2, then 13 after a gap of 11
    feed = [
        (b1, h - 1, 1, train(9.0)),
        (b1, h, 1, train(9.0)), (b1, h, 2, []),  # withdrawn by the later row
        (b1, h + 5, 1, train(7.0)), (b1, h + 5, 1, None), (b1, h + 5, 1, train(8.0)),
        (b1, 2 * h + 5, 1, train(4.0)), (b1, 2 * h + 5, 1, train(4.0)),
        (b2, 2 * h, 1, [3.0]), ("other", h, 1, [1.0]),
    ]
    table = spark.createDataFrame(feed, "variable string, ts_ns long, received_ns long, v_doubles array<double>")
    phases = spark.createDataFrame([(1, h, 3 * h), (2, 2 * h, None)], "fill long, start_ns long, end_ns long")
    profile = rows(bunches.start_profile(table, phases), "fill", "beam", "slot")
    assert profile == [
        (1, h, "B1", 0, h + 5, 8.0), (1, h, "B1", 2, h + 5, 16.0), (1, h, "B1", 13, h + 5, 8.0), (1, h, "B2", 0, 2 * h, 3.0),
        (2, 2 * h, "B1", 0, 2 * h + 5, 4.0), (2, 2 * h, "B1", 2, 2 * h + 5, 8.0), (2, 2 * h, "B1", 13, 2 * h + 5, 4.0), (2, 2 * h, "B2", 0, 2 * h, 3.0),
    ]
    rate = pytest.approx(math.log(2))
    assert rows(bunches.loss_rates(table, phases), "slot") == [(1, h, "B1", 0, 2, rate, 1), (1, h, "B1", 2, 2, rate, 2), (1, h, "B1", 13, 2, rate, 1)]


def test_blowup_is_related_to_intensity_only_where_both_vary(spark):
    profile = spark.createDataFrame([(1, 0, "B1", s, 0, x) for s, x in enumerate([1.0, 2.0, 3.0, 9.0])], "fill long, phase_ns long, beam string, slot long, ts_ns long, intensity double")
    ends = {"H": [(2, 4), (2, 6), (2, 8), (0, 5)], "V": [(1, 3), (1, 3)]}
    points = [("B1", s, p, t, float(e)) for p, slots in ends.items() for s, pair in enumerate(slots) for t, e in enumerate(pair)] + [("B1", 3, "V", 1, 5.0)]
    phases = spark.createDataFrame([(1, 0, None)], "fill long, start_ns long, end_ns long")
    ratios = bunches.blowup(spark.createDataFrame(points, "beam string, slot long, plane string, ts_ns long, e double"), phases)
    found = rows(bunches.blowup_by_intensity(profile, ratios), "plane")
    assert [r[3:] for r in found] == [("H", 3, 3.0, pytest.approx(1), pytest.approx(1)), ("V", 2, 3.0, 0.0, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_hourly_figures_for_any_order_and_after_restarts(spark, seed):
    rnd, h = random.Random(seed), NS_PER_HOUR
    feed = [("a", 1, 1, 99.0), ("a", 1, 5, 2.0), ("a", 2, 1, 4.0), ("b", 1, 1, 7.0), ("b", 1, 2, NAN), ("c", 30 * h, 1, 1.0), ("c", 30 * h, 2, None), ("c", 31 * h - 1, 1, 5.0), ("c", 31 * h, 1, 6.0)]
    feed += feed[:3]
    rnd.shuffle(feed)
    work = tempfile.mkdtemp(prefix="hourly-")
    for part in range(3):  # each start goes on from the checkpoint of the one before
        some = spark.createDataFrame([(v, t, r, "LDB", x, None, None) for v, t, r, x in feed[part::3]], READING)
        some.select(*SCHEMAS["readings"].fieldNames()).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        stream = ingest.feed_stream(spark, f"{work}/feed", files_per_batch=1)
        rollup.keep_hourly(stream, f"{work}/page", f"{work}/checkpoint").awaitTermination()
    found = rows(rollup.read_hourly(spark, f"{work}/page"), "variable", "hour_ns")
    assert found == [("a", 0, 2, 3.0, 2.0, 4.0), ("c", 30 * h, 1, 5.0, 5.0, 5.0), ("c", 31 * h, 1, 6.0, 6.0, 6.0)]
