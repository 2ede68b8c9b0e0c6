"""Features as they were known, prices that come after their predictions, error intervals and shifted inputs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltframe.plans import monitoring
from voltframe.plans.features import build_features, features_as_known
from voltframe.schema import DATE, FEATURES, LOADED_AT, MARKET, PREDICTION, TARGET
from voltframe.streaming import serving

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_features_are_built_from_what_was_loaded_by_then(spark, request, folder):
    root = request.getfixturevalue(folder)
    hourly, daily = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("hourly_series", "daily_series"))
    loads = [r[0] for r in hourly.select(LOADED_AT).distinct().orderBy(LOADED_AT).collect()]
    times = [loads[0] - dt.timedelta(1), loads[0], loads[len(loads) // 2], loads[-2] + dt.timedelta(seconds=1), loads[-1] + dt.timedelta(999)]
    days = hourly.select(MARKET, DATE).distinct()
    moments = days.select("*", F.explode(F.array(*map(F.lit, times))).alias("at"))
    found = features_as_known(moments.union(moments), hourly, daily, "at").cache()
    for at in times:
        known = build_features(hourly.where(F.col(LOADED_AT) <= at), daily.where(F.col(LOADED_AT) <= at)).join(days, [MARKET, DATE], "left_semi")
        rows = lambda df: sorted(map(tuple, df.fillna(-1.0).collect()))
        got, want = rows(found.where(F.col("at") == at).drop("at")), rows(known)
        assert [r[:2] for r in got] == [r[:2] for r in want] and [v for r in got for v in r[2:]] == pytest.approx([v for r in want for v in r[2:]])


def price_row(day, value, loaded):
    return ("M", "SpotPx", 0, "SYS", DAY + dt.timedelta(day), *[value] * 24, dt.datetime(2024, 2, loaded))


def test_prices_complete_earlier_predictions_also_after_a_restart(spark, tmp_path):
    # Made-up predictions and prices; every price comes in a later run than its prediction, some are revised.
    log_schema = f"prediction_date timestamp_ntz, market_id string, {PREDICTION} double"
    price_schema = "market_id string, metric_code string, variant int, entity_code string, Date date, " + ", ".join(f"Values_Hour{h:02d} double" for h in range(1, 25)) + ", loaded_at timestamp"
    root = str(tmp_path)

    def run(predictions, prices):
        log = [(dt.datetime(2024, 1, 1) + dt.timedelta(d), "M", float(p)) for d, p in predictions]
        spark.createDataFrame(log, log_schema).write.mode("append").parquet(f"{root}/prediction_log.parquet")
        spark.createDataFrame(prices, price_schema).write.mode("append").parquet(f"{root}/hourly_series.parquet")
        return [tuple(r) for r in serving.stream_monitor_late_prices(spark, root).collect()]

    assert run([(0, 11), (0, 13), (1, 20)], []) == [("M", 3, 3, None, None)]
    assert run([], [price_row(0, 10.0, 5)]) == [("M", 3, 1, pytest.approx(5 ** 0.5), 0.0)]
    assert run([(2, 30)], [price_row(1, 24.0, 5), price_row(0, 99.0, 4), price_row(5, 1.0, 1)]) == [("M", 4, 1, pytest.approx((26 / 3) ** 0.5), pytest.approx(1 - 26 / (392 / 3)))]
    assert run([], [price_row(0, 12.0, 6)]) == [("M", 4, 1, pytest.approx((18 / 3) ** 0.5), pytest.approx(1 - 18 / 96))]
    assert run([], []) == run([], [])


def test_late_price_monitor_agrees_with_the_report(spark, sf_small):
    streamed = {r[MARKET]: r for r in serving.stream_monitor_late_prices(spark, sf_small).collect()}
    for r in monitoring.monitor_report(spark, sf_small).collect():
        own = streamed[r[MARKET]]
        assert own.logged - own.waiting == r.pairs and own.rmse == pytest.approx(r.rmse) and own.r2 == pytest.approx(r.r2)


def test_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], {}
    for market, n in (("ten", 10), ("many", 3000), ("nine", 9), ("equal", 40)):
        actual = rng.normal(100, 20, n) if market != "equal" else rng.integers(0, 3, n) * 10.0
        guess = actual + (rng.normal(0, 8, n) if market != "equal" else rng.integers(-1, 2, n))
        rows += [(market, float(a), float(g)) for a, g in zip(actual, guess)]
        picks = rng.integers(0, n, (5_000, n))
        sse, sst = ((actual - guess)[picks] ** 2).sum(axis=1), actual[picks].var(axis=1) * n
        expected[market] = [*np.quantile(np.sqrt(sse / n), [0.025, 0.975]), *np.quantile(1 - sse / sst, [0.025, 0.975])]
    pairs = spark.createDataFrame(rows + [("none", None, 1.0)], f"{MARKET} string, real_value double, predicted_value double")
    found = {r[MARKET]: r for r in monitoring.report_with_intervals(pairs).collect()}
    again = {r[MARKET]: r for r in monitoring.report_with_intervals(pairs.repartition(3)).collect()}
    assert set(found) == {"ten", "many", "nine", "equal"}
    for market, r in found.items():
        bounds = [r.rmse_low, r.rmse_high, r.r2_low, r.r2_high]
        if market == "nine":
            assert bounds == [None] * 4 and r.rmse > 0
            continue
        assert bounds == pytest.approx([again[market][x] for x in ("rmse_low", "rmse_high", "r2_low", "r2_high")])
        for got, want, width in zip(bounds, expected[market], np.repeat(np.diff(expected[market])[::2], 2)):
            assert abs(got - want) < 0.15 * width, (market, bounds, expected[market])


def test_shift_is_the_largest_gap_between_two_periods(spark):
    rng = np.random.default_rng(6)
    days = [d for d in range(0, 800) if not 150 < d < 210 and d % 9]
    rows = [("M", DAY + dt.timedelta(d), *[[None, float("nan"), float(rng.integers(0, 9) + (d > 400))][min(2, rng.integers(0, 12))] for _ in FEATURES]) for d in days]
    features = spark.createDataFrame(rows, f"{MARKET} string, {DATE} date, " + ", ".join(f"{f} double" for f in FEATURES))
    found = {(r.month, r.feature): r for r in monitoring.distribution_shift(features).collect()}
    number = lambda day: day.year * 12 + day.month
    checked = 0
    for k, feature in enumerate(FEATURES):
        values = [(number(r[1]), r[2 + k]) for r in rows if r[2 + k] is not None and r[2 + k] == r[2 + k]]
        for month in {m for m, _ in values}:
            own, before = [v for m, v in values if m == month], [v for m, v in values if month - 12 <= m < month]
            share = lambda sample, x: sum(v <= x for v in sample) / len(sample)
            r = found[dt.date((month - 1) // 12, (month - 1) % 12 + 1, 1), feature]
            assert (r.month_rows, r.earlier_rows) == (len(own), len(before))
            assert r.shift == (pytest.approx(max(abs(share(own, x) - share(before, x)) for x in own + before)) if before else None)
            checked += 1
    assert checked == len(found)
