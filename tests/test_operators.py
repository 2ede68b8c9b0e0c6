"""Edge cases of the building blocks on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltframe.functions.hours import slot_columns
from voltframe.operators import reduce as R
from voltframe.operators.align import align_series, outer_join_on_keys
from voltframe.operators.calendar import chunk_ranges, month_windows
from voltframe.operators.current import latest_rows
from voltframe.operators.sampling import assign_folds, sample_batches, seeded_index, split_holdout
from voltframe.plans.monitoring import best_runs, error_metrics
from voltframe.schema import HOUR_COLUMNS

NAN = float("nan")
D = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def hourly_rows(spark, rows):
    """rows: (market, metric, variant, entity, date, loaded_at, [24 cells])."""
    schema = ("market_id string, metric_code string, variant int, entity_code string, Date date, "
              "loaded_at timestamp, " + ", ".join(f"{c} double" for c in HOUR_COLUMNS))
    return spark.createDataFrame([(*r[:6], *r[6]) for r in rows], schema)


def test_row_reducers(spark):
    full = [1.0] * 24
    half = [2.0] * 12 + [None] * 11 + [NAN]
    empty = [None] * 23 + [NAN]
    df = hourly_rows(spark, [("M", "X", 0, "SYS", D, T0, c) for c in (full, half, empty)])
    s = sorted(r.daily_sum for r in R.daily_sum(df).collect())
    assert s == [0.0, 24.0, 24.0]
    means = [r.daily_mean for r in R.daily_mean(df).collect()]
    assert sorted(m for m in means if m is not None) == [1.0, 2.0] and means.count(None) == 1
    fixed = sorted(r.daily_fixed_mean for r in R.daily_fixed_mean(df).collect())
    assert fixed == [0.0, 1.0, 1.0]


def test_entity_total_and_mean(spark):
    a = [10.0, 10.0] + [None] * 22
    b = [30.0] + [None] * 23
    df = hourly_rows(spark, [("M", "X", 0, "a", D, T0, a), ("M", "X", 0, "b", D, T0, b)])
    assert R.entity_daily_total(df).first().total == 50.0
    assert R.entity_daily_mean(df).first().mean_of_totals == 25.0
    totals = R.hourly_totals(df).first()
    assert totals.total_h01 == 40.0 and totals.total_h03 is None and totals.entities == 2


def test_prefix_selection_ignores_case():
    assert slot_columns(["Values_Hour01", "values_hour02", "Values_code"]) == ["Values_Hour01", "values_hour02"]


def test_latest_rows_keeps_latest_and_counts_versions(spark):
    old = [1.0] * 24
    new = [2.0] * 23 + [NAN]
    t1 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    df = hourly_rows(spark, [("M", "X", 0, "SYS", D, t1, new), ("M", "X", 0, "SYS", D, T0, old),
                             ("M", "X", 0, "SYS", D, T0, old)])
    r = latest_rows(df, versions=True).first()
    assert r.Values_Hour01 == 2.0 and math.isnan(r.Values_Hour24) and r.versions == 2


def test_outer_join_fans_out(spark):
    left = spark.createDataFrame([("M", 1, 1.0), ("M", 2, 2.0)], "m string, d int, a double")
    right = spark.createDataFrame([("M", 2, 3.0), ("M", 4, 4.0)], "m string, d int, b double")
    assert sorted(r.d for r in outer_join_on_keys(left, right, ["m", "d"]).collect()) == [1, 2, 4]
    l2 = spark.createDataFrame([("M", 1, 1.0)] * 2, "m string, d int, a double")
    r3 = spark.createDataFrame([("M", 1, 2.0)] * 3, "m string, d int, b double")
    assert outer_join_on_keys(l2, r3, ["m", "d"]).count() == 6


def test_align_series_spreads_and_fails_on_repeats(spark):
    long = spark.createDataFrame([("M", 1, "a", 1.0), ("M", 2, "a", 2.0), ("M", 2, "b", 3.0)],
                                 "m string, d int, s string, v double")
    out = {r.d: (r.a, r.b) for r in align_series(long, ["m"], "d", "s", "v").collect()}
    assert out == {1: (1.0, None), 2: (2.0, 3.0)}
    twice = long.unionByName(spark.createDataFrame([("M", 2, "a", 5.0)], long.schema))
    with pytest.raises(Exception, match="twice"):
        align_series(twice, ["m"], "d", "s", "v").collect()


def test_month_windows(spark):
    series = spark.createDataFrame([("X", 0)], "metric_code string, variant int")
    w = month_windows(series, 2010, 2024, 4)
    assert w.count() == 172
    feb = w.where((F.col("year") == 2012) & (F.col("month") == 2)).first()
    assert feb.last_day == dt.date(2012, 2, 29)
    assert month_windows(series, 2024, 2023, 1).count() == 0


def test_chunk_ranges(spark):
    w = spark.createDataFrame([(dt.date(2010, 1, 1), dt.date(2010, 1, 31))], "first_day date, last_day date")
    got = [(r.chunk_start, r.chunk_end) for r in chunk_ranges(w, days=30).orderBy("chunk_start").collect()]
    assert got == [(dt.date(2010, 1, 1), dt.date(2010, 1, 30)), (dt.date(2010, 1, 31), dt.date(2010, 1, 31))]
    w2 = spark.createDataFrame([(dt.date(2010, 1, 1), dt.date(2011, 6, 30))], "first_day date, last_day date")
    got = [(r.chunk_start, r.chunk_end) for r in chunk_ranges(w2, days=366).orderBy("chunk_start").collect()]
    assert got == [(dt.date(2010, 1, 1), dt.date(2011, 1, 1)), (dt.date(2011, 1, 2), dt.date(2011, 6, 30))]


@pytest.fixture(scope="module")
def days(spark):
    return spark.range(5234).select(F.lit("M").alias("market_id"),
                                    F.date_add(F.lit(dt.date(2010, 1, 1)), F.col("id").cast("int")).alias("Date"))


def test_split_and_folds_have_exact_sizes(days):
    split = split_holdout(days, ["market_id"], ["Date"])
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 3663, "test": 1571}
    folds = assign_folds(split.where("split = 'train'"), ["market_id"], ["Date"])
    sizes = sorted((r["count"] for r in folds.groupBy("fold").count().collect()), reverse=True)
    assert sizes == [733, 733, 733, 732, 732]


def test_sample_batches(days):
    ts = sample_batches(days, ["market_id"], ["Date"])
    sizes = {r.batch: r["count"] for r in ts.groupBy("batch").count().collect()}
    assert sum(sizes.values()) == 1570 and len(sizes) == 16 and sizes[16] == 70
    assert all(sizes[b] == 100 for b in range(1, 16))


def test_index_does_not_depend_on_partitioning(days):
    a = {(r.Date, r.idx) for r in seeded_index(days.repartition(7), ["market_id"], ["Date"], 42, "x").collect()}
    b = {(r.Date, r.idx) for r in seeded_index(days.coalesce(1), ["market_id"], ["Date"], 42, "x").collect()}
    assert a == b and sorted(i for _, i in a) == list(range(5234))


def test_error_metrics(spark):
    pairs = spark.createDataFrame([("M", 1.0, 11.0), ("M", 2.0, 12.0), ("M", 3.0, 13.0)],
                                  "market_id string, real_value double, predicted_value double")
    r = error_metrics(pairs, ["market_id"]).first()
    assert (r.mse, r.rmse, r.r2) == (100.0, 10.0, -149.0)
    const = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.0, 1.0), ("b", 1.0, 1.0), ("b", 1.0, 2.0),
                                   ("c", 5.0, 4.0)], "market_id string, real_value double, predicted_value double")
    got = {r.market_id: r.r2 for r in error_metrics(const, ["market_id"]).collect()}
    assert got == {"a": 1.0, "b": 0.0, "c": None}


def test_best_run_puts_missing_mse_last(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([("e", "r1", 2.0, t), ("e", "r2", None, t), ("e", "r3", 1.0, t),
                                  ("e", "r4", NAN, t)], "experiment string, run_id string, mse double, started_at timestamp")
    assert best_runs(runs).first().run_id == "r3"


def test_feature_plan_stays_in_the_jvm(spark, sf_small):
    from voltframe.plans.features import features_of

    plan = features_of(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alignment_is_one_shuffle(spark):
    long = spark.range(1000).select(F.lit("M").alias("m"), (F.col("id") % 100).alias("d"),
                                    F.concat(F.lit("s"), (F.col("id") / 100).cast("int")).alias("s"),
                                    F.col("id").cast("double").alias("v"))
    plan = _plan(align_series(long, ["m"], "d", "s", "v", names=[f"s{i}" for i in range(10)]))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_current_rows_are_one_hash_aggregation(spark, sf_small):
    from voltframe.operators.current import current_hourly
    from voltframe.sources.tables import read_table

    plan = _plan(current_hourly(read_table(spark, sf_small, "hourly_series")))
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan and "Window" not in plan


def test_command_line_runs_a_job_by_name(spark, sf_small, tmp_path):
    from voltframe.__main__ import main

    out = str(tmp_path / "totals")
    assert main(["hourly_totals", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == hourly_totals_count(spark, sf_small)


def hourly_totals_count(spark, root):
    from voltframe.plans.series_jobs import hourly_totals

    return hourly_totals(spark, root).count()
