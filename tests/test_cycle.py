"""The model cycle and the walk-forward test on small made-up markets; loading of JSON files."""

import datetime

import pytest
from pyspark.sql import functions as F

from voltframe.plans import cycle
from voltframe.operators.boosting import GbtParams
from voltframe.schema import FEATURE_TABLE_VALUES, FEATURES, TARGET

QUICK = GbtParams(n_estimators=3, max_depth=2)


def market_days(spark, days):
    """Feature rows whose price follows the first feature; ``days`` maps a market to its number of days."""
    first = datetime.date(2024, 1, 1)
    rows = [(m, first + datetime.timedelta(i), *[float(i % 7 + 1) * 10 if c in (TARGET, FEATURES[0]) else None for c in FEATURE_TABLE_VALUES])
            for m, n in days.items() for i in range(n)]
    return spark.createDataFrame(rows, "market_id string, Date date, " + ", ".join(f"{c} double" for c in FEATURE_TABLE_VALUES))


def test_later_days_never_change_a_fold(spark, tmp_path):
    features = market_days(spark, {"001": 30, "002": 3, "003": 1})
    got = {(r.market_id, r.fold): r for r in cycle.backtest(spark, features, str(tmp_path / "a"), QUICK).collect()}
    assert sorted(got) == [("001", k) for k in range(1, 6)] + [("002", 2), ("002", 4)]
    assert [(got["001", k].train_rows, got["001", k].test_rows) for k in range(1, 6)] == [(5 * k, 5) for k in range(1, 6)]
    # Days 1 and 2 cost 10 and 20, so their mean misses day 3 at 30 by 15.
    assert got["002", 4].baseline_rmse == pytest.approx(15.0)
    last = got["001", 3].last_day
    changed = features.withColumn(TARGET, F.when(F.col("Date") > last, 999.0).otherwise(F.col(TARGET)))
    again = {(r.market_id, r.fold): r for r in cycle.backtest(spark, changed, str(tmp_path / "b"), QUICK).collect()}
    assert all(got[k] == again[k] for k in got if got[k].last_day <= last)
    assert got["001", 5] != again["001", 5]


def test_what_was_trained_is_served_and_monitored(spark, tmp_path):
    features = market_days(spark, {"001": 40, "002": 4}).cache()
    folder = str(tmp_path / "cycle")
    rows = cycle.run_cycle(spark, features, folder, grid_ids=(47,)).collect()
    runs = {r.run_id for r in spark.read.parquet(f"{folder}/runs").collect()}
    assert [(r.market_id, r.logged, r.pairs) for r in rows] == [("001", 12, 12)]
    assert rows[0].run_id in runs and rows[0].r2 > 0
