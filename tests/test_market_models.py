"""Per-market models: the booster, staged scores, one scan for all markets, and markets without a run."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltframe.operators.boosting import Booster, GbtParams, fit_trees
from voltframe.plans import market_models, scoring
from voltframe.schema import DATE, FEATURES, MARKET, TARGET
from voltframe.streaming import serving


def made_up_rows(n, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES)))
    y = 3 * x[:, 0] + 2 * (x[:, 1] > 0) + rng.normal(size=n) / 10
    x[rng.random(x.shape) < 0.1] = np.nan
    x[:, 5] = 1.0
    return x, y


@pytest.mark.parametrize("params", [GbtParams(30), GbtParams(20, 5, 0.3, 0.7, 0.7), GbtParams(1, 0, 1.0)])
def test_saved_trees_predict_what_the_fit_saw(params):
    x, y = made_up_rows(200)
    booster = Booster(x, y, np.ones((1, 200)))
    for guess, _ in booster.fit(params, 1):
        pass
    assert np.allclose(fit_trees(x, y, params, 1).predict(x), guess[0])


def test_models_fitted_together_equal_models_fitted_alone():
    x, y = made_up_rows(100)
    held = np.arange(100) % 5 == np.arange(5)[:, None]
    for together, _ in Booster(x, y, ~held).fit(GbtParams(20), 1):
        pass
    for k, own in enumerate(held):
        assert np.allclose(together[k], fit_trees(x[~own], y[~own], GbtParams(20), 1).predict(x))


def test_missing_values_take_the_better_side():
    x = np.array([[1.0], [1.0], [2.0], [2.0], [np.nan], [np.nan]])
    for y in ([0, 0, 9, 9, 9, 9], [0, 0, 9, 9, 0, 0]):
        assert np.abs(fit_trees(x, np.array(y, float), GbtParams(100, 1, 0.5), 1).predict(x) - y).max() < 0.1


def test_constant_prices_and_single_rows():
    x, _ = made_up_rows(10)
    assert np.allclose(fit_trees(x, np.full(10, 7.0), GbtParams(5), 1).predict(x), 7.0)
    assert fit_trees(x[:1], np.array([3.0]), GbtParams(5), 1).predict(x).tolist() == [3.0] * 10
    assert len(fit_trees(x, np.arange(10.0), GbtParams(5), 1).predict(x[:0])) == 0


@pytest.fixture(scope="module")
def markets(spark):
    """Made-up training rows of three markets with five folds."""
    rows = [(m, f"2024-{1 + i // 28:02d}-{1 + i % 28:02d}", i % 5, float(t), *[None if np.isnan(v) else float(v) for v in own])
            for k, m in enumerate("ABC") for i, (own, t) in enumerate(zip(*made_up_rows(60, k)))]
    schema = f"{MARKET} string, {DATE} string, fold int, {TARGET} double, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema).withColumn(DATE, F.to_date(DATE)).cache()


def test_staged_scores_equal_separate_fits(markets):
    params = GbtParams(12, 2, 0.3, 0.8, 0.8)
    grid = [(0, replace(params, n_estimators=5)), (1, params), (2, replace(params, max_depth=3))]
    key = lambda df: {tuple(r)[:3]: r.neg_mse for r in df.collect()}
    together, apart = key(market_models.search(markets, grid)), {}
    for point in grid:
        apart |= key(market_models.search(markets, [point]))
    assert together == apart and len(together) == 3 * 3 * 5 and max(together.values()) <= 0


def test_all_markets_are_scored_in_one_scan_or_in_blocks(spark, markets, monkeypatch):
    runs = spark.createDataFrame([(f"run-{m}", m, 10, 2, 0.3, 1.0, 1.0) for m in "AB"], f"run_id string, {MARKET} string, n_estimators int, max_depth int, learning_rate double, subsample double, colsample_bytree double")
    models = market_models.read_models(market_models.fit_markets(markets, runs))
    scored = market_models.score_markets(models, markets, [MARKET, DATE])
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    rows = sorted(map(tuple, scored.collect()))
    assert len(rows) == 120 and {(r[0], r[2]) for r in rows} == {("A", "run-A"), ("B", "run-B")}
    monkeypatch.setattr(market_models, "BLOCK_NODES", 1)
    assert sorted(map(tuple, market_models.score_markets(models, markets, [MARKET, DATE]).collect())) == rows
    with pytest.raises(ValueError, match="no usable run for C"):
        market_models.require_models(models, markets)


@pytest.fixture(scope="module")
def two_markets(spark, sf_small, tmp_path_factory):
    """The small tables with a copy of their market that no training run knows."""
    root = str(tmp_path_factory.mktemp("two"))
    for name in ("hourly_series", "daily_series", "scoring_requests", "training_runs"):
        rows = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        copy = rows.where(F.lit(name != "training_runs")).withColumn(MARKET, F.lit("unknown"))
        if name == "scoring_requests":
            copy = copy.withColumn("request_id", -1 - F.col("request_id"))
        rows.union(copy).write.parquet(f"{root}/{name}.parquet")
    return root


def test_records_of_a_market_without_a_run_are_an_error(spark, two_markets):
    with pytest.raises(ValueError, match="no usable run for unknown"):
        scoring.score_requests_batch(spark, two_markets)
    with pytest.raises(Exception, match="no usable run for unknown"):
        serving.stream_score_requests(spark, two_markets)


def test_rescoring_leaves_out_markets_without_a_run(spark, two_markets, sf_small):
    found = {r[MARKET]: r["count"] for r in market_models.rescore_feature_table(spark, two_markets).groupBy(MARKET).count().collect()}
    alone = market_models.rescore_feature_table(spark, sf_small)
    assert found == {r[MARKET]: r["count"] for r in alone.groupBy(MARKET).count().collect()} and "unknown" not in found
