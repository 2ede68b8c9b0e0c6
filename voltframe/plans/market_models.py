"""One spot-price model per market, for any number of markets at once.

The feature table has one row per market and day, so a market's rows fit in one task even after a
century. Searching, fitting and scoring are one Spark job each, whatever the number of markets.
Models are kept as a table of trees. For scoring, the trees of each market's best run are sent to
the executors, in blocks of bounded size, and the rows are read once per block.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltframe.operators.boosting import Booster, GbtParams, Trees, fit_trees
from voltframe.plans.features import feature_snapshot
from voltframe.plans.monitoring import best_runs
from voltframe.plans.training import (
    FOLDS, RUN_SCHEMA, SEED, TUNING_SUBSET, candidates, holdout_metrics, labelled_split, staged_fits, stored, work_folder,
)
from voltframe.plans.tuning_records import PARAMS
from voltframe.schema import DATE, FEATURES, MARKET, TARGET
from voltframe.session import root_tag, shared_path
from voltframe.sources.store import path_exists
from voltframe.sources.tables import read_table

log = logging.getLogger(__name__)

SCORES_SCHEMA = f"{MARKET} string, candidate_id int, fold int, neg_mse double"
TREES_SCHEMA = (f"run_id string, {MARKET} string, tree int, base double, feature array<int>, "
                "threshold array<double>, missing_left array<boolean>, value array<double>")
#: Tree nodes sent to the executors at once, about 200 MB. 1000 markets with 100 trees of depth 6 have 6 million.
BLOCK_NODES = 8_000_000


def trainable(features: DataFrame) -> DataFrame:
    """The rows of markets with a training row for each fold; the others are named in a warning."""
    labelled = F.count_if(F.col(TARGET).isNotNull())
    training_rows = labelled - F.ceil(labelled * 3 / F.lit(10))
    markets = features.groupBy(MARKET).agg(training_rows.alias("rows")).orderBy(MARKET).collect()
    skipped = [r[MARKET] for r in markets if r["rows"] < FOLDS]
    if skipped:
        log.warning("too few training rows, skipped: %s", ", ".join(map(str, skipped)))
    return features.where(F.col(MARKET).isin([r[MARKET] for r in markets if r["rows"] >= FOLDS]))


def _grouped(rows: DataFrame, *keys: str):
    """``rows`` grouped by ``keys`` in a fixed number of tasks: adaptive execution would put small groups into one."""
    context = rows.sparkSession.sparkContext
    count = max(context.defaultParallelism, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(4 * count, *keys).groupBy(*keys)


def _arrays(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return group[FEATURES].to_numpy(np.float64), group[TARGET].to_numpy(np.float64)


def search(train: DataFrame, grid: list[tuple[int, GbtParams]]) -> DataFrame:
    """The negated held-out MSE of each grid point on each fold of each market.

    Grid points that differ in the number of trees only come from one fit. ``train`` has ``fold``.
    """
    fits = staged_fits(grid)

    def scores(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        longest, ids = fits[key[1]]
        group = group.sort_values(DATE)
        x, y = _arrays(group)
        held = group["fold"].to_numpy() == np.arange(FOLDS)[:, None]
        rows = []
        for size, (guess, _) in enumerate(Booster(x, y, ~held).fit(longest, SEED), 1):
            rows += [(key[0], ids[size], k, -float(np.mean((guess[k] - y)[own] ** 2))) for k, own in enumerate(held) if size in ids]
        return pd.DataFrame(rows, columns=[MARKET, "candidate_id", "fold", "neg_mse"])

    rows = train.select(MARKET, DATE, "fold", *FEATURES, TARGET, F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1))).alias("fit"))
    return _grouped(rows, MARKET, "fit").applyInPandas(scores, SCORES_SCHEMA)


def winners(scores: DataFrame, grid: list[tuple[int, GbtParams]]) -> DataFrame:
    """Per market the parameters with the best mean fold score, the first in grid order on ties."""
    means = scores.groupBy(MARKET, "candidate_id").agg(F.avg("neg_mse").alias("mean"))
    best = means.groupBy(MARKET).agg(F.min(F.struct(-F.col("mean"), F.col("candidate_id").alias("id")))["id"].alias("candidate_id"))
    points = [{"candidate_id": i} | asdict(p) for i, p in grid]
    schema = "candidate_id int, n_estimators int, max_depth int, learning_rate double, subsample double, colsample_bytree double"
    return best.join(scores.sparkSession.createDataFrame(points, schema), "candidate_id")


def fit_markets(train: DataFrame, runs: DataFrame) -> DataFrame:
    """The trees of each run (``run_id``, market and parameters), learned from its market's rows."""
    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        params = GbtParams(*[type(default)(first[p]) for p, default in asdict(GbtParams()).items()])
        trees = fit_trees(*_arrays(group.sort_values(DATE)), params, SEED)
        return pd.DataFrame({
            "run_id": key[0], MARKET: first[MARKET], "tree": np.arange(len(trees.value)), "base": trees.base,
            **{name: list(getattr(trees, name)) for name in ("feature", "threshold", "missing_left", "value")}})

    rows = train.select(MARKET, DATE, *FEATURES, TARGET).join(runs.select("run_id", MARKET, *PARAMS), MARKET)
    return _grouped(rows, "run_id").applyInPandas(fit, TREES_SCHEMA)


def predict_blocks(blocks: DataFrame, params: GbtParams) -> DataFrame:
    """Each row of a ``block`` predicted by a model that learned from its market's earlier blocks only."""
    def predict(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(DATE)
        (x, y), block = _arrays(group), group["block"].to_numpy()
        parts = [pd.DataFrame({MARKET: key[0], DATE: group[DATE][block == k], "fold": k, "actual": y[block == k],
                               "prediction": fit_trees(x[block < k], y[block < k], params, SEED).predict(x[block == k])})
                 for k in np.unique(block) if (block < k).any()]
        return pd.concat(parts) if parts else pd.DataFrame(columns=[MARKET, DATE, "fold", "actual", "prediction"])

    rows = blocks.select(MARKET, DATE, "block", *FEATURES, TARGET)
    return _grouped(rows, MARKET).applyInPandas(predict, f"{MARKET} string, {DATE} date, fold int, actual double, prediction double")


Models = dict[str, tuple[str, Trees]]


def read_models(trees: DataFrame) -> Models:
    """(run id, trees) by market, from the tree rows of one run per market."""
    table = trees.toArrow().to_pandas()
    models = {}
    for (run_id, market), own in table.groupby(["run_id", MARKET]):
        own = own.sort_values("tree")
        parts = {name: np.stack(own[name].to_numpy()) for name in ("feature", "threshold", "missing_left", "value")}
        models[market] = run_id, Trees(float(own["base"].iloc[0]), **parts)
    return models


def _blocks(models: Models) -> Iterator[Models]:
    block, size = {}, 0
    for market, (run_id, trees) in models.items():
        if block and size + trees.value.size > BLOCK_NODES:
            yield block
            block, size = {}, 0
        block[market] = run_id, trees
        size += trees.value.size
    yield block


def score_markets(models: Models, rows: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``rows`` with ``run_id`` and ``prediction`` of their market's model.

    Markets without a model give no rows; see :func:`require_models`.
    """
    schema = StructType([rows.schema[c] for c in keep]).add("run_id", "string").add("prediction", "double")
    inputs = rows.select(*keep, F.col(MARKET).cast("string").alias("_market"), *[F.col(f).cast("double").alias(f"_{f}") for f in FEATURES])

    def scored(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.column_stack([batch[f"_{f}"].to_numpy(zero_copy_only=False) for f in FEATURES])
                markets = batch["_market"].to_numpy(zero_copy_only=False)
                for market in set(markets) & shared.value.keys():
                    own = np.flatnonzero(markets == market)
                    run_id, trees = shared.value[market]
                    columns = batch.take(pa.array(own)).columns[:len(keep)]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array([run_id] * len(own), pa.string()), pa.array(trees.predict(x[own]))], names=schema.names)
        return inputs.mapInArrow(run, schema)

    parts = [scored(rows.sparkSession.sparkContext.broadcast(block)) for block in _blocks(models)]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def require_models(models: Models, rows: DataFrame) -> None:
    """Fail, naming them, if any market of ``rows`` has no usable run."""
    missing = sorted(str(r[0]) for r in rows.select(MARKET).distinct().collect() if r[0] not in models)
    if missing:
        raise ValueError(f"no usable run for {', '.join(missing)}")


def score_to_table(models: Models, rows: DataFrame, keep: list[str], project: Callable[[DataFrame], DataFrame], path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Score ``rows`` and store the projected result at ``path`` in one commit; returns the stored table."""
    scored = project(score_markets(models, rows, keep))
    writer = scored.write.mode("overwrite")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return rows.sparkSession.read.schema(scored.schema).parquet(path)


# --- runs ------------------------------------------------------------------------------------

def market_best_runs(runs: DataFrame) -> DataFrame:
    """Per market, the run with the lowest usable mse, then the latest start, then run_id."""
    return best_runs(runs.where(F.col(MARKET).isNotNull()), group=MARKET, usable_only=True)


def train_markets(features: DataFrame, folder: str, grid_ids=None) -> DataFrame:
    """Split, search, refit the winner, evaluate and log one run for each market.

    ``grid_ids`` restricts the search; by default all 576 grid points are tried. The trees are
    stored before the runs are appended to ``folder/runs``, so a logged run always has its model.
    """
    spark, call = features.sparkSession, uuid.uuid4().hex
    started = F.current_timestamp()
    grid = candidates(grid_ids)
    data = stored(labelled_split(features, [MARKET]), f"{folder}/splits/{call}")
    train = data.where("split = 'train'")
    scores = stored(search(train, grid), f"{folder}/scores/{call}")
    runs = winners(scores, grid).withColumn("run_id", F.md5(F.concat_ws(":", F.lit(call), MARKET)))
    path = f"{folder}/trees/{call}"
    fit_markets(train, runs).write.parquet(path)
    models = read_models(spark.read.schema(TREES_SCHEMA).parquet(path))
    metrics = holdout_metrics(score_markets(models, data.where("split = 'test'"), [MARKET, TARGET]), [MARKET])
    names = [field.split()[0] for field in RUN_SCHEMA.split(", ")]
    logged = runs.join(metrics, MARKET).withColumns({
        "experiment": F.concat(F.lit("spot_price_gbt_"), F.lower(MARKET)), "run_name": F.concat(F.lit("gbt-"), "candidate_id"),
        "status": F.lit("FINISHED"), "started_at": started, "ended_at": F.current_timestamp(), "model_path": F.lit(path)}).select(*names)
    logged = stored(logged, f"{folder}/new_runs/{call}")
    logged.write.mode("append").parquet(f"{folder}/runs")
    data.unpersist()
    return logged


def saved_models(runs: DataFrame) -> Models:
    """The saved model of the best run of each market of ``runs``; a missing model is an error."""
    best = [r.asDict() for r in market_best_runs(runs).collect()]
    return _load(runs.sparkSession, {r["run_id"]: r["model_path"] for r in best})


def _load(spark: SparkSession, paths: dict[str, str]) -> Models:
    """The models of runs by the path of their trees."""
    models: Models = {}
    for path in sorted(set(paths.values())):
        own = [run for run, place in paths.items() if place == path]
        models |= read_models(spark.read.schema(TREES_SCHEMA).parquet(path).where(F.col("run_id").isin(own)))
    return models


def best_models(spark: SparkSession, root: str, features: Callable[[], DataFrame]) -> Models:
    """The models of the best runs in ``training_runs``, each loaded once.

    Runs without stored trees are fitted again from their parameters on their market's training
    rows, all in one job, and kept. Only then is the feature table needed.
    """
    best = market_best_runs(read_table(spark, root, "training_runs"))
    kept = f"{work_folder(spark, root)}/refitted"
    paths = {}
    for run in best.select("run_id", "model_path").collect():
        places = [run["model_path"], f"{kept}/{run['run_id']}"]
        paths[run["run_id"]] = next((p for p in places if p and path_exists(spark, f"{p}/_SUCCESS")), None)
    missing = [run for run, path in paths.items() if path is None]
    if missing:
        log.warning("no stored model, fitted again from their parameters: %s", ", ".join(missing))
        data = labelled_split(features(), [MARKET]).where("split = 'train'")
        path = f"{kept}/{uuid.uuid4().hex}"
        fit_markets(data, best.where(F.col("run_id").isin(missing))).write.parquet(path)
        trees = spark.read.schema(TREES_SCHEMA).parquet(path)
        for run in missing:
            trees.where(F.col("run_id") == run).coalesce(1).write.mode("overwrite").parquet(f"{kept}/{run}")
            paths[run] = f"{kept}/{run}"
    return _load(spark, paths)


# --- jobs ------------------------------------------------------------------------------------

def train_per_market_models(spark: SparkSession, root: str, grid_ids=TUNING_SUBSET) -> DataFrame:
    """One tuned, evaluated and logged model per market; markets with under five training rows are skipped."""
    runs = train_markets(trainable(feature_snapshot(spark, root)), work_folder(spark, root), grid_ids)
    return runs.select("run_id", MARKET, "experiment", *PARAMS, "mse", "rmse", "r2", "model_path")


def tune_price_model(spark: SparkSession, root: str, grid_ids=TUNING_SUBSET) -> DataFrame:
    """Per market, the negated held-out MSE of each grid point of ``grid_ids`` on each of five folds.

    The winners are fitted on all training rows and saved. Markets with under five training rows
    are skipped.
    """
    folder, call = work_folder(spark, root), uuid.uuid4().hex
    grid = candidates(grid_ids)
    train = stored(labelled_split(trainable(feature_snapshot(spark, root)), [MARKET]), f"{folder}/splits/{call}").where("split = 'train'")
    scores = stored(search(train, grid), f"{folder}/scores/{call}")
    fit_markets(train, winners(scores, grid).withColumn("run_id", F.concat(F.lit("tuned-"), MARKET))).write.mode("overwrite").parquet(f"{folder}/tuned")
    return scores


def rescore_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row of the markets that have a best run, scored with it and stored by market.

    The other markets are named in a warning.
    """
    features = feature_snapshot(spark, root)
    models = best_models(spark, root, lambda: features)
    left_out = sorted(str(r[0]) for r in features.select(MARKET).distinct().collect() if r[0] not in models)
    if left_out:
        log.warning("no usable run, left out: %s", ", ".join(left_out))
    return score_to_table(
        models, features, [MARKET, DATE, TARGET],
        lambda s: s.select(MARKET, DATE, "run_id", F.col(TARGET).alias("actual"), "prediction"),
        shared_path(spark, root_tag(root), "rescored"), [MARKET]).select(MARKET, DATE, "run_id", "actual", "prediction")
