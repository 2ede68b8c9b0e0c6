"""Properties checked on generated inputs: chunk tiling, exact split sizes,
alignment against a fold of pairwise joins, and the slot reducers against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltframe.operators import reduce as R
from voltframe.operators.align import align_series, outer_join_on_keys
from voltframe.operators.calendar import chunk_ranges
from voltframe.operators.sampling import assign_folds, sample_batches, split_holdout
from voltframe.schema import HOUR_COLUMNS

FEW = settings(max_examples=8, deadline=None)


@FEW
@given(start=st.dates(dt.date(2000, 1, 1), dt.date(2030, 1, 1)), length=st.integers(0, 800),
       days=st.sampled_from([1, 7, 30, 366]))
def test_chunks_tile_their_window(spark, start, length, days):
    end = start + dt.timedelta(days=length)
    w = spark.createDataFrame([(start, end)], "first_day date, last_day date")
    chunks = sorted((r.chunk_start, r.chunk_end) for r in chunk_ranges(w, days=days).collect())
    assert chunks[0][0] == start and chunks[-1][1] == end
    for (s, e), nxt in zip(chunks, chunks[1:] + [None]):
        assert s <= e and (e - s).days < days
        if nxt:
            assert nxt[0] == e + dt.timedelta(days=1)


@FEW
@given(n=st.integers(1, 400), parts=st.integers(1, 9))
def test_split_folds_and_sample_sizes_are_exact(spark, n, parts):
    rows = spark.range(n).select(F.lit("M").alias("m"), F.col("id").alias("k")).repartition(parts)
    split = split_holdout(rows, ["m"], ["k"])
    test = split.where("split = 'test'").count()
    assert test == math.ceil(3 * n / 10) and split.count() == n
    train = split.where("split = 'train'")
    sizes = sorted(r["count"] for r in assign_folds(train, ["m"], ["k"]).groupBy("fold").count().collect())
    assert sum(sizes) == n - test and (not sizes or sizes[-1] - sizes[0] <= 1)
    assert sample_batches(rows, ["m"], ["k"]).count() == round(3 * n / 10)


@FEW
@given(series=st.dictionaries(st.sampled_from(["s1", "s2", "s3", "s4"]),
                              st.sets(st.integers(0, 20), min_size=1, max_size=12), min_size=1))
def test_alignment_equals_a_fold_of_outer_joins(spark, series):
    long = spark.createDataFrame([("M", d, s, float(d * 10 + i)) for i, (s, ds) in enumerate(sorted(series.items()))
                                  for d in ds], "m string, d int, s string, v double")
    names = sorted(series)
    aligned = {(r.m, r.d): tuple(r[n] for n in names)
               for r in align_series(long, ["m"], "d", "s", "v", names).collect()}
    folded = None
    for n in names:
        part = long.where(F.col("s") == n).select("m", "d", F.col("v").alias(n))
        folded = part if folded is None else outer_join_on_keys(folded, part, ["m", "d"])
    joined = {(r.m, r.d): tuple(r[n] for n in names) for r in folded.collect()}
    assert aligned == joined


def test_slot_reducers_match_plain_python(spark):
    rnd = random.Random(7)
    choices = [None, float("nan"), 0.0, 1.5, -2.25, 1e9]
    rows = [[rnd.choice(choices) for _ in range(24)] for _ in range(300)]
    schema = "id int, " + ", ".join(f"{c} double" for c in HOUR_COLUMNS)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    got = {r.id: (r.daily_sum, r.daily_mean, r.present)
           for r in R.daily_mean(df, ["id"]).join(R.daily_sum(df, ["id"]), "id").collect()}
    for i, r in enumerate(rows):
        present = [v for v in r if v is not None and not math.isnan(v)]
        s, n = sum(present), len(present)
        assert math.isclose(got[i][0], s, abs_tol=1e-6) and got[i][2] == n
        assert (got[i][1] is None) if n == 0 else math.isclose(got[i][1], s / n, abs_tol=1e-6)
