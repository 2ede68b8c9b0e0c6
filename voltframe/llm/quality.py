"""Quality rules whose cutoffs are certified on labelled documents.

Each rule measures a share of a text (symbols, capitals, repeated words, repeated lines) in whole
percent. A text is rejected if a measure is at or above its rule's cutoff. The labelled bad
documents of all strata (languages) give one order of cutoff sets, from lenient to strict, in which
each set rejects more of them than the one before. A stratum uses the strictest set for which exact
binomial tests on its labelled good documents show that, up to there, each set wrongly rejects at
most ``MAX_FALSE_REJECTION``. Strata with too few labels share a set that is tested on the labels
of all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import add_from_text, column, free_name, stored
from voltframe.sources.tables import read_table

RULES = ("symbols", "capitals", "repeated_words", "repeated_lines")
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
MIN_WORDS = 50
#: Shares in percent that prose seldom reaches. The cutoffs tighten from 100 percent at such paces
#: that they pass these together, at step ``PACE``, and all end at 1 percent.
SELDOM = {"symbols": 3, "capitals": 10, "repeated_words": 20, "repeated_lines": 30}
PACE = 50
STEPS = 200
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))

COUNTS = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "n_capitals": "bigint", "n_lines": "bigint",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
    seq = np.fromiter(map(ids.__getitem__, words), np.int64, n)
    pairs = seq[:-1] * len(ids) + seq[1:]
    if len(ids) > 2_000_000:  # three ids no longer fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(ids) + seq[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    inside = np.zeros(n, bool)
    for k in range(3):
        inside[k:n - 2 + k] |= again
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The figures of ``COUNTS`` for one text; all 0 for null."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    extra = len(data) - len(text or "")
    return (
        len(words), len(data.translate(None, SPACES)) - extra, len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(data) - len(data.translate(None, CAPITALS)),
        len(lines),
    )


def _measure():
    return lambda texts: list(zip(*map(text_counts, texts)))


def _percent(part: str, whole: str):
    return F.floor(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("int")


def measure(docs: DataFrame, keep: list[str], stratum: str = "lang") -> DataFrame:
    """``docs`` with the counts of its texts, the base verdict, its stratum and its rule measures."""
    counted = add_from_text(docs, _measure, COUNTS, keep)
    return counted.withColumns({
        "stratum": F.coalesce(column(stratum).cast("string"), F.lit("")),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "symbols": _percent("n_symbols", "word_chars"),
        "capitals": _percent("n_capitals", "word_chars"),
        "repeated_words": _percent("n_repeat_words", "n_words"),
        "repeated_lines": _percent("n_dup_lines", "n_lines"),
    })


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` hits in ``n`` trials of chance ``p``."""
    i = np.arange(k + 1)
    log_choose = math.lgamma(n + 1) - np.array([math.lgamma(x + 1) + math.lgamma(n - x + 1) for x in i])
    return float(min(1.0, np.exp(log_choose + i * math.log(p) + (n - i) * math.log1p(-p)).sum()))


def certified_cutoff(good_at: np.ndarray, bad_at: np.ndarray, rate: float, level: float) -> int | None:
    """The cutoff of a measure, given the good and bad texts counted by its values from 0 on.

    Cutoffs are tested from lenient to strict and the first failure ends the search. In such a
    fixed order, each test may use the whole ``level`` without weakening the guarantee, and any
    certified cutoff may be chosen. None if no certified cutoff rejects a bad text.
    """
    total, wrong, best = int(good_at.sum()), 0, None
    for cutoff in range(len(good_at) - 1, 0, -1):
        wrong += int(good_at[cutoff])
        if wrong >= rate * total or binomial_tail(wrong, total, rate) > level:
            break
        if bad_at[cutoff]:
            best = cutoff
    return best


def step_cutoffs(rule: str) -> np.ndarray:
    """The cutoff of ``rule`` at each step."""
    return np.maximum(1, np.ceil(100 * (SELDOM[rule] / 100) ** (np.arange(STEPS) / PACE))).astype(int)


def first_rejecting(cutoffs: np.ndarray) -> np.ndarray:
    """For measures 0 .. 100, the place of the first of the falling ``cutoffs`` that rejects; their number if none does."""
    return np.array([np.count_nonzero(cutoffs > at) for at in range(101)])


def _looked_up(rule: str, values: np.ndarray):
    return F.element_at(F.lit(values.tolist()), F.least(F.col(rule), F.lit(100)) + 1)


def cutoff_sets(bad: DataFrame) -> list[dict[str, int]]:
    """The cutoff sets in their order: a rule tightens only where this rejects a further text of ``bad``.

    The order does not depend on the good texts, so these can be tested along it.
    """
    first = F.least(*[F.struct(_looked_up(r, first_rejecting(step_cutoffs(r))).alias("step"), F.lit(i).alias("rule")) for i, r in enumerate(RULES)])
    sets, cutoffs = [], dict.fromkeys(RULES, 101)
    for step, rule in sorted(map(tuple, bad.select(first.alias("x")).select("x.step", "x.rule").distinct().collect())):
        if step < STEPS:
            cutoffs = cutoffs | {RULES[rule]: int(step_cutoffs(RULES[rule])[step])}
            sets.append(cutoffs)
    return sets


def labels_needed(rate: float, level: float) -> int:
    """The least number of good texts that certifies a cutoff which rejects none of them."""
    return math.ceil(math.log(level) / math.log1p(-rate))


def select_cutoffs(measured: DataFrame, labels: DataFrame, max_rate: float = MAX_FALSE_REJECTION,
                   level: float = ERROR_LEVEL) -> DataFrame:
    """Per stratum one cutoff column ``max_<rule>`` per rule, null where the rule does not apply.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 bad; null is no label, and a document
    labelled both ways counts as good). With probability 1 - ``level``, all strata together, each
    stratum with enough labels loses at most ``max_rate`` of its good texts. The strata with fewer
    use a set that loses at most ``max_rate`` of the good texts of all strata taken together.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    labelled = stored(measured.where(~F.col("base_failed")).join(known, "doc_id").select("stratum", "good", *RULES), "labelled-measures")
    sets = cutoff_sets(labelled.where("good = 0"))
    # Like a measure, a text's place in the order is high if a lenient set rejects it, and 0 if none does.
    place = F.lit(len(sets)) - F.least(*[_looked_up(r, first_rejecting(np.array([x[r] for x in sets], int))) for r in RULES])
    good = labelled.where("good = 1").groupBy("stratum", place.cast("int").alias("at")).agg(F.count("*").alias("n"))
    strata = measured.select("stratum", F.lit(0).alias("at"), F.lit(0).cast("bigint").alias("n")).distinct()
    counts = stored(good.unionByName(strata), "good-places")
    able = counts.groupBy("stratum").agg(F.sum("n").alias("n")).where(F.col("n") >= labels_needed(max_rate, level)).count()
    part = level / (able + 1)  # the others fail any test; one more test is for all strata together

    def certified(found: pd.DataFrame) -> dict[str, int | None]:
        good_at = np.bincount(found["at"], weights=found["n"], minlength=len(sets) + 1)
        best = certified_cutoff(good_at, np.ones(len(good_at)), max_rate, part)
        return {f"max_{r}": sets[-best][r] if best and sets[-best][r] <= 100 else None for r in RULES}

    shared = certified(counts.groupBy("at").agg(F.sum("n").alias("n")).toPandas())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        enough = group["n"].sum() >= labels_needed(max_rate, part)
        return pd.DataFrame([{"stratum": group["stratum"].iloc[0]} | (certified(group) if enough else shared)])

    schema = "stratum string, " + ", ".join(f"max_{r} double" for r in RULES)
    return stored(counts.groupBy("stratum").applyInPandas(choose, schema), "cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: false if the base rules or any certified cutoff reject the text."""
    over = F.lit(False)
    for rule in RULES:
        over = over | F.coalesce(F.col(rule) >= F.col(f"max_{rule}"), F.lit(False))
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~over)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its word, symbol and repetition counts and whether it is kept.

    A null text counts as empty and fails the base rules, as do texts of under 50 words. Repeated
    rows are judged each. A language without enough labelled texts uses the cutoffs certified on
    all languages together.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    measured = stored(measure(docs, ["doc_id", "lang"]), "measured")
    return judge(measured, select_cutoffs(measured, read_table(spark, root, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns unchanged."""
    small = stored(measure(docs.select("doc_id", "lang", "text"), ["doc_id", "lang"]), "measured")
    cutoffs = select_cutoffs(small, labels)
    row = free_name(docs, "row")
    packed = docs.select(F.struct(*map(column, docs.columns)).alias(row), "doc_id", "lang", "text")
    return judge(measure(packed, [row, "lang"]), cutoffs).where("kept").select(f"{row}.*")
