"""Regression error metrics as aggregate expressions.

All metrics of a group are computed in one pass: the count, the sum of squared
errors, the sum of errors, and the mean and population variance of the actual
values. R-squared follows the usual definition ``1 - SSE / SST``:

* undefined (NULL) with fewer than two pairs,
* with constant actuals, 1 when every prediction is exact and 0 otherwise,
* otherwise possibly negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regression_aggregates(actual: str, predicted: str) -> list[Column]:
    """Aggregates ``_n``, ``_sse``, ``_sst``, ``_bias_sum`` for :func:`finish_metrics`."""
    a, p = F.col(actual), F.col(predicted)
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum((a - p) * (a - p)).alias("_sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"),
        F.sum(p - a).alias("_bias_sum"),
    ]


def mse_expr() -> Column:
    """Mean squared error from the aggregates."""
    return F.col("_sse") / F.col("_n")


def r2_expr() -> Column:
    """R-squared from the aggregates, with the edge cases of the module docstring."""
    n, sse, sst = F.col("_n"), F.col("_sse"), F.col("_sst")
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))
