"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

from sqlcheck import duck
from voltframe.plans.analytics import SPOT_CURRENT_SQL, approx_price_quantiles
from voltframe.plans.quality import approx_distinct_entities
from voltframe.schema import hour_columns


def test_distinct_entities_within_five_percent(spark, sf_odd):
    exact = dict(((m, v), n) for m, v, n in duck(sf_odd).sql("""
        SELECT metric_code, variant, count(DISTINCT (market_id, entity_code)) FROM (
          SELECT metric_code, variant, market_id, entity_code FROM hourly_series
          UNION ALL SELECT metric_code, variant, market_id, entity_code FROM daily_series) GROUP BY ALL
    """).fetchall())
    got = {(r.metric_code, r.variant): r.approx_entities for r in approx_distinct_entities(spark, sf_odd).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_price_quantiles_have_bounded_rank_error(spark, sf_small):
    cells = duck(sf_small).sql(f"""
        SELECT market_id, CAST(year("Date") AS INTEGER), value
        FROM (UNPIVOT ({SPOT_CURRENT_SQL}) ON {', '.join(hour_columns())} INTO NAME slot VALUE value)
        WHERE NOT isnan(value)""").fetchall()
    by = {}
    for m, y, v in cells:
        by.setdefault((m, y), []).append(v)
    for r in approx_price_quantiles(spark, sf_small).collect():
        values = sorted(by[(r.market_id, r.year)])
        n = len(values)
        assert r.cells == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert min(abs(lo - q * n), abs(hi - q * n)) <= 0.01 * n + 1
