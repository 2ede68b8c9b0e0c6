"""Market analytics over the current series: rollups, price shapes, plant mixes, ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.functions.hours import present, present_sum
from voltframe.functions.numbers import parse_decimal
from voltframe.operators.current import current_hourly, latest_rows, latest_values
from voltframe.operators.reduce import unpivot_hours
from voltframe.plans.features import FeatureSpec, build_features
from voltframe.plans.sqlparts import current_sql, parse_decimal_sql, present_sql, present_sum_sql
from voltframe.schema import DATE, ENTITY, HOURS_PER_DAY, MARKET, METRIC, SYSTEM_ENTITY, VARIANT, hour_columns
from voltframe.sources.tables import read_table


def _hourly(spark, root):
    return read_table(spark, root, "hourly_series")


def monthly_series_rollup(spark: SparkSession, root: str) -> DataFrame:
    """System-level series per calendar month: days, total, mean day and largest day."""
    h = _hourly(spark, root).where(F.col(ENTITY) == SYSTEM_ENTITY)
    days = latest_values(h, {"_day": present_sum()})
    out = days.groupBy(MARKET, METRIC, VARIANT, F.trunc(DATE, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("_day").alias("total"), F.max("_day").alias("max_day"))
    return out.select(MARKET, METRIC, VARIANT, "month", "days", "total",
                      (F.col("total") / F.col("days")).alias("mean_day"), "max_day")


MONTHLY_SERIES_ROLLUP_SQL = f"""
SELECT market_id, metric_code, variant, date_trunc('month', "Date")::DATE AS month, count(*) AS days,
       sum(v) AS total, sum(v) / count(*) AS mean_day, max(v) AS max_day
FROM (SELECT *, {present_sum_sql()} AS v FROM ({current_sql('hourly_series', "entity_code = 'SYS'")}))
GROUP BY ALL
"""


def _spot_current(spark, root):
    h = _hourly(spark, root).where((F.col(METRIC) == "SpotPx") & (F.col(VARIANT) == 0))
    return current_hourly(h)


SPOT_CURRENT_SQL = current_sql("hourly_series", "metric_code = 'SpotPx' AND variant = 0")


def price_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Spot price by year and hour slot: present cells, mean, minimum and maximum."""
    long = unpivot_hours(_spot_current(spark, root))
    return long.groupBy(MARKET, F.year(DATE).alias("year"), "hour").agg(
        F.count(F.lit(1)).alias("cells"), F.avg("value").alias("mean_price"),
        F.min("value").alias("min_price"), F.max("value").alias("max_price"))


PRICE_HOUR_PROFILE_SQL = f"""
SELECT market_id, CAST(year("Date") AS INTEGER) AS year, CAST(substr(slot, 12, 2) AS INTEGER) AS hour,
       count(*) AS cells, avg(value) AS mean_price, min(value) AS min_price, max(value) AS max_price
FROM (UNPIVOT ({SPOT_CURRENT_SQL}) ON {', '.join(hour_columns())} INTO NAME slot VALUE value)
WHERE NOT isnan(value)
GROUP BY ALL
"""


def _first_slot_equal(target):
    """The earliest slot (1-based) whose present value equals ``target``."""
    return F.coalesce(*[F.when(present(c) == target, F.lit(i))
                        for i, c in enumerate(hour_columns(), start=1)])


def daily_price_spread(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Each market's ``top`` most volatile days by intraday spot-price spread.

    The top-k filter on ``row_number`` lets Spark keep only the best rows of
    each market within every partition before the shuffle.
    """
    cur = _spot_current(spark, root)
    hi = F.greatest(*[present(c) for c in hour_columns()])
    lo = F.least(*[present(c) for c in hour_columns()])
    days = cur.where(hi.isNotNull()).select(
        MARKET, DATE, _first_slot_equal(hi).alias("peak_hour"),
        _first_slot_equal(lo).alias("trough_hour"), (hi - lo).alias("spread"))
    w = Window.partitionBy(MARKET).orderBy(F.col("spread").desc(), F.col(DATE).asc())
    ranked = days.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top)


def _slot_sql(fn: str) -> str:
    return f"{fn}({', '.join(present_sql(c) for c in hour_columns())})"


def _first_slot_sql(target: str) -> str:
    return "coalesce(" + ", ".join(f"CASE WHEN {present_sql(c)} = {target} THEN {i} END"
                                   for i, c in enumerate(hour_columns(), 1)) + ")"


DAILY_PRICE_SPREAD_SQL = f"""
SELECT market_id, "Date", peak_hour, trough_hour, spread, rank FROM (
  SELECT market_id, "Date", CAST({_first_slot_sql('hi')} AS INTEGER) AS peak_hour,
         CAST({_first_slot_sql('lo')} AS INTEGER) AS trough_hour, hi - lo AS spread,
         CAST(row_number() OVER (PARTITION BY market_id ORDER BY hi - lo DESC, "Date") AS INTEGER) AS rank
  FROM (SELECT *, {_slot_sql('greatest')} AS hi, {_slot_sql('least')} AS lo FROM ({SPOT_CURRENT_SQL}))
  WHERE hi IS NOT NULL
) WHERE rank <= 10
"""


def current_plants(entity_list: DataFrame) -> DataFrame:
    """Latest snapshot of each listed plant per market."""
    plants = entity_list.where(F.col("list_name") == "plants")
    return latest_rows(plants.select(MARKET, "code", "entity_type", "fuel", "listed_on"),
                       key=[MARKET, "code"], order_col="listed_on")


def generation_by_plant_type(spark: SparkSession, root: str) -> DataFrame:
    """Daily plant generation summed by plant type and fuel, unlisted plants as 'unknown'."""
    h = _hourly(spark, root).where((F.col(METRIC) == "GenTotal") & (F.col(VARIANT) == 1))
    gen = latest_values(h, {"_gen": present_sum()})
    plants = current_plants(read_table(spark, root, "entity_list"))
    joined = gen.join(plants, (gen[MARKET] == plants[MARKET]) & (gen[ENTITY] == plants["code"]),
                      "left").select(gen[MARKET].alias(MARKET), gen[DATE].alias(DATE),
                                     F.when(plants["code"].isNull(), F.lit("unknown"))
                                     .otherwise(plants["entity_type"]).alias("entity_type"),
                                     F.when(plants["code"].isNotNull(), plants["fuel"]).alias("fuel"),
                                     "_gen")
    return joined.groupBy(MARKET, DATE, "entity_type", "fuel").agg(
        F.count(F.lit(1)).alias("plants"), F.sum("_gen").alias("generation"))


GENERATION_BY_PLANT_TYPE_SQL = f"""
WITH g AS (SELECT market_id, entity_code, "Date", {present_sum_sql()} AS gen
           FROM ({current_sql('hourly_series', "metric_code = 'GenTotal' AND variant = 1")})),
p AS (SELECT * FROM entity_list WHERE list_name = 'plants'
      QUALIFY row_number() OVER (PARTITION BY market_id, code ORDER BY listed_on DESC) = 1)
SELECT g.market_id, g."Date", CASE WHEN p.code IS NULL THEN 'unknown' ELSE p.entity_type END AS entity_type,
       p.fuel, count(*) AS plants, sum(gen) AS generation
FROM g LEFT JOIN p ON g.market_id = p.market_id AND g.entity_code = p.code
GROUP BY ALL
"""

EMISSIONS_AND_GENERATION = (
    FeatureSpec("emissions", "EmisCO2e", 0, "plant_total"),
    FeatureSpec("generation", "GenTotal", 0, "sum"),
)


def emissions_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Plant emissions per unit of system generation, on days with both series."""
    both = build_features(_hourly(spark, root), read_table(spark, root, "daily_series"),
                          EMISSIONS_AND_GENERATION)
    both = both.where(F.col("emissions").isNotNull() & F.col("generation").isNotNull())
    return both.select(MARKET, DATE, "emissions", "generation",
                       F.when(F.col("generation") != 0, F.col("emissions") / F.col("generation"))
                       .alias("intensity"))


EMISSIONS_INTENSITY_SQL = f"""
WITH e AS (SELECT market_id, "Date", sum({present_sum_sql()}) AS emissions
           FROM ({current_sql('hourly_series', "metric_code = 'EmisCO2e' AND variant = 0 AND entity_code <> 'SYS'")})
           GROUP BY ALL),
g AS (SELECT market_id, "Date", {present_sum_sql()} AS generation
      FROM ({current_sql('hourly_series', "metric_code = 'GenTotal' AND variant = 0 AND entity_code = 'SYS'")}))
SELECT market_id, "Date", emissions, generation,
       CASE WHEN generation <> 0 THEN emissions / generation END AS intensity
FROM e JOIN g USING (market_id, "Date")
"""


def reservoir_fill_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Usable volume over usable capacity per reservoir (and system) and day."""
    d = read_table(spark, root, "daily_series").where(
        F.col(METRIC).isin("UsefulVolEner", "UsefulCapEner"))
    cur = latest_values(d, {"_v": parse_decimal("Value")})
    is_vol = F.col(METRIC) == "UsefulVolEner"
    paired = cur.groupBy(MARKET, ENTITY, VARIANT, DATE).agg(
        F.max(F.when(is_vol, F.col("_v"))).alias("volume"),
        F.max(F.when(~is_vol, F.col("_v"))).alias("capacity"),
        F.count_if(is_vol).alias("_nv"), F.count_if(~is_vol).alias("_nc"))
    return paired.where((F.col("_nv") > 0) & (F.col("_nc") > 0)).select(
        MARKET, ENTITY, VARIANT, DATE, "volume", "capacity",
        F.when(F.col("capacity") != 0, F.col("volume") / F.col("capacity")).alias("fill_ratio"))


RESERVOIR_FILL_RATIO_SQL = f"""
WITH c AS (SELECT market_id, metric_code, variant, entity_code, "Date", {parse_decimal_sql('Value')} AS v
           FROM ({current_sql('daily_series', "metric_code IN ('UsefulVolEner', 'UsefulCapEner')")}))
SELECT a.market_id, a.entity_code, a.variant, a."Date", a.v AS volume, b.v AS capacity,
       CASE WHEN b.v <> 0 THEN a.v / b.v END AS fill_ratio
FROM c a JOIN c b ON a.market_id = b.market_id AND a.entity_code = b.entity_code
  AND a.variant = b.variant AND a."Date" = b."Date"
WHERE a.metric_code = 'UsefulVolEner' AND b.metric_code = 'UsefulCapEner'
"""


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Exact cell count and approximate 50th, 90th and 99th spot-price percentiles per year.

    ``percentile_approx`` keeps a bounded summary per group and returns values
    that occur in the data, with rank error at most ``n / accuracy``.
    """
    long = unpivot_hours(_spot_current(spark, root))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    out = long.groupBy(MARKET, F.year(DATE).alias("year")).agg(
        F.count(F.lit(1)).alias("cells"), q.alias("_q"))
    return out.select(MARKET, "year", "cells", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))

# System series of the daily energy balance: output column, metric code, sign.
BALANCE_TERMS = (
    ("generation", "GenTotal", 1.0),
    ("imports", "ImpEner", 1.0),
    ("exports", "ExpEner", -1.0),
    ("losses", "LossEner", -1.0),
    ("demand", "DemReal", -1.0),
)


def energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per market and day, the system energy balance from current system rows:
    generation + imports - exports - losses - demand, on days with generation and
    demand; a series without a row that day counts as 0 in the residual."""
    specs = tuple(FeatureSpec(name, metric, 0, "sum") for name, metric, _ in BALANCE_TERMS)
    wide = build_features(_hourly(spark, root), read_table(spark, root, "daily_series"), specs)
    wide = wide.where(F.col("generation").isNotNull() & F.col("demand").isNotNull())
    residual = None
    for name, _, sign in BALANCE_TERMS:
        term = F.coalesce(F.col(name), F.lit(0.0)) * F.lit(sign)
        residual = term if residual is None else residual + term
    return wide.select(MARKET, DATE, *[n for n, _, _ in BALANCE_TERMS], residual.alias("residual"),
                       F.when(F.col("demand") != 0, residual / F.col("demand")).alias("residual_share"))


def _balance_sql() -> str:
    cols = ", ".join(
        f"max(CASE WHEN metric_code = '{m}' THEN v END) AS {n}" for n, m, _ in BALANCE_TERMS)
    resid = " + ".join(f"coalesce({n}, 0) * {s}" for n, _, s in BALANCE_TERMS)
    metrics = ", ".join(f"'{m}'" for _, m, _ in BALANCE_TERMS)
    cur = current_sql("hourly_series", f"metric_code IN ({metrics}) AND variant = 0 AND entity_code = 'SYS'")
    return f"""
SELECT market_id, "Date", {', '.join(n for n, _, _ in BALANCE_TERMS)}, ({resid}) AS residual,
       CASE WHEN demand <> 0 THEN ({resid}) / demand END AS residual_share
FROM (SELECT market_id, "Date", {cols}
      FROM (SELECT market_id, "Date", metric_code, {present_sum_sql()} AS v FROM ({cur})) GROUP BY ALL)
WHERE generation IS NOT NULL AND demand IS NOT NULL
"""


# The daily energy balance restated in SQL.
ENERGY_BALANCE_SQL = _balance_sql()


def plant_capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per market, plant and day: generation of the current plant row over what its
    listed capacity could produce in 24 hours (kWh over MW x 1000 x 24); plants with
    no listed capacity get NULL."""
    h = _hourly(spark, root).where((F.col(METRIC) == "GenTotal") & (F.col(VARIANT) == 1))
    gen = latest_values(h, {"generation": present_sum()})
    plants = latest_rows(read_table(spark, root, "entity_list").where(F.col("list_name") == "plants")
                         .select(MARKET, "code", "capacity_mw", "listed_on"),
                         key=[MARKET, "code"], order_col="listed_on")
    joined = gen.join(plants, (gen[MARKET] == plants[MARKET]) & (gen[ENTITY] == plants["code"]), "left")
    cap = plants["capacity_mw"]
    return joined.select(gen[MARKET].alias(MARKET), gen[ENTITY].alias(ENTITY), gen[DATE].alias(DATE),
                         "generation", cap.alias("capacity_mw"),
                         F.when(cap > 0, F.col("generation") / (cap * F.lit(24000.0))).alias("capacity_factor"))


PLANT_CAPACITY_FACTOR_SQL = f"""
WITH g AS (SELECT market_id, entity_code, "Date", {present_sum_sql()} AS generation
           FROM ({current_sql('hourly_series', "metric_code = 'GenTotal' AND variant = 1")})),
p AS (SELECT market_id, code, capacity_mw FROM entity_list WHERE list_name = 'plants'
      QUALIFY row_number() OVER (PARTITION BY market_id, code ORDER BY listed_on DESC) = 1)
SELECT g.market_id, g.entity_code, g."Date", g.generation, p.capacity_mw,
       CASE WHEN p.capacity_mw > 0 THEN g.generation / (p.capacity_mw * 24000.0) END AS capacity_factor
FROM g LEFT JOIN p ON g.market_id = p.market_id AND g.entity_code = p.code
"""


def availability_outages(hourly: DataFrame, entities: DataFrame, share: float = 0.5) -> DataFrame:
    """Days on which a plant's availability fell below ``share`` of its listed capacity.

    Per market, plant and day: the hours below it, the energy missing from full capacity in those
    hours, and the highest spot price in them. Plants without a positive listed capacity give no rows.
    """
    slots = {c: present(c) for c in hour_columns()}
    available = latest_values(hourly.where((F.col(METRIC) == "AvailReal") & (F.col(VARIANT) == 0)), slots)
    prices = latest_values(hourly.where((F.col(METRIC) == "SpotPx") & (F.col(VARIANT) == 0)
                                        & (F.col(ENTITY) == SYSTEM_ENTITY)), slots)
    plants = latest_rows(entities.where(F.col("list_name") == "plants")
                         .select(MARKET, F.col("code").alias(ENTITY), "capacity_mw", "listed_on"),
                         key=[MARKET, ENTITY], order_col="listed_on")
    capacity = present("capacity_mw") * 1000.0
    listed = plants.select(MARKET, ENTITY, capacity.alias("capacity_kw")).where(F.col("capacity_kw") > 0)
    low = {c: F.col(c) < F.lit(share) * F.col("capacity_kw") for c in hour_columns()}
    hours = sum((F.coalesce(cond.cast("int"), F.lit(0)) for cond in low.values()), F.lit(0))
    missing = sum((F.when(cond, F.col("capacity_kw") - F.col(c)).otherwise(0.0) for c, cond in low.items()), F.lit(0.0))
    outages = available.join(listed, [MARKET, ENTITY]).select(
        MARKET, ENTITY, DATE, "capacity_kw", hours.alias("outage_hours"), missing.alias("unavailable_kwh"),
        *[F.coalesce(cond, F.lit(False)).alias(f"_low_{c}") for c, cond in low.items()]).where(F.col("outage_hours") > 0)
    price = F.greatest(*[F.when(F.col(f"_low_{c}"), F.col(c)) for c in hour_columns()])
    return outages.join(prices.select(MARKET, DATE, *hour_columns()), [MARKET, DATE], "left").select(
        MARKET, ENTITY, DATE, "capacity_kw", "outage_hours", "unavailable_kwh", price.alias("max_spot_price"))


def plant_availability_outages(spark: SparkSession, root: str) -> DataFrame:
    """Plant outages of the stored series, with the spot price at the time."""
    return availability_outages(_hourly(spark, root), read_table(spark, root, "entity_list"))


def _outages_sql() -> str:
    available = current_sql("hourly_series", "metric_code = 'AvailReal' AND variant = 0")
    price = current_sql("hourly_series", "metric_code = 'SpotPx' AND variant = 0 AND entity_code = 'SYS'")
    long = " UNION ALL ".join(
        f'SELECT market_id, entity_code, "Date", {h} AS slot, {present_sql(c)} AS v FROM {{0}}'
        for h, c in enumerate(hour_columns(), 1))
    return f"""
WITH a AS ({available}), s AS ({price}), al AS ({long.format('a')}), sl AS ({long.format('s')}),
p AS (SELECT market_id, code, capacity_mw * 1000 AS capacity_kw FROM entity_list WHERE list_name = 'plants'
      QUALIFY row_number() OVER (PARTITION BY market_id, code ORDER BY listed_on DESC) = 1)
SELECT al.market_id, al.entity_code, al."Date", p.capacity_kw, CAST(count(*) AS INTEGER) AS outage_hours,
       sum(p.capacity_kw - al.v) AS unavailable_kwh, max(sl.v) AS max_spot_price
FROM al JOIN p ON al.market_id = p.market_id AND al.entity_code = p.code
LEFT JOIN sl ON sl.market_id = al.market_id AND sl."Date" = al."Date" AND sl.slot = al.slot
WHERE p.capacity_kw > 0 AND NOT isnan(p.capacity_kw) AND al.v < 0.5 * p.capacity_kw
GROUP BY ALL
"""


# Plant outages restated in SQL, hour by hour.
PLANT_AVAILABILITY_OUTAGES_SQL = _outages_sql()


# --- offers ----------------------------------------------------------------------------------

def merit_order(hourly: DataFrame) -> DataFrame:
    """Per market, day and hour: the offer price at which the plants' offers cover demand.

    A plant offers its availability at its price, if it has both. Offers at one price count
    together, so their order does not matter.
    """
    rows = hourly.where(F.col(METRIC).isin("AvailReal", "OfferPx", "DemReal", "SpotPx") & (F.col(VARIANT) == 0))
    current = latest_values(rows, {"cells": F.array(*map(present, hour_columns()))})
    no_cells = F.array_repeat(F.lit(None).cast("double"), HOURS_PER_DAY)
    cells = lambda metric, name: F.coalesce(F.max_by("cells", F.when(F.col(METRIC) == metric, 1)), no_cells).alias(name)
    entities = current.groupBy(MARKET, DATE, ENTITY).agg(
        cells("AvailReal", "offered"), cells("OfferPx", "price"), cells("DemReal", "demand"), cells("SpotPx", "spot"))
    by_hour = lambda df, *names: df.select(MARKET, DATE, F.posexplode(F.arrays_zip(*names)).alias("slot", "x")).select(
        MARKET, DATE, (F.col("slot") + 1).alias("hour"), *[f"x.{n}" for n in names])
    system = by_hour(entities.where(F.col(ENTITY) == SYSTEM_ENTITY), "demand", "spot").where("demand is not null")
    offers = by_hour(entities.where(F.col(ENTITY) != SYSTEM_ENTITY), "offered", "price").where("offered > 0 and price is not null")
    hour = [MARKET, DATE, "hour"]
    steps = offers.groupBy(*hour, "price").agg(F.sum("offered").alias("offered"), F.count(F.lit(1)).alias("plants"))
    up_to = Window.partitionBy(*hour).orderBy("price")
    stack = steps.select(*hour, "price", F.sum("offered").over(up_to).alias("reached"), F.sum("plants").over(up_to).alias("plants"))
    enough = F.col("reached") >= F.col("demand")
    return stack.join(system, hour).groupBy(*hour).agg(
        F.first("demand").alias("demand_kwh"), F.max("reached").alias("offered_kwh"), F.min(F.when(enough, F.col("price"))).alias("marginal_price"),
        F.min(F.when(enough, F.col("plants"))).alias("plants_needed"), F.first("spot").alias("spot_price"))


def merit_order_price(spark: SparkSession, root: str) -> DataFrame:
    """The price at which offers cover demand, hour by hour, beside the spot price."""
    return merit_order(read_table(spark, root, "hourly_series"))


MERIT_ORDER_PRICE_SQL = """
WITH cur AS (SELECT * FROM hourly_series WHERE variant = 0 AND metric_code IN ('AvailReal', 'OfferPx', 'DemReal', 'SpotPx')
             QUALIFY row_number() OVER (PARTITION BY market_id, metric_code, entity_code, "Date" ORDER BY loaded_at DESC) = 1),
cells AS (SELECT market_id, "Date", metric_code, entity_code, CAST(right(slot, 2) AS INTEGER) AS hour, v
          FROM (UNPIVOT cur ON COLUMNS('Values_Hour.*') INTO NAME slot VALUE v) WHERE NOT isnan(v)),
offers AS (SELECT a.market_id, a."Date", a.hour, p.v AS price, a.v AS offered
           FROM cells a JOIN cells p USING (market_id, "Date", hour, entity_code)
           WHERE a.metric_code = 'AvailReal' AND p.metric_code = 'OfferPx' AND a.v > 0 AND entity_code <> 'SYS'),
stack AS (SELECT o.*, sum(offered) OVER w AS reached, count(*) OVER w AS plants FROM offers o
          WINDOW w AS (PARTITION BY market_id, "Date", hour ORDER BY price)),
demand AS (SELECT * FROM cells WHERE metric_code = 'DemReal' AND entity_code = 'SYS'),
spot AS (SELECT * FROM cells WHERE metric_code = 'SpotPx' AND entity_code = 'SYS')
SELECT s.market_id, s."Date", s.hour, any_value(d.v) AS demand_kwh, max(s.reached) AS offered_kwh,
       min(s.price) FILTER (WHERE s.reached >= d.v) AS marginal_price, min(s.plants) FILTER (WHERE s.reached >= d.v) AS plants_needed,
       any_value(x.v) AS spot_price
FROM stack s JOIN demand d USING (market_id, "Date", hour) LEFT JOIN spot x USING (market_id, "Date", hour)
GROUP BY s.market_id, s."Date", s.hour
"""
