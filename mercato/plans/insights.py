"""Analyses built on the warehouse models.

Windows without a partition key run over one partition; they are used here
only on tables bounded by definition (one row per calendar day, month or
product category), never on order- or item-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import safe_divide, utc_date
from mercato.operators.distinct import sketched_distinct
from mercato.operators.lookup import join_bounded
from mercato.plans.rollups import rollup_geo_demand, rollup_geo_supply

SPIKE_BASELINE_DAYS = 28
LOW_SCORES = (1, 2)


def daily_order_counts(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.groupBy(utc_date("purchase_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def demand_spike_days(
    dim_date: DataFrame, fact_orders: DataFrame, baseline_days: int = SPIKE_BASELINE_DAYS
) -> DataFrame:
    """Each day's orders against the mean of the ``baseline_days`` days before it.

    The calendar is gap-free, so the preceding rows are the preceding days.
    The baseline is NULL until a full window of days precedes.
    """
    days = join_bounded(dim_date.select("date"), daily_order_counts(fact_orders), "date", "left")
    counted = days.select("date", F.coalesce("orders", F.lit(0)).cast("long").alias("total_orders"))
    before = Window.orderBy("date").rowsBetween(-baseline_days, -1)
    with_base = counted.select(
        "date",
        "total_orders",
        F.avg("total_orders").over(before).alias("_mean"),
        F.count(F.lit(1)).over(before).alias("_n"),
    )
    baseline = F.when(F.col("_n") == baseline_days, F.col("_mean"))
    return with_base.select(
        "date",
        "total_orders",
        baseline.alias("baseline"),
        safe_divide(F.col("total_orders"), baseline).alias("lift"),
    )


def delay_review_impact(fact_orders: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Orders, mean review score and low-score share per day of delay."""
    rated = fact_orders.where(F.col("delay").isNotNull()).select("order_id", "delay").join(
        fact_reviews, "order_id", "inner"
    )
    return rated.groupBy("delay").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("score").alias("avg_review_score"),
        (F.count_if(F.col("score").isin(*LOW_SCORES)) / F.count(F.lit(1))).alias("low_score_share"),
    )


def review_score_delay_fit(fact_orders: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Least-squares line ``score = intercept + slope * delay`` over rated, delivered orders.

    One global aggregate with Spark's regression aggregates, which merge
    partial moments across tasks.  With a single distinct delay the slope
    and fit are undefined (NULL) and the intercept is the mean score.
    """
    rated = fact_orders.where(F.col("delay").isNotNull()).select("order_id", "delay").join(
        fact_reviews, "order_id", "inner"
    )
    y, x = F.col("score").cast("double"), F.col("delay").cast("double")
    fit = rated.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.avg(y).alias("_mean"),
        F.count(F.lit(1)).alias("n_orders"),
        F.regr_r2(y, x).alias("r_squared"),
    )
    return fit.select(
        "slope",
        F.when(F.col("slope").isNull(), F.col("_mean")).otherwise(F.col("_intercept")).alias("intercept"),
        "n_orders",
        F.when(F.col("slope").isNotNull(), F.col("r_squared")).alias("r_squared"),
    )


def category_revenue_share(fact_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per English category with its share, rank and cumulative share.

    Items are reduced per product before the product join (sales are skewed
    towards few products), then per category; the ranking window runs over
    the categories only.
    """
    per_product = fact_order_items.groupBy("product_id").agg(
        F.sum("item_total_value").alias("revenue")
    )
    per_category = (
        per_product.join(dim_product, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc("revenue"), F.asc_nulls_last("category"))
    shared = per_category.select(
        "category",
        "revenue",
        (F.col("revenue") / F.sum("revenue").over(everything)).alias("revenue_share"),
    )
    return shared.select(
        "category",
        "revenue",
        "revenue_share",
        F.row_number().over(ranked).cast("long").alias("rank"),
        F.sum("revenue_share")
        .over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("cumulative_share"),
    )


def geolocation_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: reading count, mean position of distinct readings, usual state.

    Three aggregations of shrinking size, each with map-side partial
    aggregation: exact repeats collapse first (with their multiplicity), then
    rows fold per (zip, state), then per zip.  A zip holding a third of all
    readings is spread over tasks by its distinct coordinates in the first step.
    """
    readings = geolocation.groupBy("zipcode", "lat", "lng", "city", "state").agg(
        F.count(F.lit(1)).alias("copies")
    )
    positioned = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    per_state = readings.groupBy("zipcode", F.upper("state").alias("state")).agg(
        F.sum("copies").alias("copies"),
        F.sum(F.when(positioned, F.col("lat"))).alias("lat_sum"),
        F.sum(F.when(positioned, F.col("lng"))).alias("lng_sum"),
        F.count_if(positioned).alias("positions"),
    )
    per_zip = per_state.groupBy("zipcode").agg(
        F.sum("copies").alias("n_readings"),
        F.sum("lat_sum").alias("lat_sum"),
        F.sum("lng_sum").alias("lng_sum"),
        F.sum("positions").alias("positions"),
        # Most rows first, then the alphabetically smallest state.
        F.min_by("state", F.struct(-F.col("copies"), F.col("state"))).alias("state"),
    )
    return per_zip.select(
        "zipcode",
        F.col("n_readings").cast("long").alias("n_readings"),
        safe_divide(F.col("lat_sum"), F.col("positions")).alias("lat"),
        safe_divide(F.col("lng_sum"), F.col("positions")).alias("lng"),
        "state",
    )


def monthly_demand_trend(fact_orders: DataFrame) -> DataFrame:
    """Orders and revenue per purchase month, with the change against the previous month."""
    month = F.trunc(utc_date("purchase_ts"), "MM")
    monthly = fact_orders.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").alias("revenue")
    )
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    months = join_bounded(spine, monthly, "month", "left")
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    previous = F.lag(orders).over(Window.orderBy("month"))
    return months.select(
        "month",
        orders.alias("orders"),
        "revenue",
        safe_divide(orders - previous, previous).alias("orders_change"),
    )


def approx_geo_demand(located_orders: DataFrame) -> DataFrame:
    """The city demand rollup with people counted by a theta sketch."""
    return rollup_geo_demand(located_orders, distinct=sketched_distinct)


def approx_geo_supply(
    fact_order_items: DataFrame, dim_seller: DataFrame, states: DataFrame
) -> DataFrame:
    """The city supply rollup with sellers and orders counted by theta sketches."""
    return rollup_geo_supply(fact_order_items, dim_seller, states, distinct=sketched_distinct)


# --- Reference SQL (DuckDB) --------------------------------------------------

INSIGHT_TABLES_SQL = """
demand_spike_days AS (
    SELECT date, total_orders,
           CASE WHEN count(*) OVER w = 28 THEN avg(total_orders) OVER w END AS baseline,
           CASE WHEN count(*) OVER w = 28 AND avg(total_orders) OVER w <> 0
                THEN total_orders / avg(total_orders) OVER w END AS lift
    FROM (
        SELECT d.date, CAST(count(f.order_id) AS BIGINT) AS total_orders
        FROM dim_date d LEFT JOIN fact_orders f ON f.purchase_ts::DATE = d.date
        GROUP BY d.date
    )
    WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
delay_review_impact AS (
    SELECT f.delay, CAST(count(*) AS BIGINT) AS orders, avg(r.score) AS avg_review_score,
           avg(CASE WHEN r.score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_score_share
    FROM fact_orders f JOIN fact_reviews r ON f.order_id = r.order_id
    WHERE f.delay IS NOT NULL
    GROUP BY f.delay
),
review_score_delay_fit AS (
    SELECT CASE WHEN var_pop(f.delay) > 0 THEN regr_slope(r.score, f.delay) END AS slope,
           CASE WHEN var_pop(f.delay) > 0 THEN regr_intercept(r.score, f.delay)
                ELSE avg(r.score) END AS intercept,
           CAST(count(*) AS BIGINT) AS n_orders,
           CASE WHEN var_pop(f.delay) > 0 THEN regr_r2(r.score, f.delay) END AS r_squared
    FROM fact_orders f JOIN fact_reviews r ON f.order_id = r.order_id
    WHERE f.delay IS NOT NULL
),
category_revenue AS (
    SELECT p.category, sum(i.item_total_value) AS revenue
    FROM fact_order_items i LEFT JOIN dim_product p ON i.product_id = p.product_id
    GROUP BY p.category
),
category_revenue_share AS (
    SELECT category, revenue, revenue_share,
           CAST(row_number() OVER w AS BIGINT) AS rank,
           sum(revenue_share) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
    FROM (SELECT category, revenue, revenue / sum(revenue) OVER () AS revenue_share FROM category_revenue)
    WINDOW w AS (ORDER BY revenue DESC, category ASC NULLS LAST)
),
zip_states AS (
    SELECT zipcode, upper(state) AS state, count(*) AS n
    FROM stg_geolocation GROUP BY 1, 2
),
zip_positions AS (
    SELECT zipcode, avg(lat) AS lat, avg(lng) AS lng
    FROM (SELECT DISTINCT zipcode, lat, lng, city, state FROM stg_geolocation
          WHERE lat IS NOT NULL AND lng IS NOT NULL)
    GROUP BY 1
),
geolocation_zip_centroids AS (
    SELECT z.zipcode, CAST(z.n_readings AS BIGINT) AS n_readings, p.lat, p.lng, z.state
    FROM (
        SELECT zipcode, sum(n) AS n_readings, arg_min(state, (-n, state)) AS state
        FROM zip_states GROUP BY 1
    ) z LEFT JOIN zip_positions p ON z.zipcode = p.zipcode
),
monthly_orders AS (
    SELECT date_trunc('month', purchase_ts::DATE)::DATE AS month, count(*) AS orders,
           sum(total_order_value) AS revenue
    FROM fact_orders GROUP BY 1
),
monthly_demand_trend AS (
    SELECT m.month, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, o.revenue,
           CASE WHEN lag(coalesce(o.orders, 0)) OVER (ORDER BY m.month) > 0
                THEN (coalesce(o.orders, 0) - lag(coalesce(o.orders, 0)) OVER (ORDER BY m.month))::DOUBLE
                     / lag(coalesce(o.orders, 0)) OVER (ORDER BY m.month) END AS orders_change
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
          FROM monthly_orders) m
    LEFT JOIN monthly_orders o ON m.month = o.month
)
"""
