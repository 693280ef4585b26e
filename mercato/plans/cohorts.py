"""Customer loyalty by the month of the first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import safe_divide, utc_date
from mercato.operators.lookup import join_bounded
from mercato.sources.cleaning import STAGED_TABLES_SQL


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort that orders again N months later.

    People are first reduced to one row per month with orders, then to their
    cohort; the grid of cohorts and months that is filled up at the end grows
    with the time span only.
    """
    people = customers.select("customer_id", F.col("customer_uid").alias("person"))
    active = orders.join(people, "customer_id").select("person", F.trunc(utc_date("purchase_ts"), "MM").alias("month")).distinct()
    cohorts = active.groupBy("person").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    later = F.months_between("month", "cohort_month").cast("long")
    counted = (
        cohorts.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_customers"))
    )
    last = active.agg(F.max("month")).scalar()
    sizes = counted.where("months_later = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    span = F.months_between(F.col("last"), F.col("cohort_month")).cast("long")
    grid = sizes.withColumn("last", last).select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0).cast("long"), span)).alias("months_later"))
    filled = join_bounded(grid, counted, ["cohort_month", "months_later"], "left")
    active_customers = F.coalesce("active_customers", F.lit(0)).cast("long")
    return filled.select(
        "cohort_month", "months_later", "cohort_size", active_customers.alias("active_customers"),
        safe_divide(active_customers, F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {STAGED_TABLES_SQL},
active AS (
    SELECT DISTINCT customer_uid, date_trunc('month', purchase_ts)::DATE AS month FROM stg_orders JOIN stg_customers USING (customer_id)
),
first AS (SELECT customer_uid, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM first GROUP BY 1),
grid AS (
    SELECT cohort, size, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM active)) + 1)) AS later FROM sizes
)
SELECT g.cohort AS cohort_month, g.later AS months_later, g.size AS cohort_size, count(a.customer_uid) AS active_customers,
       count(a.customer_uid) / g.size AS retention
FROM grid g LEFT JOIN (SELECT * FROM active JOIN first USING (customer_uid)) a
     ON a.cohort = g.cohort AND date_diff('month', a.cohort, a.month) = g.later
GROUP BY g.cohort, g.later, g.size
"""
