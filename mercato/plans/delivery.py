"""Analyses of delivery: sellers' handover, distance, and the risk of a late arrival."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import safe_divide, utc_date, whole_days
from mercato.plans import core
from mercato.plans.insights import geolocation_zip_centroids
from mercato.session import fresh_dir
from mercato.sources.cleaning import STAGED_TABLES_SQL, Staged

EARTH_RADIUS_KM = 6371
BAND_KM = 100
RISK_CUTOFF = "2023-07-01 00:00:00"


def seller_delivery_sla(staged: Staged) -> DataFrame:
    """Per seller and purchase month: orders, those handed to the carrier, and those handed over in time.

    An order's deadline for a seller is the earliest shipping limit of that
    seller's own items, so one order can be in time for one seller and late
    for another.  An order that was never handed over is not in time.
    """
    known = staged.orders.join(staged.customers.select("customer_id"), "customer_id", "left_semi")
    deadlines = staged.order_items.groupBy("seller_id", "order_id").agg(F.min("shipping_limit_date").alias("deadline"))
    shared = deadlines.join(known.select("order_id", "purchase_ts", "delivery_carrier_ts"), "order_id")
    monthly = shared.groupBy("seller_id", F.trunc(utc_date("purchase_ts"), "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_carrier_ts").alias("handed_over"),
        F.count_if(F.col("delivery_carrier_ts") <= F.col("deadline")).alias("on_time"),
    )
    return monthly.withColumn("on_time_share", safe_divide(F.col("on_time"), F.col("orders")))


SELLER_DELIVERY_SLA_SQL = f"""
WITH {STAGED_TABLES_SQL}
SELECT seller_id, month, count(*) AS orders, count(handed) AS handed_over, count(*) FILTER (handed <= deadline) AS on_time,
       count(*) FILTER (handed <= deadline) / count(*) AS on_time_share
FROM (
    SELECT i.seller_id, o.order_id, date_trunc('month', o.purchase_ts)::DATE AS month, o.delivery_carrier_ts AS handed,
           min(i.shipping_limit_date) AS deadline
    FROM stg_order_items i JOIN stg_orders o USING (order_id)
    WHERE o.customer_id IN (SELECT customer_id FROM stg_customers)
    GROUP BY ALL
)
GROUP BY 1, 2
"""


STAGES = (
    ("approval", "purchase_ts", "approval_ts"),
    ("handover", "approval_ts", "delivery_carrier_ts"),
    ("transit", "delivery_carrier_ts", "delivery_customer_ts"),
)


def delivery_stage_times(staged: Staged) -> DataFrame:
    """Hours that delivered orders spend in each stage, late and punctual ones apart, per state.

    Lengths are counted per second first, so that the exact median and 90th
    percentile come from running counts over distinct lengths, however many
    orders a state has.
    """
    states = staged.customers.select("customer_id", F.upper("state").alias("state_code"))
    delay = whole_days("estimated_delivery_ts", "delivery_customer_ts")
    delivered = staged.orders.where(F.col("order_status") == core.DELIVERED).where(delay.isNotNull()).join(states, "customer_id")
    seconds = lambda since, until: F.col(until).cast("long") - F.col(since).cast("long")
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), seconds(since, until).alias("seconds")) for name, since, until in STAGES])
    measured = delivered.select("state_code", (delay > 0).alias("is_delayed"), F.inline(stages)).where("seconds IS NOT NULL")

    group = ["state_code", "is_delayed", "stage"]
    lengths = measured.groupBy(*group, "seconds").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    ranked = lengths.withColumns({"up_to": F.sum("n").over(whole.orderBy("seconds")), "all": F.sum("n").over(whole)})
    reached = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("seconds"))) / 3600
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("orders"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n") / 3600).alias("avg_hours"),
        reached(50).alias("median_hours"),
        reached(90).alias("p90_hours"),
    )


DELIVERY_STAGE_TIMES_SQL = f"""
WITH {STAGED_TABLES_SQL},
late AS (
    SELECT o.*, upper(c.state) AS state_code,
           trunc((epoch(delivery_customer_ts) - epoch(estimated_delivery_ts)) / 86400) > 0 AS is_delayed
    FROM stg_orders o JOIN stg_customers c USING (customer_id) WHERE order_status = 'delivered'
),
stages AS (
    SELECT state_code, is_delayed, 'approval' AS stage, epoch(approval_ts) - epoch(purchase_ts) AS s FROM late
    UNION ALL SELECT state_code, is_delayed, 'handover', epoch(delivery_carrier_ts) - epoch(approval_ts) FROM late
    UNION ALL SELECT state_code, is_delayed, 'transit', epoch(delivery_customer_ts) - epoch(delivery_carrier_ts) FROM late
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY state_code, is_delayed, stage ORDER BY s) AS place,
           count(*) OVER (PARTITION BY state_code, is_delayed, stage) AS n
    FROM stages WHERE s IS NOT NULL AND is_delayed IS NOT NULL
)
SELECT state_code, is_delayed, stage, count(*) AS orders, avg(s) / 3600 AS avg_hours,
       min(s) FILTER (2 * place >= n) / 3600 AS median_hours, min(s) FILTER (10 * place >= 9 * n) / 3600 AS p90_hours
FROM placed GROUP BY 1, 2, 3
"""


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance of two points, in degrees, on a sphere of the Earth's mean radius; null if a coordinate is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping_distance_impact(staged: Staged) -> DataFrame:
    """Delivery time, lateness and freight per band of distance between seller and customer.

    A shipment is an order's part from one seller.  Shipments without a known
    place at either end form the band null.
    """
    freight = staged.order_items.groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
    homes = staged.customers.select("customer_id", F.col("zipcode").alias("customer_zip"))
    orders = staged.orders.select("order_id", "customer_id").join(homes, "customer_id").select("order_id", "customer_zip")
    delivery = core.order_delivery(staged.orders, staged.customers)
    sellers = staged.sellers.select("seller_id", F.col("zipcode").alias("seller_zip"))
    shipments = freight.join(orders.join(delivery, "order_id"), "order_id").join(sellers, "seller_id", "left")

    points = geolocation_zip_centroids(staged.geolocation)
    place = lambda of: points.select(F.col("zipcode").alias(f"{of}_zip"), F.col("lat").alias(f"{of}_lat"), F.col("lng").alias(f"{of}_lng"))
    located = shipments.join(place("customer"), "customer_zip", "left").join(place("seller"), "seller_zip", "left")
    km = great_circle_km(*[F.col(f"{of}_{axis}") for of in ("seller", "customer") for axis in ("lat", "lng")])
    banded = located.groupBy((F.floor(km / BAND_KM) * BAND_KM).cast("long").alias("distance_km"))
    return banded.agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("delivery_time").alias("avg_delivery_time"),
        (F.count_if(F.col("delay") > 0) / F.count(F.lit(1))).alias("pct_delayed"),
        (F.sum("freight") / F.count(F.lit(1))).alias("avg_freight"),
    )


def _known_at_purchase(staged: Staged, moment: Column) -> DataFrame:
    """Per order of a known customer: its promise, basket and places, as known when it is placed.

    ``late`` is the outcome, 1 or 0, of orders delivered before ``moment``; null for all others.
    """
    sellers = staged.sellers.select("seller_id", F.upper("state").alias("seller_state"))
    by_seller = staged.order_items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("freight_value").alias("freight"), F.min("shipping_limit_date").alias("limit")
    )
    baskets = by_seller.join(sellers, "seller_id", "left").groupBy("order_id").agg(
        F.sum("units").alias("units"), F.sum("freight").alias("freight"), F.count(F.lit(1)).alias("sellers"),
        F.min("limit").alias("limit"), F.min("seller_state").alias("seller_state"),
    )
    homes = staged.customers.select("customer_id", F.upper("state").alias("customer_state"))
    days = lambda since, until: (until.cast("long") - since.cast("long")) / 86_400
    bought, number = F.col("purchase_ts"), lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    delay = F.when(F.col("order_status") == core.DELIVERED, whole_days("estimated_delivery_ts", "delivery_customer_ts"))
    return staged.orders.join(homes, "customer_id").join(baskets, "order_id", "left").select(
        "order_id", "purchase_ts",
        F.when(F.col("delivery_customer_ts") < moment, (delay > 0).cast("double")).alias("late"),
        days(bought, F.col("estimated_delivery_ts")).alias("promised_days"),
        F.coalesce(days(bought, F.col("limit")), F.lit(0.0)).alias("handover_days"),
        *[number(c) for c in ("units", "freight", "sellers")],
        (F.month(bought) == 11).cast("double").alias("november"),
        F.dayofweek(bought).isin(1, 7).cast("double").alias("weekend"),
        F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False)).cast("double").alias("same_state"),
        F.coalesce("seller_state", F.lit("none")).alias("seller_state"), "customer_state",
    )


NUMBERS = ("promised_days", "handover_days", "units", "freight", "sellers", "november", "weekend", "same_state")
STATES = ("seller_state", "customer_state")


def late_delivery_risk(staged: Staged, cutoff: str = RISK_CUTOFF) -> DataFrame:
    """How likely each order placed from ``cutoff`` on is to arrive late: ``order_id, late_probability``.

    A logistic regression learns from all orders that were delivered before
    the cutoff.  It sees the promised date, the items and the places, never
    what happens to an order after it is placed.  Without both punctual and
    late orders to learn from, every order gets their smoothed late share.
    """
    moment = F.lit(cutoff).cast("timestamp")
    # Every fit and the scoring read the features again, so they are worked out once and stored.
    folder = fresh_dir(staged.orders.sparkSession, "late-risk")
    _known_at_purchase(staged, moment).write.parquet(folder)
    features = staged.orders.sparkSession.read.parquet(folder)
    learned = features.where((F.col("purchase_ts") < moment) & F.col("late").isNotNull())
    scored = features.where(F.col("purchase_ts") >= moment)
    orders, late_orders = learned.agg(F.count(F.lit(1)), F.coalesce(F.sum("late"), F.lit(0.0))).first()
    if not 0 < late_orders < orders:
        return scored.select("order_id", F.lit((late_orders + 1) / (orders + 2)).alias("late_probability"))
    indexed = [f"{c}_index" for c in STATES]
    encoded = [f"{c}_code" for c in STATES]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(STATES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *encoded], outputCol="features"),
        LogisticRegression(labelCol="late", regParam=1e-3, maxIter=50),
    ]).fit(learned)
    return model.transform(scored).select("order_id", F.get(vector_to_array("probability"), F.lit(1)).alias("late_probability"))
