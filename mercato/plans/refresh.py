"""The whole warehouse kept current while source rows arrive in batches.

A batch adds orders, customers, items, payments and reviews.  Only what it
affects is worked out again:

* the orders it names, and waiting orders whose customer arrives with it;
* the people of these orders, with their months and snapshots;
* the products and sellers on these orders' items, and the sellers' cities;
* per-day and per-city sums of the buckets of people that changed.

Three layouts make this possible without searching all rows: order facts lie
by person, product lines by product and seller lines by the seller's city.
Sums over days and cities add up over the buckets of people, because a person
lies in one bucket.  Monthly snapshots of people are stored as states that hold
from one snapshot to the next change, and laid out month by month when they are
read.  So a batch that opens a new month changes no rows of other people.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.snapshots import snapshots_of_states
from mercato.plans import core, kpis, rollups
from mercato.plans.warehouse import MODELS, TABLE, Marketplace
from mercato.session import together, use_utc
from mercato.sources import cleaning
from mercato.sources import contracts as C
from mercato.sources.buckets import BUCKET, BucketedTables

# Sources that arrive in batches, with the key their staged rows lie by.
ARRIVING = {"order_headers": "order_id", "customers": "customer_id", "order_items": "order_id", "order_payments": "order_id", "order_reviews": "order_id"}
PERSON, CITY = "customer_unique_id", ["state_code", "city"]
# Models that only select or rename columns of a stored table, row by row.
SELECTIONS = ("fact_orders", "dim_customer", "fact_order_items", "kpi_product", "kpi_seller")
# Models laid out from the stored states of people.
SNAPSHOTS = ("kpi_customer", "rollup_customer_orders")


class IncrementalWarehouse:
    """All 27 models over what has arrived so far, in a folder that any later session can go on with.

    ``fixed`` holds the raw sources that are complete from the start:
    products, sellers, category translations and the rate document.
    Rows of one key may arrive in any batch and in any order.  A later row of
    an order does not replace an earlier one: the models are those of all
    rows together.
    """

    def __init__(self, spark: SparkSession, folder: str, fixed: Mapping[str, DataFrame], buckets: int = 64):
        use_utc(spark)
        self.spark = spark
        self.fixed = fixed
        self.tables = BucketedTables(spark, folder, buckets)

    def apply(self, batch: Mapping[str, DataFrame], batch_id: str) -> None:
        """Take in one batch of raw rows by raw table name; nothing happens if it was applied before.

        A source that the batch does not name brings no rows.  All changes
        become visible together at the end, so a stopped batch leaves the
        models as they were and can be applied again.
        """
        t = self.tables
        t.reload()
        if batch_id in t.applied:
            return
        first = not t.applied
        new = self._stage(batch, first)
        touched, _ = together(lambda: self._touched_orders(new), lambda: self._extend_calendar(new["orders"], first))
        facts, items = self._order_facts(touched, first)
        sold = core.fact_order_items(items)
        credit = facts.select("order_id", "delivery_time", "delay", "score", F.lit(True).alias("known"))
        together(
            lambda: self._people(facts),
            lambda: self._products(sold, credit, touched, first),
            lambda: self._sellers(sold, credit, touched, first),
        )
        t.commit(batch_id)

    # Sources ------------------------------------------------------------------
    def _stage(self, batch: Mapping[str, DataFrame], first: bool) -> dict[str, DataFrame]:
        """Check and store the arriving rows; returns them by staged name."""
        staged = cleaning.stage_sources({**batch, C.RATE_DOCUMENTS: self.fixed[C.RATE_DOCUMENTS]})

        def store(raw_name: str, key: str) -> DataFrame:
            contract = C.BY_RAW[raw_name]
            nothing = self.spark.createDataFrame([], contract.staged_schema())
            if raw_name not in batch and not first:
                return nothing
            return self.tables.append(contract.staged_table, staged.table(contract.staged_table) if raw_name in batch else nothing, key)

        steps = [lambda raw_name=raw_name, key=key: store(raw_name, key) for raw_name, key in ARRIVING.items()]
        stored = together(*steps, *([self._build_fixed] if first else []))
        new = {C.BY_RAW[raw_name].staged_table: rows for raw_name, rows in zip(ARRIVING, stored, strict=False)}
        self.tables.append("orders_by_customer", new["orders"].select("customer_id", "order_id"), "customer_id")
        return new

    def _build_fixed(self) -> None:
        staged, t = cleaning.stage_sources(self.fixed), self.tables
        states = t.replace("dim_state", core.dim_state(self.spark))
        t.append("dim_seller", core.dim_seller(staged.sellers, states), "seller_id")
        t.append("dim_product", core.dim_product(staged.products, staged.translation), "product_id")

    def _touched_orders(self, new: Mapping[str, DataFrame]) -> DataFrame:
        """Ids of the orders whose facts may change, stored for the steps that follow."""
        named = [new[name].select("order_id") for name in ("orders", "order_items", "payments", "reviews")]
        customers = new["customers"].select("customer_id").distinct()
        waiting = self.tables.matching("orders_by_customer", customers, "customer_id").select("order_id")
        touched = reduce(DataFrame.unionByName, [*named, waiting]).distinct()
        return self.tables.replace("touched_orders", touched, self.tables.bucket_of("order_id"))

    def _extend_calendar(self, orders: DataFrame, first: bool) -> None:
        """Widen the calendar to the new orders."""
        t = self.tables
        bounds = core.activity_bounds(orders)
        if not first:
            days = t.read("dim_date").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
            bounds = bounds.unionByName(days).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        days = t.replace("dim_date", core.calendar(bounds))
        t.replace("snapshot_calendar", rollups.snapshot_calendar(days))

    # Orders and people ------------------------------------------------------------
    def _order_facts(self, touched: DataFrame, first: bool) -> tuple[DataFrame, DataFrame]:
        """Work out the facts of the touched orders again; returns them and the orders' items."""
        t = self.tables
        # The first batch touches every row there is.
        of_touched = lambda name: t.read(name) if first else t.matching(name, touched, "order_id")
        orders, items = of_touched("orders"), of_touched("order_items")
        customers = t.read("customers") if first else t.matching("customers", orders.select("customer_id").distinct(), "customer_id")
        scores = t.merge("fact_reviews", core.fact_reviews(of_touched("reviews")), t.bucket_of("order_id"), touched, "order_id")
        facts = (
            core.orders_enriched(orders, customers, items)
            .join(scores, "order_id", "left")
            .join(kpis.largest_installments(of_touched("payments")), "order_id", "left")
        )
        return t.merge("order_facts", facts, t.bucket_of(PERSON), touched, "order_id"), items

    def _people(self, facts: DataFrame) -> None:
        """Rebuild the months and states of the changed people, and the day and city sums of their buckets."""
        t = self.tables
        bucket = t.bucket_of(PERSON)
        changed = t.replace("touched_people", facts.select(PERSON).distinct(), bucket)
        buckets = [r[0] for r in changed.select(bucket).distinct().collect()]
        around = t.read("order_facts", buckets)
        own = around.join(changed, PERSON, "left_semi")
        states = t.read("dim_state")
        part = around.withColumn(BUCKET, bucket)

        def days() -> None:
            sums = kpis.scored_daily_sums(part, (BUCKET,)).withColumnRenamed(BUCKET, "part")
            sums = t.replace("daily_sums", sums, F.col("part"), buckets)
            whole = sums.groupBy("date").agg(*[F.sum(c).alias(c) for c in sums.columns if c not in ("part", "date")])
            t.replace("kpi_daily", kpis.daily_kpis(t.read("dim_date"), whole))

        def cities() -> None:
            demand = rollups.rollup_geo_demand(core.located_orders(part, states), parts=(BUCKET,)).withColumnRenamed(BUCKET, "part")
            demand = t.replace("geo_demand_parts", demand, F.col("part"), buckets)
            t.replace("rollup_geo_demand", rollups.whole_geo_demand(demand))

        together(
            lambda: t.merge("rollup_customer_monthly", rollups.rollup_customer_monthly(own), bucket, changed, PERSON),
            lambda: t.merge("customer_states", kpis.customer_states(own), bucket, changed, PERSON),
            days,
            cities,
        )

    # Products, sellers and their cities -----------------------------------------------
    def _products(self, sold: DataFrame, credit: DataFrame, touched: DataFrame, first: bool) -> None:
        t = self.tables
        by_product = t.bucket_of("product_id")
        lines = t.merge("product_lines", rollups.credited_lines(sold, credit, "product_id", "left"), by_product, touched, "order_id")
        changed = t.read("dim_product") if first else t.matching("dim_product", lines.select("product_id").distinct(), "product_id")
        ids = changed.select("product_id")
        sales = rollups.product_sales_of_lines(changed, t.matching("product_lines", ids, "product_id").where("known"))
        t.merge("rollup_product_sales", sales, by_product, ids, "product_id")

    def _sellers(self, sold: DataFrame, credit: DataFrame, touched: DataFrame, first: bool) -> None:
        t = self.tables
        by_city, by_seller = t.bucket_of(*CITY), t.bucket_of("seller_id")
        sellers = t.read("dim_seller")
        lines = rollups.credited_lines(sold, credit, "seller_id", "left").join(sellers, "seller_id")
        lines = t.merge("seller_lines", lines, by_city, touched, "order_id")
        cities = t.replace("touched_cities", lines.select(*CITY).distinct(), by_city)
        around = t.read("seller_lines", [r[0] for r in cities.select(by_city).distinct().collect()]).join(cities, CITY, "left_semi")
        t.merge("rollup_geo_supply", rollups.geo_supply_of_lines(around, t.read("dim_state")), by_city, cities, CITY)
        changed = sellers if first else sellers.join(lines.select("seller_id").distinct(), "seller_id", "left_semi")
        sales = rollups.seller_orders_of_lines(changed, around.where("known"))
        t.merge("rollup_seller_orders", sales, by_seller, changed.select("seller_id"), "seller_id")

    # Results ---------------------------------------------------------------------------
    def marketplace(self) -> Marketplace:
        """All models: most as stored, the others as selections of stored columns, and the views over them."""
        t = self.tables
        stored = {m.name: t.read(m.name) for m in MODELS if m.kind == TABLE and m.name not in (*SELECTIONS, *SNAPSHOTS)}
        snaps = snapshots_of_states(t.read("customer_states"), PERSON, rollups.last_snapshot(stored["snapshot_calendar"]))
        stored["kpi_customer"] = kpis.customer_kpis(snaps)
        stored["rollup_customer_orders"] = rollups.customer_order_totals(snaps.select(
            "snapshot_date", PERSON, F.col("frequency").alias("total_orders"), F.col("items").alias("total_items"),
            F.col("monetary_value").alias("total_revenue"),
        ))
        stored["fact_orders"] = t.read("order_facts").select(*core.FACT_ORDER_COLUMNS)
        staged = {name: t.read(name) for name in ("customers", "order_items")}
        return Marketplace(self.spark, cleaning.staged_from_tables(staged), lower=stored)

    def summary(self) -> DataFrame:
        return summarise(self.marketplace())


def summarise(market: Marketplace) -> DataFrame:
    """One row per model: layer, object_name, kind, row_count, and the total of all its whole numbers and doubles."""
    parts = []
    for spec in MODELS:
        model = market.model(spec.name)
        numbers = [F.sum(F.col(f.name).cast("double")) for f in model.schema.fields if f.dataType.simpleString() in ("bigint", "double")]
        total = reduce(lambda a, b: a + b, [F.coalesce(n, F.lit(0.0)) for n in numbers]) if numbers else F.lit(None)
        some = reduce(lambda a, b: a | b, [n.isNotNull() for n in numbers]) if numbers else F.lit(False)
        parts.append(model.agg(F.count(F.lit(1)).alias("row_count"), F.when(some, total).cast("double").alias("numeric_total")).select(
            F.lit(spec.layer).alias("layer"), F.lit(spec.name).alias("object_name"), F.lit(spec.kind).alias("kind"), "row_count", "numeric_total"
        ))
    return reduce(DataFrame.unionByName, parts)
