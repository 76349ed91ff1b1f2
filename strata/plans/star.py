"""The sales star schema: customers and products as dimensions, current order lines as the fact.

Each refresh starts from the stored star and takes what has landed since, month after
month in order of landing. All months that wait take one pass together. Order lines
refer to their customer and product by surrogate key from the month they land, even
when the customer's own record comes later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.conform import conform
from strata.plans import models as M
from strata.plans.gold import warehouse_for
from strata.plans.warehouse import in_parallel
from strata.sources.landing import LandingZone, bronze_rows
from strata.sources.tables import Warehouse
from strata.streaming import bronze as B
from strata.streaming.buckets import BUCKETS, BucketedTarget
from strata.streaming.erased import without_erased
from strata.streaming.silver import FoldPlan
from strata.streaming.star import NATURAL_KEY, RECORD, SURROGATE_KEY, Dimension

FEEDS = [M.SALES.feed, M.CRM.feed, M.PRODUCTS.feed]
ARRIVALS = "sales_star"
FACT = "gold.star_sales"
CUSTOMER, PRODUCT = "customer_ref", "product_ref"
MONTH = "landing_month"


class SalesStar:
    """The stored star of one warehouse."""

    def __init__(self, zone: LandingZone, wh: Warehouse, buckets: int = BUCKETS):
        self.zone, self.wh = zone, wh
        self.customers, self.products = Dimension(wh, "gold.star_customers"), Dimension(wh, "gold.star_products")
        # The natural keys only settle ties between changes; the fact itself holds the references.
        plan = FoldPlan(M.SALES.keys, "sequence_time", M.SALES.business, 1, ["customer_id", "product_key", "op"], deleted=M.DELETE_EVENT)
        self.fact = BucketedTarget(wh, FACT, plan, buckets)

    def landed(self, model: M.FeedModel, files: DataFrame) -> DataFrame:
        """The cleansed lines that some landed files hold of a feed, with the landing month."""
        rows = bronze_rows(self.zone.lines(model.feed), files, self.zone.frozen_columns(model.feed), labels=[MONTH])
        return conform(without_erased(self.wh, model.feed, rows), model.renames, model.derive)

    def records(self, model: M.FeedModel, key: str, files: DataFrame) -> DataFrame:
        """The records of a feed, each ordered by its file's time and then by its values."""
        values = [column for column in [*model.keys, *model.business] if column != key]
        return self.landed(model, files).select(MONTH, F.col(key).cast("string").alias(NATURAL_KEY),
                                                F.struct(F.col(M.SEQUENCE).alias("recorded_at"), *values).alias(RECORD))

    def take_files(self, files: DataFrame, batch_id: int) -> None:
        """Refresh both dimensions, then the fact, with some landed files."""
        if files.isEmpty():
            return
        files = files.withColumn(MONTH, F.trunc("landed_at", "month"))
        # Stored once, as both dimensions and the fact read these lines; a retry replaces them.
        arrived = f"{self.wh.path('gold.star_arrived')}/batch_id={batch_id}"
        lines = self.landed(M.SALES, files).select(MONTH, *M.SALES_COLUMNS, F.col(M.SEQUENCE).alias("sequence_time"))
        lines.write.mode("overwrite").parquet(arrived)
        sales = self.wh.spark.read.schema(lines.schema).parquet(arrived)

        def refresh_dimension(dimension: Dimension, named: str, model: M.FeedModel, key: str) -> None:
            dimension.refresh(sales.select(MONTH, F.col(named).cast("string").alias(NATURAL_KEY)), self.records(model, key, files), MONTH)

        in_parallel(lambda of: refresh_dimension(*of), [(self.customers, "customer_id", M.CRM, "cst_id"),
                                                        (self.products, "product_key", M.PRODUCTS, "product_key")])
        self.fact.upsert(self.products.refer(self.customers.refer(sales.drop(MONTH), "customer_id", CUSTOMER), "product_key", PRODUCT), batch_id)

    def refresh(self, before: str | None = None) -> None:
        """Take in what has landed since the last refresh."""
        together = self.zone.files().filter(F.col("feed").isin(FEEDS)).withColumn("feed", F.lit(ARRIVALS))
        B.publish_arrivals(self.wh, together, ARRIVALS, before, monthly=False)
        (self.zone.spark.readStream.schema(B.LOG_SCHEMA).option("maxFileAge", B.NO_AGE_LIMIT)
         .parquet(B.arrivals_path(self.wh, ARRIVALS)).writeStream.foreachBatch(self.take_files)
         .option("checkpointLocation", self.wh.checkpoint(FACT)).trigger(availableNow=True).start().awaitTermination())

    def member_report(self) -> DataFrame:
        """Every member of both dimensions, with the number of fact rows that refer to it."""
        report, fact = None, self.wh.read(FACT)
        for label, dimension, reference in [("customer", self.customers, CUSTOMER), ("product", self.products, PRODUCT)]:
            lines = fact.groupBy(F.col(reference).alias(SURROGATE_KEY)).agg(F.count(F.lit(1)).alias("fact_lines"))
            own = dimension.members().drop(RECORD).join(lines, SURROGATE_KEY, "left").select(
                F.lit(label).alias("dimension"), NATURAL_KEY, SURROGATE_KEY, "member_since", "described_since",
                F.coalesce("fact_lines", F.lit(0)).cast("bigint").alias("fact_lines"))
            report = own if report is None else report.unionByName(own)
        return report


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales star refreshed month by month: every member, its lasting surrogate key and its fact rows."""
    star = SalesStar(LandingZone(spark, data_dir), warehouse_for(spark, "star_schema_refresh"))
    star.refresh()
    return star.member_report()
