"""Reports over the warehouse: completeness, profiles, rankings, segments and lookups.

Reports aggregate before anything is shuffled wide: grouped sums are partial
aggregations, so a hot customer or product collapses map-side; top-k reports
use ``orderBy().limit()``, which Spark runs as a per-partition top-k
(``TakeOrderedAndProject``) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators import cdc
from strata.operators.intervals import join_valid_version
from strata.operators.marts import GoldSpec, build_mart
from strata.operators.quality import CheckedFrame, parse_rules, rule_counts_frame
from strata.plans import gold as G
from strata.plans import models as M
from strata.sources.landing import LandingZone

AS_OF_DATE = "2026-06-30"


def _labelled_counts(df: DataFrame, label_col: str, value_col: str, items: list[tuple[str, Column]]) -> DataFrame:
    """One scan of counting expressions, unpivoted to one row per label."""
    agg = df.agg(*[c.cast("bigint").alias(f"__c{i}") for i, (_, c) in enumerate(items)])
    entries = F.array(*[F.struct(F.lit(name).alias(label_col), F.col(f"__c{i}").alias(value_col))
                        for i, (name, _) in enumerate(items)])
    return agg.select(F.explode(entries).alias("e")).select("e.*")


def _dim(spark: SparkSession, data_dir: str, name: str) -> tuple[LandingZone, DataFrame]:
    zone = LandingZone(spark, data_dir)
    return zone, G.build_dim_customers(zone, G.warehouse_for(spark, name))


def missing_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled count per completeness check on the customer dimension."""
    _, dim = _dim(spark, data_dir, "missing_field_report")
    return _labelled_counts(dim, "check_name", "count", [
        ("Missing customer_id", F.count_if(F.col("customer_id").isNull())),
        ("Missing customer_number", F.count_if(F.col("customer_number").isNull())),
        ("Missing both names", F.count_if(F.col("first_name").isNull() & F.col("last_name").isNull())),
    ])


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current silver CRM customers next to the gold customer dimension count."""
    zone, dim = _dim(spark, data_dir, "layer_reconciliation")
    silver = cdc.current_versions(M.crm_history(zone, keep_null_ids=True))
    return silver.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit("Silver CRM Customers").alias("source"), "record_count"
    ).unionByName(dim.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit("Gold Dim Customers").alias("source"), "record_count"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, non-null and null counts of every column of the customer dimension, in one scan."""
    _, dim = _dim(spark, data_dir, "null_profile")
    cols = [c for c in dim.columns if c != "gold_processed_timestamp"]
    agg = dim.agg(F.count(F.lit(1)).alias("__total"), *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("__total").alias("total"),
                                 F.col(f"__nn_{i}").alias("non_null")) for i, c in enumerate(cols)])
    out = agg.select(F.explode(entries).alias("e")).select("e.*")
    return out.withColumn("nulls", F.col("total") - F.col("non_null"))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per gender and marital status, largest segment first."""
    _, dim = _dim(spark, data_dir, "segment_counts")
    return (dim.groupBy("gender", "marital_status").agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.desc("customer_count"), "gender", "marital_status"))


def age_band(age: Column) -> Column:
    return (F.when(age < 25, "<25").when(age < 35, "25-34").when(age < 45, "35-44")
            .when(age < 55, "45-54").otherwise("55+"))


def age_distribution(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Customers per age band as of a fixed date; unknown birth dates are skipped."""
    _, dim = _dim(spark, data_dir, "age_distribution")
    age = F.datediff(F.to_date(F.lit(as_of)), F.col("birth_date")) / F.lit(365.25).cast("decimal(6,2)")
    return (dim.filter(F.col("birth_date").isNotNull()).groupBy(age_band(age).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("customer_count")))


def recent_customers_top20(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """The 20 most recently created customers, with days since creation as of a fixed date."""
    _, dim = _dim(spark, data_dir, "recent_customers_top20")
    top = dim.filter(F.col("created_date").isNotNull()).orderBy(F.desc("created_date"), F.asc("customer_id")).limit(20)
    return top.select("customer_id", "first_name", "last_name", "created_date",
                      F.datediff(F.to_date(F.lit(as_of)), F.col("created_date")).alias("days_since_created"))


def gender_source_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per combination of CRM and ERP gender, with the resolved gender."""
    zone = LandingZone(spark, data_dir)
    spec = GoldSpec(
        target="gender_sources", sources=G.DIM_CUSTOMERS.sources, joins=G.DIM_CUSTOMERS.joins,
        filters=G.DIM_CUSTOMERS.filters,
        selections={"customer_id": "cst_id", "crm_gender": "cst_gndr", "erp_gender": "gender",
                    "gender": G.DIM_CUSTOMERS.selections["gender"]},
    )
    rows = build_mart(spec, [M.crm_history(zone, keep_null_ids=True), M.erp_history(zone)])
    rows = CheckedFrame(rows, G.DIM_CUSTOMERS.rules).frame
    return rows.groupBy("crm_gender", "erp_gender", "gender").agg(F.count(F.lit(1)).alias("customers"))


def customer_match_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current CRM and ERP customers matched by key: in both, CRM only or ERP only."""
    zone = LandingZone(spark, data_dir)
    crm = cdc.current_versions(M.crm_history(zone)).filter(F.col("cst_key").isNotNull()).select("cst_key")
    erp = cdc.current_versions(M.erp_history(zone)).select("cid", "birthday")
    j = crm.join(erp, crm["cst_key"] == erp["cid"], "full")
    matched = F.col("cst_key").isNotNull() & F.col("cid").isNotNull()
    # A current ERP row with a NULL cid never matches; it still counts as ERP only.
    kind = F.when(matched, "both").when(F.col("cst_key").isNotNull(), "crm_only").otherwise("erp_only")
    return j.groupBy(kind.alias("match")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("birthday").isNotNull()).cast("bigint").alias("with_birthday"),
    )


def customer_key_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current ERP ids match a CRM key as they are, only without their prefix, or not at all."""
    zone = LandingZone(spark, data_dir)
    keys = (cdc.current_versions(M.crm_history(zone, keep_null_ids=True))
            .filter(F.col("cst_key").isNotNull()).select(F.col("cst_key").alias("k")).distinct())
    erp = cdc.current_versions(M.erp_history(zone)).select("cid", "cid_no")
    plain = keys.select(F.col("k").alias("plain_key"))
    prefixed = keys.select(F.col("k").alias("tail_key"))
    j = (erp.join(plain, erp["cid"] == plain["plain_key"], "left")
         .join(prefixed, erp["cid_no"] == prefixed["tail_key"], "left"))
    form = (F.when(F.col("plain_key").isNotNull(), "plain").when(F.col("tail_key").isNotNull(), "prefixed")
            .otherwise("unmatched"))
    return j.groupBy(form.alias("cid_form")).agg(F.count(F.lit(1)).alias("erp_customers"))


# -- sales reports ------------------------------------------------------------------


def _fact(spark: SparkSession, data_dir: str, name: str) -> tuple[LandingZone, DataFrame, DataFrame]:
    zone = LandingZone(spark, data_dir)
    dim = G.build_dim_customers(zone, G.warehouse_for(spark, name))
    return zone, dim, G.gold_rows(G.FACT_SALES, [M.sales_latest(zone), dim])


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest total sales amount (NULL revenue ranks last)."""
    _, _, fact = _fact(spark, data_dir, "top_customers_by_revenue")
    per = fact.groupBy("customer_id").agg(
        F.any_value("customer_name").alias("customer_name"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("sale_id").alias("orders"),
    )
    top = per.orderBy(F.col("revenue").desc_nulls_last(), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.asc("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "customer_name", "revenue", "lines", "orders")


def customer_order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order dates, orders, lines, amount and active days."""
    _, _, fact = _fact(spark, data_dir, "customer_order_span")
    per = fact.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.countDistinct("sale_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )
    return per.withColumn("active_days", F.datediff("last_order", "first_order"))


def month_of(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month, and for how much.

    Lines are summed per customer and month first, so a busy customer is a few rows from then on.
    """
    _, _, fact = _fact(spark, data_dir, "customer_cohort_retention")
    monthly = (fact.filter(F.col("order_date").isNotNull()).groupBy("customer_id", month_of("order_date").alias("month"))
               .agg(F.sum("amount").alias("amount")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    per_month = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since"))
                 .agg(F.count(F.lit(1)).alias("customers"), F.sum("amount").cast("decimal(20,2)").alias("amount")))
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "amount")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (lift)."""
    zone, wh = LandingZone(spark, data_dir), G.warehouse_for(spark, "products_bought_together")
    lines = M.sales_latest(zone, apply_deletes=True).filter("order_id IS NOT NULL AND product_key IS NOT NULL")
    baskets = wh.refresh(
        lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_key")).alias("products")), "order_baskets")
    orders = baskets.agg(F.count(F.lit(1)).alias("total"))
    per_product = baskets.select(F.explode("products").alias("product")).groupBy("product").count()
    first = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    together = (first.select("product_a", F.explode(later).alias("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    joined = (together.join(per_product.toDF("product_a", "orders_a"), "product_a")
              .join(per_product.toDF("product_b", "orders_b"), "product_b"))
    lift = F.col("orders_together").cast("double") * orders.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return joined.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def revenue_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, buyers and the top buyer's share of lines per order month, gender and marital status.

    Lines are first summed per customer inside each group, so a customer with
    a third of all lines is one row per group before the final shuffle.
    """
    _, dim, fact = _fact(spark, data_dir, "revenue_by_segment_month")
    seg = dim.select(F.col("customer_id").alias("__cid"), "gender", "marital_status")
    j = fact.join(seg, fact["customer_id"] == seg["__cid"], "inner")
    keys = [month_of("order_date").alias("order_month"), "gender", "marital_status"]
    per_customer = j.groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    return per_customer.groupBy("order_month", "gender", "marital_status").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("amt").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("buyers"),
        (F.max("n") / F.sum("n")).cast("double").alias("hot_share"),
    )


def customers_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension customers who bought at least once (semi join) and those who never did (anti join)."""
    zone, dim = _dim(spark, data_dir, "customers_with_sales")
    buyers = M.sales_latest(zone).filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    base = dim.select("customer_id", "customer_number")
    with_sales = base.join(buyers, "customer_id", "left_semi").withColumn("has_sales", F.lit(True))
    without = base.join(buyers, "customer_id", "left_anti").withColumn("has_sales", F.lit(False))
    return with_sales.unionByName(without)


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose customer is missing or unknown to the customer dimension."""
    zone, dim = _dim(spark, data_dir, "orphan_sales")
    lines = M.sales_latest(zone)
    orphans = lines.join(dim.select("customer_id"), "customer_id", "left_anti")
    reason = F.when(F.col("customer_id").isNull(), "null_customer").otherwise("unknown_customer")
    return orphans.select("order_id", "line_item_id", "customer_id", reason.alias("reason"), "amount")


def monthly_customers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per order month (HyperLogLog++), exact line counts."""
    lines = M.sales_latest(LandingZone(spark, data_dir))
    lines = lines.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return lines.groupBy(month_of("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def _fact_two_dims(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return G.gold_rows(G.FACT_SALES_TWO_DIMS, G.two_dims_sources(LandingZone(spark, data_dir), G.warehouse_for(spark, name)))


def amount_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per product category."""
    fact = _fact_two_dims(spark, data_dir, "amount_quantiles_approx").filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("category", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def sales_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, quantity, revenue and distinct customers per order month and product category."""
    fact = _fact_two_dims(spark, data_dir, "sales_by_month_category")
    return fact.groupBy(month_of("order_date").alias("order_month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
        F.countDistinct("customer_id").alias("customers"),
    )


def product_rank_in_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best-selling products by quantity within each category."""
    fact = _fact_two_dims(spark, data_dir, "product_rank_in_category").filter(F.col("category").isNotNull())
    per = fact.groupBy("category", "product_key").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )
    w = Window.partitionBy("category").orderBy(F.desc("quantity"), F.asc("product_key"))
    ranked = per.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return ranked.select("category", F.col("position").cast("int"), "product_key", "quantity", "amount")


def _lines_with_cost(zone: LandingZone) -> DataFrame:
    """Order lines with the product version valid on their order date and their margin."""
    costs = M.product_costs(zone).select(F.col("product_key").alias("costed_key"), "valid_from", "valid_to", "unit_cost", "category")
    j = join_valid_version(M.sales_latest(zone), costs, "product_key", F.col("order_date"), "costed_key", "valid_from", "valid_to")
    margin = (F.col("amount") - F.col("unit_cost") * F.col("quantity")).cast("decimal(22,2)")
    return j.select("order_id", "line_item_id", "product_key", "order_date", "valid_from", "unit_cost",
                    margin.alias("margin"), "category")


def sales_cost_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with the product cost valid on its order date, and its margin."""
    return _lines_with_cost(LandingZone(spark, data_dir)).drop("category")


def sales_cost_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin per order month and category, at the product cost valid on each order date."""
    lines = _lines_with_cost(LandingZone(spark, data_dir))
    return lines.groupBy(month_of("order_date").alias("order_month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("margin").alias("costed_lines"),
        F.sum("margin").cast("decimal(32,2)").alias("margin"),
    )


def sales_customer_version_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with the CRM customer version valid at 00:00 UTC of its order date."""
    zone = LandingZone(spark, data_dir)
    history = M.crm_history(zone).select("cst_id", cdc.START_AT, cdc.END_AT, "cst_marital_status", "cst_lastname")
    j = join_valid_version(M.sales_latest(zone), history, "customer_id", F.to_timestamp("order_date"), "cst_id", cdc.START_AT, cdc.END_AT)
    return j.select("order_id", "line_item_id", "customer_id", F.col(cdc.START_AT).alias("version_start"),
                    F.col("cst_marital_status").alias("marital_status"), F.col("cst_lastname").alias("last_name"))


# -- rule sets and raw-feed reports ------------------------------------------------------

DIM_RULE_SET = [
    {"name": "valid_customer_id", "condition": "customer_id IS NOT NULL", "action": "DROP"},
    {"name": "adult", "condition": "birth_date <= DATE'2008-06-30'", "action": "warn"},
    {"name": "known_gender", "condition": "gender != 'n/a'", "action": "Drop"},
    {"condition": "created_date IS NOT NULL"},
]


def expect_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named DROP / WARN / FAIL rules on the customer dimension: passed and failed rows per rule.

    Every rule is counted on the same rows before any is applied; the rows
    passing every DROP rule are published.
    """
    zone, wh = LandingZone(spark, data_dir), G.warehouse_for(spark, "expect_rule_set")
    rows = G.dim_customers_unchecked(zone)
    staged = wh.refresh(rows, "gold_dim_customers_unchecked")
    rules = parse_rules(DIM_RULE_SET)
    checked = CheckedFrame(staged, rules, name="dim_rule_set")
    wh.publish(checked.frame, "gold_dim_customers_checked")
    wh.record_rule_counts("gold_dim_customers_checked", checked.counts())
    return rule_counts_frame(staged, rules)


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per raw marital status and gender code, with the decoded label."""
    lines = LandingZone(spark, data_dir).lines("crm_customer")

    def one(attribute: str, column: str, labels: dict, default: str) -> DataFrame:
        return lines.groupBy(F.col(column).alias("raw_code")).agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(attribute).alias("attribute"), "raw_code",
            F.expr(C.decode("raw_code", labels, default)).alias("label"), "lines")

    return one("marital_status", "cst_marital_status", C.MARITAL_STATUS_LABELS, C.MARITAL_STATUS_DEFAULT).unionByName(
        one("gender", "cst_gndr", C.CRM_GENDER_LABELS, C.CRM_GENDER_DEFAULT))


def create_date_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: CRM creation dates that parse as M/d/yyyy, fail, or are missing."""
    lines = LandingZone(spark, data_dir).lines("crm_customer")
    text = F.trim(F.col("cst_create_date"))
    parsed = F.expr(C.strict_date("trim(cst_create_date)", "M/d/yyyy"))
    missing = F.col("cst_create_date").isNull() | (text == "")
    return lines.withColumn("__d", parsed).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("__d").alias("parsed"),
        F.count_if(~missing & F.col("__d").isNull()).cast("bigint").alias("failed"),
        F.count_if(missing).cast("bigint").alias("missing"),
        F.min("__d").alias("min_date"),
        F.max("__d").alias("max_date"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales order-line keys that arrive more than once, with lines, files and distinct values."""
    lines = LandingZone(spark, data_dir).lines("sales")
    key = ["sls_ord_num", "sls_line_item_id"]
    others = [c for c in lines.columns if c not in key and c != "file_path"]
    # A plain count finds the repeated keys; only their lines pay for the distinct counts.
    repeated = lines.groupBy(*key).count().filter("count > 1").select(*[F.col(c).alias(f"__{c}") for c in key])
    same_key = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in key]
    return lines.join(repeated, same_key, "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_path").alias("files"),
        F.countDistinct(F.struct(*others)).alias("distinct_values"),
    )


# Typed columns of the feeds and how each must parse.
TYPED_FEED_COLUMNS = [
    ("crm_customer", "cst_id", "int_trimmed"),
    ("crm_customer", "cst_create_date", "us_date_trimmed"),
    ("erp_customer", "BDATE", "iso_date"),
    ("sales", "sls_line_item_id", "int"),
    ("sales", "sls_quantity", "int"),
    ("sales", "sls_cust_id", "int_trimmed"),
    ("sales", "sls_order_dt", "iso_date"),
    ("sales", "sls_ship_dt", "iso_date"),
    ("sales", "sls_price", "decimal"),
    ("sales", "sls_sales", "decimal"),
]


def _parses(column: str, kind: str) -> Column:
    sql = {
        "int": C.strict_int(column),
        "int_trimmed": C.trimmed_int(column),
        "iso_date": C.strict_date(column, "yyyy-MM-dd"),
        "us_date_trimmed": C.strict_date(f"trim({column})", "M/d/yyyy"),
        "decimal": f"CASE WHEN {column} RLIKE '{C.DECIMAL_10_2_PATTERN}' THEN {C.money(column)} END",
    }[kind]
    return F.expr(sql).isNotNull()


def unparseable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed feed column: lines, NULL values and non-NULL values that do not parse."""
    zone = LandingZone(spark, data_dir)
    parts = []
    for feed in ["crm_customer", "erp_customer", "sales"]:
        cols = [(c, k) for f, c, k in TYPED_FEED_COLUMNS if f == feed]
        lines = zone.lines(feed)
        agg = lines.agg(
            F.count(F.lit(1)).alias("__lines"),
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"__n{i}") for i, (c, _) in enumerate(cols)],
            *[F.count_if(F.col(c).isNotNull() & ~_parses(c, k)).cast("bigint").alias(f"__u{i}")
              for i, (c, k) in enumerate(cols)],
        )
        entries = F.array(*[F.struct(F.lit(feed).alias("feed"), F.lit(c).alias("column_name"),
                                     F.col("__lines").alias("lines"), F.col(f"__n{i}").alias("nulls"),
                                     F.col(f"__u{i}").alias("unparseable")) for i, (c, _) in enumerate(cols)])
        parts.append(agg.select(F.explode(entries).alias("e")).select("e.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived more than a day late, or after a newer file of the same feed."""
    files = LandingZone(spark, data_dir).files()
    return late_files(files).filter(F.col("late")).select(
        "file_path", "feed", "file_time", "landed_at", "lag_hours", "out_of_order")


def late_files(files: DataFrame) -> DataFrame:
    """The landing log with ``lag_hours``, ``out_of_order`` and ``late`` per file."""
    earlier = Window.partitionBy("feed").orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
    newest_before = F.max("file_time").over(earlier)
    out_of_order = F.coalesce(newest_before > F.col("file_time"), F.lit(False))
    lag_hours = F.floor((F.unix_micros("landed_at") - F.unix_micros("file_time")) / F.lit(3_600_000_000)).cast("bigint")
    too_late = F.col("landed_at") > F.col("file_time") + F.expr("INTERVAL 1 DAY")
    return files.select("*", lag_hours.alias("lag_hours"), out_of_order.alias("out_of_order")).withColumn(
        "late", too_late | F.col("out_of_order"))
