"""Retail invoice analytics over ``invoice_lines``.

An invoice number that starts with a digit is a purchase; a ``C`` prefix marks a
cancellation (negative quantities); an ``A`` invoice is a bad-debt adjustment.
Net revenue is the unrounded sum of ``Quantity * UnitPrice`` over all lines.
Reference SQL constants (``*_SQL``) state the same results over a view named
``invoice_lines``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embertide.functions.text import normalize_spaces
from embertide.operators.percentiles import exact_median
from embertide.plans.sql import normalized_sql
from embertide.schemas import INVOICE_COLUMNS
from embertide.session import materialize, prepare, read_table


def load_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "invoice_lines")


def sales(c_qty: str = "Quantity", c_price: str = "UnitPrice") -> Column:
    """Quantity times unit price as an unrounded double."""
    return (F.col(c_qty) * F.col(c_price)).cast("double")


def is_purchase(c: str = "InvoiceNo") -> Column:
    return F.col(c).rlike("^[0-9]")


def is_cancellation(c: str = "InvoiceNo") -> Column:
    return F.col(c).startswith("C")


def with_sales_amount(df: DataFrame) -> DataFrame:
    """Append ``SalesAmount`` = Quantity x UnitPrice; no row is filtered."""
    return df.withColumn("SalesAmount", sales())


def dedupe_invoice_lines(df: DataFrame) -> DataFrame:
    """One row per distinct line (all eight columns equal) with its copies."""
    return df.groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def stock_code_descriptions(df: DataFrame) -> DataFrame:
    """Per stock code: commonest description, its exact and normalized variants."""
    per_text = df.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("_n"))
    known = F.col("Description").isNotNull()
    best = F.min(F.when(known, F.struct((-F.col("_n")).alias("n"), F.col("Description").alias("t"))))
    return per_text.groupBy("StockCode").agg(
        best.getField("t").alias("description"),
        F.count(F.when(known, 1)).alias("variants"),
        F.count_distinct(normalize_spaces("Description", "upper")).alias("normalized_variants"),
    )


def invoice_totals(df: DataFrame) -> DataFrame:
    """One row per invoice: lines, items, amount, date, customer, country."""
    return df.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("items"),
        F.sum(sales()).alias("amount"),
        F.min("InvoiceDate").alias("invoice_date"),
        F.min("CustomerID").alias("customer"),
        F.min("Country").alias("country"),
    ).withColumn("is_cancellation", is_cancellation())


def country_monthly_revenue(df: DataFrame) -> DataFrame:
    """Net revenue, invoices and customers per country and calendar month."""
    return df.groupBy(
        "Country", F.year("InvoiceDate").alias("year"), F.month("InvoiceDate").alias("month")
    ).agg(
        F.sum(sales()).alias("revenue"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def top_products_by_revenue(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the highest net revenue."""
    per_code = df.groupBy("StockCode").agg(
        F.sum(sales()).alias("revenue"), F.sum("Quantity").alias("quantity")
    )
    return per_code.orderBy(F.desc("revenue"), F.asc("StockCode")).limit(k)


def return_rate_by_product(df: DataFrame) -> DataFrame:
    """Units sold, units returned through cancellations and their ratio."""
    sold = F.when(is_purchase() & (F.col("Quantity") > 0), F.col("Quantity"))
    returned = F.when(is_cancellation(), F.col("Quantity"))
    kinds = df.where((is_purchase() & (F.col("Quantity") > 0)) | is_cancellation())
    per_code = kinds.groupBy("StockCode").agg(
        F.coalesce(F.sum(sold), F.lit(0)).alias("sold"),
        F.coalesce(-F.sum(returned), F.lit(0)).alias("returned"),
    )
    rate = F.when(F.col("sold") != 0, F.col("returned") / F.col("sold"))
    return per_code.select("StockCode", "sold", "returned", rate.alias("return_rate"))


def daily_revenue_rolling(df: DataFrame) -> DataFrame:
    """Lines and net revenue per day, and revenue over the trailing 7 days.

    Each day's revenue is spread to the six following dates and summed there:
    a join on the date key, so no step gathers all days in one task.
    """
    daily = df.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(sales()).alias("revenue")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), 6))).alias("day"), "revenue"
    ).groupBy("day").agg(F.sum("revenue").alias("revenue_7d"))
    return daily.join(spread, "day").select("day", "lines", "revenue", "revenue_7d")


def price_outliers(df: DataFrame) -> DataFrame:
    """Lines priced more than 50% away from their stock code's median price."""
    priced = df.where(F.col("UnitPrice") > 0)
    medians = exact_median(priced, ["StockCode"], "UnitPrice", "median_price")
    joined = priced.join(medians, "StockCode")
    far = F.abs(F.col("UnitPrice") - F.col("median_price")) > F.col("median_price") / 2
    return joined.where(far).select(
        "InvoiceNo", "StockCode", "InvoiceDate", "UnitPrice", "median_price",
        (F.col("UnitPrice") / F.col("median_price") - 1).alias("deviation"),
    )


def cancellation_matching(df: DataFrame) -> DataFrame:
    """Match each cancellation line to the customer's latest purchase of the
    same stock code at or before it (latest date, then largest invoice).

    An as-of join in two steps, so that a (customer, code) pair with a large
    share of the lines is still spread over many tasks: purchases and
    cancellations are merged in time order within each (customer, code, day),
    and the latest purchase of the earlier days is carried in from a summary
    with one row per (customer, code, day).
    """
    keys = ["CustomerID", "StockCode"]
    purchases = df.where(is_purchase() & (F.col("Quantity") > 0) & F.col("CustomerID").isNotNull())
    latest = purchases.groupBy(*keys, "InvoiceDate").agg(F.max("InvoiceNo").alias("_inv"))
    match = F.struct(F.col("InvoiceDate").alias("date"), F.col("_inv").alias("inv"))
    p = latest.select(
        *keys, "InvoiceDate", F.lit(0).alias("_kind"), match.alias("_match"),
        F.lit(None).cast("string").alias("InvoiceNo"), F.lit(None).cast("long").alias("Quantity"),
    )
    cancels = df.where(is_cancellation() & (F.col("Quantity") < 0) & F.col("CustomerID").isNotNull())
    c = cancels.select(
        *keys, "InvoiceDate", F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<date:timestamp,inv:string>").alias("_match"),
        "InvoiceNo", "Quantity",
    )
    events = p.unionByName(c).withColumn("_day", F.to_date("InvoiceDate"))
    within = Window.partitionBy(*keys, "_day").orderBy("InvoiceDate", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = events.withColumn("_local", F.last("_match", ignorenulls=True).over(within))
    # One row per (customer, code, day) with any event; null where the day
    # has no purchase, so cancellation-only days still receive a carry-in.
    daily = events.groupBy(*keys, "_day").agg(F.max("_match").alias("_day_last"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select(*keys, "_day", F.max("_day_last").over(earlier).alias("_carry"))
    matched = local.where(F.col("_kind") == 1).join(carried, [*keys, "_day"], "left")
    best = F.coalesce(F.col("_local"), F.col("_carry"))
    return matched.select(
        "InvoiceNo", "StockCode", "CustomerID",
        F.col("InvoiceDate").alias("cancel_date"), F.col("Quantity").alias("quantity"),
        best.getField("inv").alias("matched_invoice"), best.getField("date").alias("matched_date"),
    )


def customer_rfm(df: DataFrame) -> DataFrame:
    """Recency (days), frequency (purchase invoices) and monetary value per
    identified customer, as of the day after the table's latest invoice."""
    last = df.agg(F.max("InvoiceDate")).first()[0]
    as_of = F.date_add(F.to_date(F.lit(last)), 1) if last is not None else F.lit(None).cast("date")
    known = df.where(F.col("CustomerID").isNotNull())
    purchase_inv = F.when(is_purchase(), F.col("InvoiceNo"))
    purchase_date = F.when(is_purchase(), F.to_date("InvoiceDate"))
    return known.groupBy("CustomerID").agg(
        F.datediff(as_of, F.max(purchase_date)).cast("int").alias("recency_days"),
        F.count_distinct(purchase_inv).alias("frequency"),
        F.sum(sales()).alias("monetary"),
    )


def customer_cohort_retention(df: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active n months later."""
    p = df.where(F.col("CustomerID").isNotNull() & is_purchase())
    active = p.select("CustomerID", F.trunc("InvoiceDate", "month").alias("_m")).distinct()
    cohort = active.groupBy("CustomerID").agg(F.min("_m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("_m", "cohort_month").cast("int")
    counts = active.join(cohort, "CustomerID").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


# ---------------------------------------------------------------- frequent itemsets


def purchase_baskets(df: DataFrame) -> DataFrame:
    """One row per purchase invoice with the set of its distinct stock codes."""
    lines = df.where(is_purchase() & (F.col("Quantity") > 0)).select("InvoiceNo", "StockCode").distinct()
    return lines.groupBy("InvoiceNo").agg(F.collect_list("StockCode").alias("items"))


def invoice_basket_size(df: DataFrame) -> DataFrame:
    """How many purchase invoices of a country hold how many distinct stock codes.

    An invoice with lines of several countries counts for the first by text.
    """
    bought = df.where(is_purchase() & (F.col("Quantity") > 0))
    baskets = bought.groupBy("InvoiceNo").agg(
        F.count_distinct("StockCode").alias("basket_size"), F.min("Country").alias("Country")
    )
    sizes = baskets.groupBy("Country", "basket_size").agg(F.count(F.lit(1)).alias("invoices"))
    in_country = F.sum("invoices").over(Window.partitionBy("Country"))
    return sizes.select("Country", "basket_size", "invoices", (F.col("invoices") / in_country).alias("share"))


def _min_count(fraction: float, baskets: int) -> int:
    return max(2, math.ceil(fraction * baskets - 1e-9))


def frequent_sets(df: DataFrame, fraction: float) -> tuple[DataFrame, int, int]:
    """Every stock-code set on at least max(2, ceil(fraction x P)) purchase
    invoices, mined with Spark's parallel FP-growth. Returns the sets (items
    sorted, ``invoices``), P and the minimum count."""
    from pyspark.ml.fpm import FPGrowth

    baskets = purchase_baskets(df).persist()
    total = baskets.count()
    need = _min_count(fraction, total)
    if total == 0:
        empty = baskets.sparkSession.createDataFrame([], "items array<string>, invoices long")
        return empty, total, need
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / total).fit(baskets)
    sets = model.freqItemsets.where(F.col("freq") >= need).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("invoices")
    )
    return sets, total, need


def product_pairs(df: DataFrame, fraction: float = 0.005) -> DataFrame:
    """Unordered stock-code pairs on at least max(2, ceil(0.5% of P)) invoices.

    Mined with Spark's parallel PrefixSpan, each invoice being one itemset and
    patterns bounded to two items, so no invoice ever lists all of its pairs
    and larger sets are never explored.
    """
    from pyspark.ml.fpm import PrefixSpan

    baskets = purchase_baskets(df).persist()
    total = baskets.count()
    need = _min_count(fraction, total)
    schema = "item_a string, item_b string, invoices long, support double"
    if total == 0:
        return baskets.sparkSession.createDataFrame([], schema)
    sequences = baskets.select(F.array(F.col("items")).alias("sequence"))
    miner = PrefixSpan(minSupport=(need - 0.5) / total, maxPatternLength=2, sequenceCol="sequence")
    patterns = miner.findFrequentSequentialPatterns(sequences)
    pairs = patterns.where((F.size("sequence") == 1) & (F.size(F.col("sequence")[0]) == 2))
    pairs = pairs.where(F.col("freq") >= need).select(
        F.array_sort(F.col("sequence")[0]).alias("p"), F.col("freq").alias("invoices")
    )
    return pairs.select(
        F.col("p")[0].alias("item_a"), F.col("p")[1].alias("item_b"), "invoices",
        (F.col("invoices") / F.lit(total)).alias("support"),
    )


def frequent_itemsets(df: DataFrame, fraction: float = 0.02) -> DataFrame:
    """Every stock-code set on at least max(2, ceil(2% of P)) invoices."""
    sets, _, _ = frequent_sets(df, fraction)
    return sets.select("items", F.size("items").alias("size"), "invoices")


# ---------------------------------------------------------------- jobs


def _job(transform):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return transform(load_invoice_lines(spark, tables_dir))

    run.__name__ = f"run_{transform.__name__}"
    run.__doc__ = f"Read invoice lines from ``tables_dir`` and apply ``{transform.__name__}``."
    return run


run_sales_amount = _job(with_sales_amount)
run_stock_code_descriptions = _job(stock_code_descriptions)
run_invoice_totals = _job(invoice_totals)
run_country_monthly_revenue = _job(country_monthly_revenue)
run_top_products_by_revenue = _job(top_products_by_revenue)
run_return_rate_by_product = _job(return_rate_by_product)
run_daily_revenue_rolling = _job(daily_revenue_rolling)
run_price_outliers = _job(price_outliers)
run_cancellation_matching = _job(cancellation_matching)
run_customer_rfm = _job(customer_rfm)
run_customer_cohort_retention = _job(customer_cohort_retention)
run_product_pairs = _job(product_pairs)
run_invoice_basket_size = _job(invoice_basket_size)
run_frequent_itemsets = _job(frequent_itemsets)


def run_dedupe_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated line table to shared storage and return it."""
    lines = load_invoice_lines(spark, tables_dir)
    return materialize(dedupe_invoice_lines(lines), spark, "deduped_invoice_lines")


# ---------------------------------------------------------------- reference SQL

_SALES = "CAST(Quantity * UnitPrice AS DOUBLE)"
_PURCHASE = "regexp_matches(InvoiceNo, '^[0-9]')"

SALES_AMOUNT_SQL = f"SELECT *, {_SALES} AS SalesAmount FROM invoice_lines"

DISTINCT_LINES_WITH_COPIES_SQL = """SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
       UnitPrice, CustomerID, Country, count(*) AS copies
FROM invoice_lines GROUP BY ALL"""

STOCK_CODE_DESCRIPTIONS_SQL = f"""WITH t AS (SELECT StockCode, Description, count(*) AS n
  FROM invoice_lines GROUP BY 1, 2)
SELECT StockCode, arg_min(Description, (-n, Description)) FILTER (WHERE Description IS NOT NULL) AS description,
       count(Description) AS variants,
       count(DISTINCT {normalized_sql('Description', 'upper')}) AS normalized_variants
FROM t GROUP BY StockCode"""

INVOICE_TOTALS_SQL = f"""SELECT InvoiceNo, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS items,
       sum({_SALES}) AS amount, min(InvoiceDate) AS invoice_date, min(CustomerID) AS customer,
       min(Country) AS country, starts_with(InvoiceNo, 'C') AS is_cancellation
FROM invoice_lines GROUP BY InvoiceNo"""

COUNTRY_MONTHLY_REVENUE_SQL = f"""SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS year,
       CAST(month(InvoiceDate) AS INTEGER) AS month, sum({_SALES}) AS revenue,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers
FROM invoice_lines GROUP BY 1, 2, 3"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""SELECT StockCode, sum({_SALES}) AS revenue, CAST(sum(Quantity) AS BIGINT) AS quantity
FROM invoice_lines GROUP BY StockCode ORDER BY revenue DESC, StockCode LIMIT 20"""

RETURN_RATES_SQL = f"""SELECT StockCode,
       CAST(coalesce(sum(Quantity) FILTER (WHERE {_PURCHASE} AND Quantity > 0), 0) AS BIGINT) AS sold,
       CAST(coalesce(-sum(Quantity) FILTER (WHERE starts_with(InvoiceNo, 'C')), 0) AS BIGINT) AS returned,
       CASE WHEN coalesce(sum(Quantity) FILTER (WHERE {_PURCHASE} AND Quantity > 0), 0) <> 0 THEN
         coalesce(-sum(Quantity) FILTER (WHERE starts_with(InvoiceNo, 'C')), 0)
         / sum(Quantity) FILTER (WHERE {_PURCHASE} AND Quantity > 0) END AS return_rate
FROM invoice_lines WHERE ({_PURCHASE} AND Quantity > 0) OR starts_with(InvoiceNo, 'C')
GROUP BY StockCode"""

DAILY_REVENUE_ROLLING_SQL = f"""WITH d AS (SELECT CAST(InvoiceDate AS DATE) AS day, count(*) AS lines,
  sum({_SALES}) AS revenue FROM invoice_lines GROUP BY 1)
SELECT d.day, d.lines, d.revenue,
       (SELECT sum(e.revenue) FROM d e WHERE e.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS revenue_7d
FROM d"""

PRICE_OUTLIERS_SQL = """WITH p AS (SELECT * FROM invoice_lines WHERE UnitPrice > 0),
m AS (SELECT StockCode, median(UnitPrice) AS median_price FROM p GROUP BY StockCode)
SELECT InvoiceNo, StockCode, InvoiceDate, UnitPrice, median_price, UnitPrice / median_price - 1 AS deviation
FROM p JOIN m USING (StockCode) WHERE abs(UnitPrice - median_price) > median_price / 2"""

CANCELLATION_MATCHES_SQL = f"""WITH c AS (SELECT * FROM invoice_lines
  WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0 AND CustomerID IS NOT NULL),
p AS (SELECT * FROM invoice_lines WHERE {_PURCHASE} AND Quantity > 0 AND CustomerID IS NOT NULL)
SELECT c.InvoiceNo, c.StockCode, c.CustomerID, c.InvoiceDate AS cancel_date, c.Quantity AS quantity,
  (SELECT arg_max(p.InvoiceNo, (p.InvoiceDate, p.InvoiceNo)) FROM p WHERE p.CustomerID = c.CustomerID
     AND p.StockCode = c.StockCode AND p.InvoiceDate <= c.InvoiceDate) AS matched_invoice,
  (SELECT max(p.InvoiceDate) FROM p WHERE p.CustomerID = c.CustomerID
     AND p.StockCode = c.StockCode AND p.InvoiceDate <= c.InvoiceDate) AS matched_date
FROM c"""

CUSTOMER_RFM_SQL = f"""SELECT CustomerID,
  CAST(date_diff('day', max(CAST(InvoiceDate AS DATE)) FILTER (WHERE {_PURCHASE}),
       (SELECT CAST(max(InvoiceDate) AS DATE) + 1 FROM invoice_lines)) AS INTEGER) AS recency_days,
  count(DISTINCT InvoiceNo) FILTER (WHERE {_PURCHASE}) AS frequency,
  sum({_SALES}) AS monetary
FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID"""

COHORT_RETENTION_SQL = f"""WITH a AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m
  FROM invoice_lines WHERE CustomerID IS NOT NULL AND {_PURCHASE}),
c AS (SELECT CustomerID, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
x AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
             count(*) AS active FROM a JOIN c USING (CustomerID) GROUP BY 1, 2)
SELECT x.cohort_month, months_since, active, cohort_size, active / cohort_size AS retention
FROM x JOIN s USING (cohort_month)"""

_BASKETS = f"""b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE {_PURCHASE} AND Quantity > 0),
n AS (SELECT count(DISTINCT InvoiceNo) AS p FROM b)"""

BASKET_SIZES_SQL = f"""WITH i AS (SELECT InvoiceNo, count(DISTINCT StockCode) AS basket_size, min(Country) AS Country
  FROM invoice_lines WHERE {_PURCHASE} AND Quantity > 0 GROUP BY InvoiceNo)
SELECT Country, basket_size, count(*) AS invoices,
       count(*) / (SELECT count(*) FROM i AS j WHERE j.Country = i.Country) AS share
FROM i GROUP BY Country, basket_size"""

PRODUCT_PAIRS_SQL = f"""WITH {_BASKETS}
SELECT x.StockCode AS item_a, y.StockCode AS item_b, count(*) AS invoices, count(*) / max(n.p) AS support
FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode, n
GROUP BY 1, 2 HAVING count(*) >= greatest(2, ceil(0.005 * max(n.p)))"""
