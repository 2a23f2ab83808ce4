"""Data-quality reports on the raw model tables.

They explain differences between raw and reported figures: sales the
waterfall drops and why, deductions nothing uses, repeated and conflicting
deliveries, stored fiscal years that disagree with the date, and customer
names that split name-based reports.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.functions.text import normalized_name
from grossnet.sources.model import SCHEMAS, SalesModel

SALES_COLUMNS = SCHEMAS["fact_sales_monthly"].fieldNames()
SALE_KEY = ["date", "customer_code", "product_code"]

# Reasons a sale is dropped by the waterfall, in the order the checks apply.
DROP_REASONS = (
    "unknown_product",
    "no_price",
    "no_pre_invoice_rate",
    "unknown_customer",
    "no_post_invoice_row",
)


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(True))


def dropped_sales(m: SalesModel) -> DataFrame:
    """Every sales row without a waterfall row, with the first failing match as ``reason``.

    Each check is a left join to distinct keys. The post-invoice check joins on the whole sale key, which spreads
    a hot customer. The other keys are stored first, since Spark splits a skewed join only if nothing is
    aggregated between its shuffle and the join; the session needs a checkpoint directory. A customer
    matters only where there is a rate, so the customers' flags come with the rates.
    """
    customers = _flag(m.customers.select("customer_code"), "__customer")
    rates = _flag(m.pre_deductions.select("customer_code", "fiscal_year"), "__pre")
    prices = _flag(m.prices.select("product_code", "fiscal_year"), "__price")
    products = _flag(m.products.select("product_code"), "__product")
    checked = (
        m.sales.join(_flag(m.post_deductions.select(*SALE_KEY), "__post"), SALE_KEY, "left")
        .join(rates.join(customers, "customer_code", "left").checkpoint(), ["customer_code", "fiscal_year"], "left")
        .join(prices.checkpoint(), ["product_code", "fiscal_year"], "left")
        .join(products.checkpoint(), "product_code", "left")
    )
    reason = (
        F.when(F.col("__product").isNull(), F.lit(DROP_REASONS[0]))
        .when(F.col("__price").isNull(), F.lit(DROP_REASONS[1]))
        .when(F.col("__pre").isNull(), F.lit(DROP_REASONS[2]))
        .when(F.col("__customer").isNull(), F.lit(DROP_REASONS[3]))
        .when(F.col("__post").isNull(), F.lit(DROP_REASONS[4]))
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*SALES_COLUMNS, "reason")
    )


def orphan_post_deductions(m: SalesModel) -> DataFrame:
    """Post-invoice deduction rows that match no monthly sale."""
    return m.post_deductions.join(
        m.sales.select("customer_code", "product_code", "date"),
        ["customer_code", "product_code", "date"],
        "left_anti",
    )


def price_coverage_gaps(m: SalesModel) -> DataFrame:
    """Product codes sold in a stored fiscal year that has no list price for them.

    These sales drop out of the waterfall at the pricing join. One row per
    (product_code, fiscal_year) with the number of sales rows and their units;
    a null stored year matches no price and is reported as its own year. The
    anti-join keeps only unpriced rows before the aggregate, which combines
    map-side.
    """
    unpriced = m.sales.join(
        m.prices.select("product_code", "fiscal_year"), ["product_code", "fiscal_year"], "left_anti"
    )
    return unpriced.groupBy("product_code", "fiscal_year").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("sold_quantity").cast("long").alias("sold_quantity"),
    )


def quantity_outliers(m: SalesModel, factor: int = 100) -> DataFrame:
    """Monthly sales whose units are at least ``factor`` times the usual units of that sale line.

    The usual units of a (customer_code, product_code) line are the exact
    median of its positive monthly quantities. A line holds at most one sale
    per month (repeats aside), so its group is bounded by the calendar however
    large a customer is. Measured against its own line, a unit value keyed
    about a thousand times too large stands out, while a large account's
    ordinary months do not. ``times_usual`` is the ratio rounded half up to
    one decimal, computed on integers (twice the median is a whole number).
    The median is a window over the line, so the sales are shuffled once, by
    line, and never joined back to an aggregate.
    """
    line = Window.partitionBy("customer_code", "product_code")
    positive = F.when(F.col("sold_quantity") > 0, F.col("sold_quantity"))
    flagged = m.sales.withColumn("usual_quantity", F.median(positive).over(line)).where(
        F.col("sold_quantity") >= F.col("usual_quantity") * F.lit(factor)
    )
    twice_usual = (F.col("usual_quantity") * 2).cast("long")
    tenths = F.call_function(
        "div", F.col("sold_quantity") * 40 + twice_usual, twice_usual * 2
    )
    return flagged.select(
        "date",
        "customer_code",
        "product_code",
        "sold_quantity",
        "fiscal_year",
        F.col("usual_quantity").cast("decimal(20,1)").alias("usual_quantity"),
        (tenths.cast("decimal(20,0)") * F.lit(Decimal("0.1"))).cast("decimal(21,1)").alias("times_usual"),
    )


def deduction_outliers(m: SalesModel, factor: int | Decimal = 3) -> DataFrame:
    """Sales whose summed post-invoice rate is more than ``factor`` times the customer's usual rate.

    The usual rate is the exact median over the customer's sales of the fiscal year of the date. Rates have
    four decimal places, so a customer's rates are few distinct values, and the median is taken from their
    counts: these are combined before the shuffle and stay small for the largest customer. The usual rates are
    stored before they are joined, so that the sales of a hot customer can be split; the session needs a
    checkpoint directory.
    """
    rate = (F.col("discounts_pct") + F.col("other_deductions_pct")).cast("decimal(6,4)")
    sales = (
        m.post_deductions.dropDuplicates(SALE_KEY)
        .join(m.sales.select(*SALE_KEY).hint("merge"), SALE_KEY, "left_semi")
        .select(*SALE_KEY, fiscal_year("date").alias("fiscal_year"), rate.alias("post_invoice_discounts"))
        .where(F.col("post_invoice_discounts").isNotNull())
    )
    # The median of whole ten-thousandths is a whole or a half; twice that is a whole number.
    twice = F.percentile((F.col("post_invoice_discounts") * 10_000).cast("int"), F.lit(0.5)) * 2
    usual = sales.groupBy("customer_code", "fiscal_year").agg(
        (twice.cast("int") * F.lit(Decimal("0.00005"))).cast("decimal(7,5)").alias("usual_rate")
    )
    usual = usual.checkpoint()
    return (
        sales.join(usual, ["customer_code", "fiscal_year"])
        .where(F.col("post_invoice_discounts") > F.col("usual_rate") * F.lit(factor))
        .select("date", "customer_code", "product_code", "fiscal_year", "post_invoice_discounts", "usual_rate")
    )


def sales_key_conflicts(m: SalesModel) -> DataFrame:
    """Sale keys delivered with more than one distinct version of the row."""
    return (
        m.sales.distinct()
        .groupBy(*SALE_KEY)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def fiscal_year_mismatches(m: SalesModel) -> DataFrame:
    """Sales rows whose stored fiscal year is null or differs from the year of their date."""
    rows = m.sales.select(
        "date",
        "customer_code",
        "product_code",
        F.col("fiscal_year").alias("stored_fiscal_year"),
        fiscal_year("date").alias("derived_fiscal_year"),
    )
    return rows.where(
        F.col("stored_fiscal_year").isNull()
        | (F.col("stored_fiscal_year") != F.col("derived_fiscal_year"))
    )


def duplicate_sales_rows(m: SalesModel) -> DataFrame:
    """Distinct sales rows delivered two or more times, with their number of copies."""
    # Few rows repeat, so a hash table of all rows would only fill memory; a window sorts them, which can spill.
    copies = F.count(F.lit(1)).over(Window.partitionBy(*SALES_COLUMNS))
    return m.sales.select(*SALES_COLUMNS, copies.alias("copies")).where(F.col("copies") >= 2).dropDuplicates()


def customer_name_variants(m: SalesModel) -> DataFrame:
    """Raw customer names that normalize to the same name as another raw name.

    Normalization is NFC composition, trimming and collapsing white space, and
    lower-casing. ``customer_codes`` counts the master rows carrying each raw name.
    """
    names = (
        m.customers.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("customer_codes"))
        .withColumn("normalized_name", normalized_name("customer"))
    )
    spelled = names.withColumn(
        "__spellings", F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    )
    return spelled.where(F.col("__spellings") >= 2).select(
        "normalized_name", "customer", "customer_codes"
    )
