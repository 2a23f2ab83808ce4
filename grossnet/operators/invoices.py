"""Invoices behind the monthly sales: net sales per invoice, reconciliation, and products bought together.

An invoice holds its lines as an array. Invoices delivered more than once are
exact copies, told by their ``invoice_id``.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year, month_start
from grossnet.functions.measures import TOTAL, total
from grossnet.operators.waterfall import waterfall
from grossnet.sources.model import SalesModel

MONTH_KEY = ["month", "customer_code", "product_code"]


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per line that is not null: invoice_id, month (its first day), customer_code, product_code, quantity."""
    lines = invoices.select("invoice_id", month_start("invoice_date").alias("month"), "customer_code", F.explode("lines").alias("line"))
    return lines.where("line IS NOT NULL").select("invoice_id", "month", "customer_code", "line.product_code", "line.quantity")


def net_sales_by_invoice(m: SalesModel, invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Gross and net sales per invoice, in the price-list currency and in the invoice's own.

    Lines go through the same waterfall as monthly sales, each as a sale of its month. An invoice without a
    priced line keeps its row, with null sums. Repeated rows of all tables count once.
    """
    invoices = invoices.dropDuplicates(["invoice_id"])
    lines = invoice_lines(invoices).select(
        "invoice_id",
        F.col("month").alias("date"),
        "customer_code",
        "product_code",
        F.col("quantity").alias("sold_quantity"),
        fiscal_year("month").alias("fiscal_year"),
    )
    priced = waterfall(m.without_repeats().with_sales(lines)).where(F.col("net_sales").isNotNull())
    sums = priced.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("net_lines"),
        total(F.col("total_gross_price")).alias("gross_sales"),
        total(F.col("net_sales")).alias("net_sales"),
    )
    heads = invoices.select(
        "invoice_id",
        "invoice_date",
        "customer_code",
        F.upper(F.trim("currency")).alias("currency"),
        F.coalesce(F.size(F.filter("lines", lambda x: x.isNotNull())), F.lit(0)).cast("long").alias("lines"),
    )
    # 19 digits of net sales keep the product with a rate exact.
    local = F.round(F.col("net_sales").cast("decimal(19,2)") * F.col("units_per_base"), 2).cast(TOTAL)
    return with_exchange_rate(heads.join(sums, "invoice_id", "left"), rates).select(
        *heads.columns,
        F.coalesce("net_lines", F.lit(0).cast("long")).alias("net_lines"),
        "gross_sales",
        "net_sales",
        local.alias("net_sales_local"),
    )


def with_exchange_rate(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``units_per_base``: the rate of the invoice's currency that was valid on its date, or null.

    The calendar and the number of currencies bound the rates, so they are broadcast.
    """
    order = Window.partitionBy("of_currency").orderBy("valid_from")
    periods = (
        rates.dropDuplicates(["currency", "valid_from"])
        .withColumnRenamed("currency", "of_currency")
        .withColumn("valid_to", F.lead("valid_from").over(order))
    )
    day = F.col("invoice_date")
    valid = (F.col("currency") == F.col("of_currency")) & (day >= F.col("valid_from"))
    valid &= F.col("valid_to").isNull() | (day < F.col("valid_to"))
    return invoices.join(F.broadcast(periods), valid, "left").drop("of_currency", "valid_from", "valid_to")


def reconcile_invoices_with_sales(sales: DataFrame, invoices: DataFrame, only_invoiced_months: bool = True) -> DataFrame:
    """Sales whose units differ from those invoiced, per month, customer and product.

    By default only months with an invoice take part. Both sides are summed in one grouping, so neither is joined to the
    other.
    """
    sold = sales.dropDuplicates(["date", "customer_code", "product_code"]).withColumn("month", month_start("date"))
    if only_invoiced_months:
        # The calendar bounds the months.
        months = invoices.select(month_start("invoice_date").alias("month")).distinct()
        sold = sold.join(F.broadcast(months), "month", "left_semi")
    sold = sold.select(*MONTH_KEY, F.col("sold_quantity").alias("sales_units"), F.lit(0).cast("long").alias("invoiced_units"))
    invoiced = (
        invoice_lines(invoices.dropDuplicates(["invoice_id"]))
        .where(F.col("product_code").isNotNull())
        .select(*MONTH_KEY, F.lit(0).cast("long").alias("sales_units"), F.col("quantity").alias("invoiced_units"))
    )
    units = lambda side: F.coalesce(F.sum(side), F.lit(0).cast("long")).alias(side)
    return (
        sold.unionByName(invoiced)
        .groupBy(*MONTH_KEY)
        .agg(units("sales_units"), units("invoiced_units"))
        .withColumn("difference", F.col("invoiced_units") - F.col("sales_units"))
        .where(F.col("difference") != 0)
    )


def products_invoiced_together(
    invoices: DataFrame, products: DataFrame, min_support: Decimal = Decimal("0.005")
) -> DataFrame:
    """Pairs of product names that at least ``min_support`` of the invoices hold together, with their lift.

    A pair can only be that frequent if both names are, so rarer names are dropped first. The pairs of an invoice
    are counted as they are formed, before the shuffle. The session needs a checkpoint directory.
    """
    bought = invoice_lines(invoices).where(F.col("quantity") > 0).select("invoice_id", "product_code")
    named = bought.join(products.select("product_code", "product"), "product_code")
    held = named.select("invoice_id", "product").distinct().checkpoint()
    n = held.select("invoice_id").distinct().count()
    least = max(1, ceil(Decimal(min_support) * n))
    frequent = held.groupBy("product").agg(F.count(F.lit(1)).alias("held_by")).where(F.col("held_by") >= least).checkpoint()
    names = F.sort_array(F.collect_list("product"))
    baskets = held.join(frequent.select("product"), "product").groupBy("invoice_id").agg(names.alias("names"))
    firsts = baskets.select("names", F.posexplode("names").alias("at", "product_a"))
    later = F.slice("names", F.col("at") + 2, F.size("names"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b")
    together = pairs.agg(F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") >= least)
    side = lambda k: frequent.select(F.col("product").alias(f"product_{k}"), F.col("held_by").alias(f"held_{k}"))
    lift = (F.col("invoices") * n).cast("double") / (F.col("held_a") * F.col("held_b")).cast("double")
    return together.join(side("a"), "product_a").join(side("b"), "product_b").select("product_a", "product_b", "invoices", lift.alias("lift"))
