"""Net sales that reports miss because a price, a deduction rate or the right stored year is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.functions.cells import cell_column, customers_in_cells, products_in_cells
from grossnet.functions.fiscal import fiscal_year
from grossnet.functions.measures import ONE, TOTAL, money, total
from grossnet.operators.waterfall import SALE_KEY
from grossnet.sources.model import SalesModel


def _by_year(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` with a map from fiscal year to ``value``, without nulls. The calendar bounds each map."""
    entries = F.collect_list(F.struct("fiscal_year", value))
    return rows.where(F.col(value).isNotNull()).groupBy(key).agg(F.map_from_entries(entries).alias(value))


def _nearest(values: str, year: Column) -> Column:
    """Value of the year nearest to ``year``, the earlier of two; null for an empty or missing map."""
    by_gap = lambda e: F.struct(F.abs(e["key"] - year).alias("gap"), e["key"].alias("year"), e["value"].alias("value"))
    return F.array_min(F.transform(F.map_entries(values), by_gap))["value"]


def net_sales_missed_by_reports(m: SalesModel) -> DataFrame:
    """Reported and missed net sales per fiscal year of the date and market.

    A sale is reported if the waterfall gives it net sales. Any other is estimated with the product's price and the
    customer's pre-invoice rate of the nearest year, and with its own post-invoice rate or, lacking one, the customer's
    mean of that fiscal year. ``unknown_sales`` counts those for which not even that exists. Sales without a quantity, or
    of unknown customers or products, don't count. Repeated rows of all tables count once.

    Prices and rates come as one small map per product and customer, so a sale meets each master table once and no
    join compares years. The maps are stored first (the session needs a checkpoint directory) and copied to the cells of
    the sales, so each sale and deduction is shuffled to its cell and never again for a master table.
    """
    m = m.without_repeats()
    cell = cell_column(m.sales)
    post = m.post_deductions.select(cell, *SALE_KEY, (F.col("discounts_pct") + F.col("other_deductions_pct")).alias("own_rate"))
    usual = post.groupBy("customer_code", fiscal_year("date").alias("fiscal_year")).agg(
        F.round(F.sum("own_rate") / F.count("own_rate"), 4).cast("decimal(6,4)").alias("usual_rate")
    )
    customers = (
        m.customers.select("customer_code", "market")
        .join(_by_year(m.pre_deductions, "customer_code", "pre_invoice_discount_pct"), "customer_code", "left")
        .join(_by_year(usual, "customer_code", "usual_rate"), "customer_code", "left")
        .checkpoint()
    )
    products = m.products.select("product_code").join(_by_year(m.prices, "product_code", "gross_price"), "product_code", "left").checkpoint()
    sales = m.sales.where(F.col("sold_quantity").isNotNull()).join(post.hint("merge"), [cell, *SALE_KEY], "left")
    sales = sales.join(customers_in_cells(customers), [cell, "customer_code"])
    sales = sales.join(products_in_cells(products), [cell, "product_code"])

    year, stored = fiscal_year("date"), F.col("fiscal_year")
    price, discount = (F.try_element_at(F.col(c), stored) for c in ("gross_price", "pre_invoice_discount_pct"))
    reported = price.isNotNull() & discount.isNotNull() & F.col("own_rate").isNotNull()
    chosen = sales.select(
        "market",
        "sold_quantity",
        year.alias("year"),
        reported.alias("reported"),
        F.when(reported, price).otherwise(_nearest("gross_price", year)).alias("price"),
        F.when(reported, discount).otherwise(_nearest("pre_invoice_discount_pct", year)).alias("discount"),
        F.coalesce("own_rate", F.try_element_at(F.col("usual_rate"), year)).alias("rate"),
    )
    invoiced = money(money(F.col("sold_quantity") * F.col("price")) * (F.lit(ONE) - F.col("discount")))
    valued = chosen.select("year", "market", "reported", money(invoiced * (F.lit(ONE) - F.col("rate"))).alias("net_sales"))
    is_reported, value = F.col("reported"), F.col("net_sales")
    amount = lambda condition: F.coalesce(total(F.when(condition, value)), F.lit(0).cast(TOTAL))
    return valued.groupBy(F.col("year").alias("fiscal_year"), "market").agg(
        amount(is_reported).alias("reported_net_sales"),
        amount(~is_reported).alias("missed_net_sales"),
        F.count_if(~is_reported & value.isNotNull()).alias("missed_sales"),
        F.count_if(value.isNull()).alias("unknown_sales"),
    )
