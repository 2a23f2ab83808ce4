"""Gross-to-net waterfall: pricing, pre-invoice discount, post-invoice deductions.

Every join is an inner equi-join and every repeated input row counts each time,
so each matching combination is a row. Money is rounded at each of the three
stages::

    total_gross_price  = round(sold_quantity * gross_price, 2)
    net_invoice_sales  = round(total_gross_price * (1 - pre_invoice_discount_pct), 2)
    post_invoice_discounts = discounts_pct + other_deductions_pct      (added, not compounded)
    net_sales          = round(net_invoice_sales * (1 - post_invoice_discounts), 2)

The price and the pre-invoice rate are matched on the fiscal year stored with
the sale; a null stored year matches nothing.

Plan shape: both fact tables are shuffled once, into cells of a grid of customers
and products (see ``grossnet.functions.cells``). There the sales meet their
deductions, their customer's discounts and their product's prices, so the joined
rows are never shuffled for a master, however large it is. The master tables
are joined to their yearly rates first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.functions.cells import cell_column, customers_in_cells, in_cells, products_in_cells
from grossnet.functions.measures import ONE, money
from grossnet.sources.model import SalesModel

SALE_KEY = ["customer_code", "product_code", "date"]


Years = int | Iterable[int] | None


def _year_list(fiscal_year: Years) -> list[int] | None:
    if fiscal_year is None:
        return None
    if isinstance(fiscal_year, int):
        return [fiscal_year]
    return sorted({int(y) for y in fiscal_year})


def _sales(m: SalesModel, fiscal_year: Years) -> DataFrame:
    sales = m.sales
    years = _year_list(fiscal_year)
    if years is not None:
        sales = sales.where(F.col("fiscal_year").isin(years))
    return sales


def _post(m: SalesModel, days: DataFrame, fiscal_year: Years) -> DataFrame:
    rate = F.col("discounts_pct") + F.col("other_deductions_pct")
    post = m.post_deductions.withColumn("post_invoice_discounts", rate)
    if fiscal_year is not None:
        # Only deductions dated on a day that has a sale of the years can
        # match. The distinct sale dates are bounded by the calendar, so the
        # set is broadcast; the semi-join drops the other years' deductions
        # before the large shuffle.
        dates = days.select("date").distinct()
        post = post.join(F.broadcast(dates), "date", "left_semi")
    return post


def _priced(m: SalesModel, sales: DataFrame) -> DataFrame:
    """Sales joined to product, price, pre-invoice rate and customer, with the first two stages. Rows are in their cells."""
    sales = in_cells(sales)
    cell = cell_column(sales)
    customer_years = customers_in_cells(m.pre_deductions.join(m.customers, "customer_code"))
    product_years = products_in_cells(m.prices.join(m.products, "product_code"))
    priced = sales.join(customer_years, [cell, "customer_code", "fiscal_year"]).join(
        product_years, [cell, "product_code", "fiscal_year"]
    )
    gross = money(F.col("sold_quantity") * F.col("gross_price"))
    return priced.withColumn("total_gross_price", gross).withColumn(
        "net_invoice_sales",
        money(F.col("total_gross_price") * (F.lit(ONE) - F.col("pre_invoice_discount_pct"))),
    )


def waterfall(
    m: SalesModel, fiscal_year: Years = None, days: DataFrame | None = None, with_cells: bool = False
) -> DataFrame:
    """All waterfall rows with every dimension attribute, optionally for some stored fiscal years.

    The fact-to-fact join comes first, while the sales rows are still narrow.
    Reports aggregate this frame; column pruning keeps only the attributes a
    report uses. ``days`` has the dates of the years' sales, for callers that
    can find them without computing ``m.sales``. ``with_cells`` keeps the column
    with the cell, for sums that are taken in the cells before they are shuffled.
    """
    sales = _sales(m, fiscal_year)
    post = in_cells(_post(m, sales if days is None else days, fiscal_year))
    # A fact table of unbounded size: always a sort-merge join (which spills),
    # never a broadcast chosen from a compressed-file size estimate.
    matched = in_cells(sales).join(post.hint("merge"), [cell_column(sales), *SALE_KEY])
    rows = _priced(m, matched).withColumn(
        "net_sales",
        money(F.col("net_invoice_sales") * (F.lit(ONE) - F.col("post_invoice_discounts"))),
    )
    return rows if with_cells else rows.drop(cell_column(rows))


def pre_invoice_lines(m: SalesModel) -> DataFrame:
    """Every sale priced on its stored fiscal year, with the customer's pre-invoice rate."""
    lines = (
        m.sales.join(m.products, "product_code")
        .join(m.prices, ["product_code", "fiscal_year"])
        .join(m.pre_deductions, ["customer_code", "fiscal_year"])
    )
    return lines.select(
        "date",
        "product_code",
        "product",
        "variant",
        "gross_price",
        money(F.col("sold_quantity") * F.col("gross_price")).alias("total_gross_price"),
        "pre_invoice_discount_pct",
    )


def unit_net_invoice(m: SalesModel) -> DataFrame:
    """``pre_invoice_lines`` plus the discounted unit price.

    ``net_invoice_sales`` here is the list price after the pre-invoice discount,
    per unit, not the discounted line total that the waterfall uses.
    """
    return pre_invoice_lines(m).withColumn(
        "net_invoice_sales",
        money(F.col("gross_price") * (F.lit(ONE) - F.col("pre_invoice_discount_pct"))),
    )


PREINV_COLUMNS = [
    "date",
    "fiscal_year",
    "product_code",
    "customer_code",
    "product",
    "variant",
    "gross_price",
    "market",
    "total_gross_price",
    "pre_invoice_discount_pct",
]


def sales_preinv_discount(m: SalesModel) -> DataFrame:
    """First waterfall stage: priced sales with pre-invoice rate, year, customer code and market.

    ``total_gross_price`` is the undiscounted line total.
    """
    return _priced(m, m.sales).select(*PREINV_COLUMNS, "sold_quantity")


def sales_postinv_discount(m: SalesModel) -> DataFrame:
    """Second stage: net invoice sales and the summed post-invoice rate."""
    return waterfall(m).select(
        *PREINV_COLUMNS, "net_invoice_sales", "post_invoice_discounts", "sold_quantity"
    )


NET_SALES_COLUMNS = [
    *PREINV_COLUMNS,
    "net_invoice_sales",
    "post_invoice_discounts",
    "net_sales",
    "sold_quantity",
]


def net_sales(m: SalesModel, fiscal_year: Years = None, days: DataFrame | None = None) -> DataFrame:
    """Final stage: net sales after both deduction stages, one row per match."""
    return waterfall(m, fiscal_year, days).select(*NET_SALES_COLUMNS)
