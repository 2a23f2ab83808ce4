"""Lookups and parameterized reports over raw sales.

These reports read sales directly rather than the waterfall. Those that take a
fiscal year derive it from the sales date, written as a date range that the
Parquet scan can prune on; the stored fiscal year is not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year, in_fiscal_year
from grossnet.functions.measures import money
from grossnet.sources.model import SalesModel

DEFAULT_MARKET = "India"
BADGE_THRESHOLD = 5_000_000

# The decimal text of an integer: optional minus, no leading zeros, no spaces.
_CANONICAL_INT = re.compile(r"0|-?[1-9][0-9]*")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def same_text_ignoring_case(column: Column | str, value: str | None) -> Column:
    """``column`` equals ``value`` after lower-casing both; a null on either side never matches."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(c) == F.lower(F.lit(value).cast("string"))


def _escape_char_for(pattern: str) -> str:
    for candidate in ("\\", "\u0001", "\u0002", "\u0003", "~", "^", "`"):
        if candidate not in pattern:
            return candidate
    raise ValueError("pattern uses every candidate escape character")


def matches_pattern_ignoring_case(column: Column | str, pattern: str | None) -> Column:
    """SQL LIKE ignoring case: ``%`` is any run, ``_`` one character, the rest literal."""
    c = F.col(column) if isinstance(column, str) else column
    if pattern is None:
        return F.lit(None).cast("boolean")
    esc = _escape_char_for(pattern)
    return F.ilike(c, F.lit(pattern), F.lit(esc))


def find_customers(m: SalesModel, pattern: str | None, market: str | None) -> DataFrame:
    """Customers of ``market`` whose name matches ``pattern``, both ignoring case.

    Nothing is trimmed and accents matter. Use it to look up customer codes.
    """
    return m.customers.where(
        matches_pattern_ignoring_case("customer", pattern)
        & same_text_ignoring_case("market", market)
    )


def customer_sales(m: SalesModel, customer_code: int) -> DataFrame:
    """One customer's raw monthly sales rows of all years, repeated rows included."""
    return m.sales.where(F.col("customer_code") == F.lit(int(customer_code)))


def fiscal_year_of_dates(m: SalesModel) -> DataFrame:
    """Each distinct sales date with its fiscal year, derived from the date alone."""
    return m.sales.select("date").distinct().withColumn("fiscal_year", fiscal_year("date"))


def _with_derived_year(sales: DataFrame) -> DataFrame:
    return sales.withColumn("fiscal_year", fiscal_year("date"))


def product_sales_report(m: SalesModel, customer_code: int, year: int) -> DataFrame:
    """One customer's sales of one fiscal year, priced per product, in date order.

    The year is derived from the sales date; the price is that year's list price.
    """
    sales = m.sales.where(
        (F.col("customer_code") == F.lit(int(customer_code))) & in_fiscal_year("date", year)
    )
    lines = (
        _with_derived_year(sales)
        .join(m.products, "product_code")
        .join(m.prices, ["product_code", "fiscal_year"])
    )
    return lines.select(
        "date",
        "product_code",
        "product",
        "variant",
        "gross_price",
        money(F.col("gross_price") * F.col("sold_quantity")).alias("gross_price_total"),
        "sold_quantity",
    ).orderBy("date")


def parse_customer_codes(codes: str | Iterable[int] | None) -> list[int]:
    """Customer codes selected by a comma-separated text or a sequence of ints.

    A text token selects a code only if it is exactly the code's decimal text:
    tokens are not trimmed, so ``' 2'`` and ``'02'`` select nothing. Repeats
    count once; an empty or null text selects nothing.
    """
    if codes is None:
        return []
    if isinstance(codes, str):
        out = []
        for token in codes.split(","):
            if _CANONICAL_INT.fullmatch(token):
                value = int(token)
                if _LONG_MIN <= value <= _LONG_MAX:
                    out.append(value)
        return sorted(set(out))
    return sorted({int(c) for c in codes})


def monthly_gross_sales(m: SalesModel, customer_codes: str | Iterable[int] | None) -> DataFrame:
    """Combined gross sales per date for a set of customers, all years, in date order.

    The unrounded line values are summed and the total is rounded once; the
    price is matched on the fiscal year derived from the date.
    """
    codes = parse_customer_codes(customer_codes)
    selected = F.col("customer_code").isin(codes) if codes else F.lit(False)
    sales = _with_derived_year(m.sales.where(selected))
    lines = sales.join(m.prices, ["product_code", "fiscal_year"])
    return (
        lines.groupBy("date")
        .agg(money(F.sum(F.col("gross_price") * F.col("sold_quantity"))).alias("total_gross_price"))
        .orderBy("date")
    )


def pre_invoice_report(m: SalesModel, year: int) -> DataFrame:
    """Gross line totals and pre-invoice rates for every sale of one fiscal year.

    The year is derived from the sales date and used for both the price and
    the rate.
    """
    sales = _with_derived_year(m.sales.where(in_fiscal_year("date", year)))
    lines = (
        sales.join(m.products, "product_code")
        .join(m.prices, ["product_code", "fiscal_year"])
        .join(m.pre_deductions, ["customer_code", "fiscal_year"])
    )
    return lines.select(
        "date",
        "product_code",
        "product",
        "variant",
        money(F.col("sold_quantity") * F.col("gross_price")).alias("gross_price_total"),
        "pre_invoice_discount_pct",
    )


def _badge(total_qty: Column, threshold: int) -> Column:
    return F.when(total_qty > F.lit(int(threshold)), F.lit("Gold")).otherwise(F.lit("Silver"))


def market_badge(
    m: SalesModel, market: str | None, year: int, threshold: int = BADGE_THRESHOLD
) -> DataFrame:
    """Gold if a market's units in a fiscal year exceed ``threshold`` (strictly), else Silver.

    Always one row. An empty market means India; an unknown or null market
    totals 0 units. The year is derived from the sales date.
    """
    if market == "":
        market = DEFAULT_MARKET
    customers = m.customers.where(same_text_ignoring_case("market", market)).select(
        "customer_code"
    )
    kept = m.sales.where(in_fiscal_year("date", year)).join(customers, "customer_code")
    totals = kept.agg(F.coalesce(F.sum("sold_quantity"), F.lit(0)).cast("long").alias("total_qty"))
    return totals.select(
        F.lit(market).cast("string").alias("market"),
        F.lit(int(year)).alias("fiscal_year"),
        "total_qty",
        _badge(F.col("total_qty"), threshold).alias("badge"),
    )


def market_badges_all_years(m: SalesModel, threshold: int = BADGE_THRESHOLD) -> DataFrame:
    """The badge of every market and derived fiscal year at once."""
    joined = _with_derived_year(m.sales).join(
        m.customers.select("customer_code", "market"), "customer_code"
    )
    totals = joined.groupBy("market", "fiscal_year").agg(
        F.coalesce(F.sum("sold_quantity"), F.lit(0)).cast("long").alias("total_qty")
    )
    return totals.withColumn("badge", _badge(F.col("total_qty"), threshold))
