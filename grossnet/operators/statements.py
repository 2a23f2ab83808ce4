"""P&L statements and time series over the waterfall.

All sums are exact decimals (nulls skipped, null when every value is null).
The P&L lines follow the waterfall::

    gross_sales - pre_invoice_deductions  = net_invoice_sales
    net_invoice_sales - post_invoice_deductions = net_sales
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_quarter, month_start
from grossnet.functions.measures import millions, percent, total


def _pnl_lines() -> list[Column]:
    return [
        total(F.col("total_gross_price")).alias("gross_sales"),
        total(F.col("total_gross_price") - F.col("net_invoice_sales")).alias(
            "pre_invoice_deductions"
        ),
        total(F.col("net_invoice_sales")).alias("net_invoice_sales"),
        total(F.col("net_invoice_sales") - F.col("net_sales")).alias("post_invoice_deductions"),
        total(F.col("net_sales")).alias("net_sales"),
    ]


def _units() -> Column:
    return F.sum("sold_quantity").cast("long").alias("sold_quantity")


def pnl_by_market_year(w: DataFrame) -> DataFrame:
    """P&L per market and fiscal year, from gross sales to net sales, with units."""
    return w.groupBy("market", "fiscal_year").agg(*_pnl_lines(), _units())


def pnl_by_customer_year(w: DataFrame) -> DataFrame:
    """P&L per customer code and fiscal year, with the customer's name and market.

    The name and market are functions of the code, so grouping by them too
    changes no group, and the sums stay in a hash aggregate.
    """
    sums = w.groupBy("customer_code", "fiscal_year", "customer", "market").agg(*_pnl_lines())
    names = ["customer_code", "fiscal_year", "customer", "market"]
    return sums.select(*names, *[c for c in sums.columns if c not in names])


def pnl_by_division_year(w: DataFrame) -> DataFrame:
    """Units, gross, net invoice and net sales per product division and fiscal year."""
    return w.groupBy("division", "fiscal_year").agg(
        _units(),
        total(F.col("total_gross_price")).alias("gross_sales"),
        total(F.col("net_invoice_sales")).alias("net_invoice_sales"),
        total(F.col("net_sales")).alias("net_sales"),
    )


def pnl_by_segment_year(w: DataFrame) -> DataFrame:
    """P&L statement per product division, segment, category and fiscal year, with units.

    The product hierarchy below the division: a null category is a group of
    its own. One map-side combined aggregate over the waterfall.
    """
    return w.groupBy("division", "segment", "category", "fiscal_year").agg(
        _units(), *_pnl_lines()
    )


def gross_to_net_by_year(w: DataFrame) -> DataFrame:
    """Company-wide gross-to-net summary per fiscal year in millions, with the row count."""
    return w.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("waterfall_rows"),
        _units(),
        millions(F.sum("total_gross_price")).alias("gross_sales_mln"),
        millions(F.sum("net_invoice_sales")).alias("net_invoice_sales_mln"),
        millions(F.sum("net_sales")).alias("net_sales_mln"),
    )


def monthly_net_sales_by_market(w: DataFrame) -> DataFrame:
    """Units and net sales per market and calendar month, over all years."""
    return (
        w.withColumn("month", month_start("date"))
        .groupBy("market", "month")
        .agg(_units(), total(F.col("net_sales")).alias("net_sales"))
    )


def quarterly_net_sales_by_region(w: DataFrame) -> DataFrame:
    """Net millions per region, stored fiscal year and fiscal quarter (Sep-Nov is 1)."""
    return (
        w.withColumn("fiscal_quarter", fiscal_quarter("date"))
        .groupBy("region", "fiscal_year", "fiscal_quarter")
        .agg(millions(F.sum("net_sales")).alias("net_sales_mln"))
    )


def ytd_net_sales_by_market(w: DataFrame) -> DataFrame:
    """Fiscal year-to-date net sales per market at each month that has sales."""
    monthly = (
        w.withColumn("month", month_start("date"))
        .groupBy("market", "fiscal_year", "month")
        .agg(total(F.col("net_sales")).alias("net_sales"))
    )
    to_date = (
        Window.partitionBy("market", "fiscal_year")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.withColumn("ytd_net_sales", F.sum("net_sales").over(to_date).cast("decimal(28,2)"))


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def rolling_12_month_net_sales_by_market(w: DataFrame) -> DataFrame:
    """Trailing twelve-month net sales per market at each month that has sales.

    The window frame is a range over a month number, so missing months add
    nothing and do not count toward ``months_with_sales``.
    """
    monthly = (
        w.withColumn("month", month_start("date"))
        .groupBy("market", "month")
        .agg(total(F.col("net_sales")).alias("net_sales"))
        .withColumn("__month_no", _month_index(F.col("month")))
    )
    trailing = Window.partitionBy("market").orderBy("__month_no").rangeBetween(-11, 0)
    return monthly.select(
        "market",
        "month",
        "net_sales",
        F.sum("net_sales").over(trailing).cast("decimal(28,2)").alias("trailing_12m_net_sales"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("months_with_sales"),
    )


def net_sales_by_channel_platform(w: DataFrame) -> DataFrame:
    """Net millions and the number of distinct customer codes per year, channel and platform."""
    per_code = w.groupBy("fiscal_year", "channel", "platform", "customer_code").agg(
        F.sum("net_sales").alias("net_sales")
    )
    return per_code.groupBy("fiscal_year", "channel", "platform").agg(
        F.count(F.lit(1)).alias("customers"),
        millions(F.sum("net_sales")).alias("net_sales_mln"),
    )


def effective_deduction_by_customer(w: DataFrame) -> DataFrame:
    """Gross and net sales per customer code and year, and the share of gross lost to deductions."""
    priced = w.where(F.col("total_gross_price").isNotNull() & F.col("net_sales").isNotNull())
    sums = priced.groupBy("customer_code", "fiscal_year").agg(
        total(F.col("total_gross_price")).alias("gross_sales"),
        total(F.col("net_sales")).alias("net_sales"),
    )
    return sums.withColumn(
        "deduction_pct",
        percent(F.col("gross_sales") - F.col("net_sales"), F.col("gross_sales")),
    )


#: The columns that subtotals are taken over, in the order in which a level names them.
SUBTOTAL_COLUMNS = ("region", "market", "channel", "division")


def net_sales_subtotals(w: DataFrame) -> DataFrame:
    """Gross sales, net sales and customers per fiscal year, for every subset of region, market, channel and division.

    ``level`` names the columns of the subset; the others are null. The sales are added up per customer and division before
    they are copied to the 16 levels, so what is copied grows with the customers, not with their sales.
    """
    keys = ["fiscal_year", *SUBTOTAL_COLUMNS]
    small = w.groupBy(*keys, "customer_code").agg(total(F.col("total_gross_price")).alias("g"), total(F.col("net_sales")).alias("n"))
    subsets = [[c for i, c in enumerate(SUBTOTAL_COLUMNS) if bits >> i & 1] for bits in range(2 ** len(SUBTOTAL_COLUMNS))]
    sets = [[F.col("fiscal_year"), *map(F.col, subset)] for subset in subsets]
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in SUBTOTAL_COLUMNS])
    sums = small.groupingSets(sets, *map(F.col, keys)).agg(
        named.alias("named"), total(F.col("g")).alias("gross_sales"), total(F.col("n")).alias("net_sales"), F.count_distinct("customer_code").alias("customers")
    )
    level = F.when(F.col("named") == "", "total").otherwise(F.col("named")).alias("level")
    return sums.select("fiscal_year", level, *SUBTOTAL_COLUMNS, "gross_sales", "net_sales", "customers")
