"""Year-over-year growth of net sales.

Net millions are computed per key and stored fiscal year, then each row looks
back to the same key's closest earlier year present in the output, which need
not be the calendar year before. The window partitions hold one row per year,
so they stay small however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.measures import growth_percent, millions, percent, total


def yoy_growth(w: DataFrame, key: str) -> DataFrame:
    """Net millions per (``key``, fiscal year) with the previous available year and growth %."""
    yearly = w.groupBy(key, "fiscal_year").agg(
        millions(F.sum("net_sales")).alias("net_sales_mln")
    )
    prev = F.lag("net_sales_mln").over(Window.partitionBy(key).orderBy("fiscal_year"))
    return yearly.withColumn("prev_year_sales", prev).withColumn(
        "yoy_growth_pct", growth_percent(F.col("net_sales_mln"), F.col("prev_year_sales"))
    )


def market_yoy_growth(w: DataFrame) -> DataFrame:
    """Growth of each market's net millions over its previous available year, in order of market and year."""
    return yoy_growth(w, "market").orderBy(F.asc_nulls_first("market"), "fiscal_year")


def customer_yoy_growth(w: DataFrame) -> DataFrame:
    """Growth of each customer name's net millions over its previous available year."""
    return yoy_growth(w, "customer")


def product_yoy_growth(w: DataFrame) -> DataFrame:
    """Growth of each product name's net millions over its previous available year."""
    return yoy_growth(w, "product")


def region_yoy_growth(w: DataFrame) -> DataFrame:
    """Growth of each region's net millions over its previous available year."""
    return yoy_growth(w, "region")


def customer_churn_risk(w: DataFrame, year: int) -> DataFrame:
    """Customer codes whose net sales fell in each of the two fiscal years up to ``year``.

    Exact net sales of ``year - 2``, ``year - 1`` and ``year`` per customer
    code come from one aggregate of conditional sums (no window, no self-join).
    A code is kept when it has sales in all three years and each year is
    strictly below the one before. ``year`` should be complete, see
    ``last_complete_year``. ``decline`` is the fall over the two years
    and ``decline_pct`` that fall as a percentage of the first year.
    """
    years = [year - 2, year - 1, year]

    def in_year(y: int):
        return total(F.when(F.col("fiscal_year") == y, F.col("net_sales")))

    per_customer = (
        w.where(F.col("fiscal_year").isin(years))
        .groupBy("customer_code", "customer", "market")
        .agg(
            in_year(years[0]).alias("net_sales_two_years_before"),
            in_year(years[1]).alias("net_sales_year_before"),
            in_year(years[2]).alias("net_sales"),
        )
    )
    first, middle, last = (
        F.col("net_sales_two_years_before"),
        F.col("net_sales_year_before"),
        F.col("net_sales"),
    )
    falling = per_customer.where((first > middle) & (middle > last))
    return falling.select(
        "customer_code",
        "customer",
        "market",
        F.lit(year).cast("int").alias("fiscal_year"),
        "net_sales_two_years_before",
        "net_sales_year_before",
        "net_sales",
        (first - last).cast("decimal(28,2)").alias("decline"),
        percent(first - last, first).alias("decline_pct"),
    )
