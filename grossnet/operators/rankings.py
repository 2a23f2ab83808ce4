"""Rankings and shares over the waterfall.

Every function takes the wide waterfall (``waterfall.waterfall``, or a stored
copy of it) and aggregates it. Aggregates are combined map-side before any
shuffle, so a market or customer holding a large share of the rows adds no
skew. Ranks, shares and limits apply to already rounded millions, so close
totals tie and shares need not add up to 100. Names are grouped exactly: codes
or variants that share a name merge, while names that differ in case, spacing
or Unicode form stay apart.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.measures import (
    dense_rank_within,
    millions,
    percent,
    share_of_group,
    top_n,
    top_rows_per_group,
    total,
)
from grossnet.operators.reports import same_text_ignoring_case


def _year(w: DataFrame, year: int) -> DataFrame:
    return w.where(F.col("fiscal_year") == F.lit(int(year)))


def _net_mln(w: DataFrame, *groups: str) -> DataFrame:
    return w.groupBy(*groups).agg(millions(F.sum("net_sales")).alias("net_sales_mln"))


def top_markets(w: DataFrame, year: int, n: int) -> DataFrame:
    """The ``n`` markets with the largest net sales in millions in a fiscal year.

    Ties go to the market name, ascending with null first; a null total ranks last.
    """
    return top_n(
        _net_mln(_year(w, year), "market"),
        n,
        [F.desc_nulls_last("net_sales_mln"), F.asc_nulls_first("market")],
    )


def top_markets_per_region(w: DataFrame, year: int, n: int = 2) -> DataFrame:
    """Markets in the top ``n`` dense ranks of gross sales millions within each region."""
    gross = (
        _year(w, year)
        .groupBy("region", "market")
        .agg(millions(F.sum("total_gross_price")).alias("gross_sales_mln"))
    )
    ranked = dense_rank_within(gross, ["region"], [F.desc_nulls_last("gross_sales_mln")], n)
    return ranked.select("market", "region", "gross_sales_mln", "rnk")


def top_customers(w: DataFrame, market: str | None, year: int, n: int) -> DataFrame:
    """The ``n`` customer names of a market (ignoring case) with the largest net millions."""
    rows = _year(w, year).where(same_text_ignoring_case("market", market))
    return top_n(
        _net_mln(rows, "customer"),
        n,
        [F.desc_nulls_last("net_sales_mln"), F.asc_nulls_first("customer")],
    )


def top_products(w: DataFrame, market: str | None, year: int, n: int) -> DataFrame:
    """The ``n`` product names of a market (ignoring case) with the largest net millions."""
    rows = _year(w, year).where(same_text_ignoring_case("market", market))
    return top_n(
        _net_mln(rows, "product"),
        n,
        [F.desc_nulls_last("net_sales_mln"), F.asc_nulls_first("product")],
    )


def customer_region_share(w: DataFrame, year: int) -> DataFrame:
    """Each customer name's net millions and percentage of its region's (rounded) total."""
    per_customer = _net_mln(_year(w, year), "region", "customer")
    shared = share_of_group(per_customer, "net_sales_mln", ["region"], "pct_share_region")
    return shared.select("customer", "region", "net_sales_mln", "pct_share_region").orderBy(
        F.asc_nulls_first("region"), F.desc_nulls_last("net_sales_mln")
    )


def _units(w: DataFrame, year: int) -> DataFrame:
    return (
        _year(w, year)
        .groupBy("division", "product")
        .agg(F.sum("sold_quantity").cast("long").alias("total_qty"))
    )


def top_products_per_division(w: DataFrame, year: int, n: int = 3) -> DataFrame:
    """Product names in the top ``n`` dense ranks of units within each division."""
    ranked = dense_rank_within(_units(w, year), ["division"], [F.desc_nulls_last("total_qty")], n)
    return ranked.select("product", "division", "total_qty", "rnk")


def top_products_per_division_unique(w: DataFrame, year: int, n: int = 3) -> DataFrame:
    """Exactly the ``n`` best-selling product names per division, ties broken by name."""
    ranked = top_rows_per_group(
        _units(w, year),
        ["division"],
        [F.desc_nulls_last("total_qty"), F.asc_nulls_first("product")],
        n,
    )
    return ranked.select("product", "division", "total_qty", "rnk")


def market_rank_by_year(w: DataFrame) -> DataFrame:
    """Dense rank of every market by net millions within each fiscal year."""
    per_market = _net_mln(w, "fiscal_year", "market")
    ranked = dense_rank_within(per_market, ["fiscal_year"], [F.desc_nulls_last("net_sales_mln")])
    return ranked.select("fiscal_year", "market", "net_sales_mln", "rnk")


def top_customers_every_market(w: DataFrame, year: int, n: int) -> DataFrame:
    """The top ``n`` customer names by net millions in every market at once."""
    ranked = top_rows_per_group(
        _net_mln(_year(w, year), "market", "customer"),
        ["market"],
        [F.desc_nulls_last("net_sales_mln"), F.asc_nulls_first("customer")],
        n,
    )
    return ranked.select("market", "rnk", "customer", "net_sales_mln")


def top_products_every_market(w: DataFrame, year: int, n: int) -> DataFrame:
    """The top ``n`` product names by net millions in every market at once."""
    ranked = top_rows_per_group(
        _net_mln(_year(w, year), "market", "product"),
        ["market"],
        [F.desc_nulls_last("net_sales_mln"), F.asc_nulls_first("product")],
        n,
    )
    return ranked.select("market", "rnk", "product", "net_sales_mln")


def market_share_of_region(w: DataFrame) -> DataFrame:
    """Each market's net millions and percentage of its region, for every fiscal year."""
    per_market = _net_mln(w, "fiscal_year", "region", "market")
    shared = share_of_group(
        per_market, "net_sales_mln", ["fiscal_year", "region"], "pct_share_region"
    )
    return shared.select("fiscal_year", "region", "market", "net_sales_mln", "pct_share_region")


def customer_share_of_market(w: DataFrame, year: int) -> DataFrame:
    """Each customer name's net millions and percentage of its market in a fiscal year."""
    per_customer = _net_mln(_year(w, year), "market", "customer")
    shared = share_of_group(per_customer, "net_sales_mln", ["market"], "pct_share_market")
    return shared.select("market", "customer", "net_sales_mln", "pct_share_market")


def product_share_of_division(w: DataFrame, year: int) -> DataFrame:
    """Each product name's units and percentage of its division's units in a fiscal year."""
    shared = share_of_group(_units(w, year), "total_qty", ["division"], "pct_share_division", 0)
    return shared.select("division", "product", "total_qty", "pct_share_division")


def pareto_customers(w: DataFrame, year: int, share: Decimal = Decimal("0.8")) -> DataFrame:
    """The smallest set of leading customer names that make ``share`` of a year's net sales.

    Names are ordered by net sales descending, then name. A name is kept while
    the running total before it is below ``share`` of the year's total.

    The running total is a distributed prefix sum: the per-name totals are
    range-partitioned in report order and checkpointed (which fixes the
    partition boundaries), each partition's sum and row count are added up in
    partition order (one row per partition), and each row then adds its
    partition's offset to a running sum inside its own partition. No task
    holds more than one range partition.
    """
    share = Decimal(str(share))
    per_customer = (
        _year(w, year)
        .groupBy("customer")
        .agg(total(F.col("net_sales")).alias("net_sales"))
        .where(F.col("net_sales").isNotNull())
    )
    order = [F.desc("net_sales"), F.asc_nulls_first("customer")]
    frozen = (
        per_customer.repartitionByRange(*order)
        .withColumn("__part", F.spark_partition_id())
        .checkpoint()
    )
    parts = frozen.groupBy("__part").agg(
        F.sum("net_sales").alias("__part_sum"), F.count(F.lit(1)).alias("__part_rows")
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = parts.select(
        F.col("__part").alias("__offset_part"),
        F.coalesce(F.sum("__part_sum").over(before), F.lit(0)).alias("__sum_before"),
        F.coalesce(F.sum("__part_rows").over(before), F.lit(0)).alias("__rows_before"),
        F.sum("__part_sum").over(everything).alias("__total"),
    )
    local = Window.partitionBy("__part").orderBy(*order)
    running = frozen.withColumn("__local_pos", F.row_number().over(local)).withColumn(
        "__local_cum", F.sum("net_sales").over(local.rowsBetween(Window.unboundedPreceding, 0))
    )
    joined = running.join(offsets, F.col("__part") == F.col("__offset_part"))
    cum = (F.col("__sum_before") + F.col("__local_cum")).cast("decimal(28,2)")
    result = joined.select(
        (F.col("__rows_before") + F.col("__local_pos")).cast("int").alias("position"),
        "customer",
        "net_sales",
        cum.alias("cum_net_sales"),
        F.col("__total"),
    )
    kept = result.where(
        (F.col("__total") > 0)
        & ((F.col("cum_net_sales") - F.col("net_sales")) < F.lit(share) * F.col("__total"))
    )
    return kept.select(
        "position",
        "customer",
        "net_sales",
        "cum_net_sales",
        percent(F.col("cum_net_sales"), F.col("__total")).alias("cum_pct"),
    ).orderBy("position")
