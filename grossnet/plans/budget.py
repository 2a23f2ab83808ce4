"""Draft of next fiscal year's sales budget, with the measured error of its forecast.

The units of a market, product and calendar month are smoothed over the years: the
forecast starts at the first year's units and moves towards each later year's by a fixed
share. The share is the one that would have forecast the latest known year best from the years before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.cells import cells_of
from grossnet.functions.fiscal import fiscal_year, fiscal_year_bounds, month_start
from grossnet.functions.measures import TOTAL, prorated, total
from grossnet.operators.waterfall import waterfall
from grossnet.sources.model import SalesModel

SHARES = (0.2, 0.4, 0.6, 0.8, 1.0)


def _smoothed(units: Column, share: float | Column) -> Column:
    """Forecast of the value after the array ``units``: a whole number of at least 0."""
    step = lambda level, value: level + (value - level) * share
    level = F.aggregate(units, F.try_element_at(units, F.lit(1)).cast("double"), step)
    return F.greatest(F.round(level), F.lit(0.0)).cast("long")


def yearly_units(m: SalesModel, year: int) -> DataFrame:
    """Planned products with their units of each year, one row per market, product and month of fiscal ``year``.

    ``units`` runs from the product's first year in the market to the year before ``year``, with 0 for months without
    sales. ``gross`` and ``net`` are the sums of the stored year before, ``gross_price`` is the planned year's.
    """
    m = m.without_repeats()
    start, _ = fiscal_year_bounds(year)
    latest = F.col("fiscal_year") == year - 1
    w = waterfall(m, with_cells=True)
    in_cell = (
        w.where(F.col("net_sales").isNotNull())
        .groupBy(*cells_of(w), "market", "product_code", month_start("date").alias("month"))
        .agg(
            F.sum("sold_quantity").alias("units"),
            F.sum(F.when(latest, F.col("sold_quantity"))).alias("sold"),
            total(F.when(latest, F.col("total_gross_price"))).alias("gross"),
            total(F.when(latest, F.col("net_sales"))).alias("net"),
        )
    )
    # All that follows is by product, so the sums of the cells are shuffled once. A product has at most one per cell, market and month.
    sums = in_cell.repartition("product_code").groupBy("market", "product_code", "month").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.sum("sold").alias("sold"),
        total(F.col("gross")).alias("gross"),
        total(F.col("net")).alias("net"),
    )
    # The calendar bounds the months of a product.
    products = sums.groupBy("market", "product_code").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("by_month"),
        F.least(fiscal_year(F.min("month")), F.lit(year - 1)).alias("first_year"),
        F.sum("sold").alias("sold"),
        total(F.col("gross")).alias("gross"),
        total(F.col("net")).alias("net"),
    )
    prices = m.prices.where((F.col("fiscal_year") == year) & F.col("gross_price").isNotNull()).select("product_code", "gross_price")
    planned = products.where("sold > 0 AND gross > 0 AND net > 0").join(prices, "product_code")
    months = F.explode(F.array(*[F.add_months(F.lit(start), k) for k in range(12)])).alias("month")
    then = lambda y: F.add_months(F.col("month"), (y - year) * 12)
    units = F.transform(F.sequence("first_year", F.lit(year - 1)), lambda y: F.coalesce(F.try_element_at(F.col("by_month"), then(y)), F.lit(0)))
    return planned.select("*", months).select("market", "product_code", "month", "gross_price", "gross", "net", units.alias("units"))


def forecast_errors(history: DataFrame) -> DataFrame:
    """One row per share: the summed difference between the latest year's units and their forecast, and its part of the units.

    The forecast uses only the years before. Products without such a year don't count.
    """
    earlier, actual = F.slice("units", 1, F.size("units") - 1), F.element_at("units", -1)
    known = history.where(F.size("units") > 1)
    tried = known.select(actual.alias("actual"), F.explode(F.array(*[
        F.struct(F.lit(s).alias("share"), _smoothed(earlier, s).alias("forecast")) for s in SHARES
    ])).alias("t"))
    missed = F.sum(F.abs(F.col("t.forecast") - F.col("actual")))
    return tried.groupBy("t.share").agg(missed.alias("missed_units"), F.try_divide(missed, F.sum(F.abs("actual"))).alias("error"))


def budget_next_fiscal_year(spark: SparkSession, m: SalesModel, year: int, out: str) -> DataFrame:
    """Write the budget of fiscal ``year`` to ``<out>/budget`` and the forecast's errors to ``<out>/errors``; return the budget.

    Columns: market, product_code, month, units, gross_price, gross_sales, net_sales. Net sales keep the year before's share
    of gross sales. Repeated rows of all tables count once. Without an earlier year to measure, the latest year is repeated.
    """
    yearly_units(m, year).write.mode("overwrite").parquet(f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    forecast_errors(history).write.mode("overwrite").parquet(f"{out}/errors")
    best = spark.read.parquet(f"{out}/errors").orderBy("missed_units", F.desc("share")).first()
    units = _smoothed(F.col("units"), best.share if best else 1.0)
    planned = history.withColumn("units", units)
    planned = planned.withColumn("gross_sales", F.round(F.col("units") * F.col("gross_price"), 2).cast(TOTAL))
    net = prorated(F.col("gross_sales"), F.col("net") * 100, F.col("gross") * 100)
    budget = planned.select("market", "product_code", "month", "units", "gross_price", "gross_sales", net.alias("net_sales"))
    budget.write.mode("overwrite").parquet(f"{out}/budget")
    return spark.read.parquet(f"{out}/budget")
