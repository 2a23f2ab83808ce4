"""Next fiscal year's net sales per market from a linear trend of its yearly history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.functions.measures import millions


def yearly_market_net_sales(w: DataFrame) -> DataFrame:
    """Net millions per market and stored fiscal year."""
    return w.groupBy("market", "fiscal_year").agg(
        millions(F.sum("net_sales")).alias("net_sales_mln")
    )


def forecast_market_net_sales(w: DataFrame) -> DataFrame:
    """Least-squares linear trend of each market's yearly net millions, extended one year.

    The slope and intercept are SQL aggregates (``regr_slope``,
    ``regr_intercept``) over the market's (year, millions) points, so the fit
    is one grouped aggregate. A market with a single year forecasts its last
    value. Years that are still running are left out by passing a waterfall
    without them, see ``last_complete_year``.
    """
    yearly = yearly_market_net_sales(w).withColumn("__y", F.col("net_sales_mln").cast("double"))
    fit = yearly.groupBy("market").agg(
        F.count(F.lit(1)).cast("int").alias("years_used"),
        F.max("fiscal_year").alias("last_fiscal_year"),
        F.max_by("net_sales_mln", "fiscal_year").alias("last_net_sales_mln"),
        F.regr_slope("__y", F.col("fiscal_year").cast("double")).alias("trend_mln_per_year"),
        F.regr_intercept("__y", F.col("fiscal_year").cast("double")).alias("__intercept"),
    )
    target = F.col("last_fiscal_year") + 1
    trend = F.col("__intercept") + F.col("trend_mln_per_year") * target.cast("double")
    forecast = F.coalesce(trend, F.col("last_net_sales_mln").cast("double"))
    return fit.select(
        "market",
        "years_used",
        "last_fiscal_year",
        "last_net_sales_mln",
        target.alias("forecast_fiscal_year"),
        F.round(forecast, 2).cast("decimal(18,2)").alias("forecast_net_sales_mln"),
        "trend_mln_per_year",
    )
