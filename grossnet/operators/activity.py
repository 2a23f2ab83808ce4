"""Customer activity over raw monthly sales: who is active, new or lapsed each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.sources.model import SalesModel


def new_and_lost_customers(m: SalesModel) -> DataFrame:
    """Per market and derived fiscal year: active, newly active and lapsed customer codes.

    A code is active in a (market, year) when it has a sale there with a
    positive quantity. Sales are reduced to one row per code and year before the
    market is joined. Each active (market, year, code) is emitted twice, once
    as "active now" and once, shifted a year on, as "active the year before";
    one aggregate then sets both flags per (market, year, code) and a second
    counts them. Both aggregates combine map-side, so no join of the activity
    sets and no skewed task is needed. Years run over the span of derived years
    present in the joined sales.
    """
    per_year = (
        m.sales.select("customer_code", fiscal_year("date").alias("fiscal_year"), "sold_quantity")
        .groupBy("customer_code", "fiscal_year")
        .agg(F.coalesce(F.max("sold_quantity") > 0, F.lit(False)).alias("active"))
    )
    joined = per_year.join(m.customers.select("customer_code", "market"), "customer_code")
    span = Window.partitionBy()
    spanned = joined.groupBy("market", "fiscal_year").agg(F.lit(1).alias("seen")).select(
        F.min("fiscal_year").over(span).alias("first_year"), F.max("fiscal_year").over(span).alias("last_year")
    )
    years = spanned.distinct()
    emitted = F.array(
        F.struct(F.col("fiscal_year"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct((F.col("fiscal_year") + 1).alias("fiscal_year"), F.lit(0).alias("now"), F.lit(1).alias("before")),
    )
    flags = (
        joined.where("active")
        .select("market", "customer_code", F.inline(emitted))
        .groupBy("market", "fiscal_year", "customer_code")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .join(F.broadcast(years), F.col("fiscal_year").between(F.col("first_year"), F.col("last_year")))
    )
    counts = flags.groupBy("market", "fiscal_year").agg(
        F.sum("now").cast("long").alias("active_customers"),
        F.sum(F.when((F.col("now") == 1) & (F.col("before") == 0), 1).otherwise(0))
        .cast("long")
        .alias("new_customers"),
        F.sum(F.when((F.col("now") == 0) & (F.col("before") == 1), 1).otherwise(0))
        .cast("long")
        .alias("lost_customers"),
    )
    return counts.where((F.col("active_customers") > 0) | (F.col("lost_customers") > 0))
