"""Year-over-year changes of the yearly rate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.functions.measures import growth_percent
from grossnet.sources.model import SalesModel


def _previous_year(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``__prev``: ``value`` of the same key for exactly ``fiscal_year - 1``, else null."""
    w = Window.partitionBy(key).orderBy("fiscal_year")
    before = F.lag(F.struct(F.col("fiscal_year").alias("y"), F.col(value).alias("v"))).over(w)
    return df.withColumn("__before", before).withColumn(
        "__prev",
        F.when(F.col("__before.y") == F.col("fiscal_year") - 1, F.col("__before.v")),
    )


def price_change_by_product(m: SalesModel) -> DataFrame:
    """Each product's list price against the previous fiscal year's, and the change in percent."""
    prices = _previous_year(m.prices.distinct(), "product_code", "gross_price")
    return prices.select(
        "product_code",
        "fiscal_year",
        "gross_price",
        F.col("__prev").alias("prev_gross_price"),
        growth_percent(F.col("gross_price"), F.col("__prev"), scale=4).alias("change_pct"),
    )


def discount_change_by_customer(m: SalesModel) -> DataFrame:
    """Each customer's pre-invoice rate against the previous fiscal year's, in rate points."""
    rates = _previous_year(m.pre_deductions.distinct(), "customer_code", "pre_invoice_discount_pct")
    return rates.select(
        "customer_code",
        "fiscal_year",
        "pre_invoice_discount_pct",
        F.col("__prev").alias("prev_discount_pct"),
        (F.col("pre_invoice_discount_pct") - F.col("__prev")).cast("decimal(6,4)").alias("change"),
    )
