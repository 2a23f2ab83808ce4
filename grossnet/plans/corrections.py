"""Corrections job: merge the feed into monthly sales and store the corrected table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grossnet.operators.restatements import apply_sales_restatements, invalid_changes
from grossnet.sources.model import SCHEMAS

SALES_COLUMNS = SCHEMAS["fact_sales_monthly"].fieldNames()


def write_corrected_sales(sales: DataFrame, changes: DataFrame, out: str) -> None:
    """Write corrected sales to ``<out>/sales`` (by fiscal year) and rejected changes to ``<out>/quarantine``.

    Applying the same changes to the corrected table again yields the same
    table, so a rerun after a partial failure is safe.
    """
    invalid_changes(changes).write.mode("overwrite").parquet(f"{out}/quarantine")
    apply_sales_restatements(sales, changes).write.mode("overwrite").partitionBy(
        "fiscal_year"
    ).parquet(f"{out}/sales")


def read_corrected_sales(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["fact_sales_monthly"]).parquet(f"{out}/sales").select(
        *SALES_COLUMNS
    )
