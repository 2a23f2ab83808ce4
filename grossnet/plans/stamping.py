"""Stamp job: recompute the stored fiscal year of every sale and store sales by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.sources.model import SCHEMAS

#: Folder in the stamped table with the counts of the run; Spark skips it when it reads the table.
REPORT = "_report"
SALES_COLUMNS = SCHEMAS["fact_sales_monthly"].fieldNames()


def stamp_fiscal_year(sales: DataFrame) -> DataFrame:
    """Sales with ``fiscal_year`` replaced by the fiscal year of ``date``; every row kept."""
    return sales.withColumn("fiscal_year", fiscal_year("date")).select(*SALES_COLUMNS)


def write_stamped_sales(sales: DataFrame, out: str) -> dict[str, int]:
    """Write stamped sales to ``out`` partitioned by fiscal year.

    Returns how many rows were written and how many stored years were null or
    changed, observed during the write. The same counts are stored beside the
    data, see ``read_stamp_report``.
    """
    obs = Observation("stamp_fiscal_year")
    derived = fiscal_year("date")
    stored = F.col("fiscal_year")
    (
        sales.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(stored.isNull(), 1).otherwise(0)).alias("null_years"),
            F.sum(F.when(stored.isNotNull() & (stored != derived), 1).otherwise(0)).alias(
                "changed_years"
            ),
        )
        .transform(stamp_fiscal_year)
        .write.mode("overwrite")
        .partitionBy("fiscal_year")
        .parquet(out)
    )
    counts = {k: int(v or 0) for k, v in obs.get.items()}
    report = sales.sparkSession.createDataFrame([counts], "rows long, null_years long, changed_years long")
    report.write.mode("overwrite").parquet(f"{out}/{REPORT}")
    return counts


def read_stamp_report(spark: SparkSession, out: str) -> DataFrame:
    """The stored counts of the run that wrote ``out``: rows, null_years, changed_years."""
    return spark.read.parquet(f"{out}/{REPORT}")


def read_stamped_sales(spark: SparkSession, out: str) -> DataFrame:
    """Read stamped sales back with the declared sales schema."""
    return spark.read.schema(SCHEMAS["fact_sales_monthly"]).parquet(out).select(*SALES_COLUMNS)
