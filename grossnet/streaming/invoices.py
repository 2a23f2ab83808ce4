"""Monthly sales built from the invoice feed as a stream.

Every micro-batch adds up the units of its new invoices per month, customer and
product and logs them in a folder of its own, so a batch that is replayed after
a stop replaces what it wrote. The months it touches are then summed up again
from the log into the monthly sales table. Sums don't depend on order, so invoices may
come late, and no watermark drops any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.functions.fiscal import fiscal_year
from grossnet.operators.invoices import MONTH_KEY, invoice_lines
from grossnet.sources.model import SCHEMAS
from grossnet.streaming.month_log import MonthLog, replace_months
from grossnet.streaming.state import state_on_disk

_STORED = "product_code string, customer_code long, sold_quantity long, month date"


def units_per_month(lines: DataFrame) -> DataFrame:
    """Units per month, customer and product; null if all quantities are."""
    return lines.where(F.col("product_code").isNotNull()).groupBy(*MONTH_KEY).agg(F.sum("quantity").alias("quantity"))


def run_invoice_stream(spark: SparkSession, feed: str, state: str, files_per_batch: int | None = None) -> None:
    """Bring the monthly sales under ``state`` up to date with all invoices in ``feed``, and stop.

    A later run goes on after the last finished batch. The ids of all invoices are kept in
    state on disk, so an invoice that is delivered again, however late, adds nothing.
    """
    log = MonthLog(spark, f"{state}/log", "customer_code long, product_code string, quantity long", units_per_month)

    def write(batch: DataFrame, batch_id: int) -> None:
        months = log.add(units_per_month(invoice_lines(batch)), batch_id)
        if months:
            replace_months(units_per_month(log.read(months)).withColumnRenamed("quantity", "sold_quantity"), f"{state}/sales", months)

    reader = spark.readStream.schema(SCHEMAS["fact_invoices"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with state_on_disk(spark):
        (
            reader.parquet(feed)
            .dropDuplicates(["invoice_id"])
            .writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )


def read_invoiced_sales(spark: SparkSession, state: str) -> DataFrame:
    """The monthly sales table, with the columns of ``fact_sales_monthly``."""
    sales = spark.read.schema(_STORED).parquet(f"{state}/sales").withColumnRenamed("month", "date")
    return sales.withColumn("fiscal_year", fiscal_year("date")).select(*SCHEMAS["fact_sales_monthly"].fieldNames())
