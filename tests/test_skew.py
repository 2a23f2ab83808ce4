"""The largest customer's partition is split where masters are too large to broadcast."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from grossnet.operators import quality
from grossnet.sources.model import SCHEMAS, SalesModel

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_limits(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_dropped_sales_split_a_hot_customer(spark, small_limits, tmp_path):
    empty = lambda name: spark.createDataFrame([], SCHEMAS[name])
    rows = spark.range(60_000).select(
        F.date_add(F.lit(date(2020, 9, 1)), (F.col("id") % 300).cast("int")).alias("date"),
        F.concat(F.lit("P"), F.col("id") % 997).alias("product_code"),
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).cast("long").alias("customer_code"),
        F.col("id").alias("sold_quantity"),
        F.lit(2021).alias("fiscal_year"),
    )
    prices = rows.select("product_code", "fiscal_year", F.lit(1).cast("decimal(15,4)").alias("gross_price")).distinct()
    rates = rows.select("customer_code", "fiscal_year", F.lit(0).cast("decimal(5,4)").alias("pre_invoice_discount_pct")).distinct()
    products = rows.select("product_code").distinct()
    tables = [empty("dim_customer"), products, rows, prices, rates, empty("fact_post_invoice_deductions")]
    for k, table in enumerate(tables):
        table.write.parquet(f"{tmp_path}/{k}")
    m = SalesModel(*[spark.read.parquet(f"{tmp_path}/{k}") for k in range(len(tables))])
    dropped = quality.dropped_sales(m)
    assert [tuple(r) for r in dropped.groupBy("reason").count().collect()] == [("unknown_customer", 60_000)]
    dropped.collect()
    assert re.search(r"SortMergeJoin\(skew=true\) \[customer_code", dropped._jdf.queryExecution().executedPlan().toString())


def test_repeated_sales_are_counted_without_a_table_of_all_rows(spark):
    rows = spark.createDataFrame([(date(2021, 1, 1), "p", 1, 5, 2021)] * 2 + [(None, None, None, None, None)] * 3, SCHEMAS["fact_sales_monthly"])
    repeated = quality.duplicate_sales_rows(SalesModel(rows, rows, rows, rows, rows, rows))
    assert sorted(r.copies for r in repeated.collect()) == [2, 3]
    plan = repeated._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan[plan.index("Window") :]
