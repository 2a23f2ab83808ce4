"""Shared fixtures: one local Spark session and DuckDB connections over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

MODEL_TABLES = (
    "dim_customer",
    "dim_product",
    "fact_sales_monthly",
    "fact_gross_price",
    "fact_pre_invoice_deductions",
    "fact_post_invoice_deductions",
    "sales_restatements",
    "dim_customer_history",
    "fact_invoices",
    "fact_exchange_rates",
)


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no test data at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("grossnet-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with each table of ``base`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in MODEL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()
