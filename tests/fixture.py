"""A small hand-built sales model whose expected results are worked out by hand.

Thirteen sales exercise the year boundary, half cents at each rounding
stage, codes and variants that share a name, missing prices and deduction
rows, a badge exactly on its threshold, ties that appear only after rounding
to millions, and zero denominators. The names are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from grossnet.sources.model import SCHEMAS, SalesModel

CUSTOMERS = [
    (1, "Acme", "India", "APAC"),
    (2, "Acme", "India", "APAC"),
    (3, "Bolt", "India", "APAC"),
    (4, "Acme", "Japan", "APAC"),
    (5, "Cove", "Korea", "APAC"),
    (6, "Dune", "Nepal", "APAC"),
    (7, "Echo", "France", "EU"),
]

PRODUCTS = [
    ("P1", "Input", "Mouse", "Standard"),
    ("P2", "Input", "Mouse", "Plus"),
    ("P3", "Input", "Keyboard", "Standard"),
    ("P4", "Storage", "Drive", "Standard"),
    ("P5", "Storage", "Stick", "Standard"),
]

PRICES = [
    ("P1", 2019, D("10.0000")),
    ("P1", 2020, D("10.0000")),
    ("P1", 2021, D("10.0050")),
    ("P2", 2021, D("20.0000")),
    ("P3", 2021, D("5.0000")),
    ("P4", 2021, D("2.0000")),
]

PRE = [
    (1, 2020, D("0.20")),
    (1, 2021, D("0.25")),
    (2, 2021, D("0.10")),
    (3, 2021, D("0.20")),
    (4, 2021, D("0")),
    (5, 2021, D("0")),
    (6, 2021, D("0")),
    (7, 2019, D("0")),
    (7, 2021, D("0")),
]

# sale label: (date, customer, product, quantity, discounts_pct, other_deductions_pct)
# None for the rates means the sale has no post-invoice row.
SALES = {
    1: (dt.date(2020, 8, 1), 1, "P1", 100000, D("0.10"), D("0")),
    2: (dt.date(2020, 9, 1), 1, "P1", 3, D("0.10"), D("0.025")),
    3: (dt.date(2020, 9, 1), 1, "P2", 200000, D("0.10"), D("0.10")),
    4: (dt.date(2020, 9, 1), 2, "P1", 100001, D("0.05"), D("0.05")),
    5: (dt.date(2021, 8, 1), 3, "P3", 300004, D("0.10"), D("0")),
    6: (dt.date(2021, 8, 1), 3, "P4", 1000, None, None),
    7: (dt.date(2021, 8, 1), 3, "P5", 4398993, D("0"), D("0")),
    8: (dt.date(2021, 1, 1), 4, "P4", 5000000, D("0"), D("0")),
    9: (dt.date(2021, 1, 1), 5, "P4", 5001000, D("0"), D("0")),
    10: (dt.date(2021, 1, 1), 6, "P4", 502500, D("0"), D("0")),
    11: (dt.date(2019, 1, 1), 7, "P1", 10, D("0"), D("0")),
    12: (dt.date(2021, 1, 1), 7, "P4", 10, D("0"), D("0")),
    13: (dt.date(2020, 1, 1), 7, "P1", 10, D("0"), D("0")),
}


def _fy(d: dt.date) -> int:
    return d.year + (1 if d.month >= 9 else 0)


def golden_model(spark: SparkSession) -> SalesModel:
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return SalesModel(
        customers=frame(
            "dim_customer", [(c, n, "Store", "Retail", mk, r) for c, n, mk, r in CUSTOMERS]
        ),
        products=frame(
            "dim_product", [(p, d, "Hardware", "General", n, v) for p, d, n, v in PRODUCTS]
        ),
        sales=frame(
            "fact_sales_monthly",
            [(d, p, c, q, _fy(d)) for d, c, p, q, _, _ in SALES.values()],
        ),
        prices=frame("fact_gross_price", PRICES),
        pre_deductions=frame("fact_pre_invoice_deductions", PRE),
        post_deductions=frame(
            "fact_post_invoice_deductions",
            [(c, p, d, a, b) for d, c, p, _, a, b in SALES.values() if a is not None],
        ),
    )
