"""Invoice reports, the invoice stream and the reports on what moved net sales, on hand-worked rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from fixture import golden_model
from grossnet.operators import impact, invoices, quality
from grossnet.sources.model import SCHEMAS
from grossnet.streaming import invoices as stream

# Made-up invoices: the second is delivered twice, and the fourth comes long after its month.
INVOICES = [
    (1, date(2021, 1, 5), 1, "USD", [("P", 5), ("P", 2), None, ("Q", None)]),
    (2, date(2021, 1, 31), 1, "USD", [("P", -7), (None, 9)]),
    (2, date(2021, 1, 31), 1, "USD", [("P", -7), (None, 9)]),
    (3, date(2021, 9, 1), 2, None, [("P", 4)]),
    (4, date(2021, 1, 2), 2, "EUR", [("P", 1)]),
    (5, date(2021, 2, 2), 2, "EUR", []),
]
MONTHLY = {
    (date(2021, 1, 1), "P", 1, 0, 2021),
    (date(2021, 1, 1), "Q", 1, None, 2021),
    (date(2021, 9, 1), "P", 2, 4, 2022),
    (date(2021, 1, 1), "P", 2, 1, 2021),
}


def test_invoice_stream_resumes_and_counts_once(spark, tmp_path):
    feed, state = f"{tmp_path}/feed", f"{tmp_path}/state"
    deliveries = [INVOICES[:2], INVOICES[2:4], INVOICES[4:], INVOICES[:1]]
    for rows in deliveries:
        spark.createDataFrame(rows, SCHEMAS["fact_invoices"]).coalesce(1).write.mode("append").parquet(feed)
        stream.run_invoice_stream(spark, feed, state, files_per_batch=1)
    found = [tuple(r) for r in stream.read_invoiced_sales(spark, state).collect()]
    assert len(found) == len(MONTHLY) and set(found) == MONTHLY


def test_reconciliation_leaves_out_months_without_invoices(spark):
    sales = [(date(2021, 1, 31), "P", 1, 3, 2021), (date(2021, 1, 1), "P", 2, 1, 2021), (date(2020, 12, 1), "P", 1, 8, 2021)]
    billed = spark.createDataFrame(INVOICES, SCHEMAS["fact_invoices"])
    rows = invoices.reconcile_invoices_with_sales(spark.createDataFrame(sales, SCHEMAS["fact_sales_monthly"]), billed)
    assert {tuple(r) for r in rows.collect()} == {
        (date(2021, 1, 1), 1, "P", 3, 0, -3),
        (date(2021, 9, 1), 2, "P", 0, 4, 4),
    }


def test_pairs_of_products(spark):
    baskets = [["a", "b", "b"], ["b2", "a", "c"], ["a"], ["c", "a", "gone"]]
    rows = [(k, date(2021, 1, 1), 1, None, [(p, 1) for p in basket] + [("c", 0)]) for k, basket in enumerate(baskets)]
    products = spark.createDataFrame([("a", "A"), ("b", "B"), ("b2", "B"), ("c", "C")], "product_code string, product string")
    found = invoices.products_invoiced_together(spark.createDataFrame(rows, SCHEMAS["fact_invoices"]), products, D("0.5"))
    assert {tuple(r) for r in found.collect()} == {("A", "B", 2, 1.0), ("A", "C", 2, 1.0)}


def test_bridge_splits_the_change(spark):
    w = [
        # Half the units at twice the price, and a smaller deduction.
        ("X", "kept", 2020, 10, D("100.00"), D("80.00")),
        ("X", "kept", 2021, 5, D("100.00"), D("90.00")),
        ("X", "lost", 2020, 1, D("10.00"), D("7.00")),
        ("X", "new", 2021, 1, D("10.00"), D("9.50")),
        ("X", "unpriced", 2021, 1, None, None),
        (None, "kept", 2021, 1, D("1.00"), D("1.00")),
    ]
    kind = "market string, product_code string, fiscal_year int, sold_quantity long, total_gross_price decimal(18,2), net_sales decimal(18,2)"
    rows = [tuple(r) for r in impact.net_sales_bridge(spark.createDataFrame(w, kind)).collect()]
    assert rows == [("X", 2021, D("87.00"), D("-40.00"), D("40.00"), D("10.00"), D("2.50"), D("99.50"))]


def test_corrections_change_only_their_market(spark):
    m = golden_model(spark)
    empty = spark.createDataFrame([], SCHEMAS["sales_restatements"])
    unchanged = impact.restatement_impact_on_net_sales(m, empty).collect()
    assert unchanged and all(r.change == 0 for r in unchanged)
    change = empty.union(spark.sql("SELECT 1L, DATE'2021-01-01', 4L, 'P4', NULL, 'd', TIMESTAMP'2021-03-01', 'made-up.csv'"))
    changed = [r for r in impact.restatement_impact_on_net_sales(m, change).collect() if r.change]
    assert [tuple(r) for r in changed] == [(2021, "Japan", D("10000000.00"), D("0.00"), D("-10000000.00"))]


def test_sales_before_the_first_assignment_have_no_market(spark):
    w = spark.createDataFrame(
        [(2021, 1, date(2021, m, 1), D("1.00")) for m in (1, 2, 3)], "fiscal_year int, customer_code long, date date, net_sales decimal(18,2)"
    )
    history = [(1, date(2021, 2, 1), None, "Old", "R"), (1, date(2021, 3, 1), None, "New", "R"), (1, date(2021, 3, 1), None, "New", "R")]
    found = impact.net_sales_by_market_at_sale(w, spark.createDataFrame(history, SCHEMAS["dim_customer_history"]))
    assert {tuple(r)[1:] for r in found.collect()} == {(None, None, D("1.00")), ("Old", "R", D("1.00")), ("New", "R", D("1.00"))}


def test_deduction_outliers_compare_with_the_median(spark):
    m = golden_model(spark)
    found = quality.deduction_outliers(m, factor=D("1.05")).select("customer_code", "product_code", "usual_rate", F.col("post_invoice_discounts"))
    # Customer 1 has rates of 0.125 and 0.2 in fiscal 2021, customer 3 has 0.1 and 0.
    assert {tuple(r) for r in found.collect()} == {(1, "P2", D("0.16250"), D("0.2000")), (3, "P3", D("0.05000"), D("0.1000"))}
