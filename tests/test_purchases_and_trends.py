"""Adoption sequences, suggestions and trend breaks against brute force; streams of invoices and sales with stops and late files."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from compare import diff
from conftest import data_dir, duckdb_rows
from grossnet.operators import trends
from grossnet.plans import standard_sql
from grossnet.sources.model import SCHEMAS, load_table, model_from_tables
from grossnet.streaming import buying_periods, month_log, overdue


def small_model(spark, sales, customers, products):
    """A model with (date, product_code, customer_code, quantity) as sales; products map codes to names. All made up."""
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    tables["fact_sales_monthly"] = spark.createDataFrame([(d, p, c, q, None) for d, p, c, q in sales], SCHEMAS["fact_sales_monthly"])
    tables["dim_customer"] = spark.createDataFrame([(c, "name", None, None, None, None) for c in customers], SCHEMAS["dim_customer"])
    tables["dim_product"] = spark.createDataFrame([(p, "d", "s", None, name, None) for p, name in products.items()], SCHEMAS["dim_product"])
    return model_from_tables(tables)


def plain_phases(times, values, least, gain):
    """The cheapest of all divisions, each line fitted by the textbook formulas."""

    def cost(a, b):
        t, v, n = times[a:b], values[a:b], b - a
        mean_t, mean_v = Fraction(sum(t), n), Fraction(sum(v), n)
        spread = sum((x - mean_t) ** 2 for x in t)
        slope = sum((x - mean_t) * (y - mean_v) for x, y in zip(t, v)) / spread if spread else Fraction(0)
        return sum((y - mean_v - slope * (x - mean_t)) ** 2 for x, y in zip(t, v)), slope

    n, options = len(times), []
    for count in range(n // least + 1):
        for breaks in itertools.combinations(range(1, n), count):
            edges = [0, *breaks, n]
            if not breaks or min(b - a for a, b in zip(edges, edges[1:])) >= least:
                total = sum(cost(a, b)[0] for a, b in zip(edges, edges[1:])) + count * gain * cost(0, n)[0]
                options.append((total, count, breaks))
    edges = [0, *min(options)[2], n]
    return [(a, b, cost(a, b)[1]) for a, b in zip(edges, edges[1:])]


def test_phases_equal_all_divisions():
    draw = random.Random(6)
    for turn in range(60):
        n = draw.randint(1, 12)
        times = sorted(draw.sample(range(20), n))
        values = [draw.choice((0, 5)) * t + draw.randint(0, turn % 4 * 5) for t in times]
        for least, gain in ((2, Fraction(5, 100)), (3, Fraction(1, 50))):
            assert trends.phases(times, values, least, gain) == plain_phases(times, values, least, gain)


def test_trend_breaks_of_a_bent_line(spark):
    rows = [("A", dt.date(2020 + k // 12, k % 12 + 1, d), 50.0 + (10.0 * k if k < 12 else 120.0 - 5 * (k - 12))) for k in range(24) for d in (1, 28)]
    rows += [(None, dt.date(2021, 3, 1), 7.0), ("B", dt.date(2021, 3, 1), None)]
    w = spark.createDataFrame(rows, "market string, date date, net_sales double").selectExpr("market", "date", "CAST(net_sales AS DECIMAL(18,2)) AS net_sales")
    found = sorted(map(tuple, trends.market_trend_breaks(w).collect()), key=str)
    assert found == [("A", dt.date(2020, 1, 1), dt.date(2020, 12, 1), 20.0), ("A", dt.date(2021, 1, 1), dt.date(2021, 12, 1), -10.0), (None, dt.date(2021, 3, 1), dt.date(2021, 3, 1), 0.0)]


@pytest.fixture
def feeds(spark, tmp_path):
    """The invoices and sales of the smallest tables, delivered in several files in no order, some rows twice."""

    def deliver(name, turn):
        rows = load_table(spark, data_dir("sf0.001"), name)
        part = rows.where(f"pmod(hash(*), 3) = {turn} OR pmod(hash(*), 50) = 7") if name == "fact_sales_monthly" else rows.where(f"pmod(invoice_id, 3) = {turn} OR pmod(invoice_id, 50) = 7")
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    return deliver, {n: f"{tmp_path}/{n}" for n in ("fact_sales_monthly", "fact_invoices")}


def test_alerts_survive_stops_and_late_invoices(spark, feeds, tmp_path, monkeypatch):
    monkeypatch.setattr(month_log, "EVERY", 2)
    deliver, folder = feeds
    counts = []
    for turn in range(3):
        deliver("fact_invoices", turn)
        deliver("fact_sales_monthly", 2 - turn)
        overdue.run_overdue_alerts(spark, folder["fact_sales_monthly"], folder["fact_invoices"], f"{tmp_path}/state", files_per_batch=1)
        counts.append(overdue.read_overdue_alerts(spark, f"{tmp_path}/state").count())
    want = duckdb_rows(data_dir("sf0.001"), standard_sql.STREAM_OVERDUE_INVOICE_ALERTS_SQL)
    assert not diff(overdue.read_overdue_alerts(spark, f"{tmp_path}/state").collect(), want)
    assert len(want) > 0 and max(counts) > len(want)  # late invoices withdrew alerts


def test_buying_periods_survive_stops(spark, feeds, tmp_path, monkeypatch):
    monkeypatch.setattr(month_log, "EVERY", 2)
    deliver, folder = feeds
    for turn in range(3):
        deliver("fact_invoices", turn)
        buying_periods.run_buying_periods(spark, folder["fact_invoices"], f"{tmp_path}/state", files_per_batch=1)
    want = duckdb_rows(data_dir("sf0.001"), standard_sql.STREAM_BUYING_PERIODS_SQL)
    assert not diff(buying_periods.read_buying_periods(spark, f"{tmp_path}/state").collect(), want)


def test_a_replayed_batch_replaces_what_it_logged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(month_log, "EVERY", 2)
    total = lambda rows: rows.groupBy("month").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").select("n", "month")
    log = month_log.MonthLog(spark, str(tmp_path / "log"), "n long", total)
    months = [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    for batch in (0, 1, 1, 2, 3, 3, 4):  # two batches come again after a stop
        assert set(log.add(spark.createDataFrame([(10**batch, m) for m in months], "n long, month date"), batch)) == set(months)
    assert Counter(map(tuple, total(log.read()).collect())) == Counter((11111, m) for m in months)
    assert [tuple(r) for r in total(log.read(months[:1])).collect()] == [(11111, months[0])]
