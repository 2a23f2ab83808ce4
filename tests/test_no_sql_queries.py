"""Queries whose result SQL cannot state exactly, checked against brute force.

Approximate aggregates are held to their error bounds against exact DuckDB
answers; the load job's counts are recomputed row by row; the report pack,
segments, forecast and SQL views are compared with direct computations; the
corrections stream is stopped and restarted part way and must end where a
batch merge ends.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir, duckdb_rows
from grossnet.operators import approximate, forecast, waterfall
from grossnet.plans import corrections, loading, report_pack, sql_views, standard_sql
from grossnet.sources.model import KEYS, MEASURES, MODEL_TABLES, load_model, load_restatements
from grossnet.streaming import restatements as streams


def table_sets() -> list[str]:
    root = os.environ.get("TEST_DATA_DIR")
    sets = ["sf0.01", "odd"]
    if root:
        return [s for s in sets if os.path.isdir(os.path.join(root, s))]
    return sets


@pytest.fixture(scope="module", params=table_sets())
def base(request):
    if request.param == "odd":
        root = os.environ.get("TEST_DATA_DIR")
        if not root:
            pytest.skip("TEST_DATA_DIR is not set")
        return os.path.join(root, "odd")
    return data_dir(request.param)


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


FY = "CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)"


def test_approx_distinct_customers_within_bound(spark, base):
    got = {
        (r.market, r.fiscal_year): r.customers
        for r in approximate.approx_distinct_customers_by_market(load_model(spark, base)).collect()
    }
    exact = dict(
        ((m, y), n)
        for m, y, n in duckdb_rows(
            base,
            f"SELECT c.market, {FY}, count(DISTINCT s.customer_code) FROM fact_sales_monthly s "
            "JOIN dim_customer c USING (customer_code) GROUP BY ALL",
        )
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_approx_quantiles_within_rank_bound(spark, base):
    got = {
        r.market: r
        for r in approximate.approx_quantity_quantiles_by_market(load_model(spark, base)).collect()
    }
    values = defaultdict(list)
    for market, q in duckdb_rows(
        base,
        "SELECT c.market, s.sold_quantity FROM fact_sales_monthly s "
        "JOIN dim_customer c USING (customer_code) WHERE s.sold_quantity IS NOT NULL",
    ):
        values[market].append(q)
    assert set(got) == set(values)
    for market, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[market]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            first = vs.index(v) + 1
            last = n - vs[::-1].index(v)
            assert first <= target + 0.01 * n and last >= target - 0.01 * n, (market, q)


def test_approx_top_products_within_bound(spark, base):
    got = {
        (r.fiscal_year, r.product_code): r.est_units
        for r in approximate.approx_top_products_by_units(load_model(spark, base)).collect()
    }
    units = {
        (y, p): int(u)
        for y, p, u in duckdb_rows(
            base,
            f"SELECT {FY}, product_code, sum(sold_quantity) FROM fact_sales_monthly s "
            "WHERE sold_quantity IS NOT NULL GROUP BY ALL",
        )
    }
    totals = defaultdict(int)
    for (y, _), u in units.items():
        totals[y] += u
    for (y, p), u in units.items():
        if u >= 0.01 * totals[y]:
            assert (y, p) in got, (y, p)
        if u < 0.009 * totals[y]:
            assert (y, p) not in got, (y, p)
    for (y, p), est in got.items():
        assert abs(est - units[(y, p)]) <= 0.001 * totals[y]


def test_load_sales_model_counts_and_outputs(spark, base):
    out = fresh("load")
    report = {r.table_name: r for r in loading.load_sales_model(spark, base, out).collect()}
    assert set(report) == set(MODEL_TABLES)
    for name in MODEL_TABLES:
        keys, measures = KEYS[name], MEASURES[name]
        null_check = " OR ".join(f"{c} IS NULL" for c in (*keys, *measures))
        [(read, distinct, bad)] = duckdb_rows(
            base,
            f"""
            WITH d AS (SELECT DISTINCT * FROM {name}),
                 k AS (SELECT *, count(*) OVER (PARTITION BY {", ".join(keys)}) AS versions FROM d)
            SELECT (SELECT count(*) FROM {name}), (SELECT count(*) FROM d),
                   (SELECT count(*) FROM k WHERE {null_check} OR versions > 1)
            """,
        )
        r = report[name]
        assert (r.rows_read, r.duplicates_dropped, r.rows_quarantined) == (read, read - distinct, bad)
        assert r.rows_read == r.duplicates_dropped + r.rows_quarantined + r.rows_written
        clean = spark.read.parquet(f"{out}/clean/{name}")
        assert clean.count() == r.rows_written
        assert clean.groupBy(*keys).count().where("count > 1").count() == 0
        bad_rows = spark.read.parquet(f"{out}/quarantine/{name}")
        assert bad_rows.where(F.col("reason").isNull()).count() == 0
        assert bad_rows.count() == r.rows_quarantined


def test_load_sales_model_fails_on_missing_column(spark):
    folder = fresh("missing-column")
    # Made-up rows for the test: a customer master without its market column.
    spark.createDataFrame([(1, "A")], "customer_code long, customer string").write.parquet(
        f"{folder}/dim_customer.parquet"
    )
    with pytest.raises(ValueError, match="market"):
        loading.load_sales_model(spark, folder, fresh("missing-out"))


def test_finance_report_pack_equals_direct_reports(spark, base):
    m = load_model(spark, base)
    out = fresh("pack")
    index = {r.report: r for r in report_pack.finance_report_pack(spark, m, 2021, out).collect()}
    # The pack covers one fiscal year, so every report in it sees that year's waterfall.
    w = waterfall.waterfall(m, 2021)
    reports = report_pack.pack_reports(2021, 5)
    assert set(index) == set(reports)
    for name, report in reports.items():
        written = spark.read.parquet(index[name].path).collect()
        direct = report(w).collect()
        assert index[name].rows == len(direct)
        assert not diff(written, direct), name


def test_forecast_matches_least_squares(spark, base):
    w = waterfall.waterfall(load_model(spark, base))
    got = {r.market: r for r in forecast.forecast_market_net_sales(w).collect()}
    history = defaultdict(dict)
    for r in forecast.yearly_market_net_sales(w).collect():
        history[r.market][r.fiscal_year] = float(r.net_sales_mln)
    assert set(got) == set(history)
    for market, points in history.items():
        years = sorted(points)
        r = got[market]
        assert (r.years_used, r.last_fiscal_year, r.forecast_fiscal_year) == (
            len(years),
            years[-1],
            years[-1] + 1,
        )
        if len(years) == 1:
            expected = points[years[0]]
        else:
            slope, intercept = np.polyfit(years, [points[y] for y in years], 1)
            expected = intercept + slope * (years[-1] + 1)
        assert abs(float(r.forecast_net_sales_mln) - expected) <= 0.01 + 1e-9 * abs(expected)


def test_sql_views_equal_reference(spark, base):
    sql_views.register_sql_views(spark, load_model(spark, base))
    rows = spark.sql("SELECT * FROM net_sales").collect()
    assert not diff(rows, duckdb_rows(base, standard_sql.NET_SALES_SQL))


def test_stream_survives_restart(spark):
    """Stop after the first delivered file, restart with two more: same result as one batch merge."""
    base = data_dir("sf0.001")
    changes = load_restatements(spark, base)
    bounds = changes.agg(F.percentile_approx("change_id", [0.33, 0.66]).alias("b")).first().b
    parts = [
        F.col("change_id") <= bounds[0],
        (F.col("change_id") > bounds[0]) & (F.col("change_id") <= bounds[1]),
        F.col("change_id") > bounds[1],
    ]
    feed, staging = fresh("feed"), fresh("staging")
    delivered = []
    for i, cond in enumerate(parts):
        changes.where(cond).coalesce(1).write.parquet(f"{staging}/{i}")
        [name] = [f for f in os.listdir(f"{staging}/{i}") if f.endswith(".parquet")]
        delivered.append((f"{staging}/{i}/{name}", f"{feed}/changes_{i}.parquet"))
    state = fresh("stream-state")
    os.rename(*delivered[0])
    streams.run_restatement_stream(spark, feed, state, files_per_batch=1)
    for src, dst in delivered[1:]:
        os.rename(src, dst)
    streams.run_restatement_stream(spark, feed, state, files_per_batch=1)
    assert len(os.listdir(f"{state}/{streams.WINNERS}/batches")) == 3
    sales = load_model(spark, base).sales
    streamed = streams.corrected_sales(spark, sales, state).collect()
    out = fresh("batch")
    corrections.write_corrected_sales(sales, changes, out)
    assert not diff(streamed, corrections.read_corrected_sales(spark, out).collect())
