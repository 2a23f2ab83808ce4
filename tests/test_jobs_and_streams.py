"""Jobs that stop and resume, streams over feeds of several files, and reports called from SQL, on hand-built rows."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from compare import diff
from conftest import data_dir
from pyspark.sql import functions as F

from grossnet.functions.fiscal import last_complete_year
from grossnet.operators import rankings, reports, waterfall
from grossnet.plans import net_sales_table, sql_views, stamping, standard
from grossnet.sources.model import SCHEMAS, load_model
from grossnet.streaming import restatements as streams


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    """The sample tables, with the corrections feed as a folder of several files."""
    import duckdb

    source, out = data_dir("sf0.001"), tmp_path_factory.mktemp("tables")
    for name in os.listdir(source):
        if name != "sales_restatements.parquet":
            os.symlink(f"{source}/{name}", f"{out}/{name}")
    os.mkdir(f"{out}/sales_restatements.parquet")
    for k in range(3):
        duckdb.sql(
            f"COPY (SELECT * FROM '{source}/sales_restatements.parquet' WHERE change_id % 3 = {k}) "
            f"TO '{out}/sales_restatements.parquet/part-{k}.parquet' (FORMAT parquet)"
        )
    return str(out)


@pytest.mark.parametrize("name", ["stream_sales_restatements", "restatement_volume_by_week", "stream_corrected_units_by_market"])
def test_streams_read_a_feed_in_a_folder(spark, base, name):
    run = getattr(standard, name)
    assert not diff(run(spark, base).collect(), run(spark, data_dir("sf0.001")).collect())


# Made-up corrections: a sale appears in February and is deleted again in a later delivery.
FEED = [
    (1, date(2021, 2, 1), 1, "P", 7, "U", datetime(2021, 4, 1), "a"),
    (2, date(2021, 2, 1), 1, "P", None, "D", datetime(2021, 5, 1), "b"),
    (3, date(2021, 3, 1), 1, "P", 9, "U", datetime(2021, 5, 1), "b"),
]


def test_streams_resume_and_empty_months(spark, tmp_path):
    sales = spark.createDataFrame([(date(2021, 3, 31), "Q", 1, 5, 2021)], "date date, product_code string, customer_code long, sold_quantity long, fiscal_year int")
    customers = spark.createDataFrame([(1, "India")], "customer_code long, market string")
    changes = spark.createDataFrame([dict(zip(["change_id", "date", "customer_code", "product_code", "sold_quantity", "op", "changed_at", "source_file"], r)) for r in FEED], SCHEMAS["sales_restatements"])
    feed, units, weekly = f"{tmp_path}/feed", f"{tmp_path}/units", f"{tmp_path}/weekly"
    seen = []
    for file in ("a", "b"):
        changes.where(F.col("source_file") == file).coalesce(1).write.mode("append").parquet(feed)
        streams.run_corrected_units_stream(spark, sales, customers, feed, units)
        streams.run_weekly_volume_stream(spark, feed, weekly)
        seen.append({(r.month, r.sold_quantity) for r in streams.read_corrected_units(spark, units).collect()})
    assert seen == [{(date(2021, 2, 1), 7), (date(2021, 3, 1), 5)}, {(date(2021, 3, 1), 14)}]
    got = streams.read_weekly_volume(spark, weekly).collect()
    assert not diff(got, streams.weekly_volume(changes).collect())


def files(folder: str) -> set[str]:
    return {f for f in os.listdir(folder) if f.endswith(".parquet")}


def test_net_sales_resumes_where_it_stopped(spark, tmp_path, monkeypatch):
    base, table = data_dir("sf0.001"), f"{tmp_path}/net_sales"
    m, write = load_model(spark, base), net_sales_table._write_years
    calls = []

    def stop_in_second_year(frame, where):
        calls.append(where)
        if len(calls) == 2:
            raise InterruptedError
        return write(frame, where)

    monkeypatch.setattr(net_sales_table, "_write_years", stop_in_second_year)
    with pytest.raises(InterruptedError):
        net_sales_table.write_net_sales(spark, m, table, years_per_job=1)
    [first] = net_sales_table.finished_years(spark, table)
    before = files(f"{table}/fiscal_year={first}")
    monkeypatch.setattr(net_sales_table, "_write_years", write)
    monkeypatch.setattr(standard, "NET_SALES_TABLE", "spark.grossnet.testTable")
    spark.conf.set("spark.grossnet.testTable", table)
    got = standard.net_sales(spark, base).collect()
    assert files(f"{table}/fiscal_year={first}") == before
    assert not diff(got, waterfall.net_sales(m).collect())

    changed = spark.createDataFrame([(9, date(2021, 3, 1), -5, "none", 1, "U", datetime(2021, 5, 1), "a")], "change_id long, date date, customer_code long, product_code string, sold_quantity long, op string, changed_at timestamp, source_file string")
    assert net_sales_table.refresh_net_sales(spark, m, changed, table) == [2021]
    assert files(f"{table}/fiscal_year={first}") == before


def test_stamp_report_counts_years(spark, tmp_path):
    rows = [(date(2020, 9, 1), 2021), (date(2020, 9, 1), 2020), (date(2020, 8, 31), 2020), (date(2020, 8, 1), None)]
    sales = spark.createDataFrame([(d, "P", 1, 1, y) for d, y in rows], "date date, product_code string, customer_code long, sold_quantity long, fiscal_year int")
    stamping.write_stamped_sales(sales, f"{tmp_path}/sales")
    report = stamping.read_stamp_report(spark, f"{tmp_path}/sales").first()
    assert (report.rows, report.null_years, report.changed_years) == (4, 1, 1)
    assert stamping.read_stamped_sales(spark, f"{tmp_path}/sales").count() == 4


@pytest.mark.parametrize("last, year", [("2022-08-01", 2022), ("2022-07-31", 2021), ("2022-09-01", 2022), ("2021-12-01", 2021)])
def test_running_year_is_not_complete(spark, last, year):
    assert spark.sql(f"SELECT DATE'2019-01-01' AS date UNION ALL SELECT DATE'{last}'").select(last_complete_year()).first()[0] == year


def test_reports_called_from_sql(spark):
    m = load_model(spark, data_dir("sf0.01"))
    sql_views.register_sql_views(spark, m)
    w = waterfall.waterfall(m)
    pairs = {
        "get_top_n_market(2020, 3)": rankings.top_markets(w, 2020, 3),
        "get_top_n_customer_by_sales('india', 2021, 4)": rankings.top_customers(w, "india", 2021, 4),
        "get_top_n_product_by_sales('India', 2019, 2)": rankings.top_products(w, "India", 2019, 2),
        "get_market_badge('', 2021)": reports.market_badge(m, "", 2021),
        "get_market_badge('nowhere', 2021)": reports.market_badge(m, "nowhere", 2021),
        "get_monthly_gross_sales_for_customer('70100001, 2,70100002')": reports.monthly_gross_sales(m, "70100001, 2,70100002"),
    }
    for call, report in pairs.items():
        assert not diff(spark.sql(f"SELECT * FROM {call}").collect(), report.collect()), call
    assert standard.sql_callable_reports(spark, data_dir("sf0.01")).count() > 10
