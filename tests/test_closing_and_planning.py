"""Month closing, price effects and the budget: stored tables, brute force over dummies, and repeating histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest

from compare import diff
from fixture import golden_model
from grossnet.operators.price_effect import price_effect_on_units
from grossnet.operators.revisions import net_sales_revision_history
from grossnet.plans import budget, month_close
from grossnet.sources.model import SCHEMAS, SalesModel, model_from_tables

UTC = dt.timezone.utc
SEPTEMBER, AUGUST = dt.date(2020, 9, 1), dt.date(2021, 8, 1)


def frames(spark, **rows) -> SalesModel:
    """A model of the given rows; tables without rows are empty."""
    names = [n for n in SCHEMAS if n.startswith(("dim_customer", "dim_product", "fact_")) and n not in ("dim_customer_history", "fact_invoices", "fact_exchange_rates")]
    return model_from_tables({n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in names})


def corrections(spark, *rows):
    """Made-up corrections: (id, date, customer, product, quantity, op, changed_at)."""
    return spark.createDataFrame([(*r, "feed") for r in rows], SCHEMAS["sales_restatements"])


def test_closing_again_replaces_only_that_month(spark, tmp_path):
    m = golden_model(spark)
    changes = corrections(
        spark,
        (1, SEPTEMBER, 1, "P1", 5, " u", dt.datetime(2020, 10, 1, tzinfo=UTC)),
        (2, SEPTEMBER, 2, "P1", None, "D", dt.datetime(2020, 10, 9, tzinfo=UTC)),
        (3, SEPTEMBER, 1, "P1", None, "U", dt.datetime(2020, 10, 2, tzinfo=UTC)),
    )
    billed = [(1, dt.date(2020, 9, 30), 1, "USD", [("P1", 5), None]), (2, dt.date(2020, 9, 2), 99, "USD", None)]
    billed = spark.createDataFrame(billed, SCHEMAS["fact_invoices"])
    close = lambda month, at: month_close.close_sales_month(spark, m, changes, billed, month, at, str(tmp_path))
    read = lambda table, month: spark.read.parquet(month_close.month_folder(str(tmp_path), table, month))

    august = close(AUGUST, dt.datetime(2021, 10, 1, tzinfo=UTC)).collect()
    assert [r.dropped_sales for r in august] == [2]
    early = dt.datetime(2020, 10, 9, tzinfo=UTC)
    first = close(SEPTEMBER, early).collect()
    # 5 * 10.005 rounds to 50.03, less 25 % to 37.52, less 12.5 % to 32.83.
    assert {(r.market, r.units, r.invoiced_units, r.dropped_sales) for r in first} == {("India", 300006, 5, 0), (None, 0, 0, 0)}
    assert {(r.sold_quantity, r.net_sales) for r in read("net_sales", SEPTEMBER).where("product_code = 'P1' AND customer_code = 1").collect()} == {(5, D("32.83"))}
    assert [(r.change_id, r.invalid_reason) for r in read("quarantine", SEPTEMBER).collect()] == [(3, "upsert_without_quantity")]
    assert {(r.customer_code, r.product_code, r.difference) for r in read("differences", SEPTEMBER).collect()} == {(1, "P2", -200000), (2, "P1", -100001)}

    assert not diff(close(SEPTEMBER, early).collect(), first)
    later = close(SEPTEMBER, dt.datetime(2020, 10, 10, tzinfo=UTC)).collect()
    assert {(r.market, r.units) for r in later} == {("India", 200005), (None, 0)}
    assert read("net_sales", SEPTEMBER).count() == 2
    assert not diff(read("figures", AUGUST).collect(), august)


def test_closing_needs_a_month_and_a_time_zone(spark, tmp_path):
    m = golden_model(spark)
    for month, at in ((dt.date(2020, 9, 2), dt.datetime(2020, 10, 1, tzinfo=UTC)), (SEPTEMBER, dt.datetime(2020, 10, 1))):
        with pytest.raises(ValueError):
            month_close.close_sales_month(spark, m, None, None, month, at, str(tmp_path))


def test_revisions_of_a_month(spark):
    m = frames(
        spark,
        dim_customer=[(1, "Acme", None, None, "India", None)],
        dim_product=[("P", "D", "S", "C", "P", "V")],
        fact_sales_monthly=[(SEPTEMBER, "P", 1, 10, 2021)] * 2,
        fact_gross_price=[("P", 2021, D("1.0000"))],
        fact_pre_invoice_deductions=[(1, 2021, D("0"))],
        fact_post_invoice_deductions=[(1, "P", SEPTEMBER, D("0"), D("0"))],
    )
    at = lambda *when: dt.datetime(*when, tzinfo=UTC)
    changes = corrections(
        spark,
        (1, SEPTEMBER, 1, "P", 11, "U", at(2020, 9, 30, 23, 59)),  # before the first report
        (2, SEPTEMBER, 1, "P", 12, "U", at(2020, 10, 1)),  # at midnight, so the next report shows it
        (3, SEPTEMBER, 1, "P", 13, "U", at(2020, 11, 3)),  # replaced within the month
        (4, SEPTEMBER, 1, "P", None, "D", at(2020, 11, 4)),
        (5, SEPTEMBER, 1, "P", 12, "U", at(2021, 1, 4)),
        (6, SEPTEMBER, 1, "P", 12, "U", at(2021, 3, 4)),  # changes nothing
        (7, dt.date(2020, 12, 5), 1, "P", None, "D", at(2021, 1, 4)),  # a month without sales
    )
    found = net_sales_revision_history(m, changes.union(changes)).collect()
    day = lambda month, year=2020: dt.date(year, month, 1)
    assert {tuple(r) for r in found} == {
        (SEPTEMBER, day(10), D(11), None),
        (SEPTEMBER, day(11), D(12), D(1)),
        (SEPTEMBER, day(12), D(0), D(-12)),
        (SEPTEMBER, day(2, 2021), D(12), D(12)),
        (day(12), day(1, 2021), D(0), None),
    }


def test_price_effect_equals_regression_on_dummies(spark):
    """Made-up sales with an effect of -1.5 and gaps, against least squares with a column for every constant."""
    rng = np.random.default_rng(7)
    customers, products, years = range(1, 9), [f"P{k}" for k in range(6)], range(2019, 2023)
    prices = {(p, y): D(int(rng.integers(10_000, 90_000))).scaleb(-4) for p in products for y in years}
    rates = {(c, y): D(int(rng.integers(0, 4000))).scaleb(-4) for c in customers for y in years}
    sales, rows = [], []
    for c in customers:
        for p in products:
            for y in years:
                for month in (1, 4, 7):
                    if rng.random() < 0.8:
                        price = float(prices[p, y] * (1 - rates[c, y]))
                        units = int(np.exp(9 + 0.1 * c + 0.02 * month * y % 3 + rng.normal(0, 0.2)) * price**-1.5) + 1
                        sales.append((dt.date(y, month, 1), p, c, units, y))
                        rows.append(((c, p), (y, month), c, np.log(price), np.log(units)))
    m = frames(
        spark,
        dim_product=[(p, "D", "S", "C", p, "V") for p in products] + [("Q", "D", "flat", "C", "Q", "V")],
        fact_sales_monthly=sales + sales[:5] + [(dt.date(2021, k, 1), "Q", 1, k, 2021) for k in (1, 2, 3)] + [(dt.date(2021, 4, 1), "Q", 1, 0, 2021)],
        fact_gross_price=[(p, y, v) for (p, y), v in prices.items()] + [("Q", 2021, D(3))],
        fact_pre_invoice_deductions=[(c, y, v) for (c, y), v in rates.items()],
    )
    found = {r.segment: r for r in price_effect_on_units(m).collect()}

    pairs, months, who, x, y = map(list, zip(*rows))
    dummies = np.hstack([np.array([[float(a == b) for b in sorted(set(column))] for a in column]) for column in (pairs, months)])
    rest = lambda v: np.array(v) - dummies @ np.linalg.lstsq(dummies, np.array(v), rcond=None)[0]
    x, y = rest(x), rest(y)
    effect = x @ y / (x @ x)
    scores = [sum((x * (y - effect * x))[np.array(who) == c]) for c in customers]
    assert found["S"].sales == len(sales)
    assert found["S"].price_effect == pytest.approx(effect, rel=1e-9) and abs(effect + 1.5) < 0.1
    assert found["S"].std_error == pytest.approx(np.sqrt(np.sum(np.square(scores))) / (x @ x), rel=1e-9)
    assert tuple(found["flat"]) == ("flat", 3, None, None)


def test_budget_repeats_a_repeating_year(spark, tmp_path):
    """Made-up units that repeat every year for one product, and have one year only for another."""
    units = {9: 120, 12: 7, 3: 0, 8: 31}
    start = lambda year, month: dt.date(year - (month >= 9), month, 1)
    sales = [(start(y, k), "P", 1, n, y) for y in (2020, 2021, 2022) for k, n in units.items()] + [(start(2022, 1), "new", 1, 9, 2022), (start(2022, 1), "gone", 1, 9, 2022)]
    m = frames(
        spark,
        dim_customer=[(1, "Acme", None, None, None, None)],
        dim_product=[(p, "D", "S", "C", p, "V") for p in ("P", "new", "gone")],
        fact_sales_monthly=sales + sales[:3],
        fact_gross_price=[(p, y, D("1.5050")) for p in ("P", "new") for y in range(2020, 2024)] + [("gone", 2022, D(1))],
        fact_pre_invoice_deductions=[(1, y, D("0.5")) for y in range(2020, 2024)],
        fact_post_invoice_deductions=[(1, p, d, D("0"), D("0")) for d, p, *_ in sales],
    )
    found = budget.budget_next_fiscal_year(spark, m, 2023, str(tmp_path)).collect()
    planned = {(r.product_code, r.month): r for r in found}
    assert len(found) == len(planned) == 24 and {r.market for r in found} == {None}
    for month in range(1, 13):
        assert planned["P", start(2023, month)].units == units.get(month, 0)
        assert planned["new", start(2023, month)].units == (9 if month == 1 else 0)
    new = planned["new", start(2023, 1)]
    # 9 * 1.505 rounds to 13.55; half of it, 6.775, rounded to 6.78 the year before.
    assert (new.gross_sales, new.net_sales) == (D("13.55"), D("6.78"))
    assert {r.error for r in spark.read.parquet(f"{tmp_path}/errors").collect()} == {0.0}


def test_forecast_error_prefers_the_recent_year(spark):
    """Made-up units that double every year are forecast best by the latest one."""
    history = spark.createDataFrame([([10, 20, 40, 80],), ([5],)], "units array<long>")
    errors = {r.share: r.missed_units for r in budget.forecast_errors(history).collect()}
    assert min(errors, key=errors.get) == 1.0 and errors[1.0] == 40
