"""Each job against its reference SQL, evaluated by DuckDB over the same tables."""

import pytest

from ledgerloom.plans import activity, ingest, retention
from ledgerloom.streaming import stream_ingest_transactions, stream_retention_daily

from conftest import data_dir, duck, rows

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(scale)


def test_approx_users_within_five_percent(spark):
    got = {(r["product"], r["date"]): r["approx_users"] for r in retention.approx_daily_active_users(spark, data_dir("sf0.01")).collect()}
    exact_sql = (
        retention.ALL_PRODUCTS_RETENTION_SQL.split("\nSELECT * FROM retention")[0]
        + "\nSELECT product, date, count(DISTINCT usr) FROM all_series WHERE usr IS NOT NULL GROUP BY ALL"
    )
    exact = {(p, d): n for p, d, n in duck("sf0.01").sql(exact_sql).fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_users_of_periods_are_within_five_percent(spark):
    got = {(r["product"], r["date"]): (r["week_users"], r["month_users"]) for r in activity.rolling_active_users(spark, data_dir("sf0.1")).collect()}
    exact = {(p, d): users for p, d, *users in duck("sf0.1").sql(activity.ROLLING_USERS_SQL).fetchall()}
    assert set(got) == set(exact)
    assert all(abs(a - b) <= 0.05 * b for k in exact for a, b in zip(got[k], exact[k], strict=True))


def test_rerun_keeps_one_load(spark):
    out = ingest.ingest_transactions_rerun(spark, data_dir("sf0.01")).collect()
    counts = {r["transaction_type"]: r["rows"] for r in out}
    expected = dict(
        duck("sf0.01").sql(ingest.INGEST_ALL_SOURCES_SQL).fetchall()
    )
    assert counts == {t: expected[t] for t in ("cash_in", "cash_out", "p2p")}
    assert len({r["load_date"] for r in out}) == 1


def test_views_over_warehouse(spark):
    out = {r["view_name"]: r["rows"] for r in ingest.sql_over_warehouse_views(spark, data_dir("sf0.01")).collect()}
    expected = dict(duck("sf0.01").sql(ingest.INGEST_ALL_SOURCES_SQL).fetchall())
    assert out == {
        "auth_users": expected["users"],
        "core_cash_in": expected["cash_in"],
        "core_cash_out": expected["cash_out"],
        "core_p2p": expected["p2p"],
        "remittances_movements": expected["remittances"],
    }
