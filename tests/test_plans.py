"""Plan checks: no Python evaluation, pruned and filtered scans, single scans where intended."""

import contextlib
import io
import re

import pytest

from ledgerloom.plans import ingest, ledger, model, quality, retention

from conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        retention.retention_daily_documented,
        retention.retention_on_current_state,
        retention.approx_daily_active_users,
        ledger.enrich_transactions,
        ledger.enrich_remittances,
        quality.reject_counts,
        quality.transaction_validation_errors,
    ],
)
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_retention_reads_only_needed_columns_once(spark):
    src = model.Sources(spark, data_dir("sf0.01"))
    text = plan(retention.transaction_series(src))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "asset_src" in line]
    assert len(scans) == 1
    for unused in ("description", "contact_dst", "wallet_src", "order_id", "short_id"):
        assert unused not in scans[0]
    assert "IsNotNull(created_at)" in text


def test_owner_lookup_is_one_join(spark):
    src = model.Sources(spark, data_dir("sf0.01"))
    loaded = model.transactions_loaded(src)
    text = plan(loaded)
    joins = [line for line in text.splitlines() if re.match(r"^\(\d+\) \w*Join", line)]
    assert len(joins) == 1
    scans = [line for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 2


def test_ingest_write_schema(spark):
    checked = ingest.remittances_checked(model.Sources(spark, data_dir("sf0.01")))
    assert checked.columns == [*ingest.payments.REMITTANCES.names, "record_id", "fields"]


def test_a_load_reads_its_source_once(spark):
    src = model.Sources(spark, data_dir("sf0.01"))
    for checked, column in ((ingest.transactions_checked(src), "asset_src"), (ingest.remittances_checked(src), "btc_buy")):
        scans = [line for line in plan(checked).splitlines() if line.startswith("ReadSchema")]
        assert len([line for line in scans if column in line]) == 1


def test_remittance_roles_are_one_lookup_of_users(spark):
    text = plan(ingest.remittances_checked(model.Sources(spark, data_dir("sf0.01"))))
    assert len(re.findall(r"^\(\d+\) \w*Join", text, re.M)) == 2  # users, and the way back to the rows


def test_dates_and_totals_need_no_users(spark):
    for job in (retention.active_dates, retention.daily_totals, retention.previous_total_step):
        assert "Join" not in plan(job(spark, data_dir("sf0.01")))


def test_current_state_reads_what_activity_needs(spark):
    text = plan(retention.retention_on_current_state(spark, data_dir("sf0.01")))
    assert "description" not in text and "wallet_src" not in text
