import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom import payments
from ledgerloom.operators.contracts import (
    conform,
    enforce,
    error_fields,
    is_valid,
    split_valid,
)
from ledgerloom.operators.retention import RETENTION_SCHEMA
from ledgerloom.plans import model
from ledgerloom.sources import schemas

BASE_TX = {
    "id": "t1",
    "id2": "u1",
    "amount_src": "10.50",
    "amount_dst": None,
    "amount_src_usd": "1",
    "amount_dst_usd": "2.123456789",
    "asset_src": "COP",
    "asset_dst": "USDv",
    "created_at": dt.datetime(2020, 12, 1, 18, 30),
    "user_id": "w1",
}


def tx_frame(spark, rows):
    names = [f.name for f in schemas.TRANSACTIONS.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


@pytest.mark.parametrize(
    "change,valid",
    [
        ({}, True),
        ({"id": None}, False),
        ({"created_at": None}, False),
        ({"user_id": None}, False),
        ({"amount_src": "abc"}, False),
        ({"amount_src": "NaN"}, False),
        ({"amount_dst_usd": "1e40"}, False),
        ({"id": ""}, True),
    ],
)
def test_transaction_rules(spark, change, valid):
    df = tx_frame(spark, [{**BASE_TX, **change}])
    assert df.select(is_valid(df, payments.TRANSACTION_CHECKS)).first()[0] is valid


def test_transaction_errors_are_sorted_and_split_is_whole(spark):
    df = tx_frame(
        spark,
        [BASE_TX, {**BASE_TX, "user_id": None, "amount_src": "NaN"}, {**BASE_TX, "id": None}],
    )
    errs = [r[0] for r in df.select(error_fields(df, payments.TRANSACTION_CHECKS)).collect()]
    assert errs == [[], ["amount_src", "user_id"], ["id"]]
    valid, rejected = split_valid(df, payments.TRANSACTION_CHECKS)
    assert valid.count() + rejected.count() == df.count()


def test_transaction_type_is_partial_and_checked_when_present(spark):
    df = tx_frame(spark, [BASE_TX])
    assert df.select(is_valid(df, payments.TRANSACTIONS)).first()[0] is True
    typed = df.withColumn("transaction_type", F.lit("refund"))
    assert typed.select(is_valid(typed, payments.TRANSACTIONS)).first()[0] is False


def test_conform_keeps_time_of_day_and_drops_undeclared(spark):
    df = tx_frame(spark, [BASE_TX]).withColumn("extra", F.lit(1))
    out = conform(df, payments.TRANSACTIONS)
    assert "extra" not in out.columns
    assert out.columns == payments.TRANSACTIONS.names
    row = out.first()
    assert row["created_at"] == dt.datetime(2020, 12, 1, 18, 30)
    assert str(row["amount_src"]) == "10.500000000"
    assert row["transaction_type"] is None


def test_users_rules(spark):
    # Made-up user documents for the test.
    raw = spark.createDataFrame(
        [
            ("a", "Ana", "2020-01-01T10:00:00.000Z"),
            ("b", None, None),
            ("c", "Cruz", "0000-00-00"),
            ("d", "Dee", ""),
            ("e", "Eli", "2020-05-06"),
        ],
        "_id string, firstName string, createdAt string",
    )
    got = {r["id"]: r["valid"] for r in model.users_checked(raw).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False, "e": True}
    conformed = {r["id"]: r["created_at"] for r in model.users_conformed(raw).collect()}
    assert conformed["e"] == dt.datetime(2020, 5, 6)
    assert conformed["b"] is None


def test_remittance_rules(spark):
    names = [f.name for f in schemas.REMITTANCES.fields]

    def rem(**kw):
        base = {"id": 42, "receipt_times": 2, "created_via_app_version": 0, "v": "1", "v1": "1"}
        base.update(kw)
        return tuple(base.get(n) for n in names)

    raw = spark.createDataFrame(
        [rem(), rem(id=0), rem(id=7, v=None), rem(id=8, v1=None), rem(id=9, btc_sell=None)],
        schemas.REMITTANCES,
    )
    checked = model.remittances_checked(raw).collect()
    assert [r["valid"] for r in checked] == [True, False, False, False, True]
    first = checked[0]
    assert (first["id"], first["receipt_times"], first["created_via_app_version"]) == ("42", "2", None)


def test_enforce_fails_on_null_and_overflow(spark):
    ok = spark.createDataFrame(
        [(dt.date(2020, 1, 2), 1, 2, 3, 0.5)],
        "date date, new_users bigint, total_users bigint, prev_total_users bigint, retention_rate double",
    )
    out = enforce(ok, RETENTION_SCHEMA)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "date",
        "int",
        "int",
        "int",
        "decimal(38,9)",
    ]
    assert out.count() == 1
    null = ok.withColumn("new_users", F.lit(None).cast("bigint"))
    with pytest.raises(PySparkException):
        enforce(null, RETENTION_SCHEMA).collect()
    big = ok.withColumn("total_users", F.lit(2**31).cast("bigint"))
    with pytest.raises(PySparkException):
        enforce(big, RETENTION_SCHEMA).collect()
