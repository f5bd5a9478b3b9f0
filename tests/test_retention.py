import datetime as dt
from decimal import Decimal

from ledgerloom.operators.retention import AS_CODED, DOCUMENTED, retention

ROWS = [
    ("a", "2020-12-01 09:00:00"),
    ("a", "2020-12-01 18:00:00"),
    ("b", "2020-12-01 10:00:00"),
    ("a", "2020-12-02 08:00:00"),
    ("c", "2020-12-02 09:00:00"),
    ("c", "2020-12-02 23:59:59"),
    ("a", "2020-12-03 00:00:00"),
    ("b", "2020-12-03 12:00:00"),
    ("a", "2020-12-05 07:00:00"),
    ("d", "2020-12-05 08:00:00"),
    (None, "2020-12-05 09:00:00"),
    ("d", "2020-12-06 10:00:00"),
    ("e", None),
]


def activity(spark, rows=ROWS):
    parsed = [(u, dt.datetime.fromisoformat(t) if t else None) for u, t in rows]
    return spark.createDataFrame(parsed, "user_id string, created_at timestamp_ntz")


def series(df):
    return [
        (r["date"].isoformat(), r["new_users"], r["total_users"], r["prev_total_users"], r["retention_rate"])
        for r in df.orderBy("date").collect()
    ]


def test_as_coded_golden(spark):
    got = series(retention(activity(spark), "user_id", "created_at", mode=AS_CODED))
    assert got == [
        ("2020-12-02", 1, 3, 3, Decimal("0.666666667")),
        ("2020-12-03", 1, 2, 3, Decimal("0.333333333")),
        ("2020-12-05", 2, 3, 2, Decimal("0.500000000")),
        ("2020-12-06", 1, 1, 3, Decimal("0.000000000")),
    ]


def test_documented_golden(spark):
    got = series(retention(activity(spark), "user_id", "created_at", mode=DOCUMENTED))
    assert got == [
        ("2020-12-02", 1, 2, 2, Decimal("0.500000000")),
        ("2020-12-03", 0, 2, 2, Decimal("1.000000000")),
        ("2020-12-04", 0, 0, 2, Decimal("0.000000000")),
        ("2020-12-06", 0, 1, 2, Decimal("0.500000000")),
    ]


def test_empty_and_single_date_give_nothing(spark):
    for mode in (AS_CODED, DOCUMENTED):
        assert retention(activity(spark, []), "user_id", "created_at", mode=mode).count() == 0
        one_day = [("a", "2020-12-01 09:00:00"), ("b", "2020-12-01 10:00:00")]
        assert retention(activity(spark, one_day), "user_id", "created_at", mode=mode).count() == 0


def test_grouped_series_are_independent_and_partition_free(spark):
    a = activity(spark).selectExpr("'x' AS product", "*")
    b = activity(spark).selectExpr("'y' AS product", "*")
    both = a.unionByName(b).repartition(5)
    got = retention(both, "user_id", "created_at", by=("product",))
    assert got.where("product = 'x'").count() == 4
    assert sorted(series(got.where("product = 'y'").drop("product"))) == sorted(
        series(retention(activity(spark), "user_id", "created_at"))
    )


def test_new_never_exceeds_total(spark):
    got = retention(activity(spark), "user_id", "created_at")
    assert got.where("new_users > total_users").count() == 0
