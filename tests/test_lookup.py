from pyspark.sql import functions as F

from ledgerloom.operators.lookup import SALT, _keyed, first_match, key_matches, lookup_join


def users(spark):
    # Made-up user rows: a repeated key, the text 'None' and a numeric-looking id.
    return spark.createDataFrame(
        [("u1", "Ana"), ("u2", "Cruz"), ("u2", "Bo"), ("None", "Dee"), ("7", "Eli")],
        "id string, first_name string",
    )


def transactions(spark):
    return spark.createDataFrame(
        [("u1", "w1"), ("u2", "w2"), ("u9", "w3"), (None, "w4")],
        "id2 string, user_id string",
    )


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lookup_rules(spark):
    out = lookup_join(transactions(spark), users(spark), "id2", "id", prefix="user_", matched="m")
    got = {r["user_id"]: (r["user_first_name"], r["m"]) for r in out.collect()}
    assert got == {
        "u1": ("Ana", True),
        "u2": ("Bo", True),
        "w3": (None, False),
        "w4": (None, False),
    }


def test_keys_compare_as_text(spark):
    left = spark.createDataFrame([(7, "w5")], "id2 int, user_id string")
    out = lookup_join(left, users(spark), "id2", "id", prefix="user_").first()
    assert (out["user_id"], out["user_first_name"]) == ("7", "Eli")


def test_first_match_is_order_free(spark):
    a = first_match(users(spark), "id", order_by=("first_name",)).select("id", "first_name")
    b = first_match(users(spark).repartition(3).orderBy(F.rand(1)), "id", order_by=("first_name",)).select(
        "id", "first_name"
    )
    assert result(a) == result(b)
    assert dict(result(a))["u2"] == "Bo"


def test_missing_keys_are_spread_and_match_nothing(spark):
    left = spark.createDataFrame([(None, f"n{i}") for i in range(200)] + [("u2", "x"), ("u9", "y")], "id2 string, user_id string")
    keyed = _keyed(left, "id2")
    assert keyed.where("id2 IS NULL").select(SALT).distinct().count() > 100
    assert keyed.where("id2 IS NOT NULL").select(SALT).distinct().count() == 1
    assert lookup_join(left, users(spark), "id2", "id", prefix="user_", matched="m").where("m").count() == 1
    assert key_matches(left, users(spark), "id2", "id", "m").where("m").count() == 1
