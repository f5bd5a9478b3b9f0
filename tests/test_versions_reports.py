import datetime as dt
from ledgerloom.operators.versions import duplicate_keys, latest_versions, unseen_versions, version_spans


def versions(spark):
    t = dt.datetime
    return spark.createDataFrame(
        [
            ("a", t(2020, 1, 1), "created"),
            ("a", t(2020, 1, 1), "created"),
            ("a", t(2020, 1, 2), "done"),
            ("b", t(2020, 1, 3), "pending"),
        ],
        "id string, updated_at timestamp_ntz, state string",
    )


def test_latest_versions_and_repeated_exports(spark):
    latest = {r["id"]: r["state"] for r in latest_versions(versions(spark)).collect()}
    assert latest == {"a": "done", "b": "pending"}
    once = unseen_versions(None, versions(spark))
    assert once.count() == 3
    assert unseen_versions(once, versions(spark)).count() == 0
    assert unseen_versions(once.where("state <> 'done'"), versions(spark)).collect() == once.where("state = 'done'").collect()


def test_a_repeated_export_is_not_shuffled(spark, tmp_path):
    def store(names):
        names.write.parquet(f"{tmp_path}/names")
        return spark.read.parquet(f"{tmp_path}/names")

    found = unseen_versions(unseen_versions(None, versions(spark)), versions(spark), store=store)
    assert found.count() == 0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")  # rows are picked first, then grouped


def test_new_versions_are_found_in_one_reading(spark, tmp_path):
    odd = spark.createDataFrame(
        [("b", None, "first"), ("b", None, "first"), (None, None, "nobody's"), (None, None, "nobody's"), ("c", None, None)],
        "id string, updated_at timestamp_ntz, state string",
    )
    versions(spark).unionByName(odd).write.parquet(f"{tmp_path}/export")
    export = spark.read.parquet(f"{tmp_path}/export")
    stored = unseen_versions(None, export.where("state = 'done' OR id IS NULL"))
    stored.write.parquet(f"{tmp_path}/stored")
    found = unseen_versions(spark.read.parquet(f"{tmp_path}/stored"), export)
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2  # the export and the stored names
    assert sorted((r["id"], r["state"] or "") for r in found.collect()) == [("a", "created"), ("b", "first"), ("b", "pending"), ("c", "")]


def test_a_new_version_ends_the_one_before(spark):
    t = dt.datetime
    unknown = spark.createDataFrame([("b", None, "first"), ("c", None, "only")], "id string, updated_at timestamp_ntz, state string")
    stored = unseen_versions(None, versions(spark).unionByName(unknown))
    assert unseen_versions(stored, unknown).count() == 0
    spans = version_spans(stored).orderBy("id", "version").select("id", "state", "version", "valid_to", "is_current")
    assert [tuple(r) for r in spans.collect()] == [
        ("a", "created", 1, t(2020, 1, 2), False), ("a", "done", 2, None, True),
        ("b", "first", 1, t(2020, 1, 3), False), ("b", "pending", 2, None, True), ("c", "only", 1, None, True),
    ]


def test_duplicate_keys(spark):
    got = {r["id"]: (r["copies"], r["versions"]) for r in duplicate_keys(versions(spark)).collect()}
    assert got == {"a": (3, 2)}
