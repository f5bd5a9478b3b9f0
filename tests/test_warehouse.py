import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom import payments
from ledgerloom.__main__ import TABLES, main
from ledgerloom.operators import incremental
from ledgerloom.operators.retention import daily_retention, user_days
from ledgerloom.plans import ingest, model, quality, retention
from ledgerloom.sources import readers, schemas
from ledgerloom.operators.incremental import RetentionState
from ledgerloom.sources.warehouse import read_table, replace_partitions
from ledgerloom.streaming import (
    ledger_stream,
    run_ingest_stream,
    run_retention_stream,
    stream_ingest_transactions,
    stream_retention_daily,
)

from conftest import data_dir, rows


def fresh():
    return tempfile.mkdtemp(prefix="ledgerloom-wh-")


def counts(spark, path, column):
    """Rows by partition, as a plain read of the folder finds them."""
    return {str(r[column]): r["count"] for r in spark.read.parquet(path).groupBy(column).count().collect()}


def test_a_load_replaces_its_partitions_only(spark):
    path = os.path.join(fresh(), "t")
    day = lambda n, date: spark.range(n).withColumn("load_date", F.lit(date))
    store = lambda df, date: replace_partitions(df, path, ("load_date",), {f"load_date={date}": F.lit(True)})
    assert store(day(10, "2020-01-01"), "2020-01-01") == {"rows": 10, "load_date=2020-01-01": 10}
    store(day(3, "2020-01-02"), "2020-01-02")
    store(day(7, "2020-01-01"), "2020-01-01")
    assert counts(spark, path, "load_date") == {"2020-01-01": 7, "2020-01-02": 3}
    # Rows may come from the table itself, and a load without rows leaves none of its old ones.
    store(spark.read.parquet(path).where("id < 2 AND load_date = '2020-01-01'"), "2020-01-01")
    store(day(0, "2020-01-02"), "2020-01-02")
    assert counts(spark, path, "load_date") == {"2020-01-01": 2}


def test_restart_replaces_uncommitted_partial_output(spark):
    source = data_dir("sf0.01")
    wh = fresh()
    load_date = "2020-12-31"
    full = ingest.ingest(spark, source, fresh(), load_date)
    # A stopped run: users committed, and some transactions written without a commit record.
    ingest.ingest(spark, source, wh, load_date, targets=("users",))
    some = model.Sources(spark, source)
    ingest.load_transactions(model.Sources(spark, source, transactions=some.transactions.limit(50)), wh, load_date)
    restarted = ingest.ingest(spark, source, wh, load_date)
    assert restarted == full
    stored = ingest._stored_counts(spark, wh, load_date).collect()
    assert {r["target_table"]: r["rows"] for r in stored} == {k: full[k] for k in ingest.REPORTED}


def test_loads_of_one_month_and_reruns_keep_what_they_should(spark):
    source = model.Sources(spark, data_dir("sf0.001"))
    wh = fresh()
    some = lambda n: model.Sources(spark, "", users=source.users.orderBy("_id").limit(n))
    count = lambda: read_table(spark, ingest.users_table(wh)).count()
    ingest.load_users(some(10), wh, "2020-12-30")
    first = count()
    ingest.load_users(some(5), wh, "2020-12-31")
    both = count()
    assert first < both
    ingest.load_users(some(5), wh, "2020-12-31")
    assert count() == both
    # A rerun whose export no longer has a type leaves none of its old rows.
    ingest.load_transactions(source, wh, "2020-12-31")
    fewer = source.transactions.where(~F.lower("asset_src").eqNullSafe("usdv"))
    ingest.load_transactions(model.Sources(spark, "", users=source.users, transactions=fewer), wh, "2020-12-31")
    types = {r[0] for r in read_table(spark, ingest.transactions_table(wh)).select("transaction_type").distinct().collect()}
    assert types == {"cash_in"}


def test_an_empty_load_and_a_failed_write_leave_readable_tables(spark):
    path = os.path.join(fresh(), "t")
    store = lambda df: replace_partitions(df.withColumn("part", F.lit("a")), path, ("part",), {"part=a": F.lit(True)})
    store(spark.range(0))
    assert spark.read.parquet(path).count() == 0
    store(spark.range(4))
    with pytest.raises(Exception):
        store(spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id")))
    assert spark.read.parquet(path).count() == 4


def test_stored_tables_give_the_series_of_the_export(spark):
    folder = data_dir("sf0.001")
    source = model.Sources(spark, folder)
    early = source.transactions.where("coalesce(sync_date, created_at) < timestamp_ntz'2020-12-01'")
    parts = {"2020-12-01": model.Sources(spark, folder, transactions=early), "2021-01-01": source}
    stored = ingest.retention_from_warehouse(spark, folder)
    for load_date, part in parts.items():
        own = stored.where(F.col("load_date") == F.lit(load_date).cast("date")).drop("load_date")
        assert sorted(own.collect()) == sorted(retention.transaction_series(part).select(own.columns).collect())
    early = source.remittances.where("coalesce(updated_at, created_at) < timestamp_ntz'2020-12-01'")
    parts = {"2020-12-01": model.Sources(spark, folder, remittances=early), "2021-01-01": source}
    stored = ingest.remittance_retention_from_warehouse(spark, folder)
    for load_date, part in parts.items():
        own = stored.where(F.col("load_date") == F.lit(load_date).cast("date")).drop("load_date")
        assert sorted(own.collect()) == sorted(retention.remittance_series(part).select(own.columns).collect())


def test_retention_state_equals_a_full_computation_in_any_order(spark):
    # Made-up activity: late rows, a user seen earlier by a later load, rows without a user, two products.
    rng = random.Random(3)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(12))
    loads = {f"load {n}": [(rng.choice("ab"), rng.choice(["u", "v", "w", "x", None]), day(), rng.randint(1, 3)) for _ in range(15)] for n in range(4)}
    loads["load 4"] = []
    schema = "product string, user string, date date, n bigint"
    state, taken = RetentionState(spark, fresh()), []
    for load, rows in loads.items():
        state.add(spark.createDataFrame([rows[0], *rows] if rows else [], schema), load)
        state.add(spark.createDataFrame(rows, schema), load)  # once more, with what is right
        taken += rows
        full = daily_retention(model.combine_user_days(spark.createDataFrame(taken, schema)), ("product",))
        assert sorted(state.series().collect()) == sorted(full.collect())
    with pytest.raises(ValueError, match="cannot be taken in again"):
        state.add(spark.createDataFrame([], schema), "load 2")


def test_retention_state_shuffles_each_side_once(spark, monkeypatch):
    # Made-up activity: rows that share a user and date, and rows without a user.
    first, second = [("u", 2), ("u", 2), ("v", 3), (None, 3)], [("u", 1), ("v", 4), (None, 3), (None, 2)]
    state, plans, write = RetentionState(spark, fresh()), [], incremental.replace_partitions
    monkeypatch.setattr(incremental, "replace_partitions", lambda rows, *a: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, *a)))
    for load, rows in (("1", first), ("2", second)):
        seen = spark.createDataFrame([(user, dt.datetime(2020, 1, day), "a") for user, day in rows], "user_id string, at timestamp_ntz, product string")
        state.add(user_days(seen.withColumn("product", F.lit("a")), "user_id", "at", ("product",)), load, counted=True)
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 1] * 2  # activity, first dates and daily sums
    moved = state.table("first_seen", incremental.FIRST_SEEN).where("load = '2'").select("user", "first_date", "was")
    assert sorted(map(tuple, moved.collect()), key=str) == [("u", dt.date(2020, 1, 1), dt.date(2020, 1, 2)), (None, dt.date(2020, 1, 2), dt.date(2020, 1, 3))]


def test_missing_or_mistyped_column_fails_the_read(spark):
    df = spark.createDataFrame([("a", "b")], "_id string, firstName string")
    with pytest.raises(readers.SchemaMismatch):
        readers.conform_to_declared(df, schemas.USER_DOCUMENTS)
    wrong = spark.createDataFrame([("a", "b", 1)], "_id string, firstName string, createdAt int")
    with pytest.raises(readers.SchemaMismatch):
        readers.conform_to_declared(wrong, schemas.USER_DOCUMENTS)
    extra = spark.createDataFrame([("a", "b", "c", 1)], "_id string, firstName string, createdAt string, x int")
    assert readers.conform_to_declared(extra, schemas.USER_DOCUMENTS).columns == ["_id", "firstName", "createdAt"]


def test_extended_json_documents(spark):
    folder = fresh()
    # Made-up user documents in Extended JSON form.
    docs = [
        {"_id": {"$oid": "5e2ee956ff044bb559000000"}, "firstName": "Ana", "createdAt": {"$date": "2020-01-02T03:04:05.000Z"}, "roles": ["user"]},
        {"_id": "plain-id", "createdAt": None},
        {"_id": {"$oid": "5e2ee956ff044bb559000001"}, "createdAt": {"$date": {"$numberLong": "-1"}}, "kyc": {"firstName": "x"}},
    ]
    with open(os.path.join(folder, "users.json"), "w") as fh:
        lines = [json.dumps(d) for d in docs]
        # Deliberately broken lines: cut off, followed by more text, and no object.
        broken = [lines[0][:40], lines[0] + "]", lines[0] + "}", lines[0] + lines[1], "[]", "7", "'x'"]
        fh.write("\n".join(lines + broken))
    found = readers.read_source(spark, "users", "extended_json", folder)
    assert found.where("_id IS NULL AND firstName IS NULL AND createdAt IS NULL").count() == len(broken)
    got = found.where("_id IS NOT NULL").orderBy("_id").collect()
    assert [(r["_id"], r["firstName"], r["createdAt"]) for r in got] == [
        ("5e2ee956ff044bb559000000", "Ana", "2020-01-02T03:04:05.000Z"),
        ("5e2ee956ff044bb559000001", None, "1969-12-31 23:59:59.999"),
        ("plain-id", None, None),
    ]


def test_stream_restart_reads_only_new_files(spark):
    landing = fresh()
    tx = readers.read_transactions(spark, data_dir("sf0.01"))
    first, second = tx.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(landing, "part1"))
    work = fresh()
    users = model.users_valid(model.Sources(spark, data_dir("sf0.01")).users)
    table, checkpoint = os.path.join(work, "t"), os.path.join(work, "cp")

    def run():
        stream = ledger_stream(spark, os.path.join(landing, "*"))
        run_ingest_stream(stream, users, table, checkpoint)

    run()
    after_first = read_table(spark, table).count()
    second.write.parquet(os.path.join(landing, "part2"))
    run()
    run()
    everything = model.transactions_routed(tx).where(F.col("transaction_type").isNotNull()).count()
    assert 0 < after_first < everything
    assert read_table(spark, table).count() == everything


@pytest.mark.parametrize("job", [stream_ingest_transactions, stream_retention_daily])
def test_streams_read_an_export_of_several_files(spark, job):
    source, folder = data_dir("sf0.001"), fresh()
    for table in ("app_users", "core_transactions"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    assert rows(job(spark, folder)) == rows(job(spark, source))


def test_streamed_retention_revises_earlier_dates(spark):
    landing, work = fresh(), fresh()
    source = model.Sources(spark, data_dir("sf0.001"))
    late = F.xxhash64("id") % 3 == 0  # rows of all dates come in the second batch
    for name, rows in (("part1", ~late), ("part2", late)):
        source.transactions.where(rows).write.parquet(os.path.join(landing, name))
        stream = ledger_stream(spark, os.path.join(landing, "*"))
        run_retention_stream(stream, model.valid_user_ids(source.users), work, os.path.join(work, "checkpoint"))
    streamed = read_table(spark, os.path.join(work, "series")).select("product", *retention.RETENTION_COLUMNS)
    assert sorted(streamed.collect()) == sorted(retention.transaction_series(source).select(streamed.columns).collect())


def test_loads_keep_what_they_reject(spark):
    source = model.Sources(spark, data_dir("odd"))
    wh = fresh()
    users = ingest.load_users(source, wh, "2020-12-31")
    assert users["users"] + users["rejected_users"] == source.users.count()
    ledger = ingest.load_transactions(source, wh, "2020-12-31")
    unrouted = model.transactions_routed(source.transactions).where("transaction_type IS NULL").count()
    assert sum(ledger.values()) + unrouted == source.transactions.count()
    remittances = ingest.load_remittances(source, wh, "2020-12-31")
    assert sum(remittances.values()) == source.remittances.count()
    kept = ingest.rejected_rows(spark, wh).select("source", "record_id", "fields")
    assert rows(kept) == rows(quality.rejected_rows(source))


def test_results_of_other_dates_and_products_stay(spark):
    results = fresh()
    series = retention.all_product_series(model.Sources(spark, data_dir("sf0.01")))
    retention.write_results(series, results, payments.PRODUCTS, "2020-12-30")
    retention.write_results(series, results, ("cash_in",), "2020-12-30")
    retention.write_results(series, results, ("p2p",), "2020-12-31")
    single = {r["product"]: r["count"] for r in series.groupBy("product").count().collect()}
    assert counts(spark, results, "product") == {**single, "p2p": 2 * single["p2p"]}
    assert spark.read.parquet(retention.results_table(results, "cash_in")).count() == single["cash_in"]


def test_a_search_for_one_user_skips_most_of_a_table(spark):
    path = os.path.join(fresh(), "t")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("parquet.block.size", "20000")  # many small row groups, as a large table has large ones
    try:
        rows = spark.range(200_000).selectExpr("concat('u', hash(id) % 5000) AS user_id", "id", "'a' AS part").repartition(4, "user_id")
        replace_partitions(rows, path, ("part",), {"part=a": F.lit(True)}, find_by="user_id")
    finally:
        hadoop.unset("parquet.block.size")
    found = spark.read.parquet(path).where("user_id = 'u17'")
    wanted = len(found.collect())
    plan = found._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    assert 0 < wanted <= scan.metrics().apply("numOutputRows").value() < 20_000


def test_jobs_launch_with_arguments(spark):
    source, wh, results = data_dir("sf0.001"), fresh(), fresh()
    given = ["--warehouse", wh, "--load-date", "2020-12-31"]
    written = main(["load", "--source", source, *given])
    assert written == ingest.ingest(spark, source, fresh(), "2020-12-31")
    series = {r["product"]: r["count"] for r in retention.all_product_series(model.Sources(spark, source)).groupBy("product").count().collect()}
    for table, (product, _) in TABLES.items():
        assert main(["retention", "--table", table, "--results", results, *given]) == {product: series.get(product, 0)}
    assert counts(spark, results, "product") == series


def test_a_dump_keeps_odd_text_and_reports_bad_records(spark):
    path = os.path.join(fresh(), "dump")
    names = payments.REMITTANCE_DUMP.names
    # Made-up records: escapes, text that looks like NULL or a number, and values that cannot be read.
    good = {"id": "7", "v": "", "v1": r"\\N", "files": r"a\tb\\tc\n\\\n", "status": "null", "tags": " 1.0 ", "is_sync": "oN", "fee": "0.1234567890"}
    bad = [{**good, "id": "0"}, {**good, "v": r"\N"}, {**good, "is_sync": "maybe"}, {**good, "fee": "x", "receipt_times": "1.5"}]
    lines = ["\t".join(record.get(name, r"\N") for name in names) for record in (good, *bad)] + ["7\tcut off"]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    valid, rejected = ingest.remittances_from_dump(spark, path)
    (row,) = valid.collect()
    assert (row["id"], row["v"], row["v1"], row["files"]) == (7, "", r"\N", "a\tb\\tc\n\\\n")
    assert (row["status"], row["tags"], row["is_sync"], row["quote"], str(row["fee"])) == ("null", " 1.0 ", True, None, "0.123456789")
    assert valid.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.REMITTANCES.fields]
    assert sorted(r["fields"] for r in rejected.collect()) == [["fee", "receipt_times"], ["id"], ["is_sync"], ["record"], ["v"]]


def test_a_dump_line_is_split_once_for_all_checks(spark):
    path = os.path.join(fresh(), "dump")
    # Made-up records: an empty line, spaces, and one field too many.
    lines = ["", "  ", "\t".join(["1"] * (len(payments.REMITTANCE_DUMP.names) + 1))]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    valid, rejected = ingest.remittances_from_dump(spark, path)
    assert valid.count() == 0
    assert sorted(map(tuple, rejected.collect())) == [("", ["record"]), ("  ", ["record"]), ("1", ["record"])]
    for records in (valid, rejected):
        assert records._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1
