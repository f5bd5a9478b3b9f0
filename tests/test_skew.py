"""Busy keys: Spark must split them during the join, and no job may run while the plan is built."""

import pytest

from ledgerloom.plans import ledger, model

from conftest import data_dir, rows

#: Limits at which the test tables' large merchant and busy processor count as skewed.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("build", [model.transactions_loaded, ledger.remittance_roles])
def test_busy_keys_are_split_in_the_join(spark, build):
    # Spark splits a busy key's rows by the tasks that wrote them, so there must be several.
    source = model.Sources(spark, data_dir("sf0.1"))
    source = model.Sources(
        spark, "", users=source.users, transactions=source.transactions.repartition(16), remittances=source.remittances.repartition(16)
    )
    plain = rows(build(source))
    before = {name: spark.conf.get(name, None) for name in SMALL}
    try:
        for name, value in SMALL.items():
            spark.conf.set(name, value)
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(build.__name__, "building the plan")
        found = build(source)
        assert not tracker.getJobIdsForGroup(build.__name__)
        assert rows(found) == plain
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
