"""The ledger load and daily retention maintained from the ledger export read as a stream.

Both jobs keep their progress in a checkpoint folder, so a restarted query resumes where it
stopped. Their ``foreachBatch`` writers are idempotent per batch id: a batch replayed after a
failure replaces exactly what its first attempt wrote, so nothing is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import payments
from ledgerloom.operators.contracts import conform
from ledgerloom.operators.incremental import RetentionState
from ledgerloom.operators.retention import RETENTION_COLUMNS
from ledgerloom.plans import model
from ledgerloom.plans.retention import typed_series
from ledgerloom.session import new_workspace
from ledgerloom.sources import readers, schemas
from ledgerloom.sources.warehouse import is_folder, read_table, replace_partitions


def ledger_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ledger export files landing in ``folder`` as a stream with the declared schema;
    ``file_glob`` picks the export's files when the folder holds other tables too."""
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def export_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger export in ``source_dir`` as a stream, whether it is one Parquet file or a folder of them."""
    path = readers.table_path(source_dir, "core_transactions")
    if is_folder(spark, path):
        return ledger_stream(spark, path)
    return ledger_stream(spark, source_dir, file_glob=os.path.basename(path))


def _run(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def run_ingest_stream(stream: DataFrame, users: DataFrame, table: str, checkpoint: str) -> None:
    """Append routed, enriched ledger rows to the transaction tables as they arrive.

    Each micro-batch is written into its own ``stream_batch`` partitions (replaced on replay),
    under one folder partitioned by transaction type."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        routed = model.transactions_routed(batch).where(F.col("transaction_type").isNotNull())
        enriched = model.transactions_enriched(routed, users)
        out = conform(enriched, payments.TRANSACTIONS).withColumn("stream_batch", F.lit(batch_id).cast("bigint"))
        folders = {f"transaction_type={t}/stream_batch={batch_id}": F.col("transaction_type") == t for t in payments.TRANSACTION_TYPES}
        replace_partitions(out, table, ("transaction_type", "stream_batch"), folders)

    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def stream_ingest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ledger load as a stream over the export (twice: the restart finds nothing new
    and writes nothing), then return the stored rows."""
    work = new_workspace(spark, "stream-ingest")
    src = model.Sources(spark, source_dir)
    users = model.users_valid(src.users)
    table = os.path.join(work, "core_transactions")
    for _ in range(2):
        run_ingest_stream(export_stream(spark, source_dir), users, table, os.path.join(work, "checkpoint"))
    return read_table(spark, table).select(*payments.TRANSACTIONS.names)


def run_retention_stream(stream: DataFrame, users: DataFrame, work: str, checkpoint: str) -> None:
    """Maintain the retention series in ``work`` as ledger rows arrive.

    Each batch is taken into the retention state, from its own rows and each user's first date so far, in
    place of an earlier attempt at it. A late row thus revises its date, the next active date and the
    dates that a user is first seen on; no rows of earlier batches are read, and no streaming state is kept."""
    state = RetentionState(stream.sparkSession, os.path.join(work, "state"))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        owned = model.with_owner(model.activity_counts(batch), users)
        state.add(owned.select("product", "user", "date", "n"), f"{batch_id:012d}")
        folders = {f"product={p}": F.col("product") == p for p in payments.TRANSACTION_TYPES}
        replace_partitions(typed_series(state.series()), os.path.join(work, "series"), ("product",), folders)

    q = (
        stream.writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def stream_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ledger retention maintained from the export read as a stream; returns the final
    series."""
    work = new_workspace(spark, "stream-retention")
    src = model.Sources(spark, source_dir)
    users = model.valid_user_ids(src.users)
    run_retention_stream(export_stream(spark, source_dir), users, work, os.path.join(work, "checkpoint"))
    return read_table(spark, os.path.join(work, "series")).select("product", *RETENTION_COLUMNS)
