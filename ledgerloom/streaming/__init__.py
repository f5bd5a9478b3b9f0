"""Streaming variants of the ledger load and of daily retention."""

from ledgerloom.streaming.ledger_stream import (
    ledger_stream,
    run_ingest_stream,
    run_retention_stream,
    stream_ingest_transactions,
    stream_retention_daily,
)

__all__ = [
    "ledger_stream",
    "run_ingest_stream",
    "run_retention_stream",
    "stream_ingest_transactions",
    "stream_retention_daily",
]
