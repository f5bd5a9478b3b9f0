"""Mixture-controlled packing: fill training sequences with each source's share of the tokens.

Documents wait in a queue for each source. Every sequence earns each source a credit, its share of
the window, and sources spend their credit in turn: deficit round-robin. What a source could not or
did not yet spend is carried to the next sequence and, through running totals, from one segment of
the corpus to the next, so the mixture holds over any stretch of the output.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import Remembered, measured, stored, table
from ledgerloom.llm.tokenizing import encoder

SEQUENCE = 4096
#: A document is cut so that its pieces have this many tokens, but for what is left of it.
LEAST_PIECE = 256
#: Tokens of a segment, which one task packs; only a segment's last sequence is padded.
SEGMENT_TOKENS = 1 << 21
END = 2
TOKENIZER = "word_bpe_49k.json"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, ids binary"


def tokenized(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, source, ids, n): the ids of each document with the end id, stored. A null text is empty."""
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    end = END.to_bytes(4, "little")
    measure = lambda texts: {"ids": [ids + end for ids in encoder(definition.value).encode(texts)]}
    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return stored(measured(rows, measure, "ids binary").withColumn("n", F.octet_length("ids") / 4), "token-ids")


def credits(tokens: DataFrame, total: int, segments: int, targets: Mapping[str, float] | None = None) -> DataFrame:
    """(segment, queue, share, owed): what each source, here named queue, is owed as a segment begins.

    ``owed`` is the source's share of the tokens before the segment less its own tokens there, and a
    segment repays up to one window's share of it. Without targets, a source's share is its part of
    the corpus. With targets, a source that they leave out is served when the others have run out."""
    parts = tokens.groupBy("segment", "source").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("source")
    if targets is None:
        share = F.sum("n").over(own) / F.lit(float(total))
    else:
        weights = F.create_map(*[F.lit(x) for source, weight in targets.items() for x in (source, weight / sum(targets.values()))])
        share = F.coalesce(weights[F.col("source")], F.lit(0.0))
    before = F.sum("n").over(own.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))
    window = F.col("share") * SEQUENCE
    return parts.select("segment", "source", share.alias("share"), F.coalesce(before, F.lit(0.0)).alias("before")).select(
        "segment", F.col("source").alias("queue"), "share",
        F.greatest(-window, F.least(window, F.col("share") * F.col("segment") * (total / segments) - F.col("before"))).alias("owed"),
    )


def fill(queues: dict[str, deque[list[int]]], share: dict[str, float], owed: dict[str, float]) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut queued documents, [number, tokens] each, into (number, start, length, sequence, offset).

    Each window credits every waiting source with its share of it. Then the source that is owed most
    spends its credit, in one piece of at least ``LEAST_PIECE`` tokens, until the window is full; a
    piece that exceeds the credit leaves a debt for the windows that follow."""
    waiting = sorted((s for s in queues if queues[s]), key=lambda s: (s is None, s or ""))
    sent = dict.fromkeys(waiting, 0)  # tokens placed of the first document in the queue
    sequence = offset = 0
    while waiting:
        if not offset:
            total = sum(share[s] for s in waiting)
            for s in waiting:
                owed[s] += SEQUENCE * (share[s] / total if total else 1 / len(waiting))
        s = max(waiting, key=owed.__getitem__)
        number, tokens = queues[s][0]
        left = tokens - sent[s]
        length = max(int(owed[s]), LEAST_PIECE)
        if left - length < LEAST_PIECE:
            length = left
        length = min(length, SEQUENCE - offset)
        yield number, sent[s], length, sequence, offset
        owed[s] -= length
        sent[s] += length
        offset += length
        if offset == SEQUENCE:
            sequence, offset = sequence + 1, 0
        if sent[s] == tokens:
            queues[s].popleft()
            sent[s] = 0
            if not queues[s]:
                waiting.remove(s)


def pack(tokens: DataFrame, targets: Mapping[str, float] | None = None, keep_ids: bool = True) -> DataFrame:
    """The pieces of all documents, with their place in sequences of ``SEQUENCE`` tokens.

    ``tokens`` are as ``tokenized`` returns them. Documents are dealt to segments by hash, so a
    segment has near the corpus' mixture; every token lies in exactly one piece. Without ``keep_ids``
    the column ``ids`` is null. An empty table gives no pieces."""
    total = int(tokens.agg(F.sum("n")).first()[0] or 0)
    segments = -(-total // SEGMENT_TOKENS) or 1
    tokens = tokens.withColumn("segment", F.pmod(F.xxhash64("doc_id", F.crc32("ids")), F.lit(segments)))

    def pack_segment(documents: pa.Table, credit: pa.Table) -> pa.Table:
        Remembered.begin_task()
        documents = documents.sort_by([("doc_id", "ascending")])
        ids, names = documents.column("ids").to_pylist(), documents.column("doc_id").to_pylist()
        sources = documents.column("source").to_pylist()
        queues: dict[str, deque[list[int]]] = {}
        for number, source in enumerate(sources):
            queues.setdefault(source, deque()).append([number, len(ids[number]) // 4])
        of = {c["queue"]: c for c in credit.to_pylist()}
        if targets is None:  # what the segment holds is near the corpus' mixture, and runs out evenly
            share = {s: float(sum(tokens for _, tokens in queue)) for s, queue in queues.items()}
        else:
            share = {s: c["share"] for s, c in of.items()}
        first = (credit.column("segment")[0].as_py() if len(credit) else 0) << 32
        rows = []
        for number, start, length, sequence, offset in fill(queues, share, {s: c["owed"] for s, c in of.items()}):
            piece = ids[number][4 * start : 4 * (start + length)]
            rows.append((
                names[number], start, length, zlib.crc32(piece), len(ids[number]) // 4, first + sequence, offset,
                sources[number], piece if keep_ids else None,
            ))
        kinds = [pa.int64()] * 7 + [pa.string(), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [p.split()[0] for p in PIECES.split(", ")])

    credit = credits(tokens, total, segments, targets)
    return (
        tokens.select("segment", "doc_id", "source", "ids").groupBy("segment")
        .cogroup(credit.groupBy("segment")).applyInArrow(pack_segment, PIECES)
    )


def tokenizer_path() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack(tokenized(table(spark, folder, "documents"), tokenizer_path()), keep_ids=False).drop("ids")
