"""Benchmark decontamination: find passages of test questions and answers in documents.

Every run of ``WINDOW`` consecutive words of a benchmark item is a pattern of one Aho-Corasick
automaton over normalised text, so a document is scanned once however many items there are. Words are
lower-cased runs of letters, digits and non-ASCII characters. Hits carry the character offsets of
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.tables import UPPER, stored, table

WINDOW = 10
#: (item, window) pairs that one automaton holds: some 150 MB in a worker. More go to further scans.
BLOCK_WINDOWS = 50_000
#: The column that a scan adds; an input column of this name is replaced.
SCAN = "_benchmark_scan"

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of UTF-8 text: A-Z lower-cased, other ASCII outside 0-9 and a-z made a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SPAN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HIT_TYPE = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("first_word", T.LongType()),
    T.StructField("last_word", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
])
SCAN_TYPE = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(HIT_TYPE))])


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct (item_id, window) pairs of a benchmark, a window being words joined by spaces.

    An item of fewer than ``WINDOW`` words is one window; one without words or with a null text has
    none. Windows of an item with a null id are found too, under the id null."""
    words = F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(WORD), F.lit(0))
    return (
        benchmark.select(F.col(item_id).cast("string").alias("item_id"), words.alias("words"))
        .where(F.size("words") > 0)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))))
        .select("item_id", F.array_join(F.slice("words", F.col("at"), F.lit(WINDOW)), " ").alias("window"))
        .distinct()
    )


def build_automaton(pairs: list[tuple[str | None, str]]) -> ahocorasick.Automaton:
    """The automaton over normalised text. A pattern is a window between spaces; its value is the
    window's number of words and the ids of the items that hold it."""
    windows: dict[str, list[str | None]] = {}
    for item, window in pairs:
        windows.setdefault(window, []).append(item)
    automaton = ahocorasick.Automaton()
    for window, items in windows.items():
        automaton.add_word(f" {window} ", (window.count(" ") + 1, items))
    automaton.make_automaton()
    return automaton


def find_hits(words: list[bytes], text: bytes, automaton: ahocorasick.Automaton) -> list[dict]:
    """Runs of words that windows of an item cover, for each item, with offsets into the text."""
    runs: dict[str | None, list[list[int]]] = {}
    joined = f" {b' '.join(words).decode()} "
    last, counted = -2, 0  # the word that ends before the last space counted
    for end, (length, items) in automaton.iter(joined):
        last += joined.count(" ", counted, end + 1)
        counted = end + 1
        first = last - length + 1
        for item in items:
            own = runs.setdefault(item, [])
            if own and first <= own[-1][1] + 1:
                own[-1][1] = last
            else:
                own.append([first, last])
    if not runs:
        return []
    spans = [m.span() for m in SPAN.finditer(text.decode())]
    return [
        {"item_id": item, "first_word": a, "last_word": b, "start": spans[a][0], "end": spans[b][1]}
        for item, own in runs.items() for a, b in own
    ]


def scan_documents(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column ``SCAN``: the number of words and the benchmark passages found.

    A null or empty text has no words and no hits; with an empty benchmark nothing is hit. Repeated
    rows each get their result. A benchmark of more than ``BLOCK_WINDOWS`` pairs is dealt into
    blocks by hash, each scanned by itself, so that a worker holds one block at a time."""
    pairs = stored(item_windows(benchmark), "benchmark-windows")
    blocks = -(-pairs.count() // BLOCK_WINDOWS) or 1
    empty = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(T.ArrayType(HIT_TYPE)).alias("hits"))
    found = documents.withColumn(SCAN, empty)
    schema = T.StructType([T.StructField(f.name, SCAN_TYPE if f.name == SCAN else f.dataType) for f in found.schema])
    spark = documents.sparkSession
    for block in range(blocks):
        if block:
            found = stored(found, "benchmark-scan")
        rows = pairs.where(F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == block).collect()
        patterns = spark.sparkContext.broadcast([tuple(r) for r in rows])

        def scan(batches: Iterator[pa.RecordBatch], patterns=patterns) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(patterns.value)
            for batch in batches:
                at = batch.schema.get_field_index(SCAN)
                kind = batch.schema.field(at).type
                texts = batch.column(text).cast(pa.binary())
                earlier = batch.column(at).field("hits")
                out = []
                for value, before in zip(texts, earlier, strict=True):
                    value = value.as_py() or b""
                    words = value.translate(FOLD).split()
                    hits = find_hits(words, value, automaton) if len(automaton) else []
                    out.append({"n_words": len(words), "hits": before.as_py() + hits if len(before) else hits})
                yield batch.set_column(at, batch.schema.field(at), pa.array(out, kind))

        found = found.mapInArrow(scan, schema)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its words, how many of them lie in benchmark passages, and the items found."""
    scanned = scan_documents(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    hits = F.col(f"{SCAN}.hits")
    covered = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h.first_word, h.last_word))))
    return scanned.select(
        "doc_id",
        F.col(f"{SCAN}.n_words").alias("n_words"),
        F.size(covered).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.filter(hits.item_id, lambda i: i.isNotNull()))).alias("items"),
        F.transform(hits, lambda h: F.struct(h.start.alias("start"), h.end.alias("end"), h.item_id.alias("item_id"))).alias("passages"),
    ).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    return scan_documents(documents, benchmark).where(F.size(f"{SCAN}.hits") == 0).drop(SCAN)
