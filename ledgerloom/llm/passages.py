"""Repeated passages: near-duplicate stretches that documents share, found by compact windows.

A passage is a run of word shingles. Under a hash order, all stretches that hold the same smallest shingle, and
no smaller one, form a compact window: a node of the Cartesian tree over the hashes. Where the windows of several
orders overlap, stretches share a signature of several smallest shingles, and near copies of a passage have
a signature in common. Documents with a signature are aligned, word order included, with the first that has it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import SPAN
from ledgerloom.llm.hashing import MIX, folded_words, mixed, shingles, word_hashes
from ledgerloom.llm.tables import measured, parted_by_ids, small_batches, stored, stored_meanwhile, table

#: Words of a shingle, and the fewest words of a passage.
SHINGLE, LEAST_WORDS = 5, 50
LEAST = LEAST_WORDS - SHINGLE + 1
#: The least Jaccard similarity of two passages, as the share of common shingles in one of them.
SIMILARITY = 0.8
COMMON = 2 * SIMILARITY / (1 + SIMILARITY)

#: The orders that each kind of signature takes its smallest shingles from. Near copies agree in one of the pairs
#: with 95 % at the least similarity; three orders together tell passages apart that are made of common phrases.
ORDERS = mixed(np.arange(1, 7, dtype=np.uint64) * MIX) | np.uint64(1)
SIGNATURES = ((0, 1), (2, 3), (4, 5), (0, 2, 4))
#: Shingles that an edit may take up on either side before the texts agree again.
REACH = 2 * SHINGLE
#: Shingles whose signatures are computed together.
TOGETHER = 1 << 18
PASSAGE = "start long, end long, n_words long, first_start long, first_end long"


def places_in(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, end), in turn."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)


def smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each ``LEAST`` values in a row within a text [start, end), the place of the smallest, by their first.

    The nodes of the texts' Cartesian trees are made level by level. A node is a stretch whose smallest value,
    wherever it occurs, parts it into the next nodes; stretches too short for a passage are not parted."""
    found = np.zeros(len(values), np.int64)
    ended = np.append(values, values[-1:])  # the last stretch may end with the values
    while len(start):
        least = np.minimum.reduceat(ended, np.column_stack([start, end]).ravel())[::2]
        inside = places_in(start, end)
        node = np.repeat(np.arange(len(start)), end - start)
        split = np.flatnonzero(values[inside] == least[node])
        place, node = inside[split], node[split]
        before = np.where(np.append(True, node[1:] != node[:-1]), start[node], np.append(0, place[:-1] + 1))
        low, high = np.maximum(before, place - LEAST + 1), np.minimum(place, end[node] - LEAST) + 1
        high = np.maximum(low, high)
        found[places_in(low, high)] = np.repeat(place, high - low)
        start, end = np.sort(np.append(start, place + 1)), np.sort(np.append(place, end))
        long = end - start >= LEAST
        start, end = start[long], end[long]
    return found


def signatures(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the signatures of all its possible passages, and the place of a shingle that each is made of."""
    at, tokens = 0, [shingles(word_hashes(folded_words(text)), SHINGLE) for text in texts]
    while at < len(tokens):
        upto, size = at + 1, len(tokens[at])
        while upto < len(tokens) and size + len(tokens[upto]) <= TOGETHER:
            size += len(tokens[upto])
            upto += 1
        values = np.concatenate(tokens[at:upto])
        end = np.cumsum([len(own) for own in tokens[at:upto]])
        start = np.append(0, end[:-1])
        long = end - start >= LEAST
        places = [smallest(values * order, start[long], end[long]) for order in ORDERS]
        first = places_in(start[long], end[long] - LEAST + 1)  # of each possible passage
        keys, of = [], []
        for number, orders in enumerate(SIGNATURES):
            key = np.full(len(first), number, np.uint64)
            for order in orders:
                key = mixed(key + values[places[order][first]])
            new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (np.diff(first) > 1))[: len(key)])
            keys.append(key[new])
            of.append(places[orders[0]][first[new]])
        keys, of = np.concatenate(keys), np.concatenate(of)
        order = np.argsort(of, kind="stable")
        keys, of = keys[order], of[order]
        for low, high, begin in zip(np.searchsorted(of, start), np.searchsorted(of, end), start, strict=True):
            own, once = np.unique(keys[low:high], return_index=True)
            yield own.view(np.int64), of[low:high][once] - begin
        at = upto


def common_runs(own: np.ndarray, other: np.ndarray, i: int, j: int) -> Iterator[tuple[int, int, int]]:
    """(start, start in other, length) of equal stretches from places ``i`` and ``j`` on, in order, with edits between."""
    while True:
        most = min(len(own) - i, len(other) - j)
        differ = own[i : i + most] != other[j : j + most]
        length = int(differ.argmax()) if differ.any() else most
        yield i, j, length
        i, j = i + length, j + length
        near = {h: k for k, h in reversed(list(enumerate(other[j : j + REACH].tolist())))}
        steps = [(k + near[h], k, near[h]) for k, h in enumerate(own[i : i + REACH].tolist()) if h in near]
        if not steps:
            return
        _, a, b = min(steps)
        i, j = i + a, j + b


def aligned(own: np.ndarray, other: np.ndarray, i: int, j: int) -> tuple[int, int, int, int] | None:
    """The longest passage around two equal shingles, as (start, end, start in other, end in other), or None.

    Runs of equal shingles are taken in on both sides while enough of either text's passage is common."""
    right = list(common_runs(own, other, i, j))
    left = list(common_runs(own[: i + 1][::-1], other[: j + 1][::-1], 0, 0))
    runs = [(i + 1 - a - n, j + 1 - b - n, n) for a, b, n in left[:0:-1]]
    n = left[0][2] - 1
    runs.append((i - n, j - n, n + right[0][2]))
    first = last = len(runs) - 1
    runs += right[1:]
    common = runs[first][2]
    ends = lambda low, high: (runs[low][0], runs[high][0] + runs[high][2], runs[low][1], runs[high][1] + runs[high][2])
    while True:
        wider = [(low, high, common + runs[new][2]) for low, high, new in ((first - 1, last, first - 1), (first, last + 1, last + 1)) if 0 <= new < len(runs)]
        fits = []
        for low, high, n in wider:
            a, b, c, d = ends(low, high)
            if n >= COMMON * max(b - a, d - c):
                fits.append((n, low, high))
        if not fits:
            break
        common, first, last = max(fits)
    start, end, first_start, first_end = ends(first, last)
    return (start, end, first_start, first_end) if end - start >= LEAST and first_end - first_start >= LEAST else None


@functools.lru_cache(maxsize=8)
def shingled(text: str) -> np.ndarray:
    """A text's shingles; texts that many others are compared with come in a row."""
    return shingles(word_hashes(folded_words(text)), SHINGLE)


def counterpart(own: np.ndarray, other: np.ndarray, i: int) -> int | None:
    """The place in ``other`` of shingle ``i``; of several, the one whose surroundings agree most."""
    places = np.flatnonzero(other == own[i])
    if len(places) > 1:
        around = np.arange(-LEAST, LEAST + 1, SHINGLE)
        around = around[(i + around >= 0) & (i + around < len(own))]
        there = places[:, None] + around
        alike = (other[there.clip(0, len(other) - 1)] == own[i + around]) & (there >= 0) & (there < len(other))
        places = places[[int(alike.sum(axis=1).argmax())]]
    return int(places[0]) if len(places) else None


def passages_of(text: str, first: str, anchors: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(start, end, words, first start, first end) of passages that a text shares with an earlier one, around
    ``anchors``, which are places of shingles that both have."""
    own, other = shingled(text), shingled(first)
    found: list[tuple[int, int, int, int]] = []
    for i in sorted(anchors):
        if i >= len(own) or found and i < found[-1][1]:
            continue  # texts that share an id may lack each other's shingles
        j = counterpart(own, other, i)
        if j is not None and (passage := aligned(own, other, i, j)):
            found.append(passage)
    if not found:
        return []
    spans, first_spans = ([m.span() for m in SPAN.finditer(t)] for t in (text, first))
    last = SHINGLE - 2
    return [(spans[a][0], spans[b + last][1], b - a + SHINGLE - 1, first_spans[c][0], first_spans[d + last][1]) for a, b, c, d in found]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Each passage of ``LEAST_WORDS`` words or more that a document shares with an earlier one.

    Returns document, character interval, words, and the earlier document with its interval. Earlier
    means a smaller id; a passage in many documents is reported against the first that has its signature, so the
    rows grow with the documents, not with their pairs. Null and short texts have no passages."""
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def measure(texts: list[str]) -> dict:
        keys, places = zip(*signatures(texts), strict=True) if texts else ((), ())
        return {"keys": keys, "places": places}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in PASSAGE.split(", ")]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))
        for batch in small_batches(batches, 200):
            texts = (batch.column(name).to_pylist() for name in ("text", "first_text", "anchors"))
            found = [passages_of(t or "", f or "", anchors) for t, f, anchors in zip(*texts, strict=True)]
            rows = [[dict(zip(names, p, strict=True)) for p in ps] for ps in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("first_id"), pa.array(rows, kind)], ["doc_id", "first_id", "passages"])

    arrays = measured(documents, measure, "keys array<long>, places array<int>", rows=200)
    with stored_meanwhile(arrays, "signatures") as arrays:
        rows = arrays.select("doc_id", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("places").alias("place"))))
        firsts = rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
        with stored_meanwhile(firsts.select("key", "first_id"), "first-signatures") as firsts:
            pairs = rows.join(firsts, "key").where("doc_id > first_id").groupBy("doc_id", "first_id")
            pairs = stored(pairs.agg(F.collect_set("place").alias("anchors")), "passage-pairs")
    later, _ = parted_by_ids(documents, pairs)
    earlier, _ = parted_by_ids(documents, pairs.select(F.col("first_id").alias("doc_id")))
    earlier = earlier.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text"))
    both = pairs.join(later, "doc_id").join(earlier, "first_id").select("doc_id", "first_id", "anchors", "text", "first_text")
    fields = f"doc_id long, first_id long, passages array<struct<{PASSAGE.replace(' ', ':').replace(',:', ',')}>>"
    found = stored(both.mapInArrow(compare, fields), "passages").select("doc_id", "first_id", F.inline("passages"))
    first = F.min(F.struct("first_id", "n_words", "first_start", "first_end")).alias("first")
    once = found.groupBy("doc_id", "start", "end").agg(first)
    return once.select("doc_id", "start", "end", "first.n_words", "first.first_id", "first.first_start", "first.first_end")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated passages of all documents."""
    return repeated_passages(table(spark, folder, "documents"))


def merged(spans: Column) -> Column:
    """Sorted (start, end) intervals with those that touch joined."""

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end >= span.start)
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without the passages that an earlier document holds.

    A document of which no word is left goes. A column ``n_chars`` is kept true to the new text."""
    found = repeated_passages(documents).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = stored(found.select(F.col("doc_id").alias("_cut_id"), merged(F.col("spans")).alias("_cut")), "cuts")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("_cut.end"))
    ends = F.concat(F.col("_cut.start"), F.array(F.length("text").cast("long")))
    parts = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda p: F.substring(F.col("text"), p.a + 1, p.b - p.a))
    cut = F.col("_cut").isNotNull()
    some, others = parted_by_ids(documents, spans.select(F.col("_cut_id").alias("doc_id")))
    joined = some.join(spans, F.col("doc_id") == F.col("_cut_id"), "left")
    joined = joined.withColumn("text", F.when(cut, F.array_join(parts, "")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        joined = joined.withColumn("n_chars", F.when(cut, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    left = joined.where(~cut | F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    return others.union(left.select(documents.columns))
