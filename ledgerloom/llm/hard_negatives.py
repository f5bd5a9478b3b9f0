"""Hard negatives by an inverted multi-index: rows of other labels that score just below an anchor's positives.

Each half of the vectors has a codebook, and a pair of codes is a cell. An anchor visits the cells of an
index shard by the sum of two bounds, one for each half: the score of the code plus what its radius allows.
It stops when no cell left can hold a row that would change the result, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored

#: Vector components become whole numbers of this many steps to 1.
STEPS = 256
#: Components from this size on, in steps, would make scores inexact; their rows take no part.
LARGEST = 1 << 22
#: Codes of a half's codebook, vectors that both are fitted to at most, and the rounds of fitting.
CODES, FITTED, ROUNDS = 16, 8192, 10
#: Rows of an index shard and anchors of a block; each task meets one of each.
SHARD_ROWS, BLOCK_ANCHORS = 1 << 13, 1 << 14
#: Rows that an anchor scores at a time.
SCORED = 2048
#: Positives of an anchor, negatives of a positive, and the least share of the positive's score in percent.
POSITIVES, NEGATIVES, LEAST_PERCENT = 5, 5, 80


def quantised(vectors: DataFrame, vector: str) -> DataFrame:
    """(vec_id, label, vector) with whole-number vectors of equal length, one row for each id.

    Rows with a null id, label or vector, or a component that is null, not finite or too large, take no part.
    Of rows that repeat an id, the one with the smallest label and vector counts. Short vectors are filled
    up with zeros."""
    steps = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * STEPS))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double") * STEPS) < LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & usable)
    whole = F.struct(F.col("label").cast("long").alias("label"), steps.cast("array<int>").alias("vector"))
    rows = stored(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("row")), "whole-vectors")
    width = max(rows.agg(F.max(F.size("row.vector"))).first()[0] or 0, 2)  # a component for each half
    filled = F.slice(F.concat("row.vector", F.array_repeat(F.lit(0), width)), 1, width)
    return rows.select("vec_id", F.col("row.label").alias("label"), filled.alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """Vectors of equal length as rows."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def codebook(sample: np.ndarray) -> np.ndarray:
    """``CODES`` centres of a half's vectors, fewer if there are fewer different ones."""
    centres = np.unique(sample, axis=0)
    centres = centres[:: max(len(centres) // CODES, 1)][:CODES]
    for _ in range(ROUNDS):
        nearest = codes_of(sample, centres)
        centres = np.array([sample[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def codes_of(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector."""
    return np.argmin((centres**2).sum(axis=1) - 2 * half @ centres.T, axis=1)


class Cells:
    """The rows of an index shard, ordered by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]) -> None:
        self.books, self.cut = books, books[0].shape[1]
        halves = vectors[:, : self.cut], vectors[:, self.cut :]
        codes = [codes_of(half, book) for half, book in zip(halves, books, strict=True)]
        far = [np.linalg.norm(half - book[code], axis=1) for half, book, code in zip(halves, books, codes, strict=True)]
        self.radii = [np.zeros(len(book)) for book in books]
        for radius, code, distance in zip(self.radii, codes, far, strict=True):
            np.maximum.at(radius, code, distance)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.begins = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """(rows, their scores, the most that a later row can score), from the most promising cell on."""
        halves = anchor[: self.cut], anchor[self.cut :]
        bounds = [h @ b.T + np.linalg.norm(h) * r * (1 + 1e-9) + 1e-3 for h, b, r in zip(halves, self.books, self.radii, strict=True)]
        ranked = [np.argsort(-bound, kind="stable").tolist() for bound in bounds]
        one, two = ([float(bound[k]) for k in order] for bound, order in zip(bounds, ranked, strict=True))
        heap, rows, waiting = [(-one[0] - two[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if not j and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
            cell = ranked[0][i] * len(two) + ranked[1][j]
            begin, end = self.begins[cell], self.begins[cell + 1]
            if begin < end:
                rows.append(np.arange(begin, end))
                waiting += end - begin
            if waiting >= SCORED or rows and not heap:
                found = np.concatenate(rows)
                yield found, self.vectors[found] @ anchor, -heap[0][0] if heap else -np.inf
                rows, waiting = [], 0

    def best(self, anchor: int, label: int, vector: np.ndarray, windows: list[tuple[float, float]], same: bool, most: int) -> list[list[tuple[int, int]]]:
        """The first ``most`` rows in each window [low, high] of scores, as (score, id), best first.

        Rows have the anchor's label if ``same``, else another; the anchor itself is left out. A window is
        certain when later rows score below it, or below the last of its full list."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        for rows, scores, later in self.visit(vector):
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)
            rows, scores = rows[fits], scores[fits]
            least = np.inf
            for number, (low, high) in enumerate(windows):
                own = found[number]
                full = max(low, own[-1][0]) if len(own) == most else low
                near = np.flatnonzero((scores >= full) & (scores <= high))
                if len(near):
                    near = near[np.lexsort((self.ids[rows[near]], -scores[near]))[:most]]
                    own += zip(scores[near].astype(np.int64).tolist(), self.ids[rows[near]].tolist(), strict=True)
                    own.sort(key=lambda row: (-row[0], row[1]))
                    del own[most:]
                    full = max(low, own[-1][0]) if len(own) == most else low
                least = min(least, full)
            if later < least:
                break
        return found


def searched(index: DataFrame, anchors: DataFrame, rows: int, count: int, books: list[np.ndarray], negatives: bool) -> DataFrame:
    """(anchor_id, positive_id, positive_score, score, found_id): each shard's first rows for each anchor.

    ``anchors`` have an array ``positives`` of (score, id) if negatives are sought. Shards and blocks of
    anchors meet in a grid, each pair in a task of its own; a shard adds a few rows per anchor at most."""
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-count // BLOCK_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    index = index.withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    anchors = anchors.withColumn("block", deal(blocks)).withColumn("shard", every(shards))
    names = ["anchor_id", "positive_id", "positive_score", "score", "found_id"]

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(shard) and len(block):
            numbers = lambda table, name: table.column(name).to_numpy()
            cells = Cells(numbers(shard, "vec_id"), numbers(shard, "label"), matrix(shard.column("vector"), len(shard)), books)
            positives = block.column("positives").to_pylist() if negatives else [None] * len(block)
            vectors = matrix(block.column("vector"), len(block))
            for anchor, label, vector, own in zip(numbers(block, "vec_id").tolist(), numbers(block, "label").tolist(), vectors, positives, strict=True):
                if own is None:
                    out += ((anchor, None, None, *row) for row in cells.best(anchor, label, vector, [(-np.inf, np.inf)], True, POSITIVES)[0])
                    continue
                windows = [(p["score"] * LEAST_PERCENT / 100, p["score"]) for p in own]
                for p, found in zip(own, cells.best(anchor, label, vector, windows, False, NEGATIVES), strict=True):
                    out += ((anchor, p["id"], p["score"], *row) for row in found)
        columns = list(zip(*out, strict=True)) or [()] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    grid = index.groupBy("shard", "block").cogroup(anchors.groupBy("shard", "block"))
    return grid.applyInArrow(search, ", ".join(f"{name} long" for name in names))


def hard_negatives(vectors: DataFrame, is_anchor: Column, vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the first ``NEGATIVES`` rows of other labels whose score is
    at most the positive's and at least ``LEAST_PERCENT`` of it.

    ``vectors`` has vec_id, label and ``vector``; other columns are ignored. A score is the inner product of
    the vectors in whole steps; ties go by the smaller id. An anchor's positives are the ``POSITIVES`` other
    rows of its label that score highest. An anchor without positives or negatives has no rows, so an empty
    table gives an empty one. See ``quantised`` for rows that take no part and repeated ids."""
    rows = stored(quantised(vectors, vector), "vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    total, count = rows.count(), anchors.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).select("vector").toArrow()
    points = matrix(sample.column("vector"), len(sample)) if len(sample) else np.zeros((1, 2))
    cut = points.shape[1] // 2
    books = [codebook(points[:, :cut]), codebook(points[:, cut:])]
    first = lambda by: Window.partitionBy(*by).orderBy(F.desc("score"), "found_id")
    found = searched(rows, anchors, total, count, books, negatives=False)
    found = found.withColumn("rank", F.row_number().over(first(["anchor_id"]))).where(F.col("rank") <= POSITIVES)
    positives = found.groupBy("anchor_id").agg(F.collect_list(F.struct("score", F.col("found_id").alias("id"))).alias("positives"))
    anchors = stored(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")
    found = searched(rows, anchors, total, count, books, negatives=True)
    found = found.withColumn("rank", F.row_number().over(first(["anchor_id", "positive_id"]))).where(F.col("rank") <= NEGATIVES)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
