"""Perplexity of documents under an interpolated modified Kneser-Ney model of word pairs.

Spark deals words and word pairs to shards by hash, and each shard's counts are merged and written as
arrays sorted by hash to shared storage. Workers map these files into memory, so a worker holds what
its texts touch, not the model. A text's words are split at ASCII white space, with A-Z lower-cased;
an end token follows the last word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.hashing import mixed, unmixed, word_hashes
from ledgerloom.llm.tables import id_fold, measured, small_batches, storage, stored, table
from ledgerloom.session import new_workspace

FOLDS, HELD_OUT = 5, 1
#: Shards follow the corpus: bytes of text to a shard of the vocabulary, of which there are ``WORD_SHARDS``
#: at least, and training tokens to a shard of the pairs.
WORD_SHARDS, TEXT_A_SHARD, PAIRS_A_SHARD = 128, 1 << 28, 1 << 21
#: Words whose statistics one task gathers, and keys that a counting task holds before it passes them on.
RANGE, HELD_KEYS = 1 << 18, 1 << 22

#: Hashes of the end and start marks: white space, which no word can be.
END, START = (xxhash.xxh3_64_intdigest(mark) for mark in (b"\n", b" "))
STATISTICS = ("total", "once", "twice", "more", "before")


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts, ends included, and where each text's begin."""
    found = [np.append(word_hashes(text.encode().lower().split()), np.uint64(END)) for text in texts]
    return np.concatenate(found), np.cumsum([0, *map(len, found[:-1])])


def planes(values: np.ndarray) -> bytes:
    """An integer array byte by byte, all first bytes first: equal high bytes then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unplaned(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def write_array(folder: str, values: np.ndarray) -> str:
    """Write an array to a new file of a shared folder and return the file's name, which ends in its type."""
    store, path = storage(folder)
    store.create_dir(path)
    name = f"{uuid.uuid4().hex}.{values.dtype.name}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(np.ascontiguousarray(values).data)
    return name


def read_array(folder: str, name: str) -> np.ndarray:
    """The array of a file: mapped into memory where the store is a mounted folder, else read."""
    store, path = storage(folder)
    kind = np.dtype(name.rpartition(".")[2])
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with store.open_input_file(f"{path}/{name}") as source:
        return np.frombuffer(source.read(), kind)


@dataclass
class SortedTable:
    """Arrays sorted by hash in shards, each an equal range of hashes: shard -> (file of keys, of counts, size)."""

    folder: str
    bits: int
    shards: dict[int, tuple[str, str, int]]
    opened: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    def __post_init__(self) -> None:
        sizes = [self.shards.get(k, ("", "", 0))[2] for k in range(1 << self.bits)]
        self.starts = np.cumsum([0, *sizes])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key in the whole table, or -1, and its count. ``keys`` are sorted."""
        numbers, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        asked, begins = np.unique(keys >> np.uint64(64 - self.bits), return_index=True)
        for shard, begin, end in zip(asked.tolist(), begins, np.append(begins[1:], len(keys)), strict=True):
            if shard not in self.shards:
                continue
            if shard not in self.opened:
                self.opened[shard] = tuple(read_array(self.folder, name) for name in self.shards[shard][:2])
            have, count = self.opened[shard]
            part = slice(begin, end)
            at = np.minimum(np.searchsorted(have, keys[part]), len(have) - 1)
            hit = have[at] == keys[part]
            numbers[part] = np.where(hit, self.starts[shard] + at, -1)
            counts[part] = np.where(hit, count[at], 0)
        return numbers, counts


def count_keys(documents: DataFrame, keys_of: Callable[[list[str]], np.ndarray], bits: int) -> DataFrame:
    """(shard, keys, counts): sorted distinct keys of the texts with their counts, many rows a shard."""

    def emit(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, counts = merge_counts(held)
        counts = counts.astype(np.uint32)  # of one task's texts
        bounds = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        rows = [(k, planes(keys[a:b]), planes(counts[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["shard", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches):
            keys, counts = np.unique(keys_of([t or "" for t in batch.column("text").to_pylist()]), return_counts=True)
            held.append((keys, counts.astype(np.uint32)))
            size += len(keys)
            if size > HELD_KEYS:
                yield from emit(held)
                held, size = [], 0
        if held:
            yield from emit(held)

    return documents.select("text").mapInArrow(count, "shard int, keys binary, counts binary")


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of several (keys, counts) and the sums of their counts."""
    keys, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64)


def merged_shard(rows: pa.Table, folder: str) -> tuple[np.ndarray, np.ndarray, tuple]:
    """A shard's keys and counts, and the row (shard, files, size, sum) once they are written."""
    parts = [(unplaned(k, np.uint64), unplaned(c, np.uint32)) for k, c in zip(rows["keys"].to_pylist(), rows["counts"].to_pylist(), strict=True)]
    keys, counts = merge_counts(parts)
    narrow = counts.astype(np.min_scalar_type(counts.max()))
    return keys, counts, (rows["shard"][0].as_py(), write_array(folder, keys), write_array(folder, narrow), len(keys), int(counts.sum()))


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2, and 3 or more, from how many keys occur one to four times."""
    n1, n2, n3, n4 = np.maximum(counts, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.95, 2.95])])


@dataclass
class Model:
    """What scoring needs: the tables, the statistics' files by range of word numbers, and the totals."""

    words: SortedTable
    pairs: SortedTable
    statistics: dict[int, str]
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_totals: np.ndarray  # keys before a word: all, and words with one, two, more of them
    opened: dict[int, np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    @property
    def distinct(self) -> int:
        return int(self.words.starts[-1])

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and counts of hashes in any order; -1 and 0 for unknown words."""
        distinct, back = np.unique(hashes, return_inverse=True)
        numbers, counts = self.words.find(distinct)
        return numbers[back], counts[back]

    def statistic(self, numbers: np.ndarray) -> np.ndarray:
        """The statistics of words by number, a row each; zeros for -1."""
        distinct, back = np.unique(numbers, return_inverse=True)
        found = np.zeros((len(distinct), len(STATISTICS)), np.int64)
        parts, begins = np.unique(distinct // RANGE, return_index=True)
        for part, begin, end in zip(parts.tolist(), begins, np.append(begins[1:], len(distinct)), strict=True):
            if part in self.statistics:
                if part not in self.opened:
                    self.opened[part] = read_array(self.words.folder, self.statistics[part]).reshape(-1, len(STATISTICS))
                found[begin:end] = self.opened[part][distinct[begin:end] % RANGE]
        return found[back]

    def alone(self, before: np.ndarray) -> np.ndarray:
        """The probability of words by how many different words come before them."""
        total, *groups = self.word_totals
        total = max(total, 1)
        spread = (self.word_discounts[1:] @ groups) / total if sum(groups) else 1.0
        return np.maximum(before - self.word_discounts[np.minimum(before, 3)], 0) / total + spread / (self.distinct + 1)

    def probability(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The probability of each word number after a context's, -1 standing for unknown words."""
        base = self.alone(self.statistic(word)[:, 4])
        keys = np.where((context < 0) | (word < 0), 0, pair_keys(context, word))
        distinct, back = np.unique(keys, return_inverse=True)
        counts = np.where((context < 0) | (word < 0), 0, self.pairs.find(distinct)[1][back])
        total, *groups = self.statistic(context)[:, :4].T
        some = np.maximum(total, 1)
        spread = np.where(total > 0, self.pair_discounts[1:] @ np.array(groups) / some, 1.0)
        return np.maximum(counts - self.pair_discounts[np.minimum(counts, 3)], 0) / some + spread * base

    def score(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and the log10 probabilities of each text by counts and by the model."""
        hashes, begins = token_hashes(texts)
        numbers, counts = self.numbers(hashes)
        context = np.roll(numbers, 1)
        context[begins] = self.distinct
        sums = lambda values: np.add.reduceat(values, begins)
        return {
            "n_tokens": sums(np.ones(len(hashes), np.int64)), "n_known": sums((counts > 0).astype(np.int64)),
            "base_score": sums(np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))),
            "score": sums(np.log10(self.probability(context, numbers))),
        }


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of two word numbers, which ``mixed`` makes without collisions."""
    return mixed(context.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64))


def train(documents: DataFrame) -> Model:
    """Count the texts of ``documents`` and write the model to shared storage. Null texts are empty.

    An empty table gives a model to which every word is unknown."""
    folder = f"{new_workspace(documents.sparkSession, 'language-model')}/arrays"
    result = "shard int, key_file string, count_file string, size long, total long"
    kinds = pa.schema([("shard", pa.int32()), ("key_file", pa.string()), ("count_file", pa.string()), ("size", pa.int64()), ("total", pa.int64())])

    def merge_words(rows: pa.Table) -> pa.Table:
        return pa.table([[v] for v in merged_shard(rows, folder)[2]], schema=kinds)

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(WORD_SHARDS, size // TEXT_A_SHARD).bit_length() - 1
    found = count_keys(documents, lambda texts: token_hashes(texts)[0], bits).groupBy("shard").applyInArrow(merge_words, result).collect()
    words = SortedTable(folder, bits, {r["shard"]: (r["key_file"], r["count_file"], r["size"]) for r in found})
    tokens = sum(r["total"] for r in found)
    if words.starts[-1] >= 1 << 32:
        raise ValueError("A vocabulary of 2^32 words or more does not fit the keys of word pairs")
    lookup = Model(words, SortedTable(folder, 0, {}), {}, tokens, np.zeros(4), np.zeros(4), np.zeros(4))

    def keys_of(texts: list[str]) -> np.ndarray:
        hashes, begins = token_hashes(texts)
        numbers, _ = lookup.numbers(hashes)
        context = np.roll(numbers, 1)
        context[begins] = lookup.distinct
        return pair_keys(context, numbers)

    def merge_pairs(rows: pa.Table) -> pa.Table:
        """Write a shard of pairs; return its files and, by range, what it tells of single words."""
        keys, counts, row = merged_shard(rows, folder)
        pairs = unmixed(keys)
        context, word = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        told = [(-1, row[0], row[1], row[2], row[3], b"", b"", np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(np.int64).tobytes())]
        facts = [(context, counts.astype(np.int64), 0), *((context[m], None, k) for k, m in ((1, counts == 1), (2, counts == 2), (3, counts > 2))), (word, None, 4)]
        for numbers, weights, kind in facts:
            distinct, back = np.unique(numbers, return_inverse=True)
            sums = np.bincount(back, weights, len(distinct)).astype(np.uint64)
            bounds = np.searchsorted(distinct, np.arange(0, (distinct[-1] if len(distinct) else 0) + 2 * RANGE, RANGE))
            for part, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                if b > a:
                    told.append((part, kind, "", "", 0, planes((distinct[a:b] % RANGE).astype(np.uint32)), planes(sums[a:b]), b""))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*told, strict=True), told_kinds, strict=True)], told_names)

    told_names = ["part", "kind", "key_file", "count_file", "size", "numbers", "sums", "counts"]
    told_kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    bits = max(tokens // PAIRS_A_SHARD, 1).bit_length()
    counted = count_keys(documents, keys_of, bits).groupBy("shard").applyInArrow(
        merge_pairs, "part long, kind int, key_file string, count_file string, size long, numbers binary, sums binary, counts binary"
    )
    counted = stored(counted, "pair-counts")

    def gather(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the statistics of a range of words; return how many have 1, 2, ... words before them.

        What the shards tell of the range comes in batches, so a task holds one batch and the sums."""
        values = np.zeros((RANGE, len(STATISTICS)), np.int64)
        for batch in batches:
            for kind, numbers, sums in zip(*(batch.column(c) for c in ("kind", "numbers", "sums")), strict=True):
                values[unplaned(numbers.as_py(), np.uint32), kind.as_py()] += unplaned(sums.as_py(), np.uint64).astype(np.int64)
        used = np.flatnonzero(values.any(axis=1))[-1] + 1
        before = values[:, 4]
        groups = [*np.bincount(np.minimum(before, 5), minlength=6)[1:5], (before > 2).sum(), before.sum()]
        yield pa.RecordBatch.from_pydict({"part": [key[0].as_py()], "file": [write_array(folder, values[:used])], "groups": [[int(g) for g in groups]]})

    files = counted.where("part < 0").select("kind", "key_file", "count_file", "size", "counts").collect()
    ranges = counted.where("part >= 0").groupBy("part").applyInArrow(gather, "part long, file string, groups array<long>").collect()
    pairs = SortedTable(folder, bits, {r["kind"]: (r["key_file"], r["count_file"], r["size"]) for r in files})
    pair_groups = sum((np.frombuffer(r["counts"], np.int64) for r in files), np.zeros(4, np.int64))
    groups = sum((np.array(r["groups"]) for r in ranges), np.zeros(6, np.int64))
    return Model(
        words, pairs, {r["part"]: r["file"] for r in ranges}, tokens, discounts(pair_groups), discounts(groups[:4]),
        np.array([groups[5], groups[0], groups[1], groups[4]]),
    )


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with their token counts and log10 probabilities in place of ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return measured(documents, lambda texts: shared.value.score(texts), "n_tokens long, n_known long, base_score double, score double")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document under a model of those outside the held-out fold."""
    held_out = id_fold("doc_id", FOLDS) == HELD_OUT
    documents = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = train(documents.where("not held_out"))
    scored = score_documents(documents, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
