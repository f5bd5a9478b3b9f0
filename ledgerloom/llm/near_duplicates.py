"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A sketch draws the few smallest of a text's k-mers under its own hash order, each k-mer labelled with
its occurrence number, and keeps them in text order. Two texts agree in a sketch the likelier the
smaller their edit distance. Documents that share a sketch are compared with the most connected of them,
so a group of n copies costs n comparisons. Where that leaves documents of a group in different classes,
these are compared with each other, but for pairs whose word counts alone rule a near copy out.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.hashing import MIX, folded_words, mixed, shingles, word_hashes
from ledgerloom.llm.tables import measured, parted_by_ids, small_batches, stored, table

#: Words of a k-mer, k-mers that a sketch draws, and sketches of a document.
KMER, DRAWN, SKETCHES = 5, 3, 48
#: The least similarity of near copies: 1 less edited words over the words of the longer text.
SIMILARITY = 0.8
#: K-mers hashed at a time, to bound the memory that a long text takes.
BLOCK = 1 << 14
#: 64-bit numbers in the parities of a text's words.
PARITIES = 32

ORDERS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * MIX) | np.uint64(1)


def labelled(kmers: np.ndarray) -> np.ndarray:
    """K-mer hashes mixed with their occurrence number in the text."""
    order = np.argsort(kmers, kind="stable")
    ordered = kmers[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    number = np.arange(len(kmers)) - np.repeat(first, np.diff(np.append(first, len(kmers))))
    found = np.empty_like(kmers)
    found[order] = mixed(ordered + number.astype(np.uint64) * MIX)
    return found


def order_min_hash(words: list[bytes]) -> np.ndarray:
    """The sketches of a text with a word at least."""
    kmers = labelled(shingles(word_hashes(words), KMER))
    best = np.zeros((SKETCHES, 0), np.int64)
    for at in range(0, len(kmers), BLOCK):
        part = np.arange(at, min(at + BLOCK, len(kmers)))
        places = np.hstack([best, np.broadcast_to(part, (SKETCHES, len(part)))]) if at else np.broadcast_to(part, (SKETCHES, len(part)))
        values = kmers[places] * ORDERS[:, None] if at else kmers[part] * ORDERS[:, None]
        if places.shape[1] > DRAWN:
            drawn = np.argpartition(values, DRAWN - 1, axis=1)[:, :DRAWN]
            places = np.take_along_axis(places, drawn, axis=1)
        best = places
    found = np.arange(SKETCHES, dtype=np.uint64)
    for place in np.sort(best, axis=1).T:
        found = mixed(found + kmers[place])
    return found.view(np.int64)


def sketched(documents: DataFrame) -> DataFrame:
    """(doc_id, digest, sketches): the digest is that of the words, null for a text without any."""

    def measure(texts: list[str]) -> dict:
        words = [folded_words(t) for t in texts]
        return {
            "digest": [xxhash.xxh3_128_digest(b" ".join(w)) if w else None for w in words],
            "sketches": [order_min_hash(w) if w else None for w in words],
        }

    return measured(documents.select("doc_id", "text").where("doc_id is not null"), measure, "digest binary, sketches array<long>", rows=200)


def within(a: list[bytes], b: list[bytes], most: int) -> bool:
    """Whether at most ``most`` words must be inserted, deleted or replaced to turn ``a`` into ``b``.

    The alignment follows the main diagonal in a band of that width. A column of the band is one
    integer whose bits say where distances rise or fall, so a word takes a few operations."""
    if abs(len(a) - len(b)) > most:
        return False
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if max(len(a), len(b)) - sum((Counter(a) & Counter(b)).values()) > most:
        return False
    if not a or not b:
        return True
    # Bit k of the band at column j stands for row j - most + k of ``a``; rows before the first match nothing.
    width = 2 * most + 1
    full = (1 << width) - 1
    places: dict[bytes, tuple[int, int]] = {}  # a word's bits, and the column that they are counted from
    for row in range(min(most, len(a))):
        bits, _ = places.get(a[row], (0, 0))
        places[a[row]] = bits | 1 << (row + most), 0
    up, down, distance = full & ~((1 << most) - 1), 0, min(most, len(a))
    last = len(a) - 1
    for column, word in enumerate(b):
        if (row := column + most) <= last:
            bits, since = places.get(a[row], (0, column))
            places[a[row]] = bits >> (column - since) | 1 << (2 * most), column
        bits, since = places.get(word, (0, column))
        match = bits >> (column - since)
        same = ((((match & up) + up) ^ up) | match | down) & full
        rise = (down | ~(same | up)) & full
        fall = same & up
        if column + most <= last:
            distance += not same >> (2 * most) & 1
        else:
            edge = last - column + most
            distance += (rise >> edge & 1) - (fall >> edge & 1)
        shifted = same >> 1
        up = (fall | ~(shifted | rise)) & full
        down = shifted & rise
    return distance <= most


def similar(a: str, b: str) -> bool:
    """Whether two texts are near copies by their words."""
    one, other = folded_words(a), folded_words(b)
    return within(one, other, int((1 - SIMILARITY) * max(len(one), len(other)) + 1e-9))


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (id, first) with whether their texts are near copies, stored."""

    def compare(batches):
        for batch in small_batches(batches, 200):
            a, b = (batch.column(name).to_pylist() for name in ("text", "first_text"))
            same = pa.array([similar(x or "", y or "") for x, y in zip(a, b, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("first"), same], ["id", "first", "same"])

    first = texts.select(F.col("doc_id").alias("first"), F.col("text").alias("first_text"))
    both = pairs.join(texts.select(F.col("doc_id").alias("id"), "text"), "id").join(first, "first")
    return stored(both.select("id", "first", "text", "first_text").mapInArrow(compare, "id long, first long, same boolean"), "compared")


def word_parities(text: str) -> tuple[int, np.ndarray]:
    """The number of words, and for each of ``64 * PARITIES`` buckets whether it holds an odd number of them.

    Repetitions of a word are told apart by their number. An inserted or deleted word changes one bucket and
    a replaced one two, and as many words are inserted or deleted as the lengths differ by. So texts that
    differ in more than ``2 * n`` buckets less the difference of their lengths are more than n edits apart."""
    words = folded_words(text)
    hashes = labelled(word_hashes(words)) if words else np.zeros(0, np.uint64)
    counts = np.bincount((hashes % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES)
    return len(hashes), np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def pairs_apart(members: DataFrame) -> DataFrame:
    """Pairs (id, first) of ``members`` with a common key that are of different classes and may be near copies.

    ``members`` are (key, id, class, keys, words, parities), ``keys`` being all that the document shares with others.
    A pair is met under the least of its common keys alone, so it is given once however many these are."""
    members = members.withColumn("lesser", F.filter("keys", lambda k: k < F.col("key"))).drop("keys")
    a, b = members.alias("a"), members.alias("b")
    apart = F.abs(F.col("a.words") - F.col("b.words"))
    most = F.floor(F.greatest("a.words", "b.words") * (1 - SIMILARITY) + 1e-6)
    differing = sum(F.bit_count(F.col("a.parities")[k].bitwiseXOR(F.col("b.parities")[k])) for k in range(PARITIES))
    may = (F.col("a.id") > F.col("b.id")) & (F.col("a.class") != F.col("b.class")) & (apart <= most) & (differing <= 2 * most - apart)
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & may & ~F.arrays_overlap("a.lesser", "b.lesser"))
    return pairs.select("a.id", F.col("b.id").alias("first"))


def left_over(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (id, first) that share a sketch, are of different classes, and may be near copies.

    ``members`` are (key, id, first), ``first`` being the document that the group was compared with."""

    def measure(texts: list[str]) -> dict:
        lengths, parities = zip(*map(word_parities, texts), strict=True) if texts else ((), ())
        return {"words": lengths, "parities": parities}

    classed = members.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    classed = stored(classed, "classed-members")
    split = classed.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most").select("key")
    members = stored(classed.join(split, "key", "left_semi"), "open-members")
    # A pair with a key whose first document is one of the two has been compared, so that key counts among its keys.
    keys = members.groupBy("id").agg(F.collect_set("key").alias("keys"))
    rest = members.where("id <> first").drop("first")
    open_texts = texts.join(rest.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    profiles = stored(measured(open_texts, measure, "words long, parities array<long>", rows=200), "word-parities")
    rest = stored(rest.join(profiles.withColumnRenamed("doc_id", "id").join(keys, "id"), "id"), "open-profiles")
    return pairs_apart(rest).distinct()


def near_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) of each document with an id; class_id is the smallest id of its group.

    Equal texts form a group without comparison. Of the others, those that share a sketch are compared
    with the one among them that shares most sketches with others, as the text that copies were made from
    does. Pairs that share a sketch and are still of different classes are then compared themselves. A text
    without words is alone, and so is a null text."""
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(sketched(documents), "sketches")
    distinct = sketches.where("digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "sketches")).alias("one"))
    own = stored(distinct.select(F.col("one.doc_id").alias("id"), "one.sketches", "digest"), "distinct-texts")
    keys = own.select("id", F.explode("sketches").alias("key"))
    groups = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "sketch-groups")
    members = stored(keys.join(groups, "key"), "sketch-members")
    shared = stored(members.groupBy("id").agg(F.struct(F.sum("n"), -F.col("id")).alias("shared")), "shared-sketches")
    firsts = members.join(shared, "id").groupBy("key").agg(F.max_by("id", "shared").alias("first"))
    members = stored(members.drop("n").join(stored(firsts, "first-members"), "key"), "compared-members")
    candidates = shared.select(F.col("id").alias("doc_id"))
    texts = stored(parted_by_ids(documents, candidates)[0].join(candidates, "doc_id", "left_semi"), "candidate-texts")
    edges = compared(members.where("id <> first").select("id", "first").distinct(), texts).where("same").select("id", "first")
    hung = components(edges.toDF("a", "b")).toDF("id", "class")
    more = compared(left_over(members, hung, texts), texts).where("same").select("id", "first")
    if not more.isEmpty():
        hung = components(hung.union(more).toDF("a", "b")).toDF("id", "class")
    classes = own.join(hung, "id", "left").select("digest", F.coalesce("class", "id").alias("class"))
    return (
        sketches.select("doc_id", "digest").join(stored(classes, "text-classes"), "digest", "left")
        .select("doc_id", F.coalesce("class", "doc_id").alias("class_id"))
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by its smallest document id."""
    return near_copies(table(spark, folder, "documents"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group: that with the smallest id.

    Rows that repeat an id are one document, of which one row stays. Rows without an id stay."""
    classes = stored(near_copies(documents), "classes")
    dropped = classes.where("doc_id <> class_id").select("doc_id").distinct()
    again = classes.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("class_id").alias("c")).where("n > 1 and c = doc_id").select("doc_id")
    again = stored(again, "repeated-ids")
    listed = stored(dropped.union(again), "listed-ids")
    some, others = parted_by_ids(documents, listed)
    alone = some.join(listed, "doc_id", "left_anti")
    rest = some.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return others.union(alone.union(rest).select(documents.columns))
