"""Byte pairs, periodic runs and hard negatives, against plain versions on small rows that the tests make up."""

import base64
import hashlib
import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm import byte_pairs, hard_negatives, periodic_runs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "\n \t\n", "a", "Don't we'll", "¡Ünï çödé! 🙂‍🙂", "x\x1cy\x85z　 w", "<|endoftext|>", "中文字符" * 300]


def test_ids_are_those_of_the_reference_library(spark):
    lines = [line.split() for line in Path(VOCABULARY).read_text().splitlines()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ODD + ["a" * 5000, "-" * 999, "ab" * 130, "Same text.", "Same text."]
    texts += ["".join(rng.choices("abcdefgh -'\n\téñ中1٢.,", k=rng.choice([5, 50, 400]))) for _ in range(300)]
    texts += ["".join(rng.choices("abcdefghé", k=rng.randint(1, 300))) for _ in range(100)]  # long single pieces
    rows = [(i, t, "an own column") for i, t in enumerate(texts)] + [(-1, None, "a null text"), (None, "a null id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r["doc_id"]: bytes(r["ids"]) for r in byte_pairs.encoded(documents, VOCABULARY).collect()}
    assert found.pop(-1) == b"" and len(found.pop(None)) > 0
    assert found == {i: np.array(library.encode_ordinary(t), "<u4").tobytes() for i, t in enumerate(texts)}
    digests = byte_pairs.round_trips(documents, VOCABULARY).where("doc_id >= 0").collect()
    for row in digests:
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
        assert (row["n_tokens"], row["ids_sha256"]) == (len(found[row["doc_id"]]) // 4, hashlib.sha256(found[row["doc_id"]]).hexdigest())
    assert byte_pairs.round_trips(documents.limit(0), VOCABULARY).count() == 0


def test_an_encoder_forgets_rare_pieces_without_changing_ids(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20)
    coder = byte_pairs.BytePairEncoder(Path(VOCABULARY).read_text())
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abc", k=3)) for _ in range(12)) for _ in range(60)]
    one_by_one = [coder.encode([t])[0] for t in texts]
    assert len(coder.known) + len(coder.older) < 80
    assert one_by_one == byte_pairs.BytePairEncoder(Path(VOCABULARY).read_text()).encode(texts)
    assert [coder.decode(ids).decode() for ids in one_by_one] == texts


def plain_runs(words):
    """(start, length, period) of all runs, by comparing the words with themselves at every distance."""
    least = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                least.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in least.items())


def texts_with_runs(count, seed):
    """Made-up word lists, most with blocks of words repeated a few times."""
    rng = random.Random(seed)
    for _ in range(count):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 5, 50])) for _ in range(rng.choice([0, 5, 24, 30, 100, 300]))]
        while words and rng.random() < 0.7:
            at, period = rng.randrange(len(words)), rng.randint(1, 20)
            block = [words[(at + i) % len(words)] for i in range(period)]
            words[at:at] = [block[i % period] for i in range(rng.randint(1, 120))]
        yield words


@pytest.mark.parametrize("batch", [1 << 18, 500])
def test_runs_match_a_plain_search(monkeypatch, batch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", batch)
    monkeypatch.setattr(periodic_runs, "COMPARED", 1000)
    texts = list(texts_with_runs(300, 7))
    found = list(periodic_runs.split_runs(texts))
    assert found == [plain_runs(words) for words in texts]
    assert sum(map(bool, found)) > 100
    for words, own in zip(texts, found, strict=True):
        gone = {i for start, length, period in own for i in range(start + period, start + length)}
        assert periodic_runs.collapsed(words, own) == [w for i, w in enumerate(words) if i not in gone]


def test_run_summaries_of_odd_rows(spark):
    block = "one two three four five six seven eight "
    rows = [(1, "x " + block * 4 + "y", 5), (2, None, 5), (3, "", 5), (4, "word " * 30_000, 5), (4, "word " * 30_000, 5), (None, block * 2, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, period long")
    found = {r["doc_id"]: r for r in periodic_runs.run_summaries(documents).collect()}
    assert found[1][1:6] == (1, 1, 32, 8, 4000)
    assert found[4][1:6] == (1, 0, 30_000, 1, 30_000_000)
    for doc_id in (2, 3, None):
        assert found[doc_id]["n_runs"] == 0 and found[doc_id]["period"] is None
        assert found[doc_id]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    kept = {(r["doc_id"], r["text"], r["period"]) for r in periodic_runs.collapse_runs(documents).collect()}
    assert kept == {(1, f"x {block}y", 5), (2, None, 5), (3, "", 5), (4, "word", 5), (None, block * 2, None)}
    assert periodic_runs.run_summaries(documents.limit(0)).count() == 0


def plain_negatives(rows, step):
    """All hard negatives, by scoring every row for every anchor."""
    kept = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * x) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, whole), whole)
    found = set()
    for anchor, (label, vector) in kept.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, l) for i, (l, v) in kept.items() if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            near = [(s, i) for s, i, l in scored if l != label and -80 * score <= -100 * s <= -100 * score][:5]
            found |= {(anchor, positive, n + 1, i, -score, -s) for n, (s, i) in enumerate(near)}
    return found


def test_hard_negatives_match_a_plain_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "SCORED", 30)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(6, size=400)] + 0.3 * rng.normal(size=(400, 8))).round(2)
    vectors[300:] = vectors[300]  # a large group of equal vectors
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, [math.nan] * 8), (1030, 1, [math.inf] + [0.0] * 7), (1040, 1, [None] * 8)]
    rows += [(None, 1, [1.0] * 8), (1050, 1, []), (1060, 2, [0.5, 0.5]), (1070, 1, [0.0] * 8), rows[7], rows[20], (20, 2, [0.1] * 8)]
    table = spark.createDataFrame([(*row, "an own column") for row in rows], "vec_id long, label int, embedding array<double>, score string")
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == plain_negatives(rows, 10)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
