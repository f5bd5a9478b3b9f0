"""Byte-level BPE: token ids of whole texts, and the bytes that ids stand for.

The pieces of a text are encoded apart. Pieces that are new to a worker are laid out as padded matrices,
one for each range of lengths; in every round each row merges its leftmost pair of the lowest rank, and
rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.hashing import mixed
from ledgerloom.llm.tables import measured, table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: White space as Unicode defines it; the shorthand of the regex library takes in control characters.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Where texts are split before encoding.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: The rank of a pair that no token is made of, and the key of a free slot.
NO_RANK, FREE = np.int32(2**31 - 1), np.uint64(2**64 - 1)
#: Bytes of the longest piece that is merged in a matrix. A round costs time by a row's length, so longer
#: pieces, such as rows of dashes, are merged by a heap in the same order.
LONGEST_ROW = 256
#: Bytes of a matrix' rows at a time, and pieces that a worker remembers in each of two generations.
MATRIX_BYTES, REMEMBERED = 1 << 20, 250_000


class PairRanks:
    """The rank of each pair of tokens that merge, in a hash table that looks up whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        cuts = ((ranks.get(t[:k]), ranks.get(t[k:]), rank) for t, rank in ranks.items() for k in range(1, len(t)))
        left, right, rank = np.array([c for c in cuts if None not in c[:2]], np.uint64).reshape(-1, 3).T
        keys = left << np.uint64(32) | right
        self.mask = np.uint64((1 << max(4 * len(keys), 8).bit_length()) - 1)
        self.keys = np.full(int(self.mask) + 1, FREE)
        self.ranks = np.full(int(self.mask) + 1, NO_RANK)
        slots = mixed(keys) & self.mask
        while len(keys):  # each free slot takes one of the keys that ask for it, the others try the next
            free = self.keys[slots] == FREE
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = rank[placed]
            keys, rank, slots = keys[~placed], rank[~placed], slots[~placed] + np.uint64(1) & self.mask

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of tokens; padding, which is -1, has none."""
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(2**32 - 1)).ravel()
        found = np.full(len(keys), NO_RANK)
        asking = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slots = mixed(keys[asking]) & self.mask
        while len(asking):
            met = self.keys[slots]
            hit = met == keys[asking]
            found[asking[hit]] = self.ranks[slots[hit]]
            further = ~hit & (met != FREE)
            asking, slots = asking[further], slots[further] + np.uint64(1) & self.mask
        return found.reshape(left.shape)


class BytePairEncoder:
    """Encodes texts by a vocabulary of ranked byte strings and decodes ids.

    ``vocabulary`` has a line for each token: its bytes in base 64, a space, its rank, which is its id."""

    def __init__(self, vocabulary: str) -> None:
        lines = map(str.split, vocabulary.splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pairs = PairRanks(self.ranks)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of pieces of two bytes or more, all rows of one matrix."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.full((len(pieces), lengths.max()), -1, np.int32)
        tokens[np.arange(tokens.shape[1]) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.of(tokens[:, :-1], tokens[:, 1:])
        found: list[np.ndarray] = [tokens[:0]] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            rank = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            for done in np.flatnonzero(rank == NO_RANK).tolist():
                found[rows[done]] = tokens[done][tokens[done] >= 0]
            going = rank != NO_RANK
            rows, tokens, ranks, at, rank = rows[going], tokens[going], ranks[going], at[going, None], rank[going]
            if not len(rows):
                break
            np.put_along_axis(tokens, at, rank[:, None], axis=1)
            column = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, column + (column > at), axis=1)
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] > at), axis=1)
            for left in (at[:, 0] - 1, at[:, 0]):  # the pairs that the new token is part of
                of = np.flatnonzero((left >= 0) & (left < ranks.shape[1]))
                ranks[of, left[of]] = self.pairs.of(tokens[of, left[of]], tokens[of, left[of] + 1])
        return found

    def merged_long(self, piece: bytes) -> np.ndarray:
        """The ids of a long piece. Waiting pairs lie in a heap by rank and place."""
        tokens = [self.ranks[bytes([b])] for b in piece]
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        rank = lambda a, b: self.ranks.get(self.tokens[a] + self.tokens[b])
        first = ((rank(a, b), at, a, b) for at, (a, b) in enumerate(zip(tokens, tokens[1:], strict=False)))
        heap = [pair for pair in first if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            new, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if tokens[at] != left or gone == len(tokens) or tokens[gone] != right:
                continue  # one of the two has merged since
            tokens[at], tokens[gone] = new, -1
            after[at] = after[gone]
            if after[at] < len(tokens):
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b < len(tokens) and (found := rank(tokens[a], tokens[b])) is not None:
                    heapq.heappush(heap, (found, a, tokens[a], tokens[b]))
        found = np.array(tokens, np.int32)
        return found[found >= 0]

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece. A piece that is a token has its id, whatever its pairs merge to."""
        found: list[np.ndarray] = [np.array([self.ranks[p]], np.int32) if p in self.ranks else None for p in pieces]
        buckets: dict[int, list[int]] = {}
        for number, piece in enumerate(pieces):
            if found[number] is not None:
                continue
            if len(piece) > LONGEST_ROW:
                found[number] = self.merged_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(number)
        for width, numbers in buckets.items():
            rows = MATRIX_BYTES >> width
            for at in range(0, len(numbers), rows):
                part = numbers[at : at + rows]
                for number, ids in zip(part, self.merged_rows([pieces[n] for n in part]), strict=True):
                    found[number] = ids
        return found

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces. What was not met for a whole generation is forgotten."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = []
        for piece in pieces.difference(self.known):
            if (ids := self.older.get(piece)) is None:
                missing.append(piece)
            else:
                self.known[piece] = ids
        ids = self.merge([piece.encode() for piece in missing])
        self.known.update((piece, one.astype("<u4").tobytes()) for piece, one in zip(missing, ids, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        pieces = [PIECES.findall(text) for text in texts]
        self.learn(set().union(*pieces))
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def encoder(vocabulary: str) -> BytePairEncoder:
    """A worker's encoder, kept from task to task."""
    return BytePairEncoder(vocabulary)


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` with ``ids`` in place of ``text``; ``vocabulary`` is the path of a file of ranks.

    A null text is empty, an empty text has no ids. Rows keep their other columns but one named ``ids``,
    which is replaced; repeated rows are encoded each."""
    ranks = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text())
    return measured(documents, lambda texts: {"ids": encoder(ranks.value).encode(texts)}, "ids binary")


def round_trips(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of what they decode to."""
    ranks = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text())

    def measure(texts: list[str]) -> dict:
        coder = encoder(ranks.value)
        ids = coder.encode(texts)
        return {
            "n_tokens": [len(i) // 4 for i in ids],
            "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(coder.decode(i)).hexdigest() for i in ids],
        }

    return measured(documents.select("doc_id", "text"), measure, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_pair_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of every document by the vocabulary in the folder TOKENIZER_DIR, and their decoding, as digests."""
    return round_trips(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
