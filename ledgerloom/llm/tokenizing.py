"""Token ids of whole texts by a public tokenizer, with the pieces between spaces encoded once."""

from __future__ import annotations

import functools
import string
from array import array
from collections.abc import Iterable
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.tables import Remembered

#: Pieces in a worker's newer store, beyond which it becomes the older one. Both take some 70 MB at most.
CACHED_PIECES = 150_000
#: Words encoded in one text.
JOINED = 256
MARKS = string.punctuation.encode()


def plain(word: bytes) -> bool:
    """Whether a piece is letters alone, and still is once normalised and lower-cased."""
    if word.isalpha():  # ASCII letters
        return True
    text = word.decode()
    return text.isalpha() and "İ" not in text and is_normalized("NFC", text)


class PieceEncoder:
    """Encodes texts with a tokenizer that lower-cases, never joins text across white space, and
    splits letters from the marks after them.

    The ids of a text are then those of its pieces in order, and most pieces recur. A word with marks
    after it has the ids of the word and of the marks, so words are encoded without them."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = Remembered()
        self.older: dict[bytes, bytes] = Remembered()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Whether an id ends a word; none does where the tokenizer doesn't mark the ends of words.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def unknown(self, pieces: Iterable[bytes]) -> list[bytes]:
        """Those of ``pieces`` that must be encoded. Others that only the older store has move to the newer one."""
        known, older = self.known, self.older
        new = [piece for piece in pieces if piece not in known]
        known.update((piece, older.pop(piece)) for piece in new if piece in older)
        return [piece for piece in new if piece not in known]

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces one by one."""
        found = self.ids([p.decode() for p in pieces])
        self.known.update((piece, array("I", ids).tobytes()) for piece, ids in zip(pieces, found, strict=True))

    def learn_words(self, words: list[bytes]) -> None:
        """Encode pieces of letters alone, many in one text, which costs half as much.

        Every word ends with an id that says so; with a tokenizer that has no such ids, words are encoded
        one by one."""
        groups = [words[at : at + JOINED] for at in range(0, len(words), JOINED)]
        for group, ids in zip(groups, self.ids([b" ".join(g).decode() for g in groups]), strict=True):
            found = np.array(ids, np.uint32)
            ends = (np.flatnonzero(self.last[found]) + 1) * 4
            if len(ends) != len(group):
                self.learn(group)
                continue
            data, start = found.tobytes(), 0
            for word, end in zip(group, ends.tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers.

        Arrow numbers the different pieces of all texts, so each is looked up once, and strings their ids together."""
        if len(self.known) > CACHED_PIECES:
            self.older.clear()
            self.known, self.older = self.older, self.known
        split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
        numbered = split.flatten().dictionary_encode()
        if not len(numbered):
            return [b""] * len(texts)
        pieces = numbered.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        new = self.unknown(pieces)
        marked = {piece: word for piece in new if plain(word := piece.rstrip(MARKS))}
        self.learn_words(self.unknown(set(marked.values())))
        marks = {piece[len(word) :] for piece, word in marked.items()}
        self.learn(self.unknown(marks.union(piece for piece in new if piece not in marked)))
        for piece, word in marked.items():
            if len(piece) > len(word):
                self.known[piece] = self.known[word] + self.known[piece[len(word) :]]
        ids = pa.array(map(self.known.__getitem__, pieces), pa.large_binary()).take(numbered.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        return [data[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])]


@functools.cache
def encoder(definition: str) -> PieceEncoder:
    """A worker's encoder for a tokenizer's JSON definition, kept from task to task."""
    return PieceEncoder(definition)
