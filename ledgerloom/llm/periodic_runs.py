"""Periodic runs: stretches of a text that repeat a block of words at least three times in a row.

The texts of a batch are compressed by Re-Pair: word pairs that recur become symbols, then pairs of those,
until each text is one symbol. A run lies across the boundary between the halves of the smallest symbol
that holds it, so runs are looked for at each symbol's boundary once, however often the symbol occurs.
What is found there is moved to all places that the symbol derives, and intervals that are part of a longer
one of the same period are left out.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.llm.hashing import MIX, mixed
from ledgerloom.llm.tables import measured

#: The fewest words of a run, and the fewest periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words that the longer side of a run's boundary has in common with the words a period away, at least.
ANCHOR = LEAST_WORDS // 2 - LEAST_WORDS // LEAST_PERIODS
#: Words of a batch that are compressed together, and pairs of places compared at a time.
BATCH_WORDS, COMPARED = 1 << 18, 1 << 20

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  #: starts, ends and periods


def symbols(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Re-Pair: each step's new symbols, as (symbol of each occurrence, start, middle, end of it).

    ``words`` are numbered words and ``text`` the text of each. A step replaces every pair that occurs
    twice or more and is more frequent than the pairs it overlaps; when no pair recurs, neighbours
    within a text are joined evenly until it is one symbol."""
    sequence, owner = words.astype(np.int64), text
    start = np.arange(len(words))
    end = start + 1
    fresh = int(sequence.max(initial=-1)) + 1
    often = owner[:-1] == owner[1:]  # pairs that may recur; what does not recur once never will
    while True:
        same = owner[:-1] == owner[1:]
        if not same.any():
            return
        asked = np.flatnonzero(often)
        _, kind, count = np.unique(sequence[asked] * fresh + sequence[asked + 1], return_inverse=True, return_counts=True)
        again = count[kind] > 1
        often[asked[~again]] = False
        asked, kind = asked[again], kind[again]
        if len(asked):
            pair, order = np.zeros((2, len(same)), np.int64)
            pair[asked] = kind
            # Among equally frequent pairs a hash decides, so that no long chains of symbols arise.
            order[asked] = count[kind] << 32 | (mixed(kind.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            top = often & (order >= np.append(0, order[:-1])) & (order >= np.append(order[1:], 0))
            first = top & ~np.append(False, top[:-1])
            # Of overlapping equal pairs, as in "a a a a", every second one counts.
        else:
            pair, top = np.arange(len(same)), same
            first = same & ~np.append(False, same[:-1])
        place = np.arange(len(top))
        at = np.flatnonzero(top & ((place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0))
        yield fresh + pair[at], start[at], start[at + 1], end[at + 1]
        sequence[at] = fresh + pair[at]
        end[at] = end[at + 1]
        fresh += len(count) if len(asked) else len(same)
        stay = np.ones(len(sequence), bool)
        stay[at + 1] = False
        often[at] = np.append(often, False)[at + 1]
        sequence, owner, start, end = sequence[stay], owner[stay], start[stay], end[stay]
        often = np.append(often, False)[stay][:-1] & (owner[:-1] == owner[1:])


class Stretches:
    """Hashes of all stretches of 1, 2, 4, ... words, to compare words at many places at once."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.levels = [mixed(words + MIX)]
        while 2 << len(self.levels) <= 2 * longest and 1 << len(self.levels) <= len(words):
            size = 1 << len(self.levels) - 1
            last = self.levels[-1]
            self.levels.append(mixed(mixed(last[:-size]) + last[size:]))

    def alike_after(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from places ``a`` and ``b`` on are equal, up to ``most``."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            hashes, size = self.levels[level], 1 << level
            for _ in range(2 if level == len(self.levels) - 1 else 1):
                fits = np.flatnonzero(found + size <= most)
                equal = fits[hashes[a[fits] + found[fits]] == hashes[b[fits] + found[fits]]]
                found[equal] += size
        return found

    def alike_before(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words right before places ``a`` and ``b`` are equal, up to ``most``."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            hashes, size = self.levels[level], 1 << level
            for _ in range(2 if level == len(self.levels) - 1 else 1):
                fits = np.flatnonzero(found + size <= most)
                equal = fits[hashes[a[fits] - found[fits] - size] == hashes[b[fits] - found[fits] - size]]
                found[equal] += size
        return found


class Recurrences:
    """Where the ``ANCHOR`` words at a place occur again."""

    def __init__(self, stretches: Stretches) -> None:
        hashes = stretches.levels[ANCHOR.bit_length() - 1]
        self.places = np.argsort(hashes, kind="stable")
        keys = hashes[self.places]
        self.span = len(hashes) + 1
        groups = np.append(True, keys[1:] != keys[:-1]).cumsum() * self.span
        self.order = groups + self.places
        self.group = np.empty(len(hashes), np.int64)
        self.group[self.places] = groups

    def between(self, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first of ``places`` and the one after the last that equal ``place`` and lie in [low, high)."""
        return np.searchsorted(self.order, self.group[place] + low), np.searchsorted(self.order, self.group[place] + high)


def boundary_runs(stretches: Stretches, again: Recurrences, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, *Runs]]:
    """(symbol, starts, ends, periods) of the runs within [start, end) that lie across ``middle``.

    One half of a run is on one side of the boundary at least, and the ``ANCHOR`` words there recur a period
    further on that side."""
    for right in (True, False):
        place = middle if right else middle - ANCHOR
        fits = np.flatnonzero((place >= start) & (place + ANCHOR <= end))
        at = place[fits]
        low, high = again.between(at, at + 1, end[fits] - ANCHOR + 1) if right else again.between(at, start[fits], at)
        count = np.maximum(high - low, 0)
        some = count > 0
        fits, low, count = fits[some], low[some], count[some]
        cuts = np.searchsorted(count.cumsum(), np.arange(COMPARED, count.sum() + COMPARED, COMPARED)) + 1
        for part in np.split(np.arange(len(fits)), cuts):
            if not len(part):
                continue
            of = np.repeat(fits[part], count[part])
            nth = np.arange(len(of)) - np.repeat(count[part].cumsum() - count[part], count[part])
            other = again.places[np.repeat(low[part], count[part]) + nth]
            a, b = (middle[of], other) if right else (other + ANCHOR, middle[of])
            period = b - a
            short = (end - start)[of] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            of, a, b, period = of[short], a[short], b[short], period[short]
            after = stretches.alike_after(a, b, end[of] - b)
            before = stretches.alike_before(a, b, a - start[of])
            first, last = a - before, b + after
            long = last - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            long &= (first < middle[of]) & (last > middle[of])
            yield of[long], first[long], last[long], period[long]


def least_periods(owner: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The numbers of the intervals that stay when each one keeps its smallest period only."""
    order = np.lexsort((period, end, start, owner))
    own, a, b = owner[order], start[order], end[order]
    return order[np.append(True, (own[1:] != own[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(order)]]


def outermost(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> Runs:
    """The intervals that are no part of another of the same period, by start, then period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Ends rise within a period if those of earlier periods are moved below them.
    offset = np.append(0, (period[1:] != period[:-1]).cumsum()) * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + offset[: len(end)])
    stay = np.append(True, end[1:] + offset[1 : len(end)] > reach[:-1])[: len(end)]
    start, end, period = start[stay], end[stay], period[stay]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def runs(words: np.ndarray, text: np.ndarray) -> Runs:
    """All runs in the texts that ``text`` deals ``words`` to: maximal stretches of ``LEAST_WORDS`` words
    and ``LEAST_PERIODS`` periods or more, by start, then period."""
    none = np.zeros(0, np.int64)
    if len(words) < LEAST_WORDS:
        return none, none, none
    stretches = Stretches(words, int(np.bincount(text).max()))
    again = Recurrences(stretches)
    found = [(none, none, none)]
    for symbol, start, middle, end in symbols(words, text):
        kinds, one, kind = np.unique(symbol, return_index=True, return_inverse=True)
        large = np.flatnonzero((end - start)[one] >= LEAST_WORDS)
        one = one[large]
        if not len(one):
            continue
        parts = list(boundary_runs(stretches, again, start[one], middle[one], end[one]))
        of, first, last, period = map(np.concatenate, zip(*parts, strict=True)) if parts else (none,) * 4
        least = least_periods(of, first, last, period)
        of, first, last, period = of[least], first[least], last[least], period[least]
        if not len(of):
            continue
        # Every occurrence of the symbol has its runs.
        order = np.argsort(kind, kind="stable")
        begins = np.searchsorted(kind[order], large[of])
        times = np.bincount(kind, minlength=len(kinds))[large[of]]
        nth = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
        moved = start[order[np.repeat(begins, times) + nth]] - np.repeat(start[one[of]], times)
        found.append((np.repeat(first, times) + moved, np.repeat(last, times) + moved, np.repeat(period, times)))
    return outermost(*map(np.concatenate, zip(*found, strict=True)))


def split_runs(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """(start, length, period) of each text's runs; short texts are searched together."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    at = 0
    while at < len(texts):
        upto, size = at + 1, len(texts[at])
        while upto < len(texts) and size + len(texts[upto]) <= BATCH_WORDS:
            size += len(texts[upto])
            upto += 1
        lengths = np.fromiter(map(len, texts[at:upto]), np.int64, upto - at)
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts[at:upto])), np.uint64, size)
        start, end, period = runs(words, np.repeat(np.arange(upto - at), lengths))
        begins = lengths.cumsum() - lengths
        cuts = np.searchsorted(start, begins).tolist() + [len(start)]
        for number, begin in enumerate(begins.tolist()):
            own = slice(cuts[number], cuts[number + 1])
            yield list(zip((start[own] - begin).tolist(), (end - start)[own].tolist(), period[own].tolist(), strict=True))
        at = upto


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with one period of each run. A word goes if any run holds it after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in found):
        if end > at:
            kept += words[at:start]
            at = end
    return kept + words[at:]


FIELDS = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def run_summaries(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with the most periods, and digests of the list of runs and
    of the text with each run collapsed to one period.

    ``documents`` has ``text``; its other columns are kept, but for those named like an output. The run is
    null for a text without any, such as a null one. Of equally long runs, counted in periods, the first
    counts, then that with the smaller period."""

    def measure(texts: list[str]) -> dict:
        words = [t.encode().split() for t in texts]  # bytes: split at the six ASCII spaces alone
        columns: dict[str, list] = {name.split()[0]: [] for name in FIELDS.split(", ")}
        for own, found in zip(words, split_runs(words), strict=True):
            best = None
            for run in found:  # exact comparison of length / period
                if best is None or run[1] * best[2] > best[1] * run[2]:
                    best = run
            row = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
            listed = "".join(f"{a},{n},{q}\n" for a, n, q in found)
            digests = hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(collapsed(own, found))).hexdigest()
            for column, value in zip(columns.values(), (len(found), *row, *digests), strict=True):
                column.append(value)
        return columns

    return measured(documents, measure, FIELDS)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with each run collapsed to one period in the texts that have one; the words of such a
    text are then joined by single spaces. Other rows, null and empty texts included, stay as they are."""

    def measure(texts: list[str]) -> dict:
        words = [t.encode().split() for t in texts]
        return {"text": [
            b" ".join(collapsed(own, found)).decode() if found else text
            for text, own, found in zip(texts, words, split_runs(words), strict=True)
        ]}

    return measured(documents.where("text is not null"), measure, "text string").select(documents.columns).union(documents.where("text is null"))
