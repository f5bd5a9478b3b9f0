"""Line-first cleaning: judge each line, remove those that fail, then reject texts that lost too much.

A line fails when it is a run of navigation links, holds little but symbols or capitals, is a known
boilerplate phrase, repeats an earlier line, or is a long line without any sentence punctuation.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.tables import measured, table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: A text needs this many words, and at most this percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED, WINDOW = 20, 30, 8
#: A text is rejected when its failed lines hold more than this share of its words.
MOST_LOST = 0.3

#: Phrases of page furniture; a short line that holds one fails.
BOILERPLATE = re.compile(
    r"(?i)\b(cookies?|privacy policy|terms of (use|service)|all rights reserved|javascript|sign (in|up)|log ?in"
    r"|subscribe|newsletter|share (this|on)|read more|click here|skip to|back to top|lorem ipsum)\b"
)
SEPARATOR = re.compile(r"(?:^|\s)[|>»›·•/\-–]+(?=\s|$)")
MARKED = re.compile(r"[#*$%&<>=~^|]{2,}|!!|\?\?")


def line_fails(line: str) -> bool:
    """Whether a line, of one word at least, is page furniture or noise rather than prose."""
    words = line.split()
    n = len(words)
    if n >= 4 and len(SEPARATOR.findall(line)) >= 0.2 * n:
        return True  # links side by side
    if len(MARKED.findall(line)) >= 0.3 * n:
        return True  # words dressed in symbols
    if n >= 8 and line.isupper():
        return True
    if n <= 20 and BOILERPLATE.search(line):
        return True
    return n >= 40 and not any(mark in line for mark in ".!?…。؟।")


def repeated_words(words: list[str]) -> int:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more, all copies counted."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids: dict[str, int] = {}
    numbers = np.array([ids.setdefault(w, len(ids) + 1) for w in words], np.uint64)
    if len(ids) == len(words):
        return 0
    keys = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + numbers[k : k + n]
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def clean(text: str) -> dict:
    """The counts of a text, the text without its failed lines, and both verdicts.

    An empty text has no words, and so fails."""
    words = re.split(f"[{SPACE}]+", text.strip(SPACE)) if text.strip(SPACE) else []
    seen: set[str] = set()
    kept, duplicates, lost = [], 0, 0
    for line in text.split("\n"):
        if not line.strip(SPACE):
            kept.append(line)
            continue
        again = line in seen
        duplicates += again
        seen.add(line)
        if again or line_fails(line):
            lost += len(line.split())
        else:
            kept.append(line)
    n, repeats = len(words), repeated_words(words)
    failed = n < LEAST_WORDS or 100 * repeats > MOST_REPEATED * n
    return {
        "n_words": n, "word_chars": len(text) - sum(map(text.count, SPACE)), "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": duplicates, "n_repeat_words": repeats, "base_failed": failed,
        "kept": not failed and lost <= MOST_LOST * n, "cleaned": "\n".join(kept),
    }


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def clean_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with its counts, verdicts and the cleaned text, named ``cleaned``, in place of ``text``."""

    def measure(texts: list[str]) -> dict:
        rows = [clean(t) for t in texts]
        return {name: [r[name] for r in rows] for name in rows[0]} if rows else {}

    return measured(documents, measure, f"{COUNTS}, cleaned string")


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of every document."""
    return clean_documents(table(spark, folder, "documents").select("doc_id", "text")).drop("cleaned")
