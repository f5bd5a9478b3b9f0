"""Toxicity: a bidirectional gated recurrent network with attention pooling, written in numpy.

A word enters as the sum of a vector for itself and vectors for its character n-grams, so spellings
that share a stem are close. The network reads windows of ``WINDOW`` words that overlap by half, over
the whole text; a document is as toxic as its worst window. Labels belong to documents, so training
alternates between finding the worst windows of toxic documents and learning from those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.quality_classifier import calibrate
from ledgerloom.llm.tables import id_fold, labelled_sample, measured, table

#: Labelled documents that the network is trained on, at most.
SAMPLE_ROWS = 4_000
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5

WINDOW, STRIDE = 32, 16
INPUT, HIDDEN = 12, 8
#: Rows of the table of word and n-gram vectors, which features share by hash.
BUCKETS = 1 << 15
GRAMS = (3, 5)
#: Words whose projected inputs a worker keeps; beyond it the store starts anew.
CACHED_WORDS = 200_000
EPOCHS, BATCH, RATE = 6, 256, 0.01

WORDS = re.compile(r"\w+")


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The vector numbers of all words, one after another, and where each word's begin."""
    flat = np.frombuffer(("<" + "<".join(words) + "<").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 1 for w in words])
    begins = np.concatenate([[0], np.cumsum(lengths)])
    word_of = np.repeat(np.arange(len(words)), lengths)
    owner, number = [], []
    for size in GRAMS:
        # Starts from a word's own mark up to its last character; grams never cross into the next word.
        last = begins[1:][word_of] - np.arange(len(word_of)) + 1
        at = np.flatnonzero(last >= size)
        key = np.full(len(at), size, np.uint64)
        for k in range(size):
            key = (key ^ flat[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        owner.append(word_of[at])
        number.append(key % np.uint64(BUCKETS))
    key = np.zeros(len(words), np.uint64)
    position = (flat + np.uint64(1)) * (np.arange(len(flat), dtype=np.uint64) - np.append(begins[:-1][word_of], begins[-1]).astype(np.uint64) + np.uint64(7))
    mixed = (position ^ (position << np.uint64(21))) * np.uint64(0xD6E8FEB86659FD93)
    key = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), begins[:-1])
    owner.append(np.arange(len(words)))
    number.append((key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(BUCKETS))
    owner, number = np.concatenate(owner), np.concatenate(number).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return number[order], np.searchsorted(owner[order], np.arange(len(words)))


def windows(words: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the overlapping windows over so many words; one empty window for none."""
    for start in range(0, max(words - (WINDOW - STRIDE), 1), STRIDE):
        yield start, min(start + WINDOW, words)


def window_words(texts: list[str], numbers: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, padded with 0, and the text of each. New words get numbers."""
    rows, owner = [], []
    for text, value in enumerate(texts):
        words = WORDS.findall(value.lower())
        for word in set(words).difference(numbers):
            numbers[word] = len(numbers) + 1
        ids = list(map(numbers.__getitem__, words))
        spans = list(windows(len(ids)))
        padded = np.zeros(spans[-1][0] + WINDOW, np.int32)
        padded[: len(ids)] = ids
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        owner += [text] * len(spans)
    return np.concatenate(rows), np.array(owner)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The weights by name, with the forward and backward passes."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
        self.weights = {
            "vectors": normal(0.1, BUCKETS, INPUT), "pool": normal(0.3, 2 * HIDDEN), "out": normal(0.3, 2 * HIDDEN),
            "bias": np.full(1, -2, np.float32),
        }
        for way in ("ahead", "back"):
            self.weights |= {
                f"{way}_in": normal(0.3, INPUT, 3 * HIDDEN), f"{way}_state": normal(0.3, HIDDEN, 3 * HIDDEN),
                f"{way}_bias": np.zeros(3 * HIDDEN, np.float32),
            }
        self.slope, self.offset = 1.0, 0.0

    def embed(self, words: list[str]) -> np.ndarray:
        numbers, begins = features(words)
        return np.add.reduceat(self.weights["vectors"][numbers], begins)

    def run(self, inputs: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States [step, window, unit] for projected inputs [step, window, 3 * unit]."""
        state_weights = self.weights[f"{way}_state"]
        state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
        steps = range(len(inputs)) if way == "ahead" else range(len(inputs) - 1, -1, -1)
        for t in steps:
            own = state @ state_weights
            gates = sigmoid(inputs[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(inputs[t, :, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, state, own[:, 2 * HIDDEN :], reset, update, fresh))
            state = states[t] = fresh + update * (state - fresh)
        return states

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention weights [step, window] over real words, and the pooled states."""
        focus = np.where(real, states @ self.weights["pool"], -30)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        return focus, np.einsum("tn,tnh->nh", focus, states)

    def logits(self, rows: np.ndarray, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """The logit of each window of word numbers, given both ways' projected inputs by number."""
        steps = rows.T
        states = np.concatenate([self.run(ahead[steps], "ahead"), self.run(back[steps], "back")], axis=2)
        return self.pool(states, steps > 0)[1] @ self.weights["out"] + self.weights["bias"]

    def project(self, vectors: np.ndarray, way: str) -> np.ndarray:
        return vectors @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]

    def gradients(self, rows: np.ndarray, labels: np.ndarray, numbers: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows whose rows number the given words from 1."""
        vectors = np.vstack([np.zeros((1, INPUT), np.float32), np.add.reduceat(self.weights["vectors"][numbers], begins)])
        steps, keep, states = rows.T, {"ahead": [], "back": []}, []
        for way in keep:
            states.append(self.run(self.project(vectors, way)[steps], way, keep[way]))
        states = np.concatenate(states, axis=2)
        focus, pooled = self.pool(states, steps > 0)
        error = ((sigmoid(pooled @ self.weights["out"] + self.weights["bias"]) - labels) / len(labels)).astype(np.float32)
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.weights["out"]
        to_focus = np.einsum("nh,tnh->tn", to_pooled, states)
        to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
        found["pool"] = np.einsum("tn,tnh->h", to_focus, states)
        to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * self.weights["pool"]
        to_vectors = np.zeros_like(vectors)
        for way, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            weights, to_inputs = self.weights[f"{way}_state"], np.empty((*steps.shape, 3 * HIDDEN), np.float32)
            to_state, to_weights = np.zeros((len(rows), HIDDEN), np.float32), np.zeros_like(weights)
            for t, state, own, reset, update, fresh in reversed(keep[way]):
                to_state = to_state + to_states[t, :, part]
                to_fresh = to_state * (1 - update) * (1 - fresh**2)
                to_update = to_state * (state - fresh) * update * (1 - update)
                to_reset = to_fresh * own * reset * (1 - reset)
                to_inputs[t] = np.concatenate([to_reset, to_update, to_fresh], axis=1)
                to_own = np.concatenate([to_reset, to_update, to_fresh * reset], axis=1)
                to_weights += state.T @ to_own
                to_state = to_state * update + to_own @ weights.T
            flat = to_inputs.reshape(-1, 3 * HIDDEN)
            by_word = np.stack([np.bincount(steps.ravel(), column, len(vectors)) for column in flat.T], axis=1).astype(np.float32)
            found |= {f"{way}_state": to_weights, f"{way}_bias": flat.sum(axis=0), f"{way}_in": vectors.T @ by_word}
            to_vectors += by_word @ self.weights[f"{way}_in"].T
        each = np.repeat(to_vectors[1:], np.diff(np.append(begins, len(numbers))), axis=0)
        found["vectors"] = np.stack([np.bincount(numbers, column, BUCKETS) for column in each.T], axis=1).astype(np.float32)
        return found


class Scorer:
    """Scores texts with a trained network, keeping the projected inputs of words already met."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.inputs = {way: np.zeros((1, 3 * HIDDEN), np.float32) for way in ("ahead", "back")}
        for way in self.inputs:
            self.inputs[way][0] = self.network.weights[f"{way}_bias"]

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of all windows, their texts, and their word numbers."""
        if len(self.numbers) > CACHED_WORDS:
            self.clear()
        rows, owner = window_words(texts, self.numbers)
        have = len(self.inputs["ahead"]) - 1
        if new := list(self.numbers)[have:]:
            vectors = self.network.embed(new)
            for way in self.inputs:
                self.inputs[way] = np.vstack([self.inputs[way], self.network.project(vectors, way)])
        parts = range(0, len(rows), 4096)
        return np.concatenate([self.network.logits(rows[k : k + 4096], self.inputs["ahead"], self.inputs["back"]) for k in parts]), owner, rows

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest window logit of each text."""
        if not texts:
            return np.zeros(0)
        logits, owner, _ = self.logits(texts)
        return np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(len(texts))))

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.network.slope * self.worst(texts) + self.network.offset, -40, 40)))


def fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> Network:
    """Train on labelled texts. Where a label is absent, all texts score near the share of label 1."""
    network, rng = Network(seed), np.random.default_rng(seed)
    if len(set(labels)) < 2:
        network.slope, network.offset = 0.0, 5.0 if len(labels) and labels[0] else -5.0
        return network
    numbers: dict[str, int] = {}
    rows, owner = window_words(texts, numbers)
    all_numbers, all_begins = features(list(numbers))
    all_ends = np.append(all_begins[1:], len(all_numbers))
    toxic = labels[owner] == 1
    clean, bad = np.flatnonzero(~toxic), np.flatnonzero(toxic)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in network.weights.items()}
    step = 0
    for epoch in range(EPOCHS):
        picked = bad
        if epoch:  # each toxic text's worst window speaks for it
            vectors = np.vstack([np.zeros((1, INPUT), np.float32), np.add.reduceat(network.weights["vectors"][all_numbers], all_begins)])
            logits = network.logits(rows[bad], network.project(vectors, "ahead"), network.project(vectors, "back"))
            order = np.lexsort((-logits, owner[bad]))
            picked = bad[order][np.diff(owner[bad][order], prepend=-1) != 0]
        chosen = rng.permutation(np.concatenate([picked, rng.choice(clean, min(len(clean), max(4 * len(picked), 8_000)), replace=False)]))
        for at in range(0, len(chosen), BATCH):
            part = chosen[at : at + BATCH]
            words, local = np.unique(rows[part], return_inverse=True)
            words, local = (words[1:], local) if words[0] == 0 else (words, local + 1)
            if not len(words):
                continue
            spans = [np.arange(all_begins[w - 1], all_ends[w - 1]) for w in words]
            begins = np.cumsum([0, *map(len, spans[:-1])])
            found = network.gradients(local.reshape(-1, WINDOW), toxic[part], all_numbers[np.concatenate(spans)], begins)
            step += 1
            for name, gradient in found.items():
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient**2 - second)
                scale = RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                network.weights[name] -= (scale * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
    scorer = Scorer(network)
    worst = np.concatenate([scorer.worst(texts[k : k + 500]) for k in range(0, len(texts), 500)])
    network.slope, network.offset = calibrate(worst, labels)
    return network


def train(documents: DataFrame, labels: DataFrame) -> Network:
    """Fit on a bounded sample of the labelled documents outside the held-out fold."""
    rows = labelled_sample(documents, labels, "toxic", SAMPLE_ROWS, FOLDS, HELD_OUT).orderBy("doc_id").collect()
    return fit([r["text"] or "" for r in rows], np.array([r["label"] for r in rows], int))


def score_documents(documents: DataFrame, network: Network) -> DataFrame:
    """``documents`` with ``score`` in place of ``text``; a null text counts as empty."""
    weights = documents.sparkSession.sparkContext.broadcast(network)
    scorers: list[Scorer] = []

    def measure(texts: list[str]) -> dict:
        if not scorers:
            scorers.append(Scorer(weights.value))
        return {"score": scorers[0].score(texts)}

    return measured(documents, measure, "score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, with the label it predicts."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(documents, train(documents, table(spark, folder, "labels"))).select(
        "doc_id", (id_fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )
