"""Toxicity scores from a small recurrent network over words and their characters.

A word enters as a learned vector of its own, if enough labelled documents hold it,
next to the mean vector of its character trigrams, which also speaks for words never
seen before.  Gated recurrent units read a window of words in both directions, and
attention picks the words that the window's score rests on.  The network is trained
here with numpy alone.  It scores all overlapping windows of a text; the text's
score follows from their mean and their highest one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.lists import text_parts
from lexicount.llm.quality import held_out
from lexicount.llm.search import text_terms
from lexicount.sources.tables import read_table

WINDOW, STEP = 64, 32
STATE, VECTOR, TRIGRAMS = 16, 16, 1 << 14
PART_BYTES = 4_000_000
TOXIC_FROM = 0.5


def trigrams(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams around every byte of ``words``, and where each word's begin."""
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    inner = np.flatnonzero(codes != 32)
    mixed = codes[inner - 1] * 7919 + codes[inner] * 104_729 + codes[inner + 1] * 1_299_709
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return (mixed ^ mixed >> 14) % TRIGRAMS, np.cumsum(sizes) - sizes


def sum_by(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Rows of ``values`` added up by ``index``, from 0 to ``n`` - 1."""
    return np.stack([np.bincount(index, column, n) for column in values.T.copy()], axis=1).astype(values.dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Bidirectional gated recurrent units with attention over windows of words.

    Words are given by their inputs to the gates, a row for each distinct word and
    a last one for places after the end of a text, which leaves the state as it is.
    """

    def __init__(self, n_words: int, seed: int = 1):
        draw = np.random.default_rng(seed)

        def normal(scale: float, *shape: int) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "words": normal(0.1, n_words + 1, VECTOR),
            "trigrams": normal(0.1, TRIGRAMS, VECTOR),
            "inputs": normal((2 * VECTOR) ** -0.5, 2, 2 * VECTOR, 3 * STATE),
            "bias": np.zeros((2, 1, 3 * STATE), np.float32),
            "state": normal(STATE**-0.5, 2, STATE, 3 * STATE),
            # What a state adds to its place's attention and to the score.
            "read": normal(STATE**-0.5, 2, STATE, 2),
            "base": np.zeros(1, np.float32),
        }
        self.weights["words"][0] = 0

    def vectors(self, numbers: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Inputs of words: their own vectors (0 for unknown words) and the mean of their trigrams'."""
        sizes = np.diff(starts, append=len(grams))
        sums = np.add.reduceat(self.weights["trigrams"][grams], starts) if len(starts) else np.zeros((0, VECTOR), np.float32)
        return np.concatenate([self.weights["words"][numbers], sums / sizes[:, None].astype(np.float32)], axis=1)

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        found = np.matmul(vectors, self.weights["inputs"]) + self.weights["bias"]
        keep = np.zeros((2, 1, 3 * STATE), np.float32)
        keep[..., :STATE] = 40
        return np.concatenate([found, keep], axis=1)

    def run(self, gates: np.ndarray, windows: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each window, with every place's attention and its own score.

        ``trace`` receives what the backward pass needs of every step.
        """
        n, length = windows.shape
        state = np.zeros((2, n, STATE), np.float32)
        seen = np.empty((2, length, n, 2), np.float32)
        for t in range(length):
            given = np.stack([gates[0][windows[:, t]], gates[1][windows[:, length - 1 - t]]])
            recalled = np.matmul(state, self.weights["state"])
            doors = sigmoid(given[..., : 2 * STATE] + recalled[..., : 2 * STATE])
            keep, reset = doors[..., :STATE], doors[..., STATE:]
            new = np.tanh(given[..., 2 * STATE :] + reset * recalled[..., 2 * STATE :])
            if trace is not None:
                trace.append((state, keep, reset, new, recalled[..., 2 * STATE :]))
            state = new + keep * (state - new)
            at = np.matmul(state, self.weights["read"])
            seen[0, t], seen[1, length - 1 - t] = at
        attention, score = np.moveaxis(seen[0] + seen[1], -1, 0)
        attention = np.where(windows.T == gates.shape[1] - 1, -np.inf, attention)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        return (attention * score).sum(axis=0) + self.weights["base"], attention, score

    def gradients(self, numbers: np.ndarray, grams: np.ndarray, starts: np.ndarray, windows: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over ``windows``, which number the given words."""
        vectors = self.vectors(numbers, grams, starts)
        gates = self.gates(vectors)
        trace: list[tuple[np.ndarray, ...]] = []
        scores, attention, own = self.run(gates, windows, trace)
        n, length = windows.shape
        off = (sigmoid(scores) - toxic).astype(np.float32) / n
        pull = np.stack([attention * (own - (attention * own).sum(axis=0)) * off, attention * off], axis=-1)
        out = {"base": off.sum(keepdims=True), "read": np.zeros_like(self.weights["read"]), "state": np.zeros_like(self.weights["state"])}
        given = np.empty((2, length, n, 3 * STATE), np.float32)
        back = np.zeros((2, n, STATE), np.float32)
        for t in range(length - 1, -1, -1):
            before, keep, reset, new, recalled = trace[t]
            here = np.stack([pull[t], pull[length - 1 - t]])
            out["read"] += np.matmul(np.swapaxes(new + keep * (before - new), 1, 2), here)
            back += np.matmul(here, np.swapaxes(self.weights["read"], 1, 2))
            d_new = back * (1 - keep) * (1 - new * new)
            d_keep = back * (before - new) * keep * (1 - keep)
            d_reset = d_new * recalled * reset * (1 - reset)
            given[0, t], given[1, length - 1 - t] = np.concatenate([d_keep, d_reset, d_new], axis=-1)
            recall = np.concatenate([d_keep, d_reset, d_new * reset], axis=-1)
            out["state"] += np.matmul(np.swapaxes(before, 1, 2), recall)
            back = back * keep + np.matmul(recall, np.swapaxes(self.weights["state"], 1, 2))
        flat = np.concatenate([given[0], given[1]], axis=-1).reshape(n * length, -1)
        by_word = sum_by(windows.T.reshape(-1), flat, len(numbers) + 1)[:-1]
        by_word = np.stack([by_word[:, : 3 * STATE], by_word[:, 3 * STATE :]])
        out["bias"] = by_word.sum(axis=1, keepdims=True)
        out["inputs"] = np.matmul(vectors.T, by_word)
        d_vectors = np.matmul(by_word, np.swapaxes(self.weights["inputs"], 1, 2)).sum(axis=0)
        out["words"] = sum_by(numbers, d_vectors[:, :VECTOR], len(self.weights["words"]))
        out["words"][0] = 0
        sizes = np.diff(starts, append=len(grams))
        shares = np.repeat(d_vectors[:, VECTOR:] / sizes[:, None].astype(np.float32), sizes, axis=0)
        out["trigrams"] = sum_by(grams, shares, TRIGRAMS)
        return out


def text_windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of all windows over texts of ``sizes`` words that lie one after the other.

    Windows start every ``STEP`` words; the last one of a text ends with it.  Texts
    without words have no window.
    """
    n = np.where(sizes > 0, 1 - (-np.maximum(sizes - WINDOW, 0) // STEP), 0)
    owner = np.repeat(np.arange(len(sizes)), n)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    last = np.maximum(sizes - WINDOW, 0)
    return (np.cumsum(sizes) - sizes)[owner] + np.minimum(turn * STEP, last[owner]), owner


def fill_windows(words: np.ndarray, sizes: np.ndarray, starts: np.ndarray, owner: np.ndarray, blank: int) -> np.ndarray:
    """The words of each window, with ``blank`` after the end of short texts."""
    places = starts[:, None] + np.arange(WINDOW)
    inside = places < np.cumsum(sizes)[owner][:, None]
    return np.where(inside, words[np.minimum(places, len(words) - 1)], blank)


class ToxicityModel(NamedTuple):
    """The network, its vocabulary, and how window scores make a text's score."""

    network: Network
    vocabulary: dict[bytes, int]
    weights: np.ndarray
    share: float

    def features(self, texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Mean and highest window score of each text, for texts with words."""
        numbers: dict[bytes, int] = {}
        sizes = np.array([len(t) for t in texts], np.int64)
        words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, sizes.sum())
        distinct, parts = list(numbers), []
        for a in range(0, len(distinct), 1 << 15):
            some = distinct[a : a + (1 << 15)]
            known = np.fromiter((self.vocabulary.get(w, 0) for w in some), np.int64, len(some))
            parts.append(self.network.vectors(known, *trigrams(some)))
        starts, owner = text_windows(sizes)
        if not len(starts):
            return np.zeros((0, 3)), np.zeros(len(texts), bool)
        gates = self.network.gates(np.concatenate(parts))
        scores = np.concatenate(
            [
                self.network.run(gates, fill_windows(words, sizes, starts[a : a + 1024], owner[a : a + 1024], len(distinct)))[0]
                for a in range(0, len(starts), 1024)
            ]
        )
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        mean = np.add.reduceat(sigmoid(scores), first) / np.diff(first, append=len(owner))
        return np.stack([np.ones(len(first)), 4 * mean, np.maximum.reduceat(scores, first) / 4], axis=1), sizes > 0

    def score(self, texts: Sequence[Sequence[bytes]]) -> np.ndarray:
        """Scores from 0 to 1; texts without words get the share of toxic labels."""
        features, filled = self.features(texts)
        out = np.full(len(texts), self.share)
        out[filled] = sigmoid(features @ self.weights)
        return out


def fit_logistic(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; ``ridge`` keeps separable data finite."""
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        likely = sigmoid(features @ weights)
        slope = features.T @ (toxic - likely) - ridge * weights
        curve = (features * (likely * (1 - likely))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def train(
    texts: Sequence[Sequence[bytes]], toxic: np.ndarray, steps: int = 200, batch: int = 128, min_texts: int = 8, dropout: float = 0.5
) -> ToxicityModel:
    """Fit the network on windows of four fifths of the texts and the text score on the rest.

    Every window of a toxic text counts as toxic, which holds for most of them.
    Each batch has as many toxic as clean windows.  Words of at least ``min_texts``
    texts get a vector of their own, which is left out at random with probability
    ``dropout``, so that trigrams learn to speak for them.  Without labels of both
    kinds all texts score the share of toxic labels.
    """
    share = (toxic.sum() + 0.1) / (len(toxic) + 1)
    filled = np.array([len(t) > 0 for t in texts], bool)
    rest = np.arange(len(texts)) % 5 == 0
    learned = np.flatnonzero(filled & ~rest)
    holders = Counter(w for i in learned for w in set(texts[i]))
    vocabulary = {w: i + 1 for i, w in enumerate(sorted(w for w, n in holders.items() if n >= min_texts))}
    network = Network(len(vocabulary))
    model = ToxicityModel(network, vocabulary, np.array([np.log(share / (1 - share)), 0, 0]), share)
    if len(np.unique(toxic[learned])) < 2:
        return model
    draw = np.random.default_rng(2)
    forms = {w: i for i, w in enumerate(holders)}
    numbers = np.array([vocabulary.get(w, 0) for w in forms])
    grams, begins = trigrams(list(forms))
    widths = np.diff(begins, append=len(grams))
    sizes = np.array([len(texts[i]) for i in learned])
    words = np.array([forms[w] for i in learned for w in texts[i]])
    starts, owner = text_windows(sizes)
    kinds = [np.flatnonzero(toxic[learned][owner] == kind) for kind in (0, 1)]
    means = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in network.weights.items()}
    for step in range(1, steps + 1):
        chosen = np.concatenate([draw.choice(kind, batch // 2) for kind in kinds])
        windows = fill_windows(words, sizes, starts[chosen], owner[chosen], len(forms))
        present, windows = np.unique(np.append(windows, len(forms)), return_inverse=True)
        windows, present = windows[:-1].reshape(len(chosen), WINDOW), present[:-1]
        own = np.repeat(begins[present], widths[present]) + np.arange(widths[present].sum())
        own -= np.repeat(np.cumsum(widths[present]) - widths[present], widths[present])
        known = np.where(draw.random(len(present)) < dropout, 0, numbers[present])
        slopes = network.gradients(
            known, grams[own], np.cumsum(widths[present]) - widths[present], windows, np.repeat([0, 1], batch // 2)
        )
        for name, slope in slopes.items():
            first, second = means[name]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            rate = 0.01 * min(1, 2 * (1 - step / (steps + 1))) / (1 - 0.9**step)
            network.weights[name] -= rate * first / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    judged = np.flatnonzero(filled & rest)
    if len(np.unique(toxic[judged])) < 2:
        judged = learned
    features, _ = model.features([texts[i] for i in judged])
    return model._replace(weights=fit_logistic(features, toxic[judged]))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, max_windows: int = 32, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) of ``docs``.

    At most ``max_labelled`` labels are used, chosen by a hash of the id, with at
    most ``max_windows`` windows of each text, evenly spread over it.  NULL labels
    are ignored.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("label_id"), "label_id", "toxic")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    known = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("doc_id", "toxic", "text")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text in batch.column("text"):
                terms = text_terms(text.as_py())
                if len(terms) > max_windows * WINDOW:
                    starts = np.linspace(0, len(terms) - WINDOW, max_windows).astype(int).tolist()
                    terms = [word for a in starts for word in terms[a : a + WINDOW]]
                kept.append(b" ".join(terms))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kept, pa.binary())], ["doc_id", "toxic", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = known.mapInArrow(sample, f"doc_id {kind}, toxic int, text binary").orderBy(F.xxhash64("doc_id", "text"), "toxic").toArrow()
    return train([text.split() for text in rows["text"].to_pylist()], rows["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row, repeated rows included.

    Every word of a text is in a scored window.  NULL texts and others without
    words score the share of toxic labels.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_parts(batches, PART_BYTES):
            scores = shared.value.score([text_terms(text) for text in texts])
            yield pa.RecordBatch.from_arrays([ids, pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(score, f"doc_id {kind}, score double").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, learn_toxicity(docs, labels))
