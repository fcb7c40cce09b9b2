"""The toxicity network: exact gradients, full coverage of texts, and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicount.llm import toxicity


def test_gradients_equal_finite_differences():
    network = toxicity.Network(3)
    network.weights = {name: w.astype(np.float64) for name, w in network.weights.items()}
    words = (np.array([1, 2, 0, 3]), *toxicity.trigrams([b"ab", b"idea", b"the", b"x"]))
    windows, toxic = np.array([[0, 1, 2, 3, 4], [3, 3, 1, 4, 4]]), np.array([1, 0])

    def loss():
        scores = network.run(network.gates(network.vectors(*words)), windows)[0]
        return np.log1p(np.exp(-scores * (2 * toxic - 1))).mean()

    for name, slopes in network.gradients(*words, windows, toxic).items():
        weights = network.weights[name].reshape(-1)
        for at in np.argsort(-np.abs(slopes.reshape(-1)))[:4]:
            kept = weights[at]
            weights[at] = kept + 1e-3
            above = loss()
            weights[at] = kept - 1e-3
            below = loss()
            weights[at] = kept
            assert slopes.reshape(-1)[at] == pytest.approx((above - below) / 2e-3, rel=1e-2, abs=1e-6)


def test_windows_cover_every_word():
    sizes = np.array([0, 1, 64, 65, 0, 200])
    starts, owner = toxicity.text_windows(sizes)
    words = np.arange(sizes.sum())
    windows = toxicity.fill_windows(words, sizes, starts, owner, -1)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    assert sorted(set(windows[windows >= 0].tolist())) == words.tolist()
    assert all((text_of[w[w >= 0]] == o).all() for w, o in zip(windows, owner))
    assert np.bincount(owner, minlength=6).tolist() == [0, 1, 1, 2, 0, 6]


def made_up_labelled_texts(n, seed):
    """Made-up texts of random words; a third of them hold mild insults, some in forms rarely seen."""
    draw = np.random.default_rng(seed)
    words = np.array([f"{a}{b}" for a in "ba do ki lu me no pa ri su ti".split() for b in "ran sel tip vor wen zul".split()])
    rude = np.array(["fool", "nitwit", "blockhead", *(f"twerp{end}" for end in ("ish", "ling", "ette", "dom", "ery"))])
    rows = []
    for i in range(n):
        text = draw.choice(words, draw.integers(1, 200))
        toxic = i % 3 == 0
        if toxic:
            text[draw.integers(0, len(text), 1 + len(text) // 30)] = draw.choice(rude)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_labelled_texts(900, 1)
    odd = [(None, None, None), (2000, "", 0), (2001, " \t.", 0), (2002, "fool", None), (2003, "baran " * 30_000, None), (2003, "baran", None)]
    table = spark.createDataFrame(rows + odd, "doc_id bigint, text string, toxic int").withColumn("score", F.lit("x")).repartition(3)
    model = toxicity.learn_toxicity(table.drop("toxic"), table.where("doc_id % 3 <> 1 or doc_id % 2 = 0").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    found = {r.doc_id: r.predicted for r in scored}
    fresh = made_up_labelled_texts(400, 2)
    asked = toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id bigint, text string, toxic int"), model).collect()
    right = sum(r.predicted == fresh[r.doc_id][2] for r in asked)
    assert right >= 380
    assert (found[2000], found[2001], found[None]) == (0, 0, 0)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id bigint, toxic int")
    for known in (labels, labels.limit(0)):
        scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known)).collect()
        assert len({round(r.score, 9) for r in scores}) == 1 and all(r.predicted == 0 for r in scores)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn_toxicity(docs.limit(0), labels)).collect() == []
