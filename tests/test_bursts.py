"""Word bursts against trying every set of days."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from itertools import groupby

import pytest

from lexicount.operators import bursts

FIRST = date(2026, 2, 1)


def try_all_sets(counts, totals):
    """Score and bursts of the best set of days; ``counts`` has a number for every day."""
    share = sum(counts) / sum(totals)
    other = math.log((1 - 2 * share) / (1 - share))
    weights = [r * math.log(2) + (d - r) * other for r, d in zip(counts, totals)]
    best = (0.0, 0, [])
    for chosen in range(1, 1 << len(counts)):
        days = [i for i in range(len(counts)) if chosen >> i & 1]
        runs = [[i for _, i in run] for _, run in groupby(enumerate(days), lambda x: x[1] - x[0])]
        score = sum(weights[i] for i in days) - len(runs) * math.log(len(counts))
        if (score, -len(days)) > best[:2]:
            best = (score, -len(days), [(run[0], run[-1], sum(counts[i] for i in run), sum(weights[i] for i in run)) for run in runs])
    return best[2]


def made_up_counts(seed, n_days=9):
    """Made-up daily counts of a few words, some of them in bursts."""
    draw = random.Random(seed)
    words = {"steady": [20] * n_days, "rare": [0] * (n_days - 1) + [2], "filler": [draw.randint(100, 300) for _ in range(n_days)]}
    for i in range(4):
        words[f"w{i}"] = [draw.choice([0, 0, 1, 3, 15, 40]) for _ in range(n_days)]
    return words


@pytest.mark.parametrize("seed", range(3))
def test_bursts_equal_trying_all_sets_of_days(spark, seed):
    words = made_up_counts(seed)
    totals = [sum(day) for day in zip(*words.values())]
    # Days lie two apart: only days with tokens exist.
    dates = [FIRST + timedelta(days=2 * i) for i in range(len(totals))]
    rows = [(dates[i], word, n) for word, counts in words.items() for i, n in enumerate(counts) if n]
    found = bursts.word_bursts(spark.createDataFrame(rows, "day date, word string, cnt bigint")).collect()
    want = {
        (word, dates[a], dates[b], n): score
        for word, counts in words.items()
        if 2 * sum(counts) < sum(totals)
        for a, b, n, score in try_all_sets(counts, totals)
    }
    assert {tuple(r)[:4]: r.score for r in found} == pytest.approx(want)
    assert want


def test_no_tokens_no_bursts(spark):
    assert bursts.word_bursts(spark.createDataFrame([], "day date, word string, cnt bigint")).collect() == []
