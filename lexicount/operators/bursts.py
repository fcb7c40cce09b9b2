"""Periods in which a word is unusually common.

A two-state model reads the days in order: in its normal state a word has its usual
share of all tokens, in a burst twice that.  Each day weighs for or against a burst,
and starting one costs the logarithm of the number of days, so a burst must pay for
itself.  Dynamic programming over a word's days finds the best set of bursts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.session import checkpoint_root

# Rows of words by day that one task call works on.
ROWS_PER_GROUP = 200_000


def best_bursts(days: Sequence[int], counts: Sequence[int], tokens_before: Sequence[int], cost: float) -> Iterator[tuple[int, int, int, float]]:
    """First day, last day, tokens and score of each burst of one word.

    ``days`` numbers the days with the word, in order, and ``counts`` has its
    tokens there.  ``tokens_before`` has the tokens of all words before each day,
    with the total at the end.  Of equally good sets of days the smallest wins.
    """
    share = sum(counts) / tokens_before[-1]
    if share >= 0.5:
        return
    other = math.log((1 - 2 * share) / (1 - share))
    # Best score and fewest days so far, with the last day inside a burst or outside, and how it came about.
    inside, outside = (-math.inf, 0), (0.0, 0)
    steps = []
    for i, (day, n) in enumerate(zip(days, counts)):
        own = n * math.log(2) + (tokens_before[day + 1] - tokens_before[day] - n) * other
        stay = (-math.inf, 0)
        if i:
            gap = (tokens_before[day] - tokens_before[days[i - 1] + 1]) * other
            stay = (inside[0] + gap + own, inside[1] - (day - days[i - 1]))
        start = (outside[0] - cost + own, outside[1] - 1)
        inside, outside_before = max(stay, start), outside
        outside = max(outside_before, inside)
        steps.append((stay >= start, inside > outside_before))
    found, last = [], None
    for i in range(len(days) - 1, -1, -1):
        stays, ends = steps[i]
        if last is None and ends:
            last = i
        if last is not None and not stays:
            n = sum(counts[i : last + 1])
            all_tokens = tokens_before[days[last] + 1] - tokens_before[days[i]]
            found.append((days[i], days[last], n, n * math.log(2) + (all_tokens - n) * other))
            last = None
    yield from reversed(found)


def word_bursts(counts: DataFrame) -> DataFrame:
    """Bursts of all words: ``(word, first_day, last_day, cnt, score)``.

    ``counts`` is ``(day, word, cnt)`` and is written once.  Only days with
    tokens exist: two such days without another between them are neighbours.
    Words that make up half of all tokens have no bursts.  The driver holds one
    number for each day.  Words too rare to pay for a burst are left out at once.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    calendar = counts.groupBy("day").agg(F.sum("cnt").alias("tokens")).orderBy("day").collect()
    days, before = [r["day"] for r in calendar], [0]
    for r in calendar:
        before.append(before[-1] + r["tokens"])
    cost = math.log(max(len(days), 1))
    number = {day: i for i, day in enumerate(days)}
    frequent = counts.groupBy("word").agg(F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("rows")).where(F.col("n") * math.log(2) > cost)
    groups = (frequent.agg(F.sum("rows")).first()[0] or 0) // ROWS_PER_GROUP + 1

    def search(words: pd.DataFrame) -> pd.DataFrame:
        found = []
        for word, part in words.sort_values(["word", "day"]).groupby("word", sort=False):
            places = [number[day] for day in part["day"]]
            for first, last, n, score in best_bursts(places, part["cnt"].tolist(), before, cost):
                found.append((word, days[first], days[last], n, score))
        return pd.DataFrame(found, columns=["word", "first_day", "last_day", "cnt", "score"])

    grouped = counts.join(frequent.select("word"), "word").groupBy(F.pmod(F.xxhash64("word"), F.lit(groups)))
    return grouped.applyInPandas(search, "word string, first_day date, last_day date, cnt bigint, score double")
