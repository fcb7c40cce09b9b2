"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random

import pytest

from lexicount.operators import variants
from lexicount.operators.variants import spelling_variants


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_counts():
    """Made-up words, each with a few misspelt forms; some are short, long or not ASCII."""
    draw = random.Random(6)
    letters = "abcdéß😀"
    words = {"".join(draw.choices(letters, k=draw.randint(2, 11))) for _ in range(60)} | {"long" * 200}
    counts = {}
    for word in sorted(words):
        counts[word] = draw.choice([1, 5, 30, 400])
        for _ in range(4):
            form = list(word)
            for _ in range(draw.randint(1, 3)):
                at = draw.randrange(len(form) + 1)
                form[at : at + draw.randint(0, 1)] = draw.choices(letters, k=draw.randint(0, 1))
            counts.setdefault("".join(form), draw.choice([1, 1, 2, 40]))
    return counts


@pytest.mark.parametrize("short, few", [(14, 100_000), (7, 0)])
def test_variants_equal_comparing_all_words(spark, monkeypatch, short, few):
    monkeypatch.setattr(variants, "SHORT", short)
    monkeypatch.setattr(variants, "FEW_WORDS", few)
    counts = made_up_counts()
    want = set()
    for word, cnt in counts.items():
        reach = 2 if len(word) >= 6 else 1
        near = [
            (distance(word, other), -n, other)
            for other, n in counts.items()
            if other != word and min(len(word), len(other)) >= 3 and n >= 10 * cnt and abs(len(word) - len(other)) <= reach
        ]
        near = [x for x in near if x[0] <= reach]
        if near:
            edits, n, other = min(near)
            want.add((word, cnt, other, -n, edits))
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, cnt bigint")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50
    assert {r.edits for r in found} == {1, 2}


def test_no_words_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, cnt bigint")).collect() == []


def test_words_that_only_begin_alike_do_not_meet(spark):
    draw = random.Random(2)
    words = spark.createDataFrame([("ab" + "".join(draw.choices("cdefghijklmnopqrstuvwxyz", k=6)),) for _ in range(500)], "word string")
    filed = variants._with_deletions(words, "word", 2)
    met = filed.join(filed.withColumnRenamed("word", "other"), "text").select("word", "other").distinct()
    assert met.count() < 500 * 500 / 100
