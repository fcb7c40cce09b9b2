"""Weights and sums.

Counting is a hash aggregation: every task sums its own rows first (partial
aggregation), so only one row per distinct key and task is shuffled, and a
hot word or a hot file never concentrates raw tokens in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_weights(words: DataFrame, word_col: str = "word", keep: Iterable[str] = ()) -> DataFrame:
    """Weight 1 for every word occurrence: ``(*keep, word, cnt=1)``."""
    return words.select(*keep, F.col(word_col).alias("word"), F.lit(1).cast("bigint").alias("cnt"))


def sum_by_word(weighted: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """One row per distinct ``(*keys, word)`` with the summed ``cnt``."""
    keys = list(keys)
    return weighted.groupBy(*keys, "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def count_words(words: DataFrame, keys: Iterable[str] = (), word_col: str = "word") -> DataFrame:
    """Unit weights and their sum in one aggregation: ``(*keys, word, cnt)``."""
    keys = list(keys)
    return words.groupBy(*keys, F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def key_by_count(counts: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Count first, then word; every row is kept."""
    return counts.select(*keys, "cnt", "word")


def merge_partial_counts(*tables: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Sum several ``(word, cnt)`` tables into one; any split merges the same."""
    if not tables:
        raise ValueError("nothing to merge")
    keys = list(keys)
    cols = [*keys, "word", "cnt"]
    pool = tables[0].select(*cols)
    for t in tables[1:]:
        pool = pool.unionByName(t.select(*cols))
    return sum_by_word(pool, keys)
