"""Phrases: neighbouring words that belong together.

Two tokens are neighbours if one follows the other in a line and neither is the
empty word, so words two spaces apart are no pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions.tokens import space_rule_tokens
from lexicount.session import scratch_path


def count_neighbours(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How often each pair of neighbours occurs: ``(word1, word2, cnt)``."""
    tokens = lines.select(space_rule_tokens(F.col(line_col)).alias("first")).where(F.size("first") > 1)
    shifted = tokens.select("first", F.slice("first", 2, 2147483647).alias("second"))
    pairs = shifted.select(F.explode(F.arrays_zip("first", "second")).alias("pair"))
    word1, word2 = F.col("pair.first"), F.col("pair.second")
    # The last token of a line is paired with NULL.
    inner = pairs.where((word1 != "") & (word2 != ""))
    return inner.groupBy(word1.alias("word1"), word2.alias("word2")).agg(F.count(F.lit(1)).alias("cnt"))


def log_likelihood(cnt: Column, row: Column, column: Column, total: int) -> Column:
    """Dunning's ratio: how badly independence of the two words explains their pair count."""
    n = F.lit(float(total))
    cnt, row, column = (c.cast("double") for c in (cnt, row, column))
    cells = [
        (cnt, row, column),
        (row - cnt, row, n - column),
        (column - cnt, n - row, column),
        (n - row - column + cnt, n - row, n - column),
    ]
    terms = [F.when(seen > 0, seen * F.ln(seen * n / (r * c))).otherwise(0.0) for seen, r, c in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def highest_possible(cnt: Column, total: int) -> Column:
    """The ratio of a pair whose words never occur apart, which no pair as frequent exceeds."""
    n = F.lit(float(total))
    rest = F.greatest(n - cnt, F.lit(1.0))
    return 2 * (cnt * F.ln(n / cnt) + rest * F.ln(n / rest))


def collocations(pairs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` pairs that occur together most beyond chance: ``(pos, word1, word2, cnt, score)``.

    ``pairs`` is ``(word1, word2, cnt)``.  Only pairs more frequent than chance
    count.  Scores have three decimals; ties go by the words.

    The pair counts are written once.  The most frequent pairs are scored first;
    the n-th best of them rules out all pairs too rare ever to reach it, so the
    joins with the totals of both words see a small part of a large table.
    """
    spark = pairs.sparkSession
    path = scratch_path(spark, "pairs")
    pairs.select("word1", "word2", "cnt").write.parquet(path)
    counted = spark.read.parquet(path)
    total = counted.agg(F.sum("cnt")).first()[0]
    if n <= 0 or not total:
        return counted.limit(0).select(F.lit(0).alias("pos"), "word1", "word2", "cnt", F.lit(0.0).alias("score"))
    order = [F.col("score").desc(), F.col("word1").asc(), F.col("word2").asc()]

    def best(candidates: DataFrame) -> DataFrame:
        rows = counted.groupBy("word1").agg(F.sum("cnt").alias("r"))
        columns = counted.groupBy("word2").agg(F.sum("cnt").alias("c"))
        scored = candidates.join(rows, "word1").join(columns, "word2")
        beyond_chance = F.col("cnt") * F.lit(float(total)) > F.col("r").cast("double") * F.col("c")
        score = F.round(log_likelihood(F.col("cnt"), F.col("r"), F.col("c"), total), 3)
        return scored.where(beyond_chance).select("word1", "word2", "cnt", score.alias("score")).orderBy(*order).limit(n)

    frequent = counted.orderBy(F.col("cnt").desc(), "word1", "word2").limit(20 * n)
    reached = best(frequent).agg(F.count(F.lit(1)), F.min("score")).first()
    least = reached[1] - 0.01 if reached[0] == n else -math.inf
    # The highest possible ratio rises with the count up to half of all pairs.
    kept = counted.where((highest_possible(F.col("cnt"), total) >= F.lit(least)) | (2 * F.col("cnt") > total))
    # The window numbers n rows.
    return best(kept).select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "word1", "word2", "cnt", "score")
