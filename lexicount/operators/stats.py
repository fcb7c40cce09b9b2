"""Summaries of counts: frequency of frequencies, bucket sizes, per-file stats, distinctive words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions.tokens import tokens_of_trimmed


def count_histogram(counts: DataFrame) -> DataFrame:
    """How many words occur exactly ``cnt`` times: ``(cnt, n_words)``."""
    return counts.groupBy("cnt").agg(F.count(F.lit(1)).alias("n_words"))


def bucket_sizes(bucketed: DataFrame) -> DataFrame:
    """Words and tokens per non-empty bucket: ``(bucket, n_words, n_tokens)``."""
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("cnt").cast("bigint").alias("n_tokens")
    )


def token_stats(lines: DataFrame, key: str = "file_id", line_col: str = "line") -> DataFrame:
    """Per ``key``: rows, non-NULL lines, space-rule tokens and distinct words.

    One scan: ``posexplode_outer`` yields one row per token, or one row with a
    NULL word for a line without tokens, so exactly one row per input line
    has position 0 or NULL; that row carries the line's row and line counts.
    The first aggregation on ``(key, word)`` is pre-aggregated in every task,
    so a hot key is harmless; the second folds each key's vocabulary into the
    four figures.
    """
    staged = lines.select(
        key,
        F.col(line_col).isNotNull().cast("int").alias("_is_line"),
        F.col(line_col).alias("_line"),
        F.rtrim(F.col(line_col), F.lit(" ")).alias("_trimmed"),
    )
    exploded = staged.select(
        key,
        "_is_line",
        F.posexplode_outer(tokens_of_trimmed(F.col("_line"), F.col("_trimmed"))).alias("pos", "word"),
    )
    first = F.coalesce(F.col("pos") == 0, F.lit(True)).cast("int")
    per_word = exploded.groupBy(key, "word").agg(
        F.count("word").alias("n"),
        F.sum(first).alias("rows"),
        F.sum(first * F.col("_is_line")).alias("lines"),
    )
    return per_word.groupBy(key).agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum("lines").cast("bigint").alias("n_lines"),
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.count("word").cast("bigint").alias("n_words"),
    )


def distinctive_words(counts: DataFrame, n_groups: int, n: int = 10, key: str = "file_id") -> DataFrame:
    """The ``n`` words of each group that are frequent in it and held by few others.

    ``counts`` is ``(<key>, word, cnt)`` and ``n_groups`` the number of groups with
    any word.  A word scores ``cnt * ln(n_groups / groups holding it)``, with six
    decimals; ties go by the word, and a word of every group scores 0.  Returns
    ``(<key>, pos, word, cnt, n_files, score)``.

    Both sides of the join read the same shuffle of the counts.  Spark keeps the
    best ``n`` words of a group in every task before it moves them.
    """
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    score = F.round(F.col("cnt") * F.ln(F.lit(float(n_groups)) / F.col("n_files")), 6)
    scored = counts.join(holders, "word").select(key, "word", "cnt", "n_files", score.alias("score"))
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n)
    return ranked.select(key, "pos", "word", "cnt", "n_files", "score")
