"""Orderings, positions and top-N of distinct frequencies.

Top-N here keeps the N highest *distinct* counts, one word each: a summary
keyed by count, in which tied words collapse to one.  The word kept for a
count is the greatest by code point, which makes the result deterministic
and makes merging summaries associative: top-N of pooled top-N summaries of
*final* counts equals top-N of the counts themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.functions.formats import report_line, word_count_line
from lexicount.session import checkpoint_root

_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def rank_order() -> tuple[Column, Column]:
    """Descending count, then ascending word: a total order of count rows."""
    return (F.col("cnt").desc(), F.col("word").asc())


def sort_by_count(counts: DataFrame) -> DataFrame:
    """All rows by descending count, ties by ascending word (a total order)."""
    return counts.orderBy(*rank_order())


def with_global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add the 1-based place of every row in a total ``order``.

    The rows are range-partitioned and sorted in parallel; each row records
    its partition and its index within it, and the result is checkpointed to
    the shared checkpoint folder so both uses below see the same rows.  The
    per-partition sizes (one row per partition, a bounded table) give each
    partition's offset.  No step gathers the rows into one task.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK))).alias("_idx"),
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cols = [c for c in df.columns]
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + F.col("_idx") + 1).cast("bigint").alias(pos_col), *cols
    )


def top_n_distinct(counts: DataFrame, n: int, keys: Iterable[str] = ()) -> DataFrame:
    """Per group of ``keys`` (or overall), the ``n`` highest distinct counts.

    Output ``(*keys, cnt, word)`` with ``word`` the greatest word having that
    count.  ``n <= 0`` gives no rows.  A NULL group is a group of its own.

    One aggregation on ``(*keys, cnt)`` keeps the greatest word per count.
    Its partial step runs in every task before the shuffle, so only one row
    per distinct count, group and task moves, never the count rows
    themselves.  Overall, a bounded ``TakeOrderedAndProject`` then keeps n
    rows; per group, a rank filter that Spark runs as a partial top-N before
    the shuffle on ``keys`` and a final one after it.  No side is broadcast,
    so the plan holds however many groups there are.
    """
    keys = list(keys)
    per_count = counts.groupBy(*keys, "cnt").agg(F.max("word").alias("word"))
    if n <= 0:
        return per_count.limit(0).select(*keys, "cnt", "word")
    if not keys:
        return per_count.orderBy(F.col("cnt").desc()).limit(n).select("cnt", "word")
    w = Window.partitionBy(*keys).orderBy(F.col("cnt").desc())
    return (
        per_count.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .select(*keys, "cnt", "word")
    )


def top_n_by_group(counts: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """As ``top_n_distinct``, with its own ``n`` for each group: ``sizes`` is ``(<key>, n)``.

    Groups without a size are left out.  A group of T tokens has fewer than
    ``sqrt(2 * T)`` distinct counts, so ranking them moves few rows.
    """
    per_count = counts.groupBy(key, "cnt").agg(F.max("word").alias("word"))
    ranked = per_count.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(F.col("cnt").desc())))
    return ranked.join(sizes, key).where(F.col("_rank") <= F.col("n")).select(key, "cnt", "word")


def merge_top_n(summaries: DataFrame, n: int) -> DataFrame:
    """Reduce a pool of top-N summaries (or a full count table) to one top-N."""
    return top_n_distinct(summaries.select("cnt", "word"), n)


def merge_top_n_rounds(summaries: DataFrame, n: int, summary_col: str, checkpoint_every: int = 4) -> DataFrame:
    """Tree-reduce per-key top-N summaries pairwise, round by round.

    Summaries are numbered without gaps in the order of ``summary_col``; each
    round halves the numbers, so summaries 2k and 2k+1 merge, and after
    ceil(log2(number of summaries)) rounds one is left.  A merge keeps the ``n`` highest distinct counts, so no
    intermediate summary exceeds ``n`` rows.

    The pool is written once to the checkpoint folder before its ids are
    numbered, so the input behind the summaries (a full scan and count) runs
    once; lineage is cut again every few rounds.
    """
    pool = summaries.select(F.col(summary_col).cast("bigint").alias("_sid"), "cnt", "word")
    if n <= 0:
        return pool.limit(0).select("cnt", "word")
    checkpoint_root(pool.sparkSession)
    pool = pool.checkpoint(eager=True)
    ids = with_global_position(pool.select("_sid").distinct(), [F.col("_sid")], "_place").checkpoint()
    rounds = max(ids.count() - 1, 0).bit_length()
    current = pool.join(ids, "_sid").select((F.col("_place") - 1).alias("_sid"), "cnt", "word")
    for r in range(1, rounds + 1):
        paired = current.select(F.shiftright("_sid", 1).alias("_sid"), "cnt", "word")
        current = top_n_distinct(paired, n, keys=["_sid"])
        if r % checkpoint_every == 0:
            checkpoint_root(current.sparkSession)
            current = current.checkpoint(eager=True)
    # With a single summary no round runs; the last merge still bounds it to n rows.
    return top_n_distinct(current.select("cnt", "word"), n)


def top_k_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` words by count (ties kept apart): ``(pos, word, cnt, line)``."""
    if k <= 0:
        return counts.limit(0).select(F.lit(0).alias("pos"), "word", "cnt", word_count_line().alias("line"))
    top = counts.orderBy(*rank_order()).limit(k)
    w = Window.orderBy(*rank_order())
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(w).alias("pos"), "word", "cnt", word_count_line().alias("line")
    )


def top_n_report(top: DataFrame) -> DataFrame:
    """Render a top-N result as ``cnt -- word`` lines, lowest count first.

    ``top`` holds distinct counts, at most N rows; the window numbering them
    runs over that bounded table.
    """
    w = Window.orderBy(F.col("cnt").asc())
    return top.select(
        F.row_number().over(w).alias("pos"), "cnt", "word", report_line().alias("line")
    )
