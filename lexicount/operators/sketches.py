"""Small-memory estimates over word streams.

* Vocabulary size: HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation; sketches are built per task and merged.
* Heavy hitters: Misra-Gries summaries with k = ceil(1/eps) counters.  Each
  task reduces its share of the tokens to at most k counters, so only
  k rows per task cross the shuffle; summaries are then merged by summing
  and subtracting the (k+1)-th largest counter.  Estimates undercount by at
  most N/(k+1) < eps*N.
* Count quantiles: ``percentile_approx`` (a Greenwald-Khanna style summary)
  with accuracy 10,000, i.e. rank error within 0.0001 of the population.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.session import checkpoint_root

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_words(words: DataFrame, keys: Iterable[str] = (), rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct words (overall or per key): ``(*keys, n_words_est)``.

    NULL words are ignored, so a key whose rows hold no word reports 0.
    """
    keys = list(keys)
    est = F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_est")
    if keys:
        return words.groupBy(*keys).agg(est)
    return words.agg(est)


# Arrow batches of tokens are merged into the running summary once this many
# counter rows are pending, which bounds a task's memory.
_MERGE_ROWS = 1_000_000


def _merge_and_truncate(parts: list, k: int) -> pa.Table:
    """Sum counters per word, then apply the Misra-Gries reduction to k counters."""
    grouped = pa.concat_tables(parts).group_by("word").aggregate([("cnt", "sum")])
    table = grouped.select(["word", "cnt_sum"]).rename_columns(["word", "cnt"])
    if table.num_rows <= k:
        return table
    order = pc.array_sort_indices(table["cnt"], order="descending")
    threshold = table["cnt"].take(order.slice(k, 1))[0].as_py()
    reduced = pc.subtract(table["cnt"], threshold)
    keep = pc.greater(reduced, 0)
    return pa.table({"word": table["word"].filter(keep), "cnt": reduced.filter(keep)})


def _local_summaries(k: int, merge_rows: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pa.table({"word": pa.array([], pa.string()), "cnt": pa.array([], pa.int64())})
        pending, pending_rows, n_tokens = [], 0, 0
        for batch in batches:
            words = batch.column(0)
            n_tokens += len(words) - words.null_count
            vc = pc.value_counts(words.drop_null())
            part = pa.table({"word": vc.field("values"), "cnt": vc.field("counts")})
            pending.append(part)
            pending_rows += part.num_rows
            if pending_rows >= merge_rows:
                summary = _merge_and_truncate([summary, *pending], k)
                pending, pending_rows = [], 0
        summary = _merge_and_truncate([summary, *pending], k)
        n = summary.num_rows
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([summary["word"].combine_chunks(), pa.array([None], pa.string())]),
                pa.concat_arrays([summary["cnt"].combine_chunks(), pa.array([n_tokens], pa.int64())]),
                pa.array([False] * n + [True]),
            ],
            names=["word", "cnt", "is_total"],
        )

    return summarize


def heavy_hitters(words: DataFrame, phi: float = 0.001, eps: float = 0.0001, merge_rows: int = _MERGE_ROWS) -> DataFrame:
    """Words holding at least ``phi`` of all tokens, with estimated counts.

    Every word with count >= phi*N is returned and none below (phi-eps)*N;
    ``est_cnt`` is within eps*N of the true count.  Output ``(word, est_cnt)``.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = math.ceil(1 / eps)
    local = words.select("word").mapInArrow(
        _local_summaries(k, merge_rows), "word string, cnt bigint, is_total boolean"
    )
    # At most k + 1 rows per task; written to the shared checkpoint folder
    # so the three reads below do not re-run the token scan.
    checkpoint_root(words.sparkSession)
    totals = local.groupBy("is_total", "word").agg(F.sum("cnt").alias("cnt")).checkpoint(eager=True)
    n = totals.where("is_total").agg(F.sum("cnt").alias("n")).first()["n"] or 0
    merged = totals.where(~F.col("is_total")).select("word", "cnt")
    kth = merged.orderBy(F.col("cnt").desc()).offset(k).limit(1).first()
    cut = 0 if kth is None else int(kth["cnt"])
    est = F.col("cnt") - F.lit(cut)
    return merged.select("word", est.alias("est_cnt")).where(
        (F.col("est_cnt") > 0) & (F.col("est_cnt") >= F.lit((phi - eps) * int(n)))
    )


def approx_count_quantiles(counts: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the ``cnt`` column: ``(q, cnt)``."""
    qs = [float(q) for q in qs]
    approx = counts.agg(F.percentile_approx("cnt", qs, accuracy).alias("v"))
    return approx.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("cnt"))).alias("i", "z")
    ).select(F.col("z.q").alias("q"), F.col("z.cnt").cast("bigint").alias("cnt"))
