"""Java-hash output buckets, each in descending UTF-16 word order.

The bucket of a word is its Java string hash modulo n, taken into 0..n-1.
Buckets are assigned after counting, so the hash runs once per distinct word
and the bucket count never limits the parallelism of counting.  Placing
bucket b in partition b uses ``repartitionById``; hashing the bucket number
again (``repartition(n, "bucket")``) could send two buckets to one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.javahash import hash_bucket
from lexicount.functions.ordering import utf16_sort_key

_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def assign_hash_bucket(counts: DataFrame, n: int = 2) -> DataFrame:
    """``(bucket, word, cnt)`` with ``bucket`` = Java hash of the word mod n."""
    return counts.select(hash_bucket("word", n).alias("bucket"), "word", "cnt")


def sort_within_buckets(bucketed: DataFrame, n: int = 2, with_pos: bool = True) -> DataFrame:
    """One partition per bucket, words in descending UTF-16 order.

    With ``with_pos`` each row gets its 1-based place in its bucket, read off
    the sorted partition itself (no further shuffle).
    """
    # The key is a column, computed once per row rather than per comparison.
    laid_out = (
        bucketed.select("bucket", "word", "cnt", utf16_sort_key("word").alias("_key"))
        .repartitionById(n, F.col("bucket"))
        .sortWithinPartitions(F.col("_key").desc())
    )
    if not with_pos:
        return laid_out.select("bucket", "word", "cnt")
    return laid_out.select(
        "bucket",
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK)) + 1).alias("pos"),
        "word",
        "cnt",
    )
