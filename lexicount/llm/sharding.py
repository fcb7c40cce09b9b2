"""Shards of near-equal bytes from a k-d tree over document metadata.

Documents are first put into a bounded grid of metadata cells.  The tree splits
the grid recursively along the widest dimension, at the byte-weighted median,
so that each shard holds documents of like length, source and language.  A
split that falls inside a cell cuts it at an exact byte, in the order of the
cell's documents; a source or a group of copies with a third of all rows is
therefore spread over as many shards as its bytes need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.positions import with_running_total
from lexicount.session import checkpoint_root
from lexicount.sources.tables import read_table

CELLS_PER_DIMENSION = 32


def numeric_cell(value: Column) -> Column:
    """Cell of a count or length: one per doubling; NULL has cell 0."""
    magnitude = F.floor(F.log2(F.greatest(value.cast("double"), F.lit(0.0)) + 1)) + 1
    return F.coalesce(F.least(magnitude, F.lit(CELLS_PER_DIMENSION - 1)), F.lit(0)).cast("int")


def category_cell(value: Column) -> Column:
    """Cell of a category: a hash of its name; NULL has cell 0."""
    return F.coalesce(F.crc32(value.cast("string")) % (CELLS_PER_DIMENSION - 1) + 1, F.lit(0)).cast("int")


def tree_parts(cells: DataFrame, dims: Sequence[str], n_shards: int) -> DataFrame:
    """Split weighted grid cells into ``n_shards`` leaves of equal weight.

    ``cells`` has the grid coordinates ``dims`` and each cell's stretch ``lo`` to
    ``hi`` on a byte scale.  A node of k leaves gives k // 2 of them to its lower
    side, and the cut lies at that share of its bytes.  Returns the cells, those
    that were cut in several rows, with their ``shard``.  The windows run over
    grid cells, never over documents.
    """
    parts = cells.select(*dims, "lo", "hi", F.lit(0).alias("shard"), F.lit(n_shards).alias("leaves"))
    node = Window.partitionBy("shard", "leaves")
    for _ in range(max(n_shards - 1, 0).bit_length()):
        widths = [F.max(d).over(node) - F.min(d).over(node) for d in dims]
        named = parts.select("*", *(w.alias(f"_width{i}") for i, w in enumerate(widths)))
        widest = F.greatest(*(F.col(f"_width{i}") for i in range(len(dims))), F.lit(0))
        axis = F.coalesce(*(F.when(F.col(f"_width{i}") == widest, F.col(d)) for i, d in enumerate(dims)))
        ahead = node.orderBy("_axis", "lo").rowsBetween(Window.unboundedPreceding, -1)
        weight = F.col("hi") - F.col("lo")
        lower = F.floor(F.col("leaves") / 2).cast("int")
        named = named.withColumn("_axis", axis).select(
            *parts.columns,
            lower.alias("_lower"),
            (
                F.col("lo")
                + F.round(F.sum(weight).over(node) * lower / F.col("leaves")).cast("bigint")
                - F.coalesce(F.sum(weight).over(ahead), F.lit(0))
            ).alias("_cut"),
        )
        cut = F.least(F.greatest("_cut", "lo"), F.col("hi"))
        sides = F.array(
            F.struct(F.col("lo").alias("lo"), cut.alias("hi"), F.col("shard"), F.col("_lower").alias("leaves")),
            F.struct(
                cut.alias("lo"),
                F.col("hi").alias("hi"),
                (F.col("shard") + F.col("_lower")).alias("shard"),
                (F.col("leaves") - F.col("_lower")).alias("leaves"),
            ),
        )
        parts = named.select(*dims, F.inline(sides)).where("hi > lo")
    return parts.select(*dims, "lo", "hi", "shard")


def kd_shards(
    docs: DataFrame,
    dims: Sequence[Column],
    size: Column,
    n_shards: int | None = None,
    target_bytes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Put every row of ``docs`` into a shard; shards have near-equal ``size``.

    ``dims`` are grid coordinates, see :func:`numeric_cell` and
    :func:`category_cell`.  Give the number of shards, or ``target_bytes`` to get
    as many as keep each within that size.  Returns ``doc_id, size, text_crc32,
    shard, slot``; slots number the rows of a shard from 0.

    The input is read once.  What moves is a narrow row per document, and the
    only broadcast tables have a row per grid cell and cut, so their size does
    not depend on the data.  NULL texts count as empty.  Equal texts of one
    source and language lie side by side and part only where a cut falls between
    them.  Repeated rows get slots of their own; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    names = [f"_dim{i}" for i in range(len(dims))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        size.cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        *(d.alias(n) for d, n in zip(dims, names, strict=True)),
    ).checkpoint()
    if n_shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        n_shards = max(1, -(-total // target_bytes))
    placed = with_running_total(rows, [*map(F.col, names), F.col("text_crc32"), F.col("doc_id")], F.col("size"))
    cells = placed.groupBy(*names).agg(F.min("before").alias("lo"), F.max(F.col("before") + F.col("size")).alias("hi"))
    parts = tree_parts(cells, names, n_shards).checkpoint()
    middle = F.col("before") + F.floor(F.col("size") / 2)
    inside = (middle >= F.col("lo")) & (middle < F.col("hi"))
    found = placed.join(F.broadcast(parts), names).where(inside)
    ahead = Window.partitionBy("shard").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        found.groupBy("shard", "lo")
        .agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .select("shard", "lo", (F.coalesce(F.sum("_rows").over(ahead), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    return found.join(F.broadcast(first), ["shard", "lo"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") + F.col("_shift")).cast("bigint").alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, by source, language and length."""
    docs = read_table(spark, data_dir, "documents")
    dims = [category_cell(F.col("source")), category_cell(F.col("lang")), numeric_cell(F.length("text"))]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    return kd_shards(docs, dims, size, n_shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
