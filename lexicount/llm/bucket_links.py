"""Links between alike entries of the same hash bucket.

All entries of a bucket are compared with each other, except those that links
already join, so a bucket of near copies costs little more than one pass and an
unrelated entry never hides two alike ones.  Small buckets share tasks.  A large
one is dealt out in parts; entries outside its main group then meet all parts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.components import connected_components

BLOCK = 4096
Alike = Callable[[np.ndarray, np.ndarray], np.ndarray]


def first_alike(keys: np.ndarray, codes: np.ndarray, alike: Alike) -> np.ndarray:
    """For each entry the first one that links inside its bucket lead to; ``keys`` are sorted."""
    first = np.arange(len(keys))

    def root(i: int) -> int:
        while first[i] != i:
            i = first[i]
        return i

    left, step = first.copy(), 1
    while True:
        left = left[: np.searchsorted(left, len(keys) - step)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return first
        apart = left[first[left] != first[left + step]]
        linked = apart[alike(codes[apart], codes[apart + step])]
        for i in linked.tolist():
            a, b = root(i), root(i + step)
            first[max(a, b)] = min(a, b)
        while len(linked) and (first[first] != first).any():
            first[:] = first[first]
        step += 1


def _links_in_blocks(entries: DataFrame, codes: DataFrame, alike: Alike) -> DataFrame:
    """Links inside each ``block`` of ``entries`` (``block, key, id``)."""

    def links(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, part in block.groupby(block["code"].str.len()):
            part = part.sort_values("key", kind="stable")
            rows = np.frombuffer(b"".join(part["code"]), np.uint8).reshape(-1, width)
            ids = part["id"].to_numpy()
            near = ids[first_alike(part["key"].to_numpy(), rows, alike)]
            found.append(pd.DataFrame({"id": ids, "near": near})[ids != near].drop_duplicates())
        return pd.concat(found)

    kind = entries.schema["id"].dataType.simpleString()
    return entries.join(codes, "id").groupBy("block").applyInPandas(links, f"id {kind}, near {kind}")


def bucket_links(filed: DataFrame, codes: DataFrame, alike: Alike, block: int = BLOCK) -> DataFrame:
    """Links ``id, near`` that connect all alike entries of every bucket.

    ``filed`` has ``id, key``, a row for each bucket that an entry is in, and
    ``codes`` has ``id, code``.  ``alike`` takes two arrays of codes, a row of
    bytes each, and tells which rows are alike; codes of different lengths never
    are.  No task holds more than about two parts of ``block`` entries of one bucket.
    """
    sizes = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    total, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    n_bundles = (total or 0) // (8 * BLOCK) + 1
    parts = F.ceil(F.col("n") / block)
    placed = filed.join(sizes.select("key", parts.alias("parts")), "key")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", "key"), "parts"))
    alone = F.col("parts") == 1
    bundle = F.pmod(F.xxhash64("key"), F.lit(n_bundles))
    home = F.struct(F.when(~alone, F.col("key")).alias("k"), F.when(alone, bundle).otherwise(F.col("part")).alias("p"))
    inside = _links_in_blocks(placed.select(home.alias("block"), "key", "id"), codes, alike)
    if (largest or 0) <= block:
        return inside
    inside = inside.checkpoint()
    return inside.union(_links_across_parts(placed.where(~alone), inside, codes, alike, block))


def _links_across_parts(large: DataFrame, inside: DataFrame, codes: DataFrame, alike: Alike, block: int) -> DataFrame:
    """Links between the parts of large buckets, for entries outside the bucket's main group."""
    groups = connected_components(inside)
    labelled = large.join(groups, F.col("id") == F.col("node"), "left")
    labelled = labelled.select(large["*"], F.coalesce("component", "id").alias("label")).checkpoint()
    counts = labelled.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    apart = labelled.join(main, "key").where(F.col("label") != F.col("main")).select("key", "id", "parts")
    turns = apart.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).alias("turns"))
    each_turn, each_part = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("turns", "parts"))
    residents = labelled.join(turns, "key").select("key", "id", "part", each_turn.alias("turn"))
    movers = apart.join(turns, "key").select("key", "id", each_part.alias("part"), F.pmod(F.xxhash64("id"), "turns").alias("turn"))
    met = residents.union(movers).select(F.struct("key", "part", "turn").alias("block"), "key", "id")
    return _links_in_blocks(met, codes, alike)
