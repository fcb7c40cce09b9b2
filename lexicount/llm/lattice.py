"""Near-equal embeddings by lattice hashing.

Each table projects the unit vectors on random directions and rounds every eight
coordinates to the nearest point of the E8 lattice; the points make the key.  A
vector is also filed under the neighbouring cells that it lies closest to.
Vectors that share a key, and whose rounded cosine reaches the limit, form families,
inside which all cosines are computed exactly, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.bucket_links import bucket_links
from lexicount.llm.components import connected_components
from lexicount.llm.shingles import mixed
from lexicount.session import scratch_path
from lexicount.sources.tables import read_table

TABLES = 40
POINTS = 2
SCALE = 1.8
BLOCK = 2048


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row of eight numbers."""

    def even(y: np.ndarray) -> np.ndarray:
        """Nearest integers with an even sum: the worst-rounded one gives way if the sum is odd."""
        near = np.rint(y)
        gap = y - near
        worst = np.abs(gap).argmax(axis=1)
        rows = np.flatnonzero(near.sum(axis=1) % 2)
        near[rows, worst[rows]] += np.where(gap[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def lattice_keys(unit: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket keys of unit vectors: per table the own cell and three neighbouring ones."""
    draw = np.random.default_rng(8)
    keys = []
    for table in range(tables):
        directions = draw.standard_normal((unit.shape[1], 8 * POINTS))
        x = unit @ directions * (SCALE / np.sqrt(8))
        cells = []
        for part in range(POINTS):
            y = x[:, 8 * part : 8 * part + 8]
            home = nearest_points(y)
            # Going on along the own offset from the cell's centre leads through its nearest wall.
            beyond = home + (y - home) / (np.linalg.norm(y - home, axis=1, keepdims=True) + 1e-12)
            cells.append([_cell_hash(home), _cell_hash(nearest_points(beyond))])
        for first in cells[0]:
            for second in cells[1]:
                keys.append(mixed(first * np.uint64(31) + second + np.uint64(table)))
    return np.stack(keys, axis=1).view(np.int64)


def _cell_hash(points: np.ndarray) -> np.ndarray:
    out = np.zeros(len(points), np.uint64)
    for column in np.rint(2 * points).astype(np.int64).T:
        out = mixed(out * np.uint64(31) + column.view(np.uint64))
    return out


def first_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    label = np.arange(len(near))
    while True:
        lower = np.array([min(label[i], label[row].min(initial=i)) for i, row in enumerate(near)], dtype=np.int64)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def unit_rows(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision of the usable entries, and a mask of those."""
    usable = np.array(
        [v is not None and len(v) > 0 and bool(np.isfinite(w := np.asarray(v, float)).all() and w.any()) for v in vectors],
        dtype=bool,
    )
    rows = np.array([np.asarray(v, float) for v, u in zip(vectors, usable, strict=True) if u])
    if len(rows):
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return rows, usable


def _keyed(classes: DataFrame) -> DataFrame:
    """``id, keys, coarse``: all bucket keys of a vector, and the vector in one byte a number."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit, _ = unit_rows(batch["vector"])
            if len(unit):
                coarse = [row.tobytes() for row in np.rint(unit * 127).astype(np.int8)]
                yield pd.DataFrame({"id": batch["id"].to_numpy(), "keys": list(lattice_keys(unit)), "coarse": coarse})

    kind = classes.schema["id"].dataType.simpleString()
    return classes.select("id", "vector").mapInPandas(rows, f"id {kind}, keys array<bigint>, coarse binary")


def candidate_families(classes: DataFrame, cosine: float) -> DataFrame:
    """``id, family`` of the vectors that chains of links through shared buckets may join.

    Vectors that are merely similar stay apart, however many share a bucket.
    """
    keyed = _keyed(classes).checkpoint()
    # Rounding to single bytes moves a cosine by 0.003 as a rule, in any number of dimensions.
    least = cosine - 0.02

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = a.view(np.int8).astype(np.float32), b.view(np.int8).astype(np.float32)
        return np.einsum("ij,ij->i", x, y) >= least * 127 * 127

    filed = keyed.select("id", F.explode("keys").alias("key"))
    pairs = bucket_links(filed, keyed.select("id", F.col("coarse").alias("code")), near)
    found = connected_components(pairs).select(F.col("node").alias("id"), F.col("component").alias("family"))
    return found.union(found.select("family", "family").distinct())


def links_in_families(classes: DataFrame, families: DataFrame, cosine: float) -> DataFrame:
    """``id, near, links`` per vector and block: its first link and how many vectors it links to.

    A family of more than ``BLOCK`` vectors is dealt into parts, and every two
    parts meet in one block, so no task holds more than two parts.
    """
    n_bundles = families.count() // BLOCK + 1
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    members = classes.join(families.join(sizes, "family"), "id").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = members.withColumn("other", other).select(
        F.when(F.col("parts") > 1, F.col("family")).alias("f"),
        F.when(F.col("parts") > 1, F.least("part", "other")).otherwise(F.pmod(F.xxhash64("family"), F.lit(n_bundles))).alias("p"),
        F.when(F.col("parts") > 1, F.greatest("part", "other")).otherwise(0).alias("q"),
        (F.when(F.col("parts") > 1, F.col("part")).otherwise(0)).alias("part"),
        "family",
        "id",
        "copies",
        "vector",
    )

    def links(block: pd.DataFrame) -> pd.DataFrame:
        across = block["p"].iloc[0] != block["q"].iloc[0] and block["f"].notna().iloc[0]
        found = []
        for _, family in block.groupby("family", sort=False):
            unit, _ = unit_rows(family["vector"])
            ids, copies, part = (family[c].to_numpy() for c in ("id", "copies", "part"))
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            if across:
                near &= part[:, None] != part[None, :]
            some = near.any(axis=1)
            label = first_reachable(near)[some]
            found.append(pd.DataFrame({"id": ids[some], "near": ids[label], "links": (near @ copies)[some]}))
        return pd.concat(found)

    kind = classes.schema["id"].dataType.simpleString()
    return members.groupBy("f", "p", "q").applyInPandas(links, f"id {kind}, near {kind}, links bigint")


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors of a cosine of ``cosine`` or more; a row per input row.

    Returns ``vec_id, n_links, component_id, kept``: the number of other vectors
    linked directly, the smallest id reachable over links, and whether the vector
    has that id.  Labels and other columns play no part.

    Vectors that are NULL, empty or zero, or hold a NULL, NaN or infinite number,
    link with nothing, as do rows with a NULL id, which are kept.  Equal vectors
    are compared once and linked to each other.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    number = F.col(vector_col).cast("array<double>")
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(sound & F.col(id_col).isNotNull(), number).alias("vector"))
    path = scratch_path(spark, "vector-classes")
    usable = rows.where("vector is not null")
    usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).write.parquet(path)
    classes = spark.read.parquet(path)
    links = links_in_families(classes, candidate_families(classes, cosine).checkpoint(), cosine).checkpoint()
    groups = connected_components(links.select("id", "near"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        classes.join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        rows.join(named, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
