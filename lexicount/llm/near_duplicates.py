"""Near-duplicate documents by word shingles.

Fast similarity sketches propose, exact shingle sets decide:

1. Every text becomes a shingle set, a sketch and a few band keys.  Texts with
   equal sets are one class from here on.
2. Classes that share a band key, and whose sketches agree in 58 % of their
   places, form families.
3. Inside a family all pairs are compared on their full shingle sets.  A large
   family is dealt out in blocks that share a few of its members, and classes
   that stay apart from the family's main group then meet all other blocks.

Only links between classes are kept, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lexicount.llm.bucket_links import bucket_links
from lexicount.llm.components import connected_components
from lexicount.llm.names import unused
from lexicount.llm.shingles import mixed, shingle_set, sketches
from lexicount.session import scratch_path
from lexicount.sources.tables import read_table

BANDS, ROWS_PER_BAND = 32, 4
BLOCK = 512
SHARED_MEMBERS = 16
# Sketches of texts that are 75 % alike agree in fewer places once in 100,000 times.
AGREEMENT = 0.58


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    coordinates = sketch.reshape(len(sketch), BANDS, ROWS_PER_BAND)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sketch), BANDS))
    for i in range(ROWS_PER_BAND):
        keys = mixed(keys * np.uint64(31) + coordinates[:, :, i])
    return keys.view(np.int64)


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, class_key, bands, sketch`` of every text, a row per input row.

    ``class_key`` is NULL for texts without words and for NULL ids: those link
    with nothing.  ``sketch`` keeps one byte of each coordinate.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = [shingle_set(text, width) for text in part["text"]]
                full = sketches(sets, BANDS * ROWS_PER_BAND)
                known = [len(s) > 0 and not pd.isna(i) for s, i in zip(sets, part["doc_id"], strict=True)]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "class_key": [_digest(s) if k else None for s, k in zip(sets, known, strict=True)],
                        "bands": list(band_keys(full)),
                        "sketch": [row.astype(np.uint8).tobytes() for row in full],
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, class_key binary, bands array<bigint>, sketch binary"
    return docs.mapInPandas(rows, schema)


def candidate_families(classes: DataFrame) -> DataFrame:
    """``id, family`` of all classes (``id, bands, sketch``) that may be near another one."""

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a == b).mean(axis=1) >= AGREEMENT

    filed = classes.select("id", F.explode("bands").alias("key"))
    near = bucket_links(filed, classes.select("id", F.col("sketch").alias("code")), alike)
    found = connected_components(near).select(F.col("node").alias("id"), F.col("component").alias("family"))
    return found.union(found.select("family", "family").distinct())


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n > 1
    place = np.cumsum(common) - 1
    owner, code = owner[common[code]], place[code[common[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(code, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], code[a:b] - start] = 1
        total += held @ held.T
    return total


def linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group, over links of ``percent`` similarity or more."""
    shared = shared_counts(sets)
    sizes = np.array([len(s) for s in sets])
    near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(near, True)
    first = np.arange(len(sets))
    while True:
        lower = np.array([first[row].min() for row in near])
        lower = np.minimum(lower, lower[lower])
        if (lower == first).all():
            return first
        first = lower


def links_in_blocks(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that join each family's near classes inside every ``block``: ``id, near``.

    ``members`` has ``block, family, id, class_key, text``.  A text that does not
    give its class's key belongs to another row with the same id, and is ignored.
    """

    def links(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in block.groupby("family", sort=False):
            family = family.drop_duplicates(["id", "class_key", "text"])
            sets = [shingle_set(text, width) for text in family["text"]]
            own = [i for i, key in enumerate(family["class_key"]) if _digest(sets[i]) == key]
            ids = family["id"].to_numpy()[own]
            if len(own) > 1:
                first = linked_to([sets[i] for i in own], percent)
                apart = first != np.arange(len(own))
                found.append(pd.DataFrame({"id": ids[apart], "near": ids[first[apart]]}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "near": []})

    kind = members.schema["id"].dataType.simpleString()
    return members.groupBy("block").applyInPandas(links, f"id {kind}, near {kind}")


def class_links(docs: DataFrame, classes: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that connect all near classes: ``id, near``."""
    families = candidate_families(classes).checkpoint()
    n_bundles = families.count() // BLOCK + 1
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    spread = F.xxhash64("id")
    members = _saved(
        docs.withColumnRenamed("doc_id", "id")
        .join(families.join(sizes, "family"), "id")
        .join(classes.select("id", "class_key"), "id")
        .select("*", F.pmod(spread, "blocks").alias("part")),
        "family-texts",
    )
    # Small families share blocks; each block of a large one also gets the same few members.
    columns = ["family", "id", "class_key", "text"]
    small = members.where("blocks = 1").select(
        F.struct(F.lit(None).cast(members.schema["id"].dataType).alias("f"), F.pmod(F.xxhash64("family"), F.lit(n_bundles)).alias("p")).alias("block"),
        *columns,
    )
    large = members.where("blocks > 1")
    place = F.row_number().over(Window.partitionBy("family").orderBy(spread, "id"))
    common = large.select("family", "id", spread.alias("_spread")).select("family", "id", place.alias("_place"))
    common = common.where(F.col("_place") <= SHARED_MEMBERS).select("id")
    everywhere = large.join(common, "id", "left_semi").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.struct(F.col("family").alias("f"), F.col("part").cast("bigint").alias("p")).alias("block")
    inside = links_in_blocks(small.union(large.union(everywhere).select(block, *columns)), percent, width)
    inside = _saved(inside, "links")
    return inside.union(links_across_blocks(large, inside, percent, width))


def links_across_blocks(large: DataFrame, inside: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between blocks of large families, for classes outside the family's main group."""
    groups = connected_components(inside)
    labelled = large.join(groups, F.col("id") == F.col("node"), "left").select(
        large["*"], F.coalesce("component", "id").alias("label")
    )
    labelled = labelled.drop("text").checkpoint()
    counts = labelled.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    apart = labelled.join(main, "family").where(F.col("label") != F.col("main")).select("family", "id")
    rounds = apart.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rounds"))
    texts = large.join(rounds, "family")
    turn = F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("turn")
    others = texts.select("family", "id", "class_key", "text", "part", turn)
    movers = texts.join(apart.select("id"), "id", "left_semi").select(
        "family",
        "id",
        "class_key",
        "text",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        F.pmod(F.xxhash64("id", F.lit(1)), "rounds").alias("turn"),
    )
    block = F.struct("family", "part", "turn").alias("block")
    return links_in_blocks(others.union(movers).select(block, "family", "id", "class_key", "text"), percent, width)


def near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns a row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the document that has it.

    NULL, empty and blank texts have no shingles and link with nothing.  Rows
    with a NULL id link with nothing and are kept, with a NULL component.
    Repeated rows all carry the same result.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = _saved(sketched(docs, width), "sketches")
    classes = _saved(
        rows.where("class_key is not null")
        .groupBy("class_key")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "classes",
    )
    groups = connected_components(class_links(docs, classes, percent, width))
    named = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "class_key", F.coalesce("component", "id").alias("component_id")
    )
    return (
        rows.select("doc_id", "n_shingles", "class_key")
        .join(named, "class_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def distinct_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Different texts under one id are documents of their own; rows that repeat id
    and text are one.  Rows with a NULL id all stay.
    """
    key, text = F.col(options.get("id_col", "doc_id")), options.get("text_col", "text")
    ordered = key.cast("string")
    if isinstance(docs.schema[options.get("id_col", "doc_id")].dataType, IntegralType):
        # Hexadecimal digits with the sign bit turned sort like the numbers.
        ordered = F.lpad(F.hex(key.cast("bigint").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    row = unused(docs, "row")
    known = docs.where(key.isNotNull()).withColumn(row, F.concat_ws(" ", ordered, F.hex(F.xxhash64(text))))
    kept = near_duplicates(known, **{**options, "id_col": row}).where("kept").select(F.col("doc_id").alias(row))
    chosen = known.join(kept.distinct(), row, "left_semi").dropDuplicates([row])
    return chosen.select(*docs.columns).union(docs.where(key.isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
