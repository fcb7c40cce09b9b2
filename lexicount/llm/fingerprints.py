"""SimHash fingerprints of whole texts, 128 bits long.

Every run of three words is a term.  Its hash votes on each bit, once for each
time the term occurs, and the majority sets the bit, so texts that share most of
their terms share most bits.  To search within a
few bits, the fingerprint is cut into blocks; each choice of blocks that may
agree in full is one permuted table, joined on those blocks.

All steps are built-in functions, joins and pre-aggregated sums.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.positions import with_running_total
from lexicount.session import checkpoint_root
from lexicount.sources.tables import read_table

BITS = 128
# Two vote counters share a 64-bit sum: one for bit i, one for bit i + 32.
_PAIR = (1 << 32) | 1


def term_hashes(text: Column) -> Column:
    """A hash for each run of three words; shorter texts are one term, empty ones have none."""

    def terms(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
        return F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    # The one-element array gives the split text a name, so that it is split once and not for every term.
    split = F.array(F.split(F.trim(text), r"[\x20\x09-\x0D]+"))
    return F.when(F.trim(text) != "", F.flatten(F.transform(split, terms)))


def fingerprints(texts: DataFrame, keys: list[str], text: Column) -> DataFrame:
    """One fingerprint per value of ``keys``: two 64-bit columns ``high`` and ``low``.

    Rows with the same key vote together, so repeated rows change nothing.  Texts
    that are NULL, empty or blank have no votes and an all-zero fingerprint.
    Each task adds up its own votes before the shuffle, which moves one row of
    counters per key, however long the text.
    """
    terms = texts.select(*keys, F.explode_outer(term_hashes(text)).alias("_a"))
    terms = terms.withColumn("_b", F.when(F.col("_a").isNotNull(), F.xxhash64("_a")))
    votes = terms.groupBy(*keys).agg(
        F.count("_a").alias("_n"),
        *(
            F.sum(F.shiftrightunsigned(c, i).bitwiseAND(F.lit(_PAIR))).alias(f"{c}{i}")
            for c in ("_a", "_b")
            for i in range(32)
        ),
    )

    def packed(c: str) -> Column:
        word = F.lit(0).cast("bigint")
        for i in range(32):
            first, second = F.col(f"{c}{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"{c}{i}", 32)
            for place, count in ((i, first), (i + 32, second)):
                bit = F.when(count * 2 > F.col("_n"), F.lit(1)).otherwise(0).cast("bigint")
                word = word.bitwiseOR(F.shiftleft(bit, place))
        return word

    return votes.select(*keys, packed("_a").alias("high"), packed("_b").alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 lower-case hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def fingerprints_within(queries: DataFrame, prints: DataFrame, radius: int = 3, n_blocks: int = 8) -> DataFrame:
    """All pairs of a query and a stored fingerprint that differ in ``radius`` bits or fewer.

    Both tables have ``id, high, low``.  Of ``n_blocks`` equal blocks at least
    ``n_blocks - radius`` must agree, so there is one table per choice of that
    many blocks, joined on them.  Returns ``query_id, id, distance``, each pair
    once, a row's pair with itself left out.
    """
    width = BITS // n_blocks
    blocks = [
        F.shiftrightunsigned("high" if at < 64 else "low", at % 64).bitwiseAND(F.lit((1 << width) - 1))
        for at in range(0, BITS, width)
    ]
    choices = list(combinations(range(n_blocks), n_blocks - radius))
    tables = F.array(*(F.xxhash64(F.lit(i), *(blocks[b] for b in chosen)) for i, chosen in enumerate(choices)))
    stored = prints.select("id", "high", "low", F.explode(tables).alias("table"))
    asked = queries.select(
        F.col("id").alias("query_id"), F.col("high").alias("_high"), F.col("low").alias("_low"), F.explode(tables).alias("table")
    )
    apart = distance(F.col("high"), F.col("low"), F.col("_high"), F.col("_low"))
    return (
        asked.join(stored, "table")
        .select("query_id", "id", apart.alias("distance"))
        .where((F.col("distance") <= radius) & (F.col("query_id") != F.col("id")))
        .distinct()
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of a half-replaced edition of it, and their likeness.

    ``docs`` has unique ``doc_id`` and ``text``.  In the edition the last half of
    the characters gives way to as many from the start of the next document by
    id (the first one follows the last).  Each document asks its successor for
    that many characters, so whole texts are shuffled once and no sort holds them.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = with_running_total(texts.select("doc_id", F.length("text").alias("n_chars")), [F.col("doc_id")], F.lit(0))
    ids = ids.select("doc_id", "n_chars", "position").checkpoint()
    total = ids.count()
    places = ids.select(F.col("doc_id").alias("next_id"), F.col("position").alias("_next"))
    successors = ids.join(places, F.pmod(F.col("position") + 1, F.lit(max(total, 1))) == F.col("_next"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = successors.select(F.col("doc_id").alias("_id"), "next_id", "n_chars", half.alias("half"))
    heads = texts.join(wanted, F.col("doc_id") == F.col("next_id")).select(
        "_id", "next_id", "n_chars", "half", F.left("text", F.col("half")).alias("head")
    )
    edited = F.concat(F.left("text", (F.col("n_chars") - F.col("half")).cast("int")), F.col("head"))
    editions = texts.join(heads, F.col("doc_id") == F.col("_id")).select(
        "doc_id", "next_id", "n_chars", F.sha2(edited, 256).alias("sha"), "text", edited.alias("edited")
    )
    versions = editions.select(
        "doc_id",
        "next_id",
        "n_chars",
        "sha",
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    keys = ["doc_id", "next_id", "n_chars", "sha", "version"]
    prints = fingerprints(versions, keys, F.col("text")).checkpoint()
    own = prints.where("version = 0")
    new = prints.where("version = 1").select("doc_id", F.col("high").alias("_high"), F.col("low").alias("_low"))
    after = own.select(F.col("doc_id").alias("next_id"), F.col("high").alias("next_high"), F.col("low").alias("next_low"))
    this, edit, following = (
        (F.col(a), F.col(b)) for a, b in (("high", "low"), ("_high", "_low"), ("next_high", "next_low"))
    )
    return own.join(new, "doc_id").join(after, "next_id").select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.col("sha").alias("edited_sha256"),
        as_text(*this).alias("fingerprint"),
        as_text(*edit).alias("edited_fingerprint"),
        (1 - distance(*this, *edit) / BITS).alias("near_edited"),
        (1 - distance(*this, *following) / BITS).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced editions."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
