"""Mix sources to target weights, counted in words.

Every source gets a budget of words.  Its documents are put in a random but
repeatable order (a hash of the id) and taken from the front until the budget
is spent; a budget above the source's own size repeats it in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.names import unused
from lexicount.llm.positions import with_running_total
from lexicount.session import checkpoint_root
from lexicount.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycling_weight(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in code-point order."""
    return position % 3 + 1


def source_budgets(sizes: DataFrame, weight: Column, max_epochs: float = 3.0) -> DataFrame:
    """Share out all words over the sources of ``sizes`` (``source``, ``source_size``).

    Budgets follow ``weight``, an expression over ``position`` (the source's
    place in code-point order, NULL last), ``source`` and ``source_size``.  No
    budget exceeds ``max_epochs`` times its source; what is left over goes to
    the other sources by weight, until none is above its limit.  Each turn
    brings two sums to the driver, whatever the number of sources.
    """
    checkpoint_root(sizes.sparkSession)
    placed = with_running_total(sizes, [F.col("source").asc_nulls_last()], F.col("source_size"))
    placed = placed.select(
        "*", weight.cast("double").alias("weight"), (F.col("source_size") * max_epochs).alias("limit")
    ).checkpoint()
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = (F.col("weight") * level >= F.col("limit")) & F.lit(full >= 0)
        spent, open_weight, n = placed.agg(
            F.sum(F.when(capped, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))),
            F.count_if(capped),
        ).first()
        if n == full or not open_weight:
            break
        level, full = (total - spent) / open_weight, n
    target = F.least(F.col("limit"), F.col("weight") * level)
    return placed.select("source", "source_size", F.col("before").alias("source_start"), target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weight: Column | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes: one row per input row.

    Returns ``doc_id, size, source_size, target, taken``.  ``taken`` is the
    document's size times the whole epochs of its source, plus what the last,
    partial epoch takes; the document at the cut is taken in part, so the words
    taken from a source equal its rounded budget.

    NULL and blank texts have size 0 and give nothing.  A NULL source is a
    source of its own.  Repeated rows count once each.  An empty table gives an
    empty result.  The order depends on ids and ``seed`` only, so reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = source_budgets(sizes, cycling_weight(F.col("position")) if weight is None else weight, max_epochs)
    order = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    placed = with_running_total(sized, order, F.col("size"))
    budgets = budgets.withColumnRenamed("source", "_source")
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - (F.col("before") - F.col("source_start"))
    last = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + last).cast("bigint").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it.

    A document at the cut counts as taken whole, so texts stay complete.
    ``options`` are those of :func:`mix_sources`.  Ids may be NULL or used again:
    rows are told apart by all their columns, which also set the order.
    """
    row, times, copy = (unused(docs, name) for name in ("row", "times", "copy"))
    # Maps cannot be hashed, their JSON text can.
    values = [F.to_json(F.struct(f"`{c}`")) if "map<" in kind or "variant" in kind else F.col(f"`{c}`") for c, kind in docs.dtypes]
    hashes = [F.hex(F.xxhash64(F.lit(i), *(x for value in values for x in (value.isNull(), value)))) for i in (1, 2)]
    keyed = docs.withColumn(row, F.concat(*(F.lpad(h, 16, "0") for h in hashes)))
    taken = mix_sources(keyed, **{**options, "id_col": row}).where("taken > 0")
    uses = taken.groupBy(F.col("doc_id").alias(row)).agg(F.sum(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias(times))
    return (
        keyed.dropDuplicates([row])
        .join(uses, row)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*(f"`{c}`" for c in docs.columns))
    )


def mixed_source_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3 in turn and at most three epochs."""
    return mix_sources(read_table(spark, data_dir, "documents"))
