"""Text quality scores learned from preference pairs.

A Bradley-Terry model gives every document a strength, a linear function of
plain text statistics, such that the better document of a pair wins with the
logistic probability of their difference.  Pairs join a good and a bad labelled
document.  A quantile of the training scores then sets the line between
documents to keep and to reject.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sources.tables import read_table

KEEP_FROM = 0.3


def text_statistics(text: Column) -> list[Column]:
    """Statistics of a whole text, all computed inside the JVM; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)
    words = F.split(text, " ")

    def share(part: Column, whole: Column) -> Column:
        return part.cast("double") / F.greatest(whole, F.lit(1))

    def share_of(characters: str) -> Column:
        return share(length - F.length(F.translate(text, characters, "")), length)

    capitals = length - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))
    return [
        F.log1p(length),
        share(length, F.size(words)),
        share(F.size(F.array_distinct(words)), F.size(words)),
        share(capitals, length),
        share_of("0123456789"),
        share_of("!?"),
        share_of("|"),
        share_of("#$%&*@^~=<>_\\/{}[]"),
        share_of(".,;:"),
    ]


class QualityModel(NamedTuple):
    """Linear scores over bounded, standardised statistics."""

    center: list[float]
    scale: list[float]
    weights: list[float]
    cut: float

    def score(self, text: Column) -> Column:
        """Score from 0 to 1; documents at the learned cut get ``KEEP_FROM``."""
        strength = F.lit(float(np.log(KEEP_FROM / (1 - KEEP_FROM)) - self.cut))
        for value, center, scale, weight in zip(text_statistics(text), self.center, self.scale, self.weights, strict=True):
            bounded = F.greatest(F.lit(-4.0), F.least(F.lit(4.0), (value - center) / scale))
            strength = strength + bounded * weight
        return 1 / (1 + F.exp(-strength))


def fit_preferences(values: np.ndarray, good: np.ndarray, n_pairs: int = 40_000, ridge: float = 1e-3) -> QualityModel:
    """Fit weights on pairs of a good and a bad row by Newton steps on the logistic loss.

    With one kind of label only there are no pairs, and every document scores alike.
    """
    center, scale = values.mean(axis=0), values.std(axis=0) + 1e-9
    bounded = np.clip((values - center) / scale, -4, 4)
    weights, cut = np.zeros(values.shape[1]), 0.0
    if 0 < good.sum() < len(good):
        draw = np.random.default_rng(7)
        won = bounded[draw.choice(np.flatnonzero(good), n_pairs)]
        gap = won - bounded[draw.choice(np.flatnonzero(~good), n_pairs)]
        for _ in range(15):
            lost = 1 / (1 + np.exp(gap @ weights))
            slope = gap.T @ lost / n_pairs - ridge * weights
            curve = (gap * (lost * (1 - lost))[:, None]).T @ gap / n_pairs + ridge * np.eye(len(weights))
            weights = weights + np.linalg.solve(curve, slope)
        cut = float(np.quantile(bounded @ weights, 1 - good.mean()))
    return QualityModel(center.tolist(), scale.tolist(), weights.tolist(), cut)


def learn_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Learn from ``labels`` (``doc_id, quality``) of ``docs``.

    At most ``max_labelled`` labels are used, chosen by a hash of the id: the
    model has a handful of weights, so more would not change it.  Labels that are
    NULL are ignored; without any label every document scores alike.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality"))
        .orderBy(F.xxhash64("_id"), "_id", "_quality")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(
        "_quality", F.array(*text_statistics(F.col("text"))).alias("_values")
    )
    rows = sorted(known.collect())
    if not rows:
        n = len(text_statistics(F.lit("")))
        return QualityModel([0.0] * n, [1.0] * n, [0.0] * n, 0.0)
    return fit_preferences(np.array([r[1] for r in rows]), np.array([r[0] == 1 for r in rows]))


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by a checksum of its id, never takes part in learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row, repeated rows included.

    NULL texts score like empty ones.  An empty table gives no rows.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), model.score(F.col(text_col)).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, all columns unchanged."""
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(model.score(F.col("text")) >= KEEP_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(docs, learn_quality(docs, labels))
