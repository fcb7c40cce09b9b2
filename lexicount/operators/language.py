"""Language of a document from its word frequencies: multinomial naive Bayes.

Training counts words per label; the model holds, per (label, word), the
smoothed log-probability gain over an unseen word.  A document's score for
a label is

    log P(label) + N_d * log(alpha / (T_label + alpha * V))
                 + sum over its words w seen with the label of n_w * (log(c + alpha) - log(alpha))

with N_d its token count, T_label the label's token count, V the training
vocabulary and c the word's count under the label.  Scoring is an equi-join
of document words with the model on the word, never of documents with all
labels; then one aggregation per document picks the best label.  Common words,
which nearly every document holds, are spread over several tasks in that join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicount.session import checkpoint_root

# A word with this share of all training tokens is common, so there are at most 1,000 such words.
COMMON_SHARE = 0.001
SPREAD = 32


def train_naive_bayes(doc_words: DataFrame, docs: DataFrame, label_col: str = "lang", alpha: float = 1.0):
    """Fit on ``(doc_id, <label_col>, word)`` tokens of the training documents.

    ``docs`` holds one ``(doc_id, <label_col>)`` row per training document
    (documents without tokens count toward the priors).  The per-label word
    counts are written once to the checkpoint folder, and everything else is
    read from that table, so the training text is tokenized once.  Returns the
    tables ``model`` (``label, word, gain, common``) and ``labels`` (``label, log_prior,
    log_unseen``); any number of labels will do.
    """
    checkpoint_root(doc_words.sparkSession)
    labelled = doc_words.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("label"), "word")
    per_word = labelled.groupBy("label", "word").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    vocab = per_word.select("word").distinct().count()
    known = docs.where(F.col(label_col).isNotNull())
    n_docs = known.count()
    tokens = per_word.groupBy("label").agg(F.sum("c").alias("t"))
    labels = (
        known.groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("d"))
        .join(tokens, "label", "left")
        .select(
            "label",
            F.log(F.col("d") / n_docs).alias("log_prior"),
            F.log(alpha / (F.coalesce("t", F.lit(0)) + alpha * vocab)).alias("log_unseen"),
        )
        .checkpoint(eager=True)
    )
    n_tokens = per_word.agg(F.sum("c")).first()[0] or 0
    of_word = F.sum("c").over(Window.partitionBy("word"))
    model = per_word.select(
        "label",
        "word",
        (F.log(F.col("c") + F.lit(alpha)) - F.lit(math.log(alpha))).alias("gain"),
        (of_word >= COMMON_SHARE * n_tokens).alias("common"),
    )
    return model, labels


def predict_naive_bayes(docs: DataFrame, doc_words: DataFrame, model: DataFrame, labels: DataFrame) -> DataFrame:
    """Best label per document of ``docs``: adds ``predicted``.

    ``docs`` has one row per document (``doc_id`` plus any columns to keep);
    ``doc_words`` its ``(doc_id, word)`` tokens.  Documents without tokens get
    the most likely label a priori.

    A document is scored for the labels that share words with it.  For all
    other labels only its length counts, so the best of them is found once per
    distinct length.  Matching words never lower a score, which makes it safe to
    let that label compete even if it shares words.
    """
    # Both uses below share this aggregation's shuffle.
    per_doc_word = doc_words.where(F.col("word").isNotNull()).groupBy("doc_id", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    sizes = per_doc_word.groupBy("doc_id").agg(F.sum("n").alias("n_tokens"))
    sized = docs.select("doc_id").join(sizes, "doc_id", "left").select(
        "doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")
    )
    base = F.col("log_prior") + F.col("n_tokens") * F.col("log_unseen")
    by_length = (
        sized.select("n_tokens")
        .distinct()
        .crossJoin(labels)
        .groupBy("n_tokens")
        .agg(F.max(F.struct(base.alias("score"), "label")).alias("best"))
    )
    unmatched = sized.join(by_length, "n_tokens").select("doc_id", "best")
    common = F.broadcast(model.where("common").select("word", "common").distinct())
    spread = per_doc_word.join(common, "word", "left").withColumn(
        "turn", F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(0).cast("int")
    )
    turns = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    matched = (
        spread.join(model.select("label", "word", "gain", F.explode(turns).alias("turn")), ["word", "turn"])
        .groupBy("doc_id", "label")
        .agg(F.sum(F.col("n") * F.col("gain")).alias("gain"))
        .join(labels, "label")
        .join(sized, "doc_id")
        .select("doc_id", F.struct((base + F.col("gain")).alias("score"), "label").alias("best"))
    )
    best = matched.union(unmatched).groupBy("doc_id").agg(F.max("best").alias("best"))
    return docs.join(best.select("doc_id", F.col("best.label").alias("predicted")), "doc_id", "left")
