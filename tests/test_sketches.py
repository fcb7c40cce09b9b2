import random
from collections import Counter

from pyspark.sql import functions as F

from lexicount.functions.tokens import space_rule_tokens
from lexicount.operators.sketches import approx_count_quantiles, approx_distinct_words, heavy_hitters
from lexicount.operators.tokenize import tokenize
from lexicount.plans import documents
from tests.conftest import data_dir


def _words(spark, seed=3, n=60000):
    rng = random.Random(seed)
    # Made-up Zipf-like tokens for the test, with one hot word and the empty word.
    vocab = [f"w{i}" for i in range(5000)]
    weights = [1 / (i + 1) for i in range(5000)]
    words = rng.choices(vocab, weights, k=n) + ["hot"] * (n // 20) + [""] * 90
    return words


def test_heavy_hitters_against_brute_force(spark):
    words = _words(spark)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    phi, eps = 0.01, 0.002
    got = {r.word: r.est_cnt for r in heavy_hitters(df, phi, eps).collect()}
    exact = Counter(words)
    n = len(words)
    assert {w for w, c in exact.items() if c >= phi * n} <= set(got)
    assert not [w for w in got if exact[w] < (phi - eps) * n]
    assert all(abs(got[w] - exact[w]) <= eps * n for w in got)


def test_heavy_hitters_with_many_small_merges(spark):
    words = _words(spark, 11, 30000)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        got = {r.word: r.est_cnt for r in heavy_hitters(df, 0.02, 0.005, merge_rows=300).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    exact = Counter(words)
    n = len(words)
    assert {w for w, c in exact.items() if c >= 0.02 * n} <= set(got)
    assert not [w for w in got if exact[w] < 0.015 * n]
    assert all(abs(got[w] - exact[w]) <= 0.005 * n for w in got)


def test_distinct_and_quantiles(spark):
    words = _words(spark, 5)
    df = spark.createDataFrame([(w,) for w in words], "word string")
    est = approx_distinct_words(df).first()["n_words_est"]
    exact = len(set(words))
    assert abs(est - exact) <= 0.05 * exact
    counts = sorted(Counter(words).values())
    cdf = spark.createDataFrame([(c,) for c in counts], "cnt bigint")
    w = len(counts)
    for r in approx_count_quantiles(cdf).collect():
        below = sum(1 for c in counts if c < r.cnt)
        upto = sum(1 for c in counts if c <= r.cnt)
        assert below - 0.001 * w <= r.q * w <= upto + 0.001 * w


def test_per_file_estimates_include_files_without_tokens(spark):
    df = spark.createDataFrame(
        [(1, 0, "a b c"), (1, 1, "a"), (2, 0, None), (3, 0, "   "), (4, 0, "")],
        "file_id bigint, line_no bigint, line string",
    )
    words = df.select("file_id", F.explode_outer(space_rule_tokens("line")).alias("word"))
    got = dict(map(tuple, approx_distinct_words(words, keys=["file_id"]).collect()))
    assert got == {1: 3, 2: 0, 3: 0, 4: 1}


def test_language_prediction_accuracy(spark):
    d = data_dir("sf0.01")
    pred = documents.language_from_word_counts(spark, d).toPandas()
    doc_lines = documents.document_lines(spark, d, keep=("doc_id",))
    sizes = tokenize(doc_lines, keep=["doc_id"]).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert (pred["doc_id"] % 5 == 0).all()
    pred["n"] = pred["doc_id"].map(sizes).fillna(0)
    big = pred[pred["n"] >= 20]
    assert len(big) > 0
    assert (big["lang"] == big["predicted"]).mean() >= 0.9


def test_language_model_takes_more_than_ten_thousand_labels(spark):
    from lexicount.operators.language import predict_naive_bayes, train_naive_bayes

    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('l', id) as lang")
    words = docs.selectExpr("doc_id", "lang", "explode(array(concat('w', doc_id), 'shared')) as word")
    model, labels = train_naive_bayes(words, docs)
    asked = spark.createDataFrame([(1, "w77"), (1, "shared"), (2, "w11999")], "doc_id bigint, word string")
    got = predict_naive_bayes(asked.select("doc_id").distinct(), asked, model, labels)
    assert {r.doc_id: r.predicted for r in got.collect()} == {1: "l77", 2: "l11999"}
