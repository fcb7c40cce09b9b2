from pyspark.sql import functions as F
from lexicount.operators import buckets, counts, ranking
from lexicount.operators.tokenize import tokenize
from tests.conftest import lines_df

CORPUS = ["a b a c ", "b a,d  c", "", "a e"]


def _counts(spark, rule="space"):
    return counts.count_words(tokenize(lines_df(spark, CORPUS), rule))


def test_top_k_words_keeps_ties_apart(spark):
    c = counts.count_words(tokenize(lines_df(spark, CORPUS), "comma"))
    got = [r.line for r in ranking.top_k_words(c, 3).orderBy("pos").collect()]
    assert got == ["a: 4", ": 2", "b: 2"]
    assert ranking.top_k_words(c, 0).count() == 0


def test_merge_of_split_counts_equals_whole(spark):
    df = lines_df(spark, CORPUS * 3 + ["x y", "x", "  z"])
    whole = counts.count_words(tokenize(df))
    parts = [counts.count_words(tokenize(df.where(F.col("line_no") % 3 == i))) for i in range(3)]
    merged = counts.merge_partial_counts(*parts)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    nested = counts.merge_partial_counts(counts.merge_partial_counts(parts[0], parts[1]), parts[2])
    assert sorted(map(tuple, nested.collect())) == sorted(map(tuple, whole.collect()))


def test_counts_do_not_depend_on_partitioning(spark):
    df = lines_df(spark, CORPUS * 5)
    a = counts.count_words(tokenize(df))
    b = counts.count_words(tokenize(df.repartition(7)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_top_n_of_group_top_n_equals_top_n(spark):
    rows = [(g, f"w{g}{i}", (i * 7 + g) % 13 + 1) for g in range(4) for i in range(40)]
    c = spark.createDataFrame(rows, "g int, word string, cnt bigint")
    direct = ranking.top_n_distinct(c.select("word", "cnt"), 5)
    per_bucket = ranking.top_n_distinct(c, 5, keys=["g"])
    merged = ranking.merge_top_n(per_bucket, 5)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, direct.collect()))


def test_top_n_per_group_matches_brute_force(spark):
    # A NULL group, tied counts, a group with fewer distinct counts than n,
    # and words that differ only past the first code point or by case.
    rows = [
        (None, "b", 3), (None, "a", 3), (None, "z", 1),
        ("x", "aa", 5), ("x", "ab", 5), ("x", "B", 4), ("x", "b", 2), ("x", "", 2), ("x", "c", 1),
        ("y", "é", 7), ("y", "e", 7), ("y", "f", 6), ("y", "g", 5), ("y", "h", 4),
    ]
    c = spark.createDataFrame(rows, "g string, word string, cnt bigint").repartition(3)
    n = 3
    expected = []
    for g in {r[0] for r in rows}:
        best = {}
        for gg, w, k in rows:
            if gg == g:
                best[k] = max(best.get(k, w), w)
        expected += [(g, k, best[k]) for k in sorted(best, reverse=True)[:n]]
    got = ranking.top_n_distinct(c, n, keys=["g"]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_merge_rounds_equals_single_merge(spark):
    # Summary ids with gaps, one summary on its own, and ties across summaries.
    rows = []
    for sid in [3, 4, 5, 9, 17, 40]:
        for i in range(12):
            rows.append((sid, (sid * i) % 9 + 1, f"w{(sid + i) % 7}"))
    pool = spark.createDataFrame(rows, "sid bigint, cnt bigint, word string")
    per_summary = ranking.top_n_distinct(pool, 4, keys=["sid"])
    rounds = ranking.merge_top_n_rounds(per_summary, 4, "sid", checkpoint_every=2)
    once = ranking.merge_top_n(per_summary, 4)
    assert sorted(map(tuple, rounds.collect())) == sorted(map(tuple, once.collect()))
    assert ranking.merge_top_n_rounds(per_summary, 0, "sid").count() == 0


def test_global_position_is_dense_and_ordered(spark):
    rows = [(f"w{i:04d}", (i * 37) % 11) for i in range(500)]
    c = spark.createDataFrame(rows, "word string, cnt bigint").repartition(5)
    pos = ranking.with_global_position(c, ranking.rank_order()).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.pos, r.word, r.cnt) for r in pos) == [(i + 1, w, n) for i, (w, n) in enumerate(ordered)]


def test_merge_rounds_of_one_full_table_is_its_top_n(spark):
    rows = [(7, f"w{i}", i % 6 + 1) for i in range(30)]
    pool = spark.createDataFrame(rows, "sid bigint, word string, cnt bigint")
    got = sorted(map(tuple, ranking.merge_top_n_rounds(pool, 3, "sid").collect()))
    assert got == sorted(map(tuple, ranking.top_n_distinct(pool.select("word", "cnt"), 3).collect()))


def test_merge_rounds_follow_the_number_of_summaries(spark):
    ids = [-(1 << 62), 5, 1 << 40, 1 << 62]
    rows = [(i, 10 * n + k, f"w{n}{k}") for n, i in enumerate(ids) for k in range(3)]
    pool = spark.createDataFrame(rows, "file_id bigint, cnt bigint, word string")
    merged = ranking.merge_top_n_rounds(pool, 4, "file_id")
    assert sorted(r.cnt for r in merged.collect()) == [22, 30, 31, 32]
