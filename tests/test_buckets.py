from lexicount.functions.javahash import hash_bucket, java_string_hash
from lexicount.operators.buckets import assign_hash_bucket, sort_within_buckets

# Java String.hashCode values and buckets for n=2 and n=3.
HASHES = [
    ("", 0, 0, 0),
    ("a", 97, 1, 1),
    ("abc", 96354, 0, 0),
    ("spark", 109638365, 1, 2),
    ("hadoop", -1224864731, 1, 1),
    ("abcdeg", -1424385948, 0, 0),
    ("polygenelubricants", -2147483648, 0, 1),
    ("é", 233, 1, 2),
    ("\U0001f600", 1772899, 1, 1),
]


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def test_java_hash_and_buckets(spark):
    df = spark.createDataFrame([(w,) for w, *_ in HASHES], "word string")
    got = {
        r.word: (r.h, r.b2, r.b3)
        for r in df.select("word", java_string_hash("word").alias("h"), hash_bucket("word", 2).alias("b2"),
                           hash_bucket("word", 3).alias("b3")).collect()
    }
    for word, h, b2, b3 in HASHES:
        assert got[word] == (h, b2, b3), word


def test_hash_matches_brute_force_on_odd_words(spark):
    words = ["\U0001f600\U0001f600x", "～", "Ä", "Ä", "tab\there", "x" * 500, " ", "日本語", "(1,a)"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.h for r in df.select("word", java_string_hash("word").alias("h")).collect()}
    assert got == {w: java_hash(w) for w in words}


def test_one_partition_per_bucket_in_utf16_order(spark):
    words = ["～", "\U0001f600", "a", "b", "", "zz", "é"]
    counts = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, cnt bigint")
    one = sort_within_buckets(assign_hash_bucket(counts, 1), 1).collect()
    order = [r.word for r in sorted(one, key=lambda r: r.pos)]
    assert order.index("～") < order.index("\U0001f600")
    assert order == sorted(words, key=lambda w: w.encode("utf-16-be"), reverse=True)
    three = sort_within_buckets(assign_hash_bucket(counts, 3), 3)
    parts = three.rdd.glom().collect()
    assert len(parts) == 3
    for i, part in enumerate(parts):
        assert all(r.bucket == i for r in part)
        assert [r.pos for r in part] == list(range(1, len(part) + 1))
        ws = [r.word for r in part]
        assert ws == sorted(ws, key=lambda w: w.encode("utf-16-be"), reverse=True)
