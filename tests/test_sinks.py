import os

import pytest
from pyspark.sql import functions as F

from lexicount.operators import ranking
from lexicount.operators.tokenize import tokenize
from lexicount.plans import jobs


def _read_parts(folder):
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    return [open(os.path.join(folder, n), "rb").read() for n in names]


def test_ranked_job_writes_rank_order_across_parts(spark, tmp_path):
    inp = tmp_path / "in"
    inp.mkdir()
    words = " ".join(f"w{i % 97} w{i % 13}" for i in range(3000))
    (inp / "a.txt").write_text(words + "\n" + "x, y,z\n")
    out = str(tmp_path / "ranked")
    jobs.ranked_word_count(spark, str(inp), out)
    lines = b"".join(_read_parts(out)).decode().splitlines()
    parsed = [(int(l[1:l.index(",")]), l[l.index(",") + 1:-1]) for l in lines]
    assert parsed == sorted(parsed, key=lambda p: (-p[0], p[1]))
    assert sum(c for c, _ in parsed) == 6000 + 4


def test_bucketed_job_writes_one_file_per_bucket(spark, tmp_path):
    inp = tmp_path / "in"
    inp.mkdir()
    (inp / "t.txt").write_text("a b a c \nb a,d  c\n\na e\n")
    out = str(tmp_path / "buckets")
    jobs.bucketed_word_count(spark, str(inp), out, n=2)
    parts = [p.decode().splitlines() for p in _read_parts(out)]
    assert ["b\t2", "\t2"] in parts
    assert ["e\t1", "c\t2", "a,d\t1", "a\t3"] in parts
    with pytest.raises(ValueError):
        jobs.bucketed_word_count(spark, str(inp), str(inp / "sub"), n=2)


def test_generator_job_appends(spark, tmp_path):
    out = str(tmp_path / "gen")
    jobs.generate_corpus_files(spark, out, 5, 1)
    jobs.generate_corpus_files(spark, out, 5, 2)
    data = b"".join(_read_parts(out))
    assert data.count(b"\r\n") == 10
    assert all(line.endswith(b" ") for line in data.split(b"\r\n")[:-1])
