"""Queries without a SQL statement, checked against plain Python versions."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lexicount.plans import files, lines
from tests.conftest import data_dir


def py_lines(content: bytes) -> list[str]:
    if content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    text = content.decode("utf-8", "replace")
    if text == "":
        return []
    parts = re.split("\r\n|\r|\n", text)
    if parts[-1] == "":
        parts = parts[:-1]
    return parts


def py_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def _raw(scale):
    return pq.read_table(f"{data_dir(scale)}/raw_files.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_text_lines(spark, scale):
    want = sorted(
        (r["raw_id"], i, line)
        for r in _raw(scale)
        if r["content"] is not None
        for i, line in enumerate(py_lines(r["content"]))
    )
    got = sorted(tuple(r) for r in files.scan_text_lines(spark, data_dir(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_count_raw_files(spark, scale):
    want = Counter(
        w for r in _raw(scale) if r["content"] is not None for line in py_lines(r["content"]) for w in py_tokens(line)
    )
    got = {r.word: r.cnt for r in files.word_count_raw_files(spark, data_dir(scale)).collect()}
    assert got == dict(want)


def _glob_regex(entry: str) -> str:
    out = []
    i = 0
    while i < len(entry):
        ch = entry[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = entry.index("]", i)
            body = entry[i + 1:j]
            out.append("[" + ("^" + body[1:] if body.startswith("!") else body) + "]")
            i = j
        elif ch == "{":
            j = entry.index("}", i)
            out.append("(?:" + entry[i + 1:j] + ")")
            i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "".join(out)


def test_approx_distinct_on_real_lines(spark):
    d = data_dir("sf0.01")
    exact = lines.word_count(spark, d).count()
    est = lines.approx_distinct_words(spark, d).first()["n_words_est"]
    assert abs(est - exact) <= 0.05 * exact
    per_file_exact = {r.file_id: r.n_words for r in lines.token_stats_per_file(spark, d).collect()}
    per_file = {r.file_id: r.n_words_est for r in lines.approx_distinct_words_per_file(spark, d).collect()}
    assert set(per_file) == set(per_file_exact)
    for f, x in per_file_exact.items():
        assert abs(per_file[f] - x) <= (1 if x < 20 else 0.05 * x)
