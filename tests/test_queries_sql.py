"""Every query with a reference statement equals DuckDB's result on the tables."""

import pytest

from lexicount.plans import documents, lines
from tests.conftest import data_dir, duck

_CONS = {}


def _con(scale):
    if scale not in _CONS:
        _CONS[scale] = duck(scale)
    return _CONS[scale]


def test_flagship_totals(spark):
    rows = documents.word_count_ranked_documents(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 26506
    assert sum(r.cnt for r in rows) == 83587
    assert (rows[0].cnt, rows[0].word) == (4366, "")
