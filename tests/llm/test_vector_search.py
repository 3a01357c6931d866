"""Exact matches by inner product against a plain search over all pairs."""

import math

import numpy as np
import pytest

from heatgrid.llm import vector_search
from heatgrid.llm.vector_search import best_matches, build_index

SCHEMA = "vec_id long, embedding array<float>, lot int, score string"


def plain(rows, asked, top):
    """Every query against every row, in Python's own whole numbers."""
    usable = {i: v for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    numbers = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in usable.items()}
    out = []
    for q in numbers:
        if asked(q):
            scores = sorted((-sum(a * b for a, b in zip(numbers[q], v)), i) for i, v in numbers.items() if i != q)
            out += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:top])]
    return sorted(out)


def search(spark, rows, asked=lambda i: i % 3 == 0, top=5):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    queries = table.where("vec_id % 3 = 0")
    return sorted(map(tuple, best_matches(queries, build_index(table), top).collect()))


@pytest.mark.parametrize("size", [vector_search.ROWS, 40])
def test_equals_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "ROWS", size)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 12).tolist()) for i in range(150)]
    rows += [(i, rows[5][1]) for i in range(150, 190)]  # one vector many times: ties
    assert search(spark, rows) == plain(rows, lambda i: i % 3 == 0, 5)


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, -2.0]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (6, [math.inf, 0.0]), (9, [0.0, 0.0]),
        (12, [3.0e6, -1.0]), (13, []), (14, [0.5]), (15, [1.0, -2.0, 4.0]), (None, [1.0, 1.0]), (16, [-0.001, 0.001]),
    ]
    assert search(spark, rows) == plain(rows, lambda i: i % 3 == 0, 5)


def test_few_rows(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, [(0, [1.0]), (1, [0.5])]) == [(0, 1, 1, 256 * 128)]


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0]), (0, [1.0]), (1, [0.5]), (1, [0.5])]
    assert search(spark, rows) == [(0, 1, 1, 256 * 128)]
