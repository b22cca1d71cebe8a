"""Hard negatives against brute force, over vectors made up for these tests."""

import math

import numpy as np
import pytest

from tidemart.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, is_anchor):
    whole = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            found = label, [math.floor(256 * x) for x in np.array(vector, np.float32).astype(float)]
            whole[i] = min(whole.get(i, found), found)
    out = set()
    for a in filter(is_anchor, whole):
        label, vector = whole[a]
        scores = {i: sum(x * y for x, y in zip(vector, v, strict=False)) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and whole[i][0] == label][:5]:
            hard = [i for i in order if whole[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(hard[:10], 1)}
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 7))
    rows = [(i, (centres[i % 4] + centres[0] + rng.normal(size=7) * 0.7).tolist(), int(i % 4) if i % 9 else 1, "own") for i in range(500)]
    rows += [(i + 500, rows[0][1], i % 2, None) for i in range(30)]  # ties
    rows += [(600, None, 1, None), (610, [1.0, None], 1, None), (620, [math.nan] * 7, 1, None), (630, [math.inf] * 7, 1, None)]
    rows += [(640, [1.0] * 7, None, None), (650, [], 2, None), (660, [2.0, 1.0], 3, None), rows[40], (80, [1.0] * 7, 0, None)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 20 = 0")
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, lambda i: i % 20 == 0)
    assert len(found) > 500


def test_without_rows_or_partners(spark):
    empty = spark.createDataFrame([], SCHEMA)
    alone = spark.createDataFrame([(0, [1.0], 1, None), (1, [1.0], 2, None)], SCHEMA)
    assert hn.hard_negatives(empty, "vec_id % 2 = 0").count() == hn.hard_negatives(alone, "vec_id % 2 = 0").count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 40), (130, 64, 257), (3, 200, 90)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(3)
    rows, inner, columns = shape
    for largest in (300, 1 << 28):
        a, b = rng.integers(-largest, largest, (rows, inner)), rng.integers(-largest, largest, (inner, columns))
        assert (hn.product(a, b) == a @ b).all()
