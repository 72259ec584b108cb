"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain_search(rows, is_anchor, most=5):
    """Every score by a plain inner product, every choice by a full sort."""
    kept = {i: (label, np.floor(256 * np.array(v, dtype=np.float64)).astype(int)) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, kept):
        label, vector = kept[a]
        ranked = sorted((-int(vector @ v), i, own) for i, (own, v) in kept.items() if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:most]:
            near = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:most]
            out |= {(a, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("reach", [3, 300, 70_000])
def test_scores_equal_inner_products(reach):
    rng = np.random.default_rng(reach)
    rows, anchors = rng.integers(-reach, reach, (40, 13)), rng.integers(-reach, reach, (7, 13))
    assert (scores(bit_planes(rows), subset_sums(anchors)) == rows @ anchors.T).all()


def test_negatives_equal_plain_search(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(3, 10))
    rows = [(i, int(i % 3), [float(np.float32(x)) for x in np.round(centre[i % 3] * (i % 5 > 0) + rng.normal(size=10) * 0.6, 1)]) for i in range(400)]
    # Equal vectors under different ids tie; the last rows take no part.
    rows += [(1000 + i, 1, rows[4][2]) for i in range(12)]
    rows += [(2000, None, rows[0][2]), (2005, 1, None), (2010, 1, [float("nan")] * 10), (2015, 1, [None] * 10), (2020, 9, rows[1][2])]
    table = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    table = table.union(table.where("vec_id % 2 = 0"))
    got = hard_negatives(table, F.col("vec_id") % 5 == 0, anchor_block=40, row_block=70).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_search(rows, lambda i: i % 5 == 0)


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
