"""Vector codes against a plain nearest-entry search."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm.vector_codes import AccessTree, code_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def plain_nearest(queries, entries):
    gaps = ((queries[:, None].astype(object) - entries[None].astype(object)) ** 2).sum(axis=2)
    return [min(range(len(entries)), key=lambda e: (row[e], e)) for row in gaps]


@pytest.mark.parametrize("reach, width, count", [(2, 2, 64), (300, 4, 64), (10_000, 3, 200), (5, 4, 1), (1, 1, 7)])
def test_tree_finds_the_nearest_entry(reach, width, count):
    rng = np.random.default_rng(reach)
    entries, queries = rng.integers(-reach, reach, (count, width)), rng.integers(-reach, reach, (300, width))
    number, gap = AccessTree.build(entries).nearest(queries)
    assert number.tolist() == plain_nearest(queries, entries)
    assert (gap == ((queries - entries[number]) ** 2).sum(axis=1)).all()


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, np.floor(256 * np.array(v, dtype=np.float64)).astype(int), label) for i, label, v in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    cut = np.stack([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            home = np.array(plain_nearest(cut[:, p], books[p]))
            for e in set(home):
                books[p][e] = cut[home == e, p].sum(axis=0) // (home == e).sum()
    home = np.array([plain_nearest(cut[:, p], books[p]) for p in range(parts)]).T
    error = [int(sum(((cut[r, p] - books[p][home[r, p]]) ** 2).sum() for p in range(parts))) for r in range(len(kept))]
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(i, "".join(f"{e:02x}" for e in h), e, by_label[label], digest) for (i, _, label), h, e in zip(kept, home, error)}


def test_codes_equal_plain_search(spark):
    rng = np.random.default_rng(9)
    rows = [(i, None if i % 11 == 0 else int(i % 4), [float(np.float32(x)) for x in np.round(rng.normal(size=8), 1)]) for i in range(300)]
    rows += [(500 + i, 1, rows[7][2]) for i in range(20)] + [(600, 1, None), (601, 1, [float("inf")] * 8), (602, 2, [None] * 8)]
    table = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(3)
    assert {tuple(r) for r in code_vectors(table, 4, 16).collect()} == plain_codes(rows, 4, 16, 2)


def test_few_or_no_rows(spark):
    assert code_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    row = code_vectors(spark.createDataFrame([(1, None, [0.5, 1.0, -1.0], None)], SCHEMA), parts=2).first()
    assert (row["code"], row["error"], row["label_error"]) == ("0000", 0, 0)
