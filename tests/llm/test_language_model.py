"""The n-gram model against plain counts, and its packed sequences against plain search."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.packing import EliasFano, LevelFile, pack, unpack


@pytest.mark.parametrize("top, count", [(1, 1), (0, 5), (50, 200), (10_000, 37), (1 << 50, 500), (70, 70)])
def test_elias_fano_search(top, count):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, top + 1, count))
    packed = EliasFano(values, LevelFile())
    assert (packed.get(np.arange(count)) == values).all()
    asked = np.concatenate([values, values + 1, rng.integers(0, top + 2, 300), [0, top + 99, 5 * top + 3]])
    place, equal = packed.successor(asked)
    assert (place == np.searchsorted(values, asked)).all()
    assert (equal == np.isin(asked, values)).all()


def test_packed_columns_round_trip():
    columns = [np.array([], dtype=np.uint64), np.array([0, 0]), np.array([1, 255, 256]), np.array([(1 << 64) - 1], dtype=np.uint64)]
    assert [c.tolist() for c in unpack(pack(*columns))] == [c.tolist() for c in columns]


def plain_scores(rows, held_out, prior):
    """Probabilities from dictionaries of counts, without rounding."""
    tokens = {i: [*(text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split(), "\n"] for i, text in rows}
    words = Counter(w for i, t in tokens.items() if not held_out(i) for w in t)
    pairs = Counter(p for i, t in tokens.items() if not held_out(i) for p in zip(["\n", *t], t))
    total, distinct = sum(words.values()), len(words)
    alone = lambda w: (words[w] + 1) / (total + distinct + 1)
    after = lambda v, w: (pairs[v, w] + prior * alone(w)) / (words[v] + prior)
    return {i: (held_out(i), len(t), sum(w in words for w in t), total, sum(math.log10(alone(w)) for w in t),
                sum(math.log10(after(v, w)) for v, w in zip(["\n", *t], t))) for i, t in tokens.items()}


@pytest.mark.parametrize("block_bytes, shard_entries", [(300, 150), (1 << 20, 1 << 20)])
def test_scores_equal_plain_counts(spark, block_bytes, shard_entries):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abCdé"), rng.integers(1, 5))) for _ in range(90)]
    texts = [" ".join(rng.choice(words[:int(rng.integers(5, 90))], rng.integers(1, 60))) for _ in range(120)]
    # One context with a third of all pairs.
    texts += ["the " + " the ".join(rng.choice(words, 50)) for _ in range(30)]
    texts += [None, "", " \n\t", texts[3], texts[3].upper(), "only here", "a" * 5000]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string").repartition(3)
    from tidemark.llm.ngram_model import score_texts
    got = {r[0]: tuple(r)[1:] for r in score_texts(table, F.col("doc_id") % 7 == 2, 20.0, block_bytes, shard_entries).collect()}
    wanted = plain_scores(rows, lambda i: i % 7 == 2, 20.0)
    assert got.keys() == wanted.keys()
    for i, row in wanted.items():
        assert got[i][:4] == row[:4]
        assert got[i][4] == pytest.approx(row[4], rel=1e-9)
        # Half a step of the stored probabilities at most, for every token.
        assert abs(got[i][5] - row[5]) <= row[1] * 0.5 / 24 + 1e-9


def test_no_texts_and_missing_ids(spark):
    from tidemark.llm.ngram_model import score_texts
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(empty, F.lit(False)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1 << 60, "a")], "doc_id long, text string")
    got = sorted(score_texts(rows, F.lit(False)).select("doc_id", "n_tokens").collect(), key=str)
    assert [tuple(r) for r in got] == [((1 << 60), 2), (None, 3), (None, 3)]
    assert score_texts(rows, F.lit(True)).agg(F.sum("n_known")).first()[0] == 0
