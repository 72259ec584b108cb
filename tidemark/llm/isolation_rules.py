"""Quality rules with an isolation forest behind them.

Fixed rules reject texts that are too short or mostly repeat themselves. For the rest, an isolation forest over the
rules' statistics measures how few random splits set a document apart, and labelled rows say how unusual is too unusual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach, checkpoint_dir

from .sampling import hash_share
from .statistics import RATIOS, text_counts, text_ratios

BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
#: Statistics that the rules look at; language and length alone make no document unusual.
RULE_STATS = ["word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share",
              "stop_share", "mark_share", "short_share"]


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, (n == 2) * 1.0)


def grow_tree(rows: np.ndarray, rng: np.random.Generator, depth: int) -> np.ndarray:
    """A tree as rows of (feature or -1, threshold, left child, right child, path length)."""
    nodes: list[list[float]] = []

    def grow(part: np.ndarray, level: int) -> int:
        here = len(nodes)
        low, high = part.min(axis=0), part.max(axis=0)
        varied = np.flatnonzero(high > low)
        if level == depth or len(part) < 2 or not len(varied):
            nodes.append([-1, 0, 0, 0, level + float(_mean_path(len(part)))])
            return here
        feature = int(rng.choice(varied))
        cut = rng.uniform(low[feature], high[feature])
        nodes.append([feature, cut, 0, 0, 0])
        left = part[:, feature] <= cut
        nodes[here][2] = grow(part[left], level + 1)
        nodes[here][3] = grow(part[~left], level + 1)
        return here

    grow(rows, 0)
    return np.array(nodes)


def grow_forest(rows: np.ndarray, trees: int = 100, size: int = 256, seed: int = 7) -> tuple[list[np.ndarray], float]:
    """Isolation trees on random samples of ``size`` rows, and the path length to compare with."""
    rng = np.random.default_rng(seed)
    size = min(size, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    return [grow_tree(rows[rng.permutation(len(rows))[:size]], rng, depth) for _ in range(trees)], float(_mean_path(size)) or 1.0


def isolation_score(rows: np.ndarray, forest: list[np.ndarray], usual: float) -> np.ndarray:
    """Anomaly scores from 0 to 1; the shorter the mean path, the higher."""
    total = np.zeros(len(rows))
    every = np.arange(len(rows))
    for tree in forest:
        at = np.zeros(len(rows), dtype=int)
        feature = tree[:, 0].astype(int)
        while (feature[at] >= 0).any():
            inner = feature[at] >= 0
            goes_left = rows[every, np.maximum(feature[at], 0)] <= tree[at, 1]
            at = np.where(inner, np.where(goes_left, tree[at, 2], tree[at, 3]).astype(int), at)
        total += tree[at, 4]
    return 2.0 ** (-total / len(forest) / usual)


def _scorer(forest: list[np.ndarray], usual: float, columns: list[str]) -> Callable:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[columns].assign(anomaly=isolation_score(batch[RULE_STATS].to_numpy(dtype=float), forest, usual))
    return score


def judge_documents(docs: DataFrame, labels: DataFrame, sample: int = 20000, spare: float = 0.005) -> DataFrame:
    """Rule counts, ``anomaly``, ``base_failed`` and ``kept`` for every row of ``docs``.

    The forest grows on about ``sample`` documents that pass the fixed rules. A document is anomalous above the score
    that all but a share ``spare`` of the labelled good ones (``quality`` 1) stay below; without labels none is. A null text has no
    words, so the fixed rules reject it.
    """
    attach(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    stats = text_ratios(text_counts(docs)).withColumn("base_failed", F.expr(BASE_FAILED)).checkpoint()
    passed = stats.where("not base_failed")
    share = sample / max(passed.count(), 1)
    rows = passed.where(hash_share(share, 23, ("doc_id", *RULE_STATS))).select("doc_id", *RULE_STATS).toPandas().sort_values(["doc_id", *RULE_STATS])
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    if rows.empty:
        return stats.select(*counts, F.lit(0.0).alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    forest, usual = grow_forest(rows[RULE_STATS].to_numpy(dtype=float))
    schema = ", ".join(f"{c} {'boolean' if c == 'base_failed' else 'long'}" for c in counts) + ", anomaly double"
    scored = stats.select(*counts, *RULE_STATS).mapInPandas(_scorer(forest, usual, counts), schema)
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    limit = (scored.where("not base_failed").join(good, "doc_id")
             .agg(F.percentile_approx("anomaly", 1 - spare, 10000)).first()[0])
    unusual = F.col("anomaly") > F.lit(1.0 if limit is None else float(limit))
    return scored.withColumn("kept", ~F.col("base_failed") & ~unusual)


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by the fixed rules and the isolation forest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_documents(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                "n_repeat_words", "base_failed", "kept", "anomaly")
