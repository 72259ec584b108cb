"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Scores are exact integer inner products by the method of Four Russians. Components are cut into groups of eight. For every group,
the anchors' components are summed once for each of the 256 subsets. A candidate's components are cut into bit planes, and a
plane's eight bits are the number of the subset to look up, so a score is a sum of shifted look-ups.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import attach, checkpoint_dir

from .vectors import is_finite, whole_components

#: Scores held at once while a cell is worked through.
_HELD = 1 << 20


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every group of eight components, the sum over each of its 256 subsets: groups x 256 x anchors."""
    count, width = anchors.shape
    groups = -(-width // 8)
    padded = np.zeros((groups * 8, count), dtype=np.int64)
    padded[:width] = anchors.T
    sums = np.zeros((groups, 256, count), dtype=np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[bit::8, None]
    # No sum of look-ups of one plane exceeds the sum of all absolute components.
    bound = int(np.abs(anchors).sum(axis=1).max(initial=0))
    return sums.astype(np.int16 if bound < 1 << 15 else np.int32 if bound < 1 << 31 else np.int64)


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Two's complement bits of the components, the sign first: planes x rows x groups, eight components to a byte."""
    planes = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((rows >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in reversed(range(planes))])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of every row with every anchor."""
    bound = int(np.abs(sums.astype(np.int64)).max(axis=1).sum(axis=0).max(initial=0)) << len(planes)
    total = np.zeros((planes.shape[1], sums.shape[2]), dtype=np.int32 if bound < 1 << 31 else np.int64)
    for number, plane in enumerate(planes):
        found = np.zeros(total.shape, dtype=sums.dtype)
        for group, table in enumerate(sums):
            found += table[plane[:, group]]
        total <<= 1
        # The sign's plane counts negative.
        total += found if number else -found.astype(total.dtype)
    return total


def _first_of(keys: list[np.ndarray], order: list[np.ndarray], most: int) -> np.ndarray:
    """The rows that come among the first ``most`` of their key, in order."""
    by = np.lexsort([*reversed(order), *reversed(keys)])
    new = np.ones(len(by), dtype=bool)
    new[1:] = np.any([k[by][1:] != k[by][:-1] for k in keys], axis=0)
    start = np.flatnonzero(new)
    return by[np.arange(len(by)) - start[np.cumsum(new) - 1] < most]


def _unique(side: pd.DataFrame, width: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Rows by ascending id, one of each, with their whole components."""
    values = whole_components(side["embedding"], width)
    order = np.lexsort([*values.T[::-1], side["label"].to_numpy(), side["vec_id"].to_numpy()])
    ids = side["vec_id"].to_numpy()[order]
    order = order[np.append(True, ids[1:] != ids[:-1])] if len(order) else order
    return side.iloc[order], values[order]


def _width(*sides: pd.DataFrame) -> int:
    return max((len(v) for side in sides for v in side["embedding"]), default=0)


def _best_matches(most: int):
    def match(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        width = _width(anchors, rows)
        (anchors, left), (rows, right) = _unique(anchors, width), _unique(rows, width)
        found = []
        own, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        for label in np.intersect1d(own, labels):
            mine, at = np.flatnonzero(own == label), np.flatnonzero(labels == label)
            sums, planes = subset_sums(left[mine]), bit_planes(right[at])
            ids, names = anchors["vec_id"].to_numpy()[mine], rows["vec_id"].to_numpy()[at]
            step = max(1, _HELD // len(mine))
            for first in range(0, len(at), step):
                got = scores(planes[:, first:first + step], sums)
                near = names[first:first + step]
                # Ranks of one anchor's rows: by score, ties by place, as rows are in order of their ids.
                rank = got.astype(np.int64) * len(near) - np.arange(len(near))[:, None]
                rank[near[:, None] == ids] = np.iinfo(np.int64).min
                top = np.argpartition(-rank, min(most, len(near)) - 1, axis=0)[:most] if len(near) > most else np.arange(len(near))[:, None] + 0 * rank
                who = np.broadcast_to(np.arange(len(ids)), top.shape)
                other = near[top] != ids[who]
                found.append((ids[who][other], near[top][other], got[top, who][other].astype(np.int64)))
        if not found:
            return pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype=np.int64)
        anchor, other, score = (np.concatenate(x) for x in zip(*found))
        keep = _first_of([anchor], [-score, other], most)
        return pd.DataFrame({"anchor_id": anchor[keep], "positive_id": other[keep], "positive_score": score[keep]})

    return match


def _near_misses(most: int, least_percent: int, most_percent: int):
    def mine(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        width = _width(anchors, rows)
        (anchors, left), (rows, right) = _unique(anchors, width), _unique(rows, width)
        ids, own = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        names, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        # One line per anchor and positive: the range of scores that its negatives may have.
        count = np.fromiter(map(len, anchors["matches"]), dtype=np.int64, count=len(anchors))
        line = np.repeat(np.arange(len(anchors)), count)
        matches = np.array([(m["positive_id"], m["positive_score"]) for ms in anchors["matches"] for m in ms], dtype=np.int64).reshape(-1, 2)
        low, high = -(-least_percent * matches[:, 1] // 100), most_percent * matches[:, 1] // 100
        floor, roof = np.full(len(anchors), np.iinfo(np.int64).max), np.full(len(anchors), np.iinfo(np.int64).min)
        np.minimum.at(floor, line, low)
        np.maximum.at(roof, line, high)
        sums, planes, found = subset_sums(left), bit_planes(right), []
        step = max(1, _HELD // max(len(ids), 1))
        for first in range(0, len(names), step):
            got = scores(planes[:, first:first + step], sums)
            at, who = np.nonzero((got >= floor) & (got <= roof) & (labels[first:first + step, None] != own))
            score = got[at, who].astype(np.int64)
            order = np.lexsort((at, -score, who))
            at, who, score = at[order], who[order], score[order]
            bounds = np.searchsorted(who, np.arange(len(ids) + 1))
            # Where each line's range begins among its anchor's scores, which fall.
            span = int(np.abs(score).max(initial=0)) + 1
            place = np.searchsorted(who * (2 * span + 1) - score, line * (2 * span + 1) - np.clip(high, -span, span))
            for offset in range(most):
                here = place + offset
                ok = here < bounds[line + 1]
                ok[ok] = score[here[ok]] >= low[ok]
                found.append((np.flatnonzero(ok), names[first + at[here[ok]]], score[here[ok]]))
        row, negative, score = (np.concatenate(x) if found else np.zeros(0, dtype=np.int64) for x in (zip(*found) if found else ((), (), ())))
        keep = _first_of([row], [-score, negative], most)
        row, negative, score = row[keep], negative[keep], score[keep]
        return pd.DataFrame({"anchor_id": ids[line[row]], "positive_id": matches[row, 0], "negative_id": negative,
                             "positive_score": matches[row, 1], "negative_score": score})

    return mine


def _first(rows: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    """The first ``most`` rows of every key by falling score, ties by the smaller id, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   most_percent: int = 100, anchor_block: int = 4096, row_block: int = 8192) -> DataFrame:
    """For the rows marked by ``anchor``, the best rows of their own label and, for each, the hardest rows of other labels.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. Components count as ``floor(256 * x)``. A
    negative's score lies between ``least_percent`` and ``most_percent`` of the positive's. Higher scores come first, ties by
    the smaller id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id or label, a null vector or a component that is null or not finite take no part. Of rows that repeat an id
    one counts. Shorter vectors count as ending in zeros. An anchor without another row of its label has no result.

    Anchors and rows are dealt into blocks by a hash of their ids, and every block of anchors meets every block of rows in a
    group of its own. Groups have a bounded size, whatever the labels.
    """
    spark = rows.sparkSession
    attach(spark)
    checkpoint_dir(spark)
    usable = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite())
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                      F.coalesce(anchor, F.lit(False)).alias("is_anchor")))
    sizes = usable.agg(F.count("*"), F.count_if("is_anchor")).first()
    across, down = max(1, ceil(sizes[0] / row_block)), max(1, ceil(sizes[1] / anchor_block))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)"))))

    def meet(anchors: DataFrame, work: Callable, schema: str) -> DataFrame:
        left = dealt(anchors, "down", down, "across", across)
        right = dealt(usable.withColumn("is_anchor", F.lit(False)), "across", across, "down", down)

        def cell(group: pd.DataFrame) -> pd.DataFrame:
            asks = group["is_anchor"].to_numpy(dtype=bool)
            return work(group[asks], group[~asks])

        return (left.unionByName(right, allowMissingColumns=True).repartition(tasks, "down", "across")
                .groupBy("down", "across").applyInPandas(cell, schema))

    anchors = usable.where("is_anchor")
    matches = _first(meet(anchors, _best_matches(positives), "anchor_id long, positive_id long, positive_score long"),
                     ["anchor_id"], "positive_score", "positive_id", positives)
    listed = matches.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("matches")).checkpoint()
    misses = meet(anchors.join(listed, anchors["vec_id"] == listed["anchor_id"]).drop("anchor_id"),
                  _near_misses(negatives, least_percent, most_percent),
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (_first(misses, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
