"""Short codes for embeddings by product quantisation.

A vector is cut into equal parts, and each part is written as the number of the nearest entry of its codebook. The nearest entry
is found with a geometric near-neighbour access tree (GNAT) over the entries: a node holds split points, every other entry
belongs to the nearest of them, and the node knows between which distances from each split point the entries of each branch lie. A
query's distances to the split points then rule out whole branches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach, checkpoint_dir

from .vectors import is_finite, whole_components

#: Roots of whole numbers are rounded; a branch goes only if it is out of reach by more than this share.
_SLACK = 1e-9


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of every row of one side to every row of the other, as whole numbers."""
    return sum((left[:, None, place] - right[None, :, place]) ** 2 for place in range(left.shape[1])) + np.zeros((len(left), len(right)), dtype=np.int64)


@dataclass
class AccessTree:
    """``near[i, j]`` and ``far[i, j]``: the least and greatest distance from split point i to branch j, its split point left out."""

    entries: np.ndarray
    splits: np.ndarray
    branches: list[AccessTree | None]
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def build(cls, entries: np.ndarray, numbers: np.ndarray | None = None, ways: int = 6) -> AccessTree:
        """A tree over the entries of the given numbers (all, if none are given)."""
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen = [0]
        apart = _squares(entries[numbers], entries[numbers[:1]])[:, 0]
        while len(chosen) < min(ways, len(numbers)):
            # The next split point is the entry farthest from those chosen.
            apart[chosen] = -1
            chosen.append(int(np.argmax(apart)))
            apart = np.minimum(apart, _squares(entries[numbers], entries[numbers[chosen[-1:]]])[:, 0])
        splits, rest = numbers[chosen], np.delete(numbers, chosen)
        gaps = _squares(entries[splits], entries[rest])
        home = gaps.argmin(axis=0) if len(rest) else np.zeros(0, dtype=int)
        roots = np.sqrt(gaps.astype(np.float64))
        near, far, branches = np.zeros((len(splits),) * 2), np.zeros((len(splits),) * 2), []
        for j in range(len(splits)):
            inside = home == j
            branches.append(cls.build(entries, rest[inside], ways) if inside.any() else None)
            if inside.any():
                near[:, j], far[:, j] = roots[:, inside].min(axis=1), roots[:, inside].max(axis=1)
        return cls(entries, splits, branches, near, far)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of every query's nearest entry; ties go to the lower number."""
        number = np.full(len(queries), len(self.entries))
        least = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), number, least)
        return number, least

    def _search(self, queries: np.ndarray, at: np.ndarray, number: np.ndarray, least: np.ndarray) -> None:
        gaps = _squares(queries[at], self.entries[self.splits])
        for split, gap in zip(self.splits, gaps.T):
            held = least[at]
            better = (gap < held) | (gap == held) & (split < number[at])
            number[at[better]], least[at[better]] = split, gap[better]
        roots = np.sqrt(gaps.astype(np.float64))
        for j, branch in enumerate(self.branches):
            if branch:
                # Any entry of the branch is at least as far from the query as the query is from the branch's ring.
                reach = np.maximum(self.near[:, j] - roots, roots - self.far[:, j]).max(axis=1)
                open_ = at[reach * (1 - _SLACK) - _SLACK * (roots.max(axis=1) + self.far[:, j].max()) <= np.sqrt(least[at].astype(np.float64))]
                if len(open_):
                    branch._search(queries, open_, number, least)


class Codebooks:
    """The entries of every part, and a search tree for each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.trees = [AccessTree.build(part) for part in entries]

    def assign(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row, the nearest entry's number per part and the sum of the squared distances."""
        parts = rows.reshape(len(rows), len(self.entries), -1)
        found = [tree.nearest(parts[:, p]) for p, tree in enumerate(self.trees)]
        return np.stack([number for number, _ in found], axis=1), sum(gap for _, gap in found)

    def digest(self) -> str:
        """SHA-256 of all components in order, as comma-joined decimal numbers."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _padded(width: int, parts: int) -> int:
    return -(-width // parts) * parts


def fit_codebooks(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Start with the ``entries`` smallest ids and move every entry ``rounds`` times to the mean of the parts nearest to it.

    ``rows`` has ``vec_id`` and a finite ``embedding``. Only sums per entry leave the tasks. None if there are no rows.
    """
    first = rows.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toPandas()
    if first.empty:
        return None
    width = _padded(rows.agg(F.max(F.size("embedding"))).first()[0], parts)
    start = whole_components(first["embedding"], width).reshape(len(first), parts, -1)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _moved(rows, books)
    return books


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    parts, entries, places = books.entries.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = np.zeros((parts, entries), dtype=np.int64), np.zeros((parts, entries, places), dtype=np.int64)
        for batch in batches:
            values = whole_components(batch["embedding"], parts * places)
            numbers, _ = books.assign(values)
            where = (np.arange(parts), numbers)
            np.add.at(count, where, 1)
            np.add.at(total, where, values.reshape(-1, parts, places))
        part, entry = np.nonzero(count)
        yield pd.DataFrame({"part": part, "entry": entry, "n": count[part, entry], "total": pd.Series(list(total[part, entry]), dtype=object)})

    sums = (rows.select("embedding").mapInPandas(add, "part long, entry long, n long, total array<long>")
            .select("part", "entry", "n", F.posexplode("total").alias("place", "value"))
            .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).toPandas())
    moved = books.entries.copy()
    moved[sums["part"], sums["entry"], sums["place"]] = sums["value"] // sums["n"]
    return Codebooks(moved)


def code_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id``, its ``code``, the squared ``error``, the ``label_error`` of all rows with its label, and ``codebooks_sha256``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. Components count as ``floor(256 * x)``. A code has
    two hexadecimal digits per part, so ``entries`` is at most 256. Rows with a null vector or a component that is null or not finite
    are left out. Repeated rows count each time. Shorter vectors, and those that ``parts`` doesn't divide, count as ending in zeros.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code holds 1 to 256 entries per part")
    spark = rows.sparkSession
    attach(spark)
    checkpoint_dir(spark)
    kept = rows.where(is_finite()).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    books = fit_codebooks(kept, parts, entries, rounds)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers, error = books.assign(whole_components(batch["embedding"], books.entries.shape[0] * books.entries.shape[2]))
            digits = numbers.astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield batch[["vec_id", "label"]].assign(code=codes, error=error)

    coded = kept.mapInPandas(code, "vec_id long, label long, code string, error long").checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings: 16 parts with 64 entries each."""
    return code_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
