"""Near duplicates by SimHash: fingerprints of word shingles, linked when few bits differ.

If at most four of 64 bits differ, at least four of the eight bytes agree. An inverted index lists fingerprints by the bytes
they have at three positions, for twenty choices of positions of which one lies in any four. Pairs that meet in a list are
counted for agreeing bytes, and those that reach four are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach, checkpoint_dir

from .components import connected_components

_U = np.uint64
#: All bits but the top one of every byte.
_LOW = _U(0x7F7F7F7F7F7F7F7F)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: A longer list is cut into parts of about this size, and every two parts meet in a group of their own.
PART = 4096


def index_positions() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions such that any four of the eight positions contain one of them.

    Positions fall into three sets; triples lie in one set, or have two positions in a set and one in the next.
    """
    sets = [{0, 1, 2}, {3, 4, 5}, {6, 7}]
    return [triple for triple in combinations(range(8), 3)
            if any(len(s & set(triple)) == 3 or len(s & set(triple)) == 2 and len(sets[(i + 1) % 3] & set(triple)) == 1
                   for i, s in enumerate(sets))]


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle, len(words))
    begin, end = (ends - lengths)[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[b:e], 42) for b, e in zip(begin, end)], dtype=np.uint64, count=len(begin))
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.einsum("pb,bk->pk", np.bincount(places.ravel(), minlength=2048).reshape(8, 256), _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of its whole text as a signed long, one row per input row."""
    attach(docs.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInPandas(scan, "doc_id long, fingerprint long")


class _Forest:
    """Union-find over row numbers."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Unite the trees of two rows for each pair given."""
        a, b = self.label[left], self.label[right]
        if not (a != b).any():
            return
        parent = np.arange(len(self.label))
        for x, y in np.unique(np.stack([a, b], axis=1)[a != b], axis=0):
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            while parent[y] != y:
                parent[y] = y = parent[parent[y]]
            parent[max(x, y)] = min(x, y)
        while (parent != parent[parent]).any():
            parent = parent[parent]
        self.label = parent[self.label]


def _link_lists(max_bits: int) -> Callable:
    agree = 8 - max_bits

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(b["list"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches if len(b)]
        if not held:
            return
        lists, prints = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((prints, lists))
        lists, prints = lists[order], prints[order].view(np.uint64)
        forest = _Forest(len(prints))
        at, step = np.arange(len(prints)), 1
        while True:
            at = at[at + step < len(prints)]
            at = at[lists[at] == lists[at + step]]
            if not len(at):
                break
            differ = prints[at] ^ prints[at + step]
            # Count the bytes that differ: a byte's top bit is set if any of its bits is.
            counted = np.bitwise_count(((differ & _LOW) + _LOW | differ) & ~_LOW)
            near = np.flatnonzero(counted <= 8 - agree)
            close = at[near[np.bitwise_count(differ[near]) <= max_bits]]
            forest.join(close, close + step)
            step += 1
        linked = np.flatnonzero(forest.label != np.arange(len(prints)))
        yield pd.DataFrame({"src": prints[linked].view(np.int64), "dst": prints[forest.label[linked]].view(np.int64)})

    return link


def linked_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges (``src``, ``dst``) that connect distinct ``fingerprint`` values exactly as their links within ``max_bits`` bits do.

    Each task returns a spanning forest of the links it finds, never all pairs. ``max_bits`` may be 4 at most.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds pairs that differ in 0 to 4 bits")
    keys = []
    for number, triple in enumerate(index_positions()):
        mask = sum(0xFF << (8 * p) for p in triple)
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    listed = prints.select("fingerprint").withColumn("key", F.explode(F.array(*keys)))
    sizes = listed.groupBy("key").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / PART).cast("int"))
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64(
        "key", F.least(other, F.col("part")), F.greatest(other, F.col("part"))))
    spread = (listed.join(sizes.select("key", "parts"), "key").withColumn("part", part)
              .select("fingerprint", F.explode(meets).alias("list")))
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (spread.repartition(tasks, "list").select("list", "fingerprint")
            .mapInPandas(_link_lists(max_bits), "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the smallest ``doc_id`` reachable over links.

    One row per input row. Null and empty texts have fingerprint 0 and are linked like any other; repeated rows are copies of
    each other. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    classes = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of their group; all columns stay.

    Of rows that repeat both id and text one stays. Rows without an id can't be named as copies, so they all stay.
    """
    ids = (near_duplicate_groups(docs, shingle, max_bits).groupBy(F.col("doc_id").alias("__id"))
           .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("__first"), F.count("*").alias("__rows")))
    # Ids seldom repeat, so only their rows are compared by text.
    once = docs.join(ids.where("not __first or __rows > 1"), docs["doc_id"] == F.col("__id"), "left_anti")
    again = docs.join(ids.where("__first and __rows > 1"), docs["doc_id"] == F.col("__id"), "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose 4-word SimHash fingerprints are linked by differences of four bits or fewer."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
