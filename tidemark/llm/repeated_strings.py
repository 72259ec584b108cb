"""Removal of long strings that occur more than once anywhere in a corpus, from a sparse suffix array.

Sorting the suffix at every byte would move hundreds of times the corpus. Instead every window of the wanted length names an
anchor: the place of the least hash among the short strings inside it. Equal windows have their anchors at the same place, so
windows that share one form a string of their own, and only strings with a common anchor can hold equal windows:

1. Strings that occur twice as a whole are repeated, and are only counted.
2. A string that is unique but has its anchor in common with others goes to a bucket with them. Sampled splitters cut the buckets by the
   leading bytes at the anchor. Each bucket sorts the suffixes of its windows by their leading bytes, and ties by the rest (a multikey
   quicksort), and equal neighbours are repeated. Equal suffixes always share a bucket, so none meet across a boundary; an anchor with very many strings has
   several buckets, each with its own share of the suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach

from .row_filter import split_by_keys
from .storage import stored
from .text_arrays import Block, blocks, span_hash

_U = np.uint64
#: Length of the short strings whose hashes choose anchors, at most half the wanted length.
ANCHOR = 64
#: An anchor with more strings than this is spread over several buckets.
BUCKET_STRINGS = 20000
_PLACE = _U((1 << 31) - 1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    parts = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def anchored_strings(block: Block, length: int) -> pd.DataFrame:
    """The strings of a block's texts that hold all windows with one anchor: text, span (begin times 2^32, plus end), place
    and hash of the anchor, and hash of the string."""
    n, short = len(block.data), min(ANCHOR, max(1, length // 2))
    columns = ["text", "span", "at", "anchor", "string"]
    windows = np.arange(max(0, n - length + 1))
    text = np.searchsorted(block.starts, windows, side="right") - 1
    windows = windows[windows + length <= block.ends[text]] if len(windows) else windows
    if not len(windows):
        return pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in columns})
    prefix = block.prefix_hash()
    place = np.arange(n - short + 1)
    hashes = span_hash(prefix, place, place + short)
    least = _sliding_least((hashes & ~_PLACE) | place.astype(np.uint64), length - short + 1)
    at = (least & _PLACE).astype(np.int64)[windows]
    cut = np.flatnonzero((np.diff(at) != 0) | (np.diff(windows) != 1)) + 1
    first, last = np.concatenate(([0], cut)), np.append(cut, len(windows)) - 1
    begin, end, at = windows[first], windows[last] + length, at[first]
    text = np.searchsorted(block.starts, begin, side="right") - 1
    return pd.DataFrame({"text": text, "span": (begin - block.starts[text]) << 32 | (end - block.starts[text]), "at": at - block.starts[text],
                         "anchor": hashes[at].view(np.int64), "string": span_hash(prefix, begin, end).view(np.int64)}, columns=columns)


def _scan(length: int) -> Callable:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for block in blocks(batch["text"]):
                found = anchored_strings(block, length)
                found.insert(0, "row", rows[block.first + found.pop("text")])
                yield found
    return scan


def _cut_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row, text, strings in zip(batch["row"], batch["text"], batch["strings"]):
            raw = text.encode("utf-8", "surrogatepass")
            for s in strings:
                begin, end = s["span"] >> 32, s["span"] & 0xFFFFFFFF
                out.append((raw[s["at"]:s["at"] + 8], s["anchor"], s["parts"], row, begin, s["unique"], raw[begin:end]))
        yield pd.DataFrame(out, columns=["lead", "anchor", "parts", "row", "begin", "unique", "bytes"])


def multikey_order(lead: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Order by the first key, and only where that ties by the second."""
    order = np.argsort(lead)
    ranked = lead[order]
    same = np.concatenate(([False], ranked[1:] == ranked[:-1], [False]))
    tied = np.flatnonzero(same[1:] | same[:-1])
    group = np.cumsum(~same[:-1])[tied]
    order[tied] = order[tied][np.lexsort((rest[order[tied]], group))]
    return order


def _compare(length: int) -> Callable:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leads, rests, owners, offsets, strings, seen = [], [], [], [], [], 0
        for batch in batches:
            sizes = batch["bytes"].str.len().to_numpy()
            for low in range(0, len(batch), 2000):
                part = batch.iloc[low:low + 2000]
                raw = b"".join(part["bytes"]) + b"\0" * 8
                block = Block(0, np.frombuffer(raw, dtype=np.uint8), np.zeros(1, dtype=int), np.array([len(raw)]))
                size = sizes[low:low + 2000]
                begin = np.cumsum(size) - size
                count = size - length + 1
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                window = np.repeat(begin, count) + offset
                rest = span_hash(block.prefix_hash(), window, window + length)
                lead = np.zeros(len(window), dtype=np.uint64)
                for k in range(8):
                    lead = (lead << _U(8)) | block.data[window + k]
                owner = np.repeat(np.arange(len(part)) + seen + low, count)
                parts = np.repeat(part["parts"].to_numpy(), count).astype(np.uint64)
                own = (rest >> _U(8)) % parts == np.repeat(part["part"].to_numpy(), count).astype(np.uint64)
                for held, new in ((leads, lead), (rests, rest), (owners, owner.astype(np.int32)), (offsets, offset.astype(np.int32))):
                    held.append(new[own])
            seen += len(batch)
            strings.append(batch[["row", "begin", "unique"]])
        if not seen:
            return
        lead, rest, owner, offset = (np.concatenate(x) for x in (leads, rests, owners, offsets))
        order = multikey_order(lead, rest)
        same = (lead[order[1:]] == lead[order[:-1]]) & (rest[order[1:]] == rest[order[:-1]])
        again = np.zeros(len(order) + 1, dtype=bool)
        again[1:-1] = same
        found = order[again[1:] | again[:-1]]
        # All windows of a string cover its anchor, so what they cover together is one run.
        low, high = np.full(seen, np.iinfo(np.int32).max), np.full(seen, -1)
        np.minimum.at(low, owner[found], offset[found])
        np.maximum.at(high, owner[found], offset[found])
        table = pd.concat(strings, ignore_index=True)
        hit = table["unique"].to_numpy(dtype=bool) & (high >= 0)
        begin = table["begin"].to_numpy()[hit]
        yield pd.DataFrame({"row": table["row"].to_numpy()[hit], "span": ((begin + low[hit]) << 32) | (begin + high[hit] + length)})
    return compare


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            raw = text.encode("utf-8", "surrogatepass")
            kept, done, runs, removed = [], 0, 0, 0
            for span in np.sort(spans).tolist() if spans is not None else []:
                begin, end = span >> 32, span & 0xFFFFFFFF
                if begin > done or not runs:
                    kept.append(raw[done:begin])
                    runs, removed, done = runs + 1, removed + end - begin, end
                elif end > done:
                    removed, done = removed + end - done, end
            kept.append(raw[done:])
            rest = b"".join(kept)
            rows.append((doc_id, len(raw), removed, runs, hashlib.sha256(rest).hexdigest(), rest))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes covered by a ``length``-byte string that starts anywhere else as well.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept``, the remaining bytes joined, one row
    per input row. Strings never cross documents and are judged on the input. Copies lose everything; so do repeated rows. Null and shorter
    texts lose nothing. Other columns are ignored.
    """
    attach(docs.sparkSession)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The key stands for a row's id and text, so that equal ids with different texts stay apart.
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("row", F.xxhash64("doc_id", "text")))
    strings = texts.select("row", "text").mapInPandas(_scan(length), "row long, span long, at int, anchor long, string long")
    strings = stored(strings, "anchored-strings")

    kinds = strings.groupBy("anchor", "string").agg(F.count("*").alias("copies"), F.min(F.struct("row", "span", "at")).alias("one"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    kinds = kinds.join(shared, "anchor", "left").where("copies > 1 or kinds > 1")
    kinds = stored(kinds, "repeated-strings")

    whole = strings.join(kinds.where("copies > 1").select("anchor", "string"), ["anchor", "string"]).select("row", "span")
    parts = F.ceil(F.col("kinds") / BUCKET_STRINGS).cast("int")
    wanted = (kinds.where("kinds > 1").select("one.row", F.struct("one.span", "one.at", "anchor", parts.alias("parts"),
                                                                  (F.col("copies") == 1).alias("unique")).alias("string"))
              .groupBy("row").agg(F.collect_list("string").alias("strings")))
    candidates, _ = split_by_keys(texts.select("row", "text"), wanted, "row")
    distinct_texts = candidates.join(wanted, "row").dropDuplicates(["row"])
    suffixes = (distinct_texts.mapInPandas(_cut_strings, "lead binary, anchor long, parts int, row long, begin long, unique boolean, bytes binary")
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    edges = (suffixes.repartitionByRange(tasks, "lead", "anchor", "part").drop("lead", "anchor")
             .mapInPandas(_compare(length), "row long, span long"))

    spans = stored(whole.union(edges).groupBy("row").agg(F.collect_set("span").alias("spans")), "repeated-spans")
    # Most texts lose nothing and pass by without a shuffle.
    affected, whole_texts = split_by_keys(texts, spans, "row")
    cut = affected.join(spans, "row", "left").unionByName(whole_texts, allowMissingColumns=True)
    return cut.select("doc_id", "text", "spans").mapInPandas(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from all documents what any 400-byte string repeats."""
    return remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
