"""Training documents that contain benchmark passages, found by spaced seeds.

A seed hashes the words at fixed places of a short window and ignores the others, so a passage still hits where
single words were replaced. Hits of training and benchmark windows are joined, and the texts around each hit are compared word
by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach, checkpoint_dir

from .source_mixture import row_key
from .text_arrays import Block, blocks, mix, span_hash

#: Places of a window that count (1) or are ignored (0).
MASKS = ("1110110111", "1101011001111", "11110010101101")
#: A few replaced words can meet every mask in a short item. This one still hits items of 14 to 30 words of which a fifth is replaced, and
#: any of ten or more words with one replaced.
PIECE = "11101"
#: An item shorter than every mask is sought by all its words.
WHOLE = tuple("1" * n for n in range(1, min(map(len, MASKS))))
PATTERNS = (*MASKS, PIECE, *WHOLE)
#: The Bloom filter of benchmark seeds has this many bits, whatever the benchmark's size: 2 MB. Each seed sets one for each shift.
FILTER_BITS = 1 << 24
FILTER_SHIFTS = (0, 24)

_U = np.uint64
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
_IN_WORD[128:] = True


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter and digit runs of lower-cased texts, and the first run of each text (one more at the end)."""
    inside = np.concatenate(([False], _IN_WORD[block.data]))
    edge = np.diff(inside.view(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return span_hash(block.prefix_hash(), begin, end), np.searchsorted(begin, np.append(block.starts, len(block.data)))


def seeds_of(words: np.ndarray, first: np.ndarray, patterns: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the ``PATTERNS`` its number and the windows' first words and hashes; windows stay inside one text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for number in patterns:
        mask = PATTERNS[number]
        size = len(words) - len(mask) + 1
        if size <= 0:
            continue
        total = np.full(size, number + 1, dtype=np.uint64)
        for place, used in enumerate(mask):
            if used == "1":
                total = total * _U(0x100000001B3) + words[place:place + size]
        at = np.flatnonzero(text[:size] == text[len(mask) - 1:])
        yield number, at, mix(total[at])


def _seeks(number: int, sizes: np.ndarray) -> np.ndarray:
    """Whether items of these sizes are sought by a pattern."""
    if number < len(MASKS):
        return np.full(len(sizes), True)
    if number == len(MASKS):
        return sizes > len(WHOLE)
    return sizes == len(PATTERNS[number])


def _benchmark_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["item_id"].to_numpy()
        for block in blocks(batch["text"]):
            words, first = word_hashes(block)
            for number, at, seed in seeds_of(words, first, range(len(PATTERNS))):
                item = np.searchsorted(first, at, side="right") - 1
                sought = _seeks(number, np.diff(first)[item])
                at, seed, item = at[sought], seed[sought], item[sought]
                yield pd.DataFrame({"item_id": ids[block.first + item], "place": at - first[item], "seed": seed.view(np.int64), "pattern": number})


def _benchmark_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for block in blocks(batch["text"]):
            words, first = word_hashes(block)
            found += [words[a:b].tobytes() for a, b in zip(first, first[1:])]
        yield pd.DataFrame({"item_id": batch["item_id"], "item_words": found})


def _scan(bits: np.ndarray, patterns: list[int], reach: int) -> Callable:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids, rows = batch["row_key"].to_numpy(), batch["doc_id"].to_numpy(), []
            for block in blocks(batch["text"]):
                words, first = word_hashes(block)
                hits = []
                for number, at, seed in seeds_of(words, first, patterns):
                    for shift in FILTER_SHIFTS:
                        slot = (seed >> _U(shift)) & _U(FILTER_BITS - 1)
                        held = (bits[(slot >> _U(3)).astype(np.int64)] >> (slot & _U(7)).astype(np.uint8)) & 1 == 1
                        at, seed = at[held], seed[held]
                    if number > len(MASKS):  # a whole item: its first place in a text is enough
                        text = np.searchsorted(first, at, side="right") - 1
                        new = ~pd.DataFrame({"text": text, "seed": seed}).duplicated().to_numpy()
                        at, seed = at[new], seed[new]
                    hits.append((at, seed))
                if not hits:
                    continue
                at, seed = np.concatenate([h[0] for h in hits]), np.concatenate([h[1] for h in hits])
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order]
                text = np.searchsorted(first, at, side="right") - 1
                # Hits of one text that are close together share one stretch of words.
                cut = np.flatnonzero((np.diff(at) > reach) | (np.diff(text) != 0)) + 1
                for here, found in zip(np.split(at, cut), np.split(seed, cut)):
                    if not len(here):
                        continue
                    doc = np.searchsorted(first, here[0], side="right") - 1
                    low, high = max(first[doc], here[0] - reach), min(first[doc + 1], here[-1] + reach)
                    rows.append((keys[block.first + doc], ids[block.first + doc], low - first[doc], words[low:high].tobytes(),
                                 (here - first[doc]).tolist(), found.view(np.int64).tolist()))
            yield pd.DataFrame(rows, columns=["row_key", "doc_id", "low", "doc_words", "places", "seeds"])
    return scan


def best_overlap(same: np.ndarray, penalty: float = 2.0) -> tuple[int, int]:
    """The stretch of aligned words with the most matches less ``penalty`` per mismatch, as (start, end)."""
    total = np.concatenate(([0.0], np.cumsum(np.where(same, 1.0, -penalty))))
    gain = total - np.minimum.accumulate(total)
    end = int(np.argmax(gain))
    return int(np.argmin(total[:end + 1])), end


def _verify(least: int) -> Callable:
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, doc_id, low, raw, item_id, item_raw, shift in zip(*(batch[c] for c in (
                    "row_key", "doc_id", "low", "doc_words", "item_id", "item_words", "shift"))):
                doc, item = np.frombuffer(raw, dtype=np.uint64), np.frombuffer(item_raw, dtype=np.uint64)
                start, end = max(0, low - shift), min(len(item), low + len(doc) - shift)
                if end <= start:
                    continue
                same = item[start:end] == doc[start + shift - low:end + shift - low]
                a, b = best_overlap(same)
                enough = b - a >= min(least, len(item))
                if not enough and 3 * same.sum() >= 2 * len(item):
                    # The best stretch leaves out a mismatch near an edge, though the item agrees as a whole.
                    a, b, enough = 0, len(same), True
                if enough:
                    rows.append((key, doc_id, item_id, start + a + shift, start + b + shift, int(same[a:b].sum()), len(item)))
            yield pd.DataFrame(rows, columns=["row_key", "doc_id", "item_id", "first_word", "end_word", "n_same", "item_words"])
    return verify


def _row_overlaps(docs: DataFrame, benchmark: DataFrame, least: int, reach: int = 64) -> DataFrame:
    """The result of ``find_overlaps`` with the ``row_key`` of each document, which tells rows apart where ids repeat or are missing."""
    spark = docs.sparkSession
    attach(spark)
    checkpoint_dir(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    seeds = items.mapInPandas(_benchmark_seeds, "item_id long, place long, seed long, pattern int").checkpoint()
    slots = F.array(*(F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(FILTER_BITS - 1)) for shift in FILTER_SHIFTS))
    slot = F.col("slot")
    held = (seeds.select(F.explode(slots).alias("slot")).select(F.floor(slot / 8).alias("byte"), F.pow(F.lit(2), slot % 8).cast("int").alias("bit"))
            .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    bits[held["byte"].to_numpy(dtype=np.int64)] = held["bits"].to_numpy(dtype=np.uint8)

    patterns = sorted(row.pattern for row in seeds.select("pattern").distinct().collect())
    # Ids travel as strings: one null would turn a batch of numbers into floats.
    stretches = (docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.lower("text").alias("text"))
                 .mapInPandas(_scan(bits, patterns, reach), "row_key long, doc_id string, low long, doc_words binary, places array<long>, seeds array<long>")
                 .checkpoint())
    hits = (stretches.select("row_key", "low", F.explode(F.arrays_zip("places", "seeds")).alias("hit"))
            .select("row_key", "low", F.col("hit.places").alias("at"), F.col("hit.seeds").alias("seed")))
    lines = (hits.join(seeds, "seed").select("row_key", "low", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct())
    words = items.mapInPandas(_benchmark_words, "item_id long, item_words binary")
    found = (lines.join(stretches.select("row_key", "doc_id", "low", "doc_words"), ["row_key", "low"]).join(words, "item_id")
             .mapInPandas(_verify(least), "row_key long, doc_id string, item_id long, first_word long, end_word long, n_same long, item_words long"))
    size = F.struct(F.col("n_same"), -F.col("first_word"), "end_word", "item_words")
    return (found.groupBy("row_key", "doc_id", "item_id").agg(F.max(size).alias("best"))
            .select("row_key", F.col("doc_id").cast("long").alias("doc_id"), "item_id", (-F.col("best.col2")).alias("first_word"), "best.end_word", "best.n_same", "best.item_words"))

def find_overlaps(docs: DataFrame, benchmark: DataFrame, least: int = 20, reach: int = 64) -> DataFrame:
    """Overlaps of at least ``least`` words, or of two thirds of an item's words in place, between documents and benchmark items.

    Returns, per document and item, ``doc_id, item_id``, the longest overlap as ``first_word`` and ``end_word`` in the document, how many of its words
    agree (``n_same``) and the item's length ``item_words``. Every third word may differ at most. One replaced word
    never hides an item of ten or more words; shorter items are found word for word, even if they are a single common word. Null and empty texts overlap with nothing; repeated rows count
    once, and different texts with the same id or none each count on their own.
    """
    return _row_overlaps(docs, benchmark, least, reach).drop("row_key")


def drop_overlapping(docs: DataFrame, benchmark: DataFrame, least: int = 20, shortest: int = 8) -> DataFrame:
    """The documents without those that overlap with a benchmark item; columns and other rows stay.

    Items of fewer than ``shortest`` words drop nothing, as ordinary sentences hold them.
    """
    hit = _row_overlaps(docs, benchmark, least).where(F.col("item_words") >= shortest).select(F.col("row_key").alias("__hit")).distinct()
    return docs.join(hit, row_key() == F.col("__hit"), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that contain benchmark passages, with the items and where they overlap."""
    return find_overlaps(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
