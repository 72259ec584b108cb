"""Counts that describe a text: words, symbols, repeated lines and repeated word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .text_arrays import Block, blocks, mix, per_text, span_hash

_U = np.uint64


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters.encode("ascii"))] = True
    return out


SYMBOLS = _table("#*$%&|<>")
UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _table("0123456789")
STOPS = _table(".!?")
MARKS = _table(",;:!?|\"'()[]{}/\\@=+_~^`-")

#: Every count, in the order of the output columns.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits",
          "n_stops", "n_marks", "n_short_words", "n_distinct_words"]


def _repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs elsewhere, and whether it is the first of its kind."""
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    same = np.zeros(len(key) + 1, dtype=bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    again, first = np.empty(len(key), dtype=bool), np.empty(len(key), dtype=bool)
    again[order] = same[1:] | same[:-1]
    first[order] = ~same[:-1]
    return again, first


def count_block(block: Block) -> pd.DataFrame:
    """The counts of every text in a block."""
    data, n = block.data, len(block.starts)
    begin, end, first_word = block.words()
    prefix = block.prefix_hash()
    word_text = np.repeat(np.arange(n), np.diff(first_word))
    by_text = lambda flags: np.bincount(word_text[flags], minlength=n)

    head = (data & 0xC0) != 0x80  # one byte of every code point
    points = np.concatenate(([0], np.cumsum(head, dtype=np.int64)))
    length = points[end] - points[begin]
    seed = mix(np.arange(1, n + 1, dtype=np.uint64))
    word = span_hash(prefix, begin, end)
    distinct = _repeats(word ^ seed[word_text])[1]

    repeated = np.zeros(len(word), dtype=bool)
    if len(word) > 2:
        inside = np.flatnonzero(word_text[2:] == word_text[:-2])
        window = mix(word[inside] + mix(word[inside + 1] + mix(word[inside + 2]))) ^ seed[word_text[inside]]
        hit = inside[_repeats(window)[0]]
        for step in range(3):
            repeated[hit + step] = True

    breaks = np.flatnonzero(data == 0x0A)
    line_begin = np.concatenate(([0], breaks[:-1] + 1))
    line_text = np.searchsorted(block.starts, line_begin, side="right") - 1
    worded = np.searchsorted(begin, breaks) > np.searchsorted(begin, line_begin)
    line = span_hash(prefix, line_begin[worded], breaks[worded]) ^ seed[line_text[worded]]
    later = ~_repeats(line)[1]

    return pd.DataFrame({
        "n_words": np.diff(first_word),
        "word_chars": np.bincount(word_text, weights=length, minlength=n).astype(np.int64),
        "n_symbols": per_text(block, SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_text[worded][later], minlength=n),
        "n_repeat_words": by_text(repeated),
        "n_lines": np.bincount(line_text[worded], minlength=n),
        "n_upper": per_text(block, UPPER[data]),
        "n_digits": per_text(block, DIGITS[data]),
        "n_stops": per_text(block, STOPS[data]),
        "n_marks": per_text(block, MARKS[data]),
        "n_short_words": by_text(length <= 3),
        "n_distinct_words": by_text(distinct),
    }, columns=COUNTS).astype(np.int64)


def count_texts(texts: pd.Series) -> pd.DataFrame:
    """The counts of every text; a null counts as empty."""
    found = [count_block(b) for b in blocks(texts)]
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=COUNTS, dtype=np.int64)


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), count_texts(batch["text"])], axis=1)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of its whole text, one row per input row.

    Null and empty texts count zero everywhere. Repeated rows give repeated results. Other columns are ignored.
    """
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)])
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInPandas(_count_batches, schema)


#: Ratios that don't depend on a text's length, as SQL over the counts.
RATIOS = {
    "log_words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_words": "ln(1 + n_words / greatest(n_lines, 1))",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "stop_share": "n_stops / greatest(n_words, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "short_share": "n_short_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}


def text_ratios(counts: DataFrame) -> DataFrame:
    """Add the ratios as doubles to a table of counts."""
    return counts.selectExpr("*", *(f"cast({sql} as double) as {name}" for name, sql in RATIOS.items()))
