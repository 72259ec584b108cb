"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams of one to three symbols that both contain, over the geometric mean of
how many each contains. Kernel ridge regression on Nyström landmarks learns one score per language. The kernel is an
inner product, so landmarks and ridge weights fold into one matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach

from .sampling import bounded_sample, in_fold
from .text_arrays import blocks

UNKNOWN = "und"
DIMENSIONS = 1 << 14
#: Texts whose rows of marks are held at once.
BLOCK_TEXTS = 512

#: Letters fold to lower case, bytes of other letters stay, all else is one gap symbol.
_SYMBOL = np.zeros(256, dtype=np.uint32)
_SYMBOL[ord("a"):ord("z") + 1] = _SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_STEP = np.uint32(2654435761)


def gram_presence(texts: pd.Series) -> Iterator[np.ndarray]:
    """For each block of texts, a row per text that marks the hashed n-grams it contains."""
    for block in blocks(texts, most=BLOCK_TEXTS):
        symbol, owner = _SYMBOL[block.data], block.owner().astype(np.int64) * DIMENSIONS
        marks = np.zeros(len(block.starts) * DIMENSIONS, dtype=bool)
        gram = np.zeros(len(symbol), dtype=np.uint32)
        for n in (1, 2, 3):
            size = len(symbol) - n + 1
            if size <= 0:
                break
            gram = gram[:size] * np.uint32(155) + symbol[n - 1:] + np.uint32(1)
            # A gap at both ends of a text is the line feed that follows it; grams across two texts start there.
            inside = owner[:size] == owner[n - 1:]
            marks[owner[:size][inside] + ((gram[inside] * _STEP) >> np.uint32(18))] = True
        yield marks.reshape(-1, DIMENSIONS)


def _normalised(marks: np.ndarray) -> np.ndarray:
    rows = marks.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def fit_languages(marks: np.ndarray, langs: list[str], landmarks: int = 300, ridge: float = 1e-4,
                  seed: int = 5) -> tuple[list[str], np.ndarray]:
    """The learned languages and a matrix that maps a normalised presence row to one score for each."""
    names = sorted(set(langs))
    rows = _normalised(marks)
    wanted = np.array([[1.0 if lang == name else -1.0 for name in names] for lang in langs], dtype=np.float64)
    chosen = np.random.default_rng(seed).permutation(len(rows))[:landmarks]
    points = rows[chosen]
    cross = (rows @ points.T).astype(np.float64)
    among = (points @ points.T).astype(np.float64)
    # Rare languages count as much as common ones.
    weight = (1 / np.maximum((wanted > 0).sum(axis=0), 1))[np.argmax(wanted, axis=1)]
    weight /= weight.sum()
    left = (cross * weight[:, None]).T @ cross + ridge * among + 1e-9 * np.eye(len(points))
    return names, points.T @ np.linalg.solve(left, (cross * weight[:, None]).T @ wanted).astype(np.float32)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        packed = [row.tobytes() for marks in gram_presence(batch["text"]) for row in np.packbits(marks, axis=1)]
        yield pd.DataFrame({"lang": batch["lang"].to_numpy(), "marks": packed})


Model = tuple[list[str], np.ndarray]


def train_languages(train: DataFrame, per_language: int = 600, landmarks: int = 300) -> Model:
    """Learn from about ``per_language`` texts of every non-null ``lang``; a model without languages if there are none."""
    attach(train.sparkSession)
    labelled = train.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    rows = bounded_sample(labelled, "lang", per_language, keys=("doc_id", "text")).select("lang", "text").mapInPandas(_pack, "lang string, marks binary").toPandas()
    if rows.empty:
        return [], np.zeros((DIMENSIONS, 0), dtype=np.float32)
    rows = rows.sort_values(["lang", "marks"])
    marks = np.unpackbits(np.frombuffer(b"".join(rows["marks"]), dtype=np.uint8)).reshape(len(rows), DIMENSIONS)
    return fit_languages(marks, list(rows["lang"]), landmarks)


def name_languages(texts: pd.Series, lettered: pd.Series, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The best language of every text and its share of the odds, 0 to 1; ``und`` and 0 for texts without a letter."""
    names, weights = model
    if not names or not len(texts):
        return np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    raw = np.concatenate([_normalised(marks) @ weights for marks in gram_presence(texts)])
    odds = np.exp(4 * (raw - raw.max(axis=1, keepdims=True)))
    known = lettered.to_numpy(dtype=bool)
    best = np.array(names, dtype=object)[raw.argmax(axis=1)]
    return np.where(known, best, UNKNOWN), np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0).astype(float)


def has_letter() -> Column:
    """Whether the column ``text`` has a letter of any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model knows no language.
    Repeated rows give repeated results; other columns are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, shares = name_languages(batch["text"], batch["has_letter"], model)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": shares})

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter().alias("has_letter"))
    return wanted.mapInPandas(score, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has a language; any text with a letter if the model knows no language."""
    if not model[0]:
        return docs.where(has_letter())
    letter = "__has_letter"

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, _ = name_languages(batch["text"], batch.pop(letter), model)
            yield batch[names != UNKNOWN]

    return docs.withColumn(letter, has_letter()).mapInPandas(keep, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from models that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold(4, 2)
    return (predict_languages(docs, train_languages(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
