"""Toxicity from a gapped-subsequence string kernel.

Two words are similar if they share subsequences of four symbols, each of which may skip up to two; skips count less. So
an insult keeps its score with a letter put in, and marks inside a word are dropped beforehand. A support vector machine on Nyström landmarks learns which words
make a document toxic. Only documents carry labels, so each training round takes the most toxic word
of every labelled document as its example. The kernel is an inner product over subsequences, so the fitted machine
folds into one weight per subsequence, and scoring a text is table lookup.

Labelled texts stay on the executors. What comes to the driver is one weight per subsequence, one word for each labelled document and round, and three numbers for each
labelled document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach

from .sampling import bounded_sample, in_fold
from .storage import stored
from .text_arrays import SEPARATOR, Block, blocks

#: Symbols: 0 ends a word, 1 to 26 are the letters a to z. Other letters have one for each byte after their first, which tells the letters
#: of an alphabet apart.
_DROP = 255
_SYMBOL = np.full(256, _DROP, dtype=np.uint8)
_SYMBOL[SEPARATOR] = 0
_SYMBOL[ord("a"):ord("z") + 1] = _SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[0x80:0xC0] = 27 + np.arange(64)
#: What a symbol adds to the number of a subsequence. Letters a to z number theirs without clashes in the table's first half; those of other letters
#: spread over the whole table.
TABLE = 1 << 21
_CODE = np.arange(256, dtype=np.uint32)
_CODE[27:91] = np.random.default_rng(5).permutation(np.arange(1 << 12, dtype=np.uint32))[:64] * 512 + np.arange(64, dtype=np.uint32)
#: Longer runs of letters are scored like any word, but aren't taken as examples.
LONGEST_EXAMPLE = 64
DECAY = 0.5
#: Offsets of the second to fourth symbol from the first.
PATTERNS = [(a, b, c) for c in (3, 4, 5) for a, b in combinations(range(1, c), 2)]


class Words:
    """The words of a block as one stream of symbols, each word between two zeros."""

    def __init__(self, block: Block):
        symbol = _SYMBOL[block.data]
        kept = np.flatnonzero(symbol != _DROP)
        stream = symbol[kept]
        # One zero between words: drop zeros that follow a zero, or the start.
        zero = stream == 0
        single = ~(zero & np.concatenate(([True], zero[:-1])))
        kept, stream = kept[single], stream[single]
        self.stream = np.concatenate((np.zeros(1, dtype=np.uint8), stream, np.zeros(6, dtype=np.uint8)))
        ends = np.flatnonzero(stream == 0)
        self.starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else np.zeros(0, dtype=int)
        self.length = ends + 1 - self.starts
        self.text = np.searchsorted(block.starts, kept[ends], side="right") - 1
        self.zeros = np.cumsum(self.stream == 0, dtype=np.int32)

    def features(self) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
        """For each pattern the subsequence at every place, its weight, and whether it lies in one word."""
        n, s = len(self.stream) - 6, _CODE[self.stream]
        for a, b, c in PATTERNS:
            ids = (((s[:n] * 32 + s[a:n + a]) * 32 + s[b:n + b]) * 32 + s[c:n + c]) & np.uint32(TABLE - 1)
            yield ids, DECAY ** (c - 3), self.zeros[c - 1:n + c - 1] == self.zeros[:n]

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Decision value of every word."""
        if not len(self.starts):
            return np.zeros(0)
        total = np.zeros(len(self.stream) - 6, dtype=np.float32)
        for ids, weight, inside in self.features():
            total += table[ids] * (inside * np.float32(weight))
        return np.add.reduceat(total, self.starts) / word_norm(self.length)

    def keys(self, at: np.ndarray | slice = slice(None)) -> list[bytes]:
        """The symbols of every word, or of those at the given places."""
        raw = self.stream.tobytes()
        return [raw[a + 1:a + n] for a, n in zip(self.starts[at].tolist(), self.length[at].tolist())]


def highest(scores: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every text that has words, the place of its first word and of its highest one."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    if not len(first):
        return first, first
    best = np.repeat(np.maximum.reduceat(scores, first), np.diff(np.append(first, len(text))))
    at = np.flatnonzero(scores == best)
    return first, at[np.diff(text[at], prepend=-1) > 0]


def top_two(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The two highest word scores of each of ``n`` texts and the logarithm of its number of words.

    A text with one word has its score twice, and one without has NaN everywhere.
    """
    out = np.full((n, 3), np.nan)
    first, at = highest(scores, text)
    if len(first):
        size = np.diff(np.append(first, len(text)))
        rest = scores.copy()
        rest[at[size > 1]] = -np.inf
        out[text[first]] = np.column_stack((scores[at], np.maximum.reduceat(rest, first), np.log(size)))
    return out


def word_norm(length: np.ndarray) -> np.ndarray:
    """The kernel norm of a word of so many symbols without repeated subsequences."""
    total = np.zeros(len(length))
    for _, _, c in PATTERNS:
        total += np.maximum(length + 1 - c, 0) * DECAY ** (2 * (c - 3))
    return np.sqrt(np.maximum(total, 1.0))


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and normalised weight of everything the given words contain."""
    raw = np.frombuffer(b"\0".join([b"", *words, b""]), dtype=np.uint8)
    stream = Words.__new__(Words)
    stream.stream = np.concatenate((raw, np.zeros(6, dtype=np.uint8)))
    stream.zeros = np.cumsum(stream.stream == 0)
    number = np.minimum(stream.zeros[:len(raw)] - 1, len(words) - 1)
    norm = word_norm(np.fromiter((len(w) + 1 for w in words), dtype=float, count=len(words)))
    found = []
    for ids, weight, inside in stream.features():
        inside[-1] = False
        found.append((number[inside], ids[inside], weight / norm[number[inside]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _kernel(rows: list[bytes], points: list[bytes]) -> np.ndarray:
    number, ids, value = word_features(rows)
    point, point_ids, point_value = word_features(points)
    # Only subsequences that some point has count, numbered anew so that the look-ups stay within a small table.
    known, point_ids = np.unique(point_ids, return_inverse=True)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    shared = known[at] == ids
    number, ids, value = number[shared], at[shared], value[shared]
    order = np.argsort(point, kind="stable")
    cut = np.searchsorted(point[order], np.arange(len(points) + 1))
    out, table = np.empty((len(rows), len(points))), np.zeros(len(known))
    for j in range(len(points)):
        own = order[cut[j]:cut[j + 1]]
        np.add.at(table, point_ids[own], point_value[own])
        out[:, j] = np.bincount(number, weights=value * table[ids], minlength=len(rows))
        table[point_ids[own]] = 0
    return out


def fit_machine(positive: list[bytes], negative: list[bytes], landmarks: int, seed: int, cost: float = 10.0) -> np.ndarray:
    """One weight per subsequence from a squared-hinge machine on Nyström landmarks."""
    rng = np.random.default_rng(seed)
    pick = lambda words: [words[i] for i in rng.permutation(len(words))[:landmarks // 2]]
    points = list(dict.fromkeys(pick(positive) + pick(negative)))
    rows = positive + negative
    target = np.concatenate((np.ones(len(positive)), -np.ones(len(negative))))
    weight = np.where(target > 0, 0.5 / len(positive), 0.5 / len(negative)) * len(rows)
    value, vector = np.linalg.eigh(_kernel(points, points))
    held = value > 1e-6 * value.max()
    root = vector[:, held] / np.sqrt(value[held])
    mapped = np.column_stack((_kernel(rows, points) @ root, np.ones(len(rows))))
    solved = np.zeros(mapped.shape[1])
    active = np.ones(len(rows), dtype=bool)
    for _ in range(30):  # Newton steps over the rows inside the margin
        part = mapped[active] * weight[active, None]
        solved = np.linalg.solve(part.T @ mapped[active] + np.eye(len(solved)) / cost, part.T @ target[active])
        now = target * (mapped @ solved) < 1
        if (now == active).all():
            break
        active = now
    table = np.zeros(TABLE)
    point, ids, value = word_features(points)
    np.add.at(table, ids, value * (root @ solved[:-1])[point])
    return table.astype(np.float32)


def lowered(texts: pd.Series) -> list[str | None]:
    """Texts in lower case, for the alphabets other than a to z that have one."""
    return [text.lower() if isinstance(text, str) else None for text in texts]


def _subsequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other texts of a task contain each subsequence."""
    seen = np.zeros((2, TABLE), dtype=np.int32)
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for block in blocks(lowered(batch["text"])):
            words = Words(block)
            cut = np.append(np.flatnonzero(np.diff(words.text, prepend=-1)), len(words.text))
            keys = words.keys()
            for a, b in zip(cut, cut[1:]):
                seen[toxic[block.first + words.text[a]], np.unique(word_features(keys[a:b])[1])] += 1
    ids = np.flatnonzero(seen.any(axis=0))
    yield pd.DataFrame({"id": ids, "other": seen[0, ids], "toxic": seen[1, ids]})


def _clean_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in blocks(lowered(batch["text"])):
            yield pd.DataFrame({"word": list({word for word in Words(block).keys() if len(word) <= LONGEST_EXAMPLE})})


def _highest_words(table: np.ndarray) -> Callable:
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for block in blocks(lowered(batch["text"])):
                words = Words(block)
                _, at = highest(words.scores(table), words.text)
                yield pd.DataFrame({"toxic": toxic[block.first + words.text[at]], "word": words.keys(at)})
    return pick


def _scores_with_label(table: np.ndarray) -> Callable:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = document_scores(batch["text"], table)
            yield pd.DataFrame({"toxic": batch["toxic"], **dict(zip(("first", "second", "size"), found.T))})
    return score


def fit_toxicity(sample: DataFrame, landmarks: int = 400, rounds: int = 4, seed: int = 9) -> tuple[np.ndarray, np.ndarray] | None:
    """Subsequence weights, and the weights that turn a document's scores and 1 into log odds; None if either label has no text.

    ``sample`` has ``text`` and ``toxic`` (0 or 1). Its rows must be few enough that one word of each fits in the driver.
    """
    n = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None
    # To start from: how much more often toxic documents contain a subsequence, in standard errors.
    both = (F.col("toxic") + F.col("other") + 1) / F.lit(n[0] + n[1] + 2.0)
    errors = (F.col("toxic") / n[1] - F.col("other") / n[0]) / F.sqrt(both * (1 - both) * (1 / n[0] + 1 / n[1]))
    start = (sample.mapInPandas(_subsequences, "id int, other int, toxic int").groupBy("id").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .select("id", errors.cast("float").alias("weight")).toPandas())
    table = np.zeros(TABLE, dtype=np.float32)
    table[start["id"]] = start["weight"]

    clean = stored(sample.where("toxic = 0").select("text").mapInPandas(_clean_words, "word binary").distinct(), "clean-words")
    # Ordinary words, so that the machine knows them too: other ones in each round.
    usual = [bytes(row.word) for row in clean.orderBy(F.xxhash64("word", F.lit(seed)), "word").limit(2 * n[0] * rounds).collect()]
    for step in range(rounds):
        top = sample.select("text", "toxic").mapInPandas(_highest_words(table), "toxic int, word binary").where(F.length("word") <= LONGEST_EXAMPLE).distinct()
        insults = top.where("toxic = 1").join(clean, "word", "left_anti").select("toxic", "word")
        examples: tuple[list[bytes], list[bytes]] = ([], [])
        for row in insults.union(top.where("toxic = 0")).collect():
            examples[row.toxic].append(bytes(row.word))
        positive, negative = sorted(examples[1]), sorted({*examples[0], *usual[step::rounds]})
        if not positive or not negative:
            break
        table = fit_machine(positive, negative, landmarks, seed + step)
    scores = sample.select("text", "toxic").mapInPandas(_scores_with_label(table), "toxic int, first double, second double, size double").toPandas().dropna()
    scores = scores.sort_values(list(scores.columns))
    return table, _log_odds(scores[["first", "second", "size"]].to_numpy(), scores["toxic"].to_numpy() == 1)


def document_scores(texts: pd.Series, table: np.ndarray) -> np.ndarray:
    """The two highest word scores of every text, and how long it is: a long one meets more words by chance."""
    found = []
    for block in blocks(lowered(texts)):
        words = Words(block)
        found.append(top_two(words.scores(table), words.text, len(block.starts)))
    return np.concatenate(found) if found else np.zeros((0, 3))


def _log_odds(scores: np.ndarray, label: np.ndarray) -> np.ndarray:
    """A slightly penalized logistic fit of the label, both classes weighing the same."""
    x = np.column_stack((scores, np.ones(len(scores))))
    weight = np.where(label, 0.5 / max(label.sum(), 1), 0.5 / max((~label).sum(), 1)) * len(label)
    fitted = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        slope = x.T @ (weight * (p - label)) + 0.05 * fitted
        fitted -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(x.shape[1]), slope)
    return fitted


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, per_label: int = 2000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out, and about ``per_label`` documents of each label are used. A text
    without a word has the score of the mildest one, 0. If the labels hold fewer than two classes, every score is 0.
    Repeated rows give repeated results; other columns are ignored.
    """
    attach(docs.sparkSession)
    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").distinct()
    chosen = bounded_sample(known, "toxic", per_label)
    rows = stored(wanted.join(F.broadcast(chosen), "doc_id").where("text is not null"), "labelled-texts")
    # Where documents share an id, the ids alone don't bound the rows.
    rows = bounded_sample(rows, "toxic", per_label, seed=12, keys=("doc_id", "text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fitted = fit_toxicity(stored(rows.repartition(n, F.xxhash64("doc_id", "text")), "toxicity-sample"))
    if fitted is None:
        return wanted.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    table, odds = fitted

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = document_scores(batch["text"], table)
            value = 1 / (1 + np.exp(-np.clip(scores @ odds[:3] + odds[3], -700, 700)))
            value = np.where(np.isnan(value), 0.0, value)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": value, "predicted": (value >= threshold).astype(np.int32)})

    return wanted.mapInPandas(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = in_fold(5, 0)
    return score_toxicity(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
