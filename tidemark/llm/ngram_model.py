"""Log-probabilities of texts under a word-pair model learned from the whole corpus.

The model is a trie cut into shards, none of which has to fit with another in one place. Its first level lists the contexts, its
second the words that followed each, with their smoothed probability as one byte. Both levels are Elias-Fano sequences in
memory-mapped files. A context's pointer is where its range of the second level begins, and a word is looked up by successor search
relative to that pointer.

Texts don't visit the shards, their distinct pairs do. Blocks of texts send every shard its part of their pairs, with the counts
that training texts add. The shard builds its trie from all of them and answers every block in the order it asked. The vocabulary
is numbered in the same way beforehand.

    p(w | v) = (c(v w) + prior * p(w)) / (c(v) + prior),    p(w) = (c(w) + 1) / (N + V + 1)
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach, work_dir

from .packing import EliasFano, LevelFile, pack, unpack
from .sampling import in_fold

#: What blocks and shards send each other: ``kind`` tells a block's texts from the vocabulary's and the trie's answers.
MESSAGE = "block long, shard long, kind int, body binary"
TEXTS, NUMBERS, CODES = range(3)
#: Ends every text and is the context of its first word. No word holds a line feed.
END = b"\n"
#: A probability's byte: 0 for a pair that training texts don't hold, else 1 plus its distance from 1 in steps of 1/24 decade.
STEPS = 24


def _messages(block: int | np.ndarray, shards: np.ndarray, kind: int, bodies: list[bytes]) -> pd.DataFrame:
    return pd.DataFrame({"block": block, "shard": shards, "kind": kind, "body": bodies}, columns=["block", "shard", "kind", "body"])


def _index_texts(block_bytes: int) -> Callable:
    """Blocks of texts as word numbers: words are numbered within the block, in order of their hashes."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def close() -> pd.DataFrame:
            words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), dtype=np.uint64, count=len(numbers))
            order = np.argsort(words)
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order))
            tokens, lengths = place[np.concatenate(held)], np.fromiter(map(len, held), dtype=np.int64, count=len(held))
            ids, known, trains = (np.array(column) for column in zip(*rows))
            counts = np.bincount(tokens[np.repeat(trains, lengths)], minlength=len(words))
            return pd.DataFrame({"block": [secrets.randbits(62)], "n_words": [len(words)], "n_train": [int(counts.sum())],
                                 "n_tokens": [len(tokens)], "words": [pack(np.diff(words[order], prepend=np.uint64(0)), counts)],
                                 "texts": [pack(ids.view(np.uint64), known, trains, lengths, tokens, place[:1])]})

        numbers, held, rows, size = defaultdict(), [], [], 0
        numbers.default_factory = numbers.__len__
        for batch in batches:
            for doc_id, known, trains, text in batch.itertuples(index=False, name=None):
                raw = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
                numbers[END]
                held.append(np.fromiter(map(numbers.__getitem__, [*raw, END]), dtype=np.int32, count=len(raw) + 1))
                rows.append((doc_id, known, trains))
                size += len(text or "")
                if size >= block_bytes:
                    yield close()
                    numbers.clear()
                    held, rows, size = [], [], 0
        if held:
            yield close()

    return index


def _shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of hashes, so a sorted list of hashes falls into slices."""
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _slices(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The runs of a sorted array."""
    edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else []
    return ((int(shard[a]), slice(a, b)) for a, b in zip(edges[:-1], edges[1:]))


def _ask_numbers(shards: int) -> Callable:
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, raw in zip(batch["block"], batch["words"]):
                gaps, counts = unpack(raw)
                words = np.cumsum(gaps, dtype=np.uint64)
                parts = list(_slices(_shard_of(words, shards)))
                yield _messages(block, [s for s, _ in parts], NUMBERS,
                                [pack(np.diff(words[at], prepend=np.uint64(0)), counts[at]) for _, at in parts])

    return ask


def _number_words(shards: int) -> Callable:
    """Count a shard's words over all blocks and number those of training texts from 1, frequent ones first."""

    def number(group: pd.DataFrame) -> pd.DataFrame:
        shard = int(group["shard"].iloc[0])
        asked = [unpack(raw) for raw in group["body"]]
        words = np.concatenate([np.cumsum(gaps, dtype=np.uint64) for gaps, _ in asked])
        order = np.argsort(words, kind="stable")
        new = np.diff(words[order], prepend=~words[order[:1]]) != 0
        distinct = np.cumsum(new) - 1
        total = np.add.reduceat(np.concatenate([c for _, c in asked])[order], np.flatnonzero(new)).astype(np.int64)
        rank = np.empty(len(total), dtype=np.int64)
        rank[np.argsort(-total, kind="stable")] = np.arange(len(total))
        name = np.where(total > 0, 1 + rank * shards + shard, 0)
        which = np.empty(len(words), dtype=np.int64)
        which[order] = distinct
        parts = np.split(which, np.cumsum([len(c) for _, c in asked])[:-1])
        answers = _messages(group["block"].to_numpy(), shard, NUMBERS, [pack(total[p], name[p]) for p in parts])
        return answers.assign(known=[int((total > 0).sum())] + [0] * (len(asked) - 1))

    return number


class _Block:
    """A block's texts with the vocabulary's answers, and its distinct pairs in the order in which shards are asked."""

    def __init__(self, group: pd.DataFrame, shards: int, hot: int):
        # Answers come in any order; their shards put them back.
        parts = {kind: list(rows.sort_values("shard")["body"]) for kind, rows in group.groupby("kind")}
        ids, known, self.trains, lengths, tokens, end = unpack(parts[TEXTS][0])
        self.ids, self.known = ids.view(np.int64), known.astype(bool)
        self.lengths, self.tokens = lengths.astype(np.int64), tokens.astype(np.int64)
        count, name = (np.concatenate(c).astype(np.int64) for c in zip(*map(unpack, parts[NUMBERS])))
        self.count = count
        self.before = np.append(end.astype(np.int64), self.tokens[:-1])
        # Pairs are listed by context, then by follower, in order of the words' numbers.
        by_name = np.argsort(name, kind="stable")
        rank = np.empty(len(name), dtype=np.int64)
        rank[by_name] = np.arange(len(name))
        self.asks = (name[self.tokens] > 0) & (name[self.before] > 0)
        pairs, self.which = np.unique((rank[self.before] * len(name) + rank[self.tokens])[self.asks], return_inverse=True)
        context, follower = by_name[pairs // max(len(name), 1)], by_name[pairs % max(len(name), 1)]
        # A frequent context's followers are dealt over several shards.
        spread = name[follower] % (1 + count[context] // hot)
        shard = (((name[context] * 1_000_003 + spread) * 0x9E3779B97F4A7C1 & 0x7FFFFFFFFFFFFFFF) >> 20) % shards
        self.order = np.argsort(shard, kind="stable")
        self.shard = shard[self.order]
        self.context, self.follower, self.name = context[self.order], follower[self.order], name
        self.codes = np.concatenate([unpack(raw)[0] for raw in parts[CODES]]) if CODES in parts else None

    def questions(self) -> Iterator[tuple[int, bytes]]:
        """For every shard: contexts with their counts and numbers of followers, the followers, and how often training texts hold each pair."""
        trained = np.bincount(self.which[np.repeat(self.trains, self.lengths)[self.asks] > 0], minlength=len(self.order))[self.order]
        for shard, at in _slices(self.shard):
            context = self.context[at]
            first = np.flatnonzero(np.diff(context, prepend=-1))
            yield shard, pack(np.diff(self.name[context[first]], prepend=0), self.count[context[first]],
                              np.diff(first, append=len(context)), self.name[self.follower[at]], trained[at])

    def scores(self, total: int, distinct: int, prior: float) -> pd.DataFrame:
        """One row per text."""
        alone = (self.count + 1) / (total + distinct + 1)
        code = np.zeros(len(self.tokens), dtype=np.int64)
        if self.codes is not None:
            answer = np.empty(len(self.order), dtype=np.int64)
            answer[self.order] = self.codes
            code[self.asks] = answer[self.which]
        seen = np.append(0.0, 10 ** (-np.arange(255) / STEPS))[code]
        after = np.log10(seen + prior / (self.count[self.before] + prior) * alone[self.tokens])
        first = np.cumsum(self.lengths) - self.lengths
        add = lambda values: np.add.reduceat(values, first)
        return pd.DataFrame({"doc_id": pd.arrays.IntegerArray(self.ids.copy(), ~self.known),
                             "held_out": self.trains == 0, "n_tokens": self.lengths, "n_known": add((self.count > 0)[self.tokens].astype(np.int64)),
                             "train_tokens": total, "base_score": add(np.log10(alone)[self.tokens]), "score": add(after)})


class PairTrie:
    """Contexts and their followers with quantised probabilities."""

    def __init__(self, contexts: np.ndarray, totals: np.ndarray, owner: np.ndarray, followers: np.ndarray, counts: np.ndarray, prior: float):
        """``owner`` is each follower's place among the contexts; both levels are sorted."""
        file = LevelFile()
        last = np.zeros(len(contexts), dtype=np.int64)
        last[owner] = followers
        pointers = np.append(0, np.cumsum(last + 1))
        self.contexts, self.pointers = EliasFano(contexts, file), EliasFano(pointers, file)
        self.followers = EliasFano(pointers[owner] + followers, file)
        share = counts / (totals[owner] + prior)
        self.codes = file.keep(np.clip(np.rint(-STEPS * np.log10(share)), 0, 254).astype(np.uint8) + np.uint8(1))

    def find(self, contexts: np.ndarray, fans: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """The codes of the pairs of every context with its next ``fans`` followers; 0 for unknown pairs."""
        at, known = self.contexts.successor(contexts)
        at = np.where(known, at, 0)
        begin, end = np.repeat(self.pointers.get(at), fans), np.repeat(self.pointers.get(at + 1), fans)
        wanted = begin + followers
        place, found = self.followers.successor(wanted)
        found &= np.repeat(known, fans) & (wanted < end)
        codes = np.zeros(len(followers), dtype=np.uint8)
        codes[found] = self.codes[place[found]]
        return codes


def _answer_pairs(prior: float) -> Callable:
    """Build a shard's trie from all pairs of training texts, then look up the pairs of every block."""

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        asked = []
        for raw in group["body"]:
            gaps, totals, fans, followers, trained = unpack(raw)
            asked.append((np.cumsum(gaps), totals, fans.astype(np.int64), followers, trained))
        contexts, first = np.unique(np.concatenate([a[0] for a in asked]), return_index=True)
        totals = np.concatenate([a[1] for a in asked])[first].astype(np.int64)
        reach = max(int(a[3].max(initial=0)) for a in asked) + 1
        keys = np.concatenate([(np.repeat(np.searchsorted(contexts, a[0]), a[2]) * reach + a[3].astype(np.int64))[a[4] > 0] for a in asked])
        counts = np.concatenate([a[4][a[4] > 0] for a in asked]).astype(np.int64)
        if len(keys):
            order = np.argsort(keys)
            new = np.flatnonzero(np.diff(keys[order], prepend=-1))
            pairs, counts = keys[order][new], np.add.reduceat(counts[order], new)
            trie = PairTrie(contexts, totals, pairs // reach, pairs % reach, counts, prior)
            codes = [trie.find(a[0], a[2], a[3]) for a in asked]
        else:
            codes = [np.zeros(len(a[3])) for a in asked]
        return _messages(group["block"].to_numpy(), int(group["shard"].iloc[0]), CODES, [pack(c) for c in codes])

    return answer


def score_texts(docs: DataFrame, held_out: Column, prior: float = 500.0, block_bytes: int = 16 << 20, shard_entries: int = 2_000_000) -> DataFrame:
    """The log10 probability of every row's whole ``text``, learned from the rows that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score`` and ``score``, one row per input row. Tokens are the
    words in lower case (A to Z) and one end per text. ``n_known`` counts those that training texts hold, ``train_tokens`` all tokens of
    training texts. ``base_score`` rates every token on its own, ``score`` after its predecessor. Null and empty texts are an end
    alone. Repeated rows count each time; other columns are ignored. Words are told apart by 64-bit hashes.

    Every pair of words counts, however rare. Larger ``block_bytes`` and ``shard_entries`` mean fewer messages and more memory.
    """
    spark = docs.sparkSession
    attach(spark)
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("known"),
                        (~F.coalesce(held_out, F.lit(False))).alias("trains"), "text")
    path = work_dir(spark, "text-blocks", fresh=True)
    texts.mapInPandas(_index_texts(block_bytes), "block long, n_words long, n_train long, n_tokens long, words binary, texts binary").write.parquet(path)
    blocks = spark.read.parquet(path)
    size = blocks.agg(F.sum("n_words"), F.sum("n_train"), F.sum("n_tokens")).first()
    total = size[1] or 0

    shards = max(1, ceil((size[0] or 0) / shard_entries))
    numbered = work_dir(spark, "vocabulary", fresh=True)
    (blocks.select("block", "words").mapInPandas(_ask_numbers(shards), MESSAGE)
     .groupBy("shard").applyInPandas(_number_words(shards), f"{MESSAGE}, known long").write.parquet(numbered))
    vocabulary = spark.read.parquet(numbered)
    distinct = vocabulary.agg(F.sum("known")).first()[0] or 0

    shards = max(1, ceil((size[2] or 0) / shard_entries))
    # A context that fills half a shard is spread.
    hot = shard_entries // 2
    own = blocks.select("block", F.lit(-1).cast("long").alias("shard"), F.lit(TEXTS).alias("kind"), F.col("texts").alias("body"))
    messages = own.union(vocabulary.drop("known"))

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        asked = list(_Block(group, shards, hot).questions())
        return _messages(group["block"].iloc[0], [s for s, _ in asked], CODES, [body for _, body in asked])

    def score(group: pd.DataFrame) -> pd.DataFrame:
        return _Block(group, shards, hot).scores(total, distinct, prior)

    answers = messages.groupBy("block").applyInPandas(ask, MESSAGE).groupBy("shard").applyInPandas(_answer_pairs(prior), MESSAGE)
    return messages.union(answers).groupBy("block").applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), in_fold(7, 2))
