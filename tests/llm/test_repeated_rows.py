"""Every operator and stage on rows that repeat, lack an id, or share one. All texts and credentials are made up for the tests."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (benchmark_overlap, credential_links, isolation_rules, language_kernel, repeated_strings, rule_ensemble,
                          simhash_groups, source_mixture, toxicity_kernel)
from tidemark.llm.row_filter import split_by_keys

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(90)) for _ in range(7)]
    found = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts[:4])]
    found += found[:2]  # the same rows again
    found.append((3, texts[4], "en", "books", len(texts[4])))  # an id with two texts
    found += [(None, texts[5], None, None, None), (None, texts[6], "en", None, 1), (None, None, None, None, None)]
    return found


def test_operators_give_a_row_for_every_row(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 1), (None, 1, None), (2, None, 1)], "doc_id long, quality int, toxic int")
    ids = Counter(r[0] for r in rows)
    for found in (repeated_strings.remove_repeated_strings(docs), credential_links.find_secrets(docs),
                  toxicity_kernel.score_toxicity(docs, labels), source_mixture.mix_sources(docs, [5, 2, 1]),
                  language_kernel.predict_languages(docs, language_kernel.train_languages(docs)),
                  simhash_groups.near_duplicate_groups(docs), rule_ensemble.score_quality(docs, labels),
                  isolation_rules.judge_documents(docs, labels)):
        assert Counter(r.doc_id for r in found.select("doc_id").collect()) == ids
    item = spark.createDataFrame([(1, rows[0][1]), (None, None)], "item_id long, text string")
    assert [r.doc_id for r in benchmark_overlap.find_overlaps(docs, item).collect()] == [0]


def test_only_rows_with_a_passage_are_dropped(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    items = spark.createDataFrame([(1, rows[6][1]), (2, rows[7][1])], "item_id long, text string")  # a shared id's second text, one without an id
    found = benchmark_overlap.find_overlaps(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (None, 2)}
    kept = benchmark_overlap.drop_overlapping(docs, items).collect()
    assert Counter(map(tuple, kept)) == Counter(r for i, r in enumerate(rows) if i not in (6, 7))


def test_one_row_of_each_group_stays(spark, rows):
    kept = simhash_groups.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert Counter(r.text for r in kept) == Counter({r[1] for r in rows})


def test_mix_takes_what_was_planned(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plan = source_mixture.mix_sources(docs, [5, 2, 1])
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    planned, taken = Counter(), Counter()
    for r in plan.collect():
        planned[r.source] += r.taken
    for r in mixed:
        taken[r.source] += len((r.text or "").split())
    assert taken == planned and sum(taken.values()) > 0


def test_filter_keeps_every_key(spark):
    rows = spark.range(20000).select(F.xxhash64("id").alias("key"), "id")
    may, never = split_by_keys(rows, rows.where("id % 10 = 0").select("key"), "key")
    assert may.where("id % 10 = 0").count() == 2000 and may.count() + never.count() == 20000
    assert may.count() < 2010 and may.columns == never.columns == ["key", "id"]


def test_one_shared_id_still_trains_a_language(spark):
    texts = [f"{word} {i} {word}er" for i in range(1500) for word in ("shon", "çeau")]
    docs = spark.createDataFrame([(7, t, t[:2], None, len(t)) for t in texts], SCHEMA)
    names, _ = language_kernel.train_languages(docs, per_language=100)
    assert names == ["sh", "çe"]


def test_short_texts_are_read_in_small_blocks():
    sizes = [len(marks) for marks in language_kernel.gram_presence(pd.Series(["a few words"] * 1300))]
    assert sizes == [512, 512, 276]


def test_login_beside_an_ordinary_link_is_no_secret():
    # A made-up address whose path looks like a key.
    link = "login: reader1 see https://news.example.com/2024/a1b2c3d4e5f6g7h8i9j0k1l2m3n4"
    assert credential_links.linked_spans(link, [], 200) == []
    assert {kind for *_, kind in credential_links.linked_spans(link + " x9y8z7w6v5u4t3s2r1q0p9o8", [], 200)} == {"user", "key", "endpoint"}


def test_common_short_items_drop_nothing_and_replaced_words_hide_nothing(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    items = [[rng.choice(words) for _ in range(rng.randint(14, 30))] for _ in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(900, "yes")], "item_id long, text string")
    rows = []
    for i, item in enumerate(items):
        for place in rng.sample(range(len(item)), len(item) // 5):
            item[place] = "other"
        rows.append((i, " ".join(["yes", *rng.choices(words, k=30), *item, *rng.choices(words, k=30)]), None, None, 0))
    rows += [(1000 + i, " ".join(["yes", *rng.choices(words, k=60)]), None, None, 0) for i in range(40)]
    kept = {r.doc_id for r in benchmark_overlap.drop_overlapping(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert kept >= set(range(1000, 1040)) and len(kept) <= 40 + 6
