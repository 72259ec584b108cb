"""Every corpus operator against a brute-force version or made-up rows with known answers.

All texts, pages, labels and credentials here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import benchmark_overlap, credential_links, isolation_rules, language_kernel, page_wrappers
from tidemark.llm import repeated_strings, rule_ensemble, simhash_groups, source_mixture, statistics, toxicity_kernel
from tidemark.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, langs=None, sources=None):
    """Documents with two extra columns whose names clash with results."""
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, len(t or ""), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def odd_texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    base = [prose(rng, words, 80) for _ in range(8)]
    near = [base[0].replace(" ", "  ", 1), base[0] + " tail", "head " + base[1]]
    return base + near + base[:3] + [None, "", " \n\t", "a", "..", "a" * 900, "\n".join(base[2:4] * 2), prose(rng, words, 30000)]


def by_id(df):
    return df.toPandas().sort_values(df.columns, ignore_index=True)


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(3)
    pieces = ["".join(rng.choice("ab") for _ in range(k)) for k in (1, 3, 30, 7, 50)]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(60)] + ["a" * 300, "é" * 70, "é" * 50, None, ""]
    for length in (40, 130):
        raw = [(t or "").encode() for t in texts]
        seen = Counter(r[p:p + length] for r in raw for p in range(len(r) - length + 1))
        found = by_id(repeated_strings.remove_repeated_strings(documents(spark, texts), length))
        for r, got in zip(raw, found.itertuples()):
            gone = np.zeros(len(r), dtype=bool)
            for p in range(len(r) - length + 1):
                if seen[r[p:p + length]] > 1:
                    gone[p:p + length] = True
            rest = bytes(b for b, g in zip(r, gone) if not g)
            runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
            assert (got.n_bytes, got.n_removed, got.n_spans, got.kept) == (len(r), gone.sum(), runs, rest)
            assert got.kept_sha256 == hashlib.sha256(rest).hexdigest()


def test_crowded_anchors_are_split_without_loss(spark, monkeypatch):
    texts = [f"{i:04d}" * 3 + "shared passage that many texts hold " * 3 + f"{i * 7:04d}" * 3 for i in range(40)]
    whole = by_id(repeated_strings.remove_repeated_strings(documents(spark, texts), 60))
    monkeypatch.setattr(repeated_strings, "BUCKET_STRINGS", 3)
    assert by_id(repeated_strings.remove_repeated_strings(documents(spark, texts), 60)).equals(whole)
    assert (whole.n_removed >= 108).all()


def test_simhash_groups_match_all_pairs(spark, monkeypatch):
    texts = odd_texts() + [f"w{i} " * 3 + "one two three four five six seven eight" for i in range(30)]

    def slow(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [slow(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    for part in (4096, 2):
        monkeypatch.setattr(simhash_groups, "PART", part)
        found = by_id(simhash_groups.near_duplicate_groups(documents(spark, texts)))
        assert [int(p) % (1 << 64) for p in found.fingerprint] == prints
        assert list(found.component_id) == root


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (200, 3), (3, 200)]
    random.Random(1).shuffle(chain)
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()))
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}, 200: 3, 3: 3}


def test_text_counts_match_plain_python(spark):
    texts = odd_texts() + ["# a|b\n# a|b\n\nx y z x y z\n# a|b ", "x y z\nx y z\n \n "]
    for got, text in zip(by_id(statistics.text_counts(documents(spark, texts))).itertuples(), texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words, got.n_distinct_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(set(words)))


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(2)
    texts = [prose(rng, ["a", "bc"], rng.randint(0, 60)) for _ in range(300)] + [None]
    sources = [rng.choice(["s1", "s2", "s3", "s4", None]) for _ in texts]
    docs = documents(spark, texts, sources=sources)
    found = by_id(source_mixture.mix_sources(docs, [5, 2, 1]))
    size = Counter()
    for text, source in zip(texts, sources):
        size[source] += len(WORD.findall(text or ""))
    weight = dict(zip(sorted(s for s in size if s) + [None], [5, 2, 1, 5, 2]))
    target, left = {}, 1.5 * sum(size.values())
    while True:
        rest = [s for s in size if s not in target]
        level = left / sum(weight[s] for s in rest)
        full = [s for s in rest if weight[s] * level > 2 * size[s]]
        if not full:
            target |= {s: weight[s] * level for s in rest}
            break
        for s in full:
            target[s] = 2 * size[s]
            left -= target[s]
    taken = Counter()
    for row in found.itertuples():
        assert row.taken <= 2 * row.size and row.target == pytest.approx(target[sources[row.doc_id]])
        taken[sources[row.doc_id]] += row.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in size)
    mixed = source_mixture.repeat_documents(docs, source_mixture.mix_sources(docs, [5, 2, 1]))
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(source_mixture.WORD)))).first()[0] == sum(taken.values())


def test_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    item = [rng.choice(words) for _ in range(40)]
    changed = item[:12] + ["other"] + item[13:25] + ["words"] + item[26:]
    texts = [prose(rng, words, 200) for _ in range(20)]
    texts += [texts[0] + "\n" + " ".join(item).upper() + ", " + texts[1], texts[2] + " " + " ".join(changed), " ".join(item[:12]), None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, prose(rng, words, 30)), (3, None), (4, "too short")], "item_id int, text string")
    found = benchmark_overlap.find_overlaps(documents(spark, texts), benchmark).toPandas().sort_values("doc_id")
    assert list(zip(found.doc_id, found.item_id, found.first_word, found.end_word, found.n_same)) == [(20, 1, 200, 240, 40), (21, 1, 200, 240, 38)]
    kept = benchmark_overlap.drop_overlapping(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(25) if i not in (20, 21)]


def test_short_items_are_found_with_any_word_replaced(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    items = {n: [rng.choice(words) for _ in range(n)] for n in (1, 2, 5, 9, 10, 11, 12, 13, 16, 20, 21, 22)}
    around = ["before"] * 30, ["after"] * 30
    cases = [(n, None) for n in items] + [(n, k) for n in items if n >= 10 for k in range(n)]
    texts = [" ".join(around[0] + ["other" if i == k else w for i, w in enumerate(items[n])] + around[1]) for n, k in cases]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id int, text string")
    found = benchmark_overlap.find_overlaps(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, n) for i, (n, _) in enumerate(cases)}


def test_secrets_and_linked_parts(spark):
    secret, access, digest = "Token = 'abcd1234efgh'", "AKIAABCDEFGH1234", "0123456789abcdef" * 2
    texts = [f"x {secret} {digest}", "token=abc password: short", f"token=passwd:{digest[:12]}", None, "",
             f"{access} key9Q8w7E6r5T4y3U2i1O0 at https://store.example.com/a", "key9Q8w7E6r5T4y3U2i1O0 at https://store.example.com/a",
             f"{access} " + "far " * 100 + "https://store.example.com/a"]
    found = by_id(credential_links.find_secrets(documents(spark, texts)))
    assert [tuple(r) for r in found[["n_assign", "n_access", "n_hex"]].to_numpy()] == [
        (1, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 0), (0, 1, 0)]
    assert found.spans[0] == "assign:2:23,hex:25:57" and found.base_sha256[0] == hashlib.sha256(found.spans[0].encode()).hexdigest()
    assert found.spans[5] == "access:0:16,key:17:39,endpoint:43:70" and found.spans[6] == "" and found.spans[7] == "access:0:16"
    clean = {r.doc_id: r.text for r in credential_links.redact_secrets(documents(spark, texts)).collect()}
    assert clean[0] == "x [removed]' [removed]" and clean[1] == texts[1] and clean[3] is None


def test_weak_parts_need_no_certain_match(spark):
    key, site = "k9Q8w7E6r5T4y3U2i1O0" * 2, "https://db.example.com"  # made up
    texts = [f"login: deploybot {key} {site}", f"login: deploybot {site}/?token=abcd1234efgh", f"{key} {site}", "login: deploybot " + "far " * 60 + f"{key} {site}"]
    found = by_id(credential_links.find_secrets(documents(spark, texts)))
    assert list(found.spans) == ["user:0:16,key:17:57,endpoint:58:80", "user:0:16,endpoint:17:59,assign:41:59", "", ""]
    clean = {r.doc_id: r.text for r in credential_links.redact_secrets(documents(spark, texts)).collect()}
    assert [clean[i] for i in range(4)] == ["[removed] [removed] [removed]", "[removed] [removed]", *texts[2:]]


def page(menu, body):
    return (f"<!DOCTYPE html><html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=x>{menu}</a></ul></nav>"
            f"<div class='layout'><div class=story>{body}<div>Written by our staff every day</div></div><div class='user-comments'><p>Nice one</p></div></div>"
            "<form>search</form><footer>&copy; us</footer>")


def test_articles_without_template(spark):
    rows = [(i, f"https://news.example.com/{i}", page(f"m{i}", f"<h1>Title  {i}</h1><p>First &amp; <b>bold</b>\n text {i}<p>a &lt; b<br>c {i}"), "x") for i in range(25)]
    rows += [(90, None, None, "x"), (91, "other", "", "x"), (92, "http://one.example.com/", "<p>Only <!-- no -->text", "x")]
    found = by_id(page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string, text string")))
    want = [f"Title {i}\nFirst & bold text {i}\na < b c {i}" for i in range(25)] + ["", "", "Only text"]
    assert list(found.text) == want and list(found.n_chars) == [len(w) for w in want]


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(i, f"https://copies.example.com/{i}", page("m", "<h1>Title</h1><p>The same text under many addresses")) for i in range(25)]
    rows += [(100 + i, f"https://mixed.example.com/{i}", page("m", f"<p>Text {i} of its own, longer than the line about our staff")) for i in range(25)]
    rows += [(200 + i, f"https://mixed.example.com/copy{i}", page("m", "<p>A text that stands on many pages of this host<blockquote>and a quote</blockquote>")) for i in range(25)]
    found = {r.page_id: r.text for r in page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert {found[i] for i in range(25)} == {"Title\nThe same text under many addresses\nWritten by our staff every day"}
    assert [found[100 + i] for i in range(25)] == [f"Text {i} of its own, longer than the line about our staff" for i in range(25)]
    assert {found[200 + i] for i in range(25)} == {"A text that stands on many pages of this host\nand a quote"}


def test_layout_names_do_not_hide_the_article(spark):
    body = "<h1>Title {0}</h1><p>The text of article {0} is long enough to be most of its page</p>"
    inside = "<nav>menu</nav><div class='{1}'><div class=story>" + body + "</div><div class=sidebar><p>Also read</p></div></div><footer>us</footer>"
    names = ["content-sidebar-wrap", "has-sidebar", "elementor-widget-container"]
    rows = [(100 * k + i, f"https://{name}.example.com/{i}", inside.format(i, name)) for k, name in enumerate(names) for i in range(25 if k else 1)]
    rows.append((900, "https://talk.example.com/", f"<div class=story>{body.format(900)}</div><div class=comments>{'<p>I think so too, and more' * 8}</div>"))
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text.replace(str(r.page_id % 100 if r.page_id < 900 else 900), "N") for r in found} == {
        "Title N\nThe text of article N is long enough to be most of its page"}


def test_articles_do_not_depend_on_the_number_of_pages(spark):
    counts = (2, 5, 19, 20, 40)
    rows = [(100 * k + i, f"https://host{k}.example.com/{i}", page(f"m{i}", f"<h1>Title {i}</h1><p>First text {i}<p>and another {i}"))
            for k, n in enumerate(counts) for i in range(n)]
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {r[0]: "Title {0}\nFirst text {0}\nand another {0}".format(r[0] % 100) for r in rows}


def test_deeply_nested_pages(spark):
    deep = "<nav>menu</nav>" + "<div>" * 5000 + "<p>Text at the bottom<ul class=social><li>share</li></ul><p>of many unclosed elements"
    rows = [(i, f"https://{host}.example.com/{i}", deep + str(i)) for i, host in enumerate(["one", "two", "two", "two"])]
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text at the bottom\nof many unclosed elements{i}" for i in range(4)}


def test_ids_of_sections_do_not_change_the_shape():
    shapes = {page_wrappers.Page(f"<div id=comments>x</div><h2 id='{name}'>Part</h2>").shape() for name in ("early-life", "later-years")}
    assert shapes == {'[["html",-1],["div comments",0],["h2",0]]'}


def test_tree_matching_aligns_in_order():
    leaf = lambda label, *children: [label, 1, 0, 0, 0, 0, list(children)]
    a, b = leaf("r", leaf("x"), leaf("y", leaf("k")), leaf("z")), leaf("r", leaf("y", leaf("k")), leaf("w"), leaf("z"))
    assert page_wrappers.matched_children(a, b) == (4, [(1, 0), (2, 2)])
    assert [c[0] for c in page_wrappers.merge_trees(a, b)[-1]] == ["x", "y", "w", "z"]


def test_languages_held_out(spark):
    rng = random.Random(5)
    sets = {"aa": ["the", "ing", "shon", "with"], "bb": ["der", "ung", "schaf", "nicht"], "cc": ["éau", "çon", "les", "eux"]}
    langs = [rng.choice(list(sets)) for _ in range(240)]
    texts = ["".join(rng.choice(sets[lang]) + rng.choice(["", " "]) for _ in range(40)) for lang in langs]
    train = documents(spark, texts[:120], langs[:120])
    model = language_kernel.train_languages(train)
    odd = documents(spark, texts[120:] + [None, "", "12 34!"], langs[120:] + [None] * 3)
    found = by_id(language_kernel.predict_languages(odd, model))
    assert np.mean(found.lang_pred[:120].to_numpy() == np.array(langs[120:])) > 0.98
    assert list(found.lang_pred[120:]) == ["und"] * 3 and found.score.between(0, 1).all()
    assert language_kernel.keep_known_languages(odd, model).count() == 120
    nothing = language_kernel.train_languages(train.where("false"))
    assert {r.lang_pred for r in language_kernel.predict_languages(odd, nothing).collect()} == {"und"}
    assert language_kernel.keep_known_languages(odd, nothing).count() == 120


def labelled(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")


def test_toxicity_held_out_and_with_inserted_letters(spark):
    rng = random.Random(8)
    parts = ["ra", "ti", "on", "es", "lu", "mi", "do", "sa"]
    words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(400):
        own = [rng.choice(words) for _ in range(60)]
        if i % 4 == 0:
            for _ in range(3):
                own[rng.randrange(60)] = rng.choice(["grobblex", "fuzzwick"])
        texts.append(" ".join(own))
        toxic.append(int(i % 4 == 0))
    plain = " ".join(words[:50])
    texts += [plain + " grobbblex fuzzwiick", plain + " g-r-o-b-b-l-e-x fuzz.wick", plain, None, ""]
    docs = documents(spark, texts)
    found = by_id(toxicity_kernel.score_toxicity(docs, labelled(spark, list(enumerate(toxic))[:300] + [(301, None)], "toxic")))
    assert np.mean(found.predicted[300:400].to_numpy() == np.array(toxic[300:])) > 0.97
    assert list(found.predicted[400:]) == [1, 1, 0, 0, 0] and found.score.between(0, 1).all()
    assert {r.score for r in toxicity_kernel.score_toxicity(docs, labelled(spark, [], "toxic")).collect()} == {0.0}


def test_toxicity_in_another_alphabet_and_under_one_id(spark):
    rng = random.Random(12)
    letters = "абвгдежзиклмнопрстуф"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(400)]
    # Made-up insults.
    texts = [prose(rng, words, 60) + (" " + rng.choice(["грымзяка", "шлёпохвост"]) if i % 4 == 0 else "") for i in range(400)]
    toxic = [int(i % 4 == 0) for i in range(400)]
    found = by_id(toxicity_kernel.score_toxicity(documents(spark, texts + [prose(rng, words, 60) + " ГРЫМ-ЗЯКА"]), labelled(spark, list(enumerate(toxic))[:300], "toxic")))
    assert np.mean(found.predicted[300:400].to_numpy() == np.array(toxic[300:])) > 0.95 and found.predicted[400] == 1
    same = documents(spark, texts).selectExpr("cast(doc_id % 4 as long) as doc_id", "text")
    few = toxicity_kernel.score_toxicity(same, labelled(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], "toxic"), per_label=60)
    assert few.groupBy("doc_id").avg("predicted").where("doc_id = 0").first()[1] > 0.9


def quality_rows():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    texts = [prose(rng, words, rng.randint(60, 200)) + "." if i % 3 else "#### ".join(rng.choice(words) for _ in range(90)) for i in range(300)]
    return texts, [int(i % 3 > 0) for i in range(300)]


def test_quality_rules_and_ensemble(spark):
    texts, quality = quality_rows()
    docs = documents(spark, texts + [None, "", "few words"])
    found = by_id(rule_ensemble.score_quality(docs, labelled(spark, list(enumerate(quality))[:200], "quality")))
    assert list(found.predicted[200:300]) == quality[200:] and found.score.between(0, 1).all() and len(found) == 303
    alone = rule_ensemble.score_quality(docs, labelled(spark, [(1, 1)], "quality"))
    assert {r.score for r in alone.collect()} == {1.0}


def test_rules_follow_paths():
    text = "Tree 0 (weight 1.0):\n    If (feature 0 <= 0.5)\n     If (feature 1 <= 2.0)\n      Predict: 0.0\n     Else (feature 1 > 2.0)\n      Predict: 1.0\n    Else (feature 0 > 0.5)\n     Predict: 1.0\n"
    assert rule_ensemble.tree_rules(text, ["a", "b"]) == ["a <= 0.5D", "a <= 0.5D and b <= 2.0D", "a <= 0.5D and b > 2.0D", "a > 0.5D"]


def test_isolation_forest_spares_good_rows(spark):
    rng = random.Random(10)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    texts = [prose(rng, words, 100) for _ in range(400)] + ["$$$ ".join(rng.choice(words).upper() for _ in range(80)) for _ in range(4)]
    docs = documents(spark, texts + [None, "", "a b c " * 40])
    found = by_id(isolation_rules.judge_documents(docs, labelled(spark, [(i, 1) for i in range(400)], "quality")))
    assert found.kept[:400].mean() > 0.98 and not found.kept[400:404].any()
    assert list(found.base_failed[404:]) == [True, True, True] and not found.kept[404:].any()


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["a"]).where("false")
    no_labels = labelled(spark, [], "quality")
    results = [repeated_strings.remove_repeated_strings(docs), simhash_groups.near_duplicate_groups(docs), source_mixture.mix_sources(docs, [1]),
               credential_links.find_secrets(docs), rule_ensemble.score_quality(docs, no_labels), isolation_rules.judge_documents(docs, no_labels),
               language_kernel.predict_languages(docs, language_kernel.train_languages(docs)),
               toxicity_kernel.score_toxicity(docs, labelled(spark, [], "toxic")),
               benchmark_overlap.find_overlaps(docs, spark.createDataFrame([], "item_id long, text string")),
               page_wrappers.extract_articles(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)
