"""Languages, toxicity, personal data, leaks, pages and mixing on small rows."""

import collections
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlens.llm import decontamination, languages, mixing, page_text, personal_data, toxicity
from tests.llm.helpers import ODD_TEXTS, documents, made_up, words

#: Invented words for languages that don't exist.
STEMS = {"aa": ["kalo", "miru", "tesa", "nevi"], "bb": ["zork", "grunt", "hrast", "vlk"], "cc": ["éloa", "ùmie", "çoua", "âlie"]}


def _sentence(lang, seed, n=30):
    r = random.Random(seed)
    return " ".join(r.choice(STEMS[lang]) + r.choice(STEMS[lang]) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rows = [(k, _sentence(lang, k), lang) for k, lang in enumerate(list(STEMS) * 20)]
    rows += [(90, None, "aa"), (91, "kalo", None), (92, "", "bb"), (93, "word", "dd")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unseen = [_sentence(lang, 1000 + k) for k, lang in enumerate(list(STEMS) * 5)]
    docs = documents(spark, [*unseen, *ODD_TEXTS]).withColumn("score", F.lit("other"))
    found = [r for r in sorted(languages.identify(docs, labelled).collect())]
    assert [r.lang_pred for r in found[:15]] == list(STEMS) * 5
    for r in found:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")), r
    nothing = languages.identify(docs, labelled.where("false")).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_texts_go_to_the_language_model_once_and_do_not_come_back(spark):
    labelled = spark.createDataFrame([(k, _sentence("aa", k), "aa") for k in range(5)], "doc_id long, text string, lang string")
    texts = [_sentence("aa", k, 2000) for k in range(50)]
    found = languages.identify(documents(spark, texts), labelled)
    assert [r.text for r in sorted(found.collect())] == texts
    moved, nodes = {}, [found._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
        for name in ("pythonDataSent", "pythonDataReceived"):
            if node.metrics().contains(name):
                moved[name] = moved.get(name, 0) + node.metrics().apply(name).value()
    size = sum(map(len, texts))
    assert size <= moved["pythonDataSent"] < 1.5 * size
    assert 0 < moved["pythonDataReceived"] < 0.1 * size


def test_toxicity_of_unseen_texts(spark):
    r = random.Random(3)
    # Made-up words stand for toxic ones; the second is inflected.
    rows = [(k, made_up(k, 40) + (" " + r.choice(["grobnik", "zulfa" + r.choice("abcde")]) if k % 4 == 0 else ""))
            for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id % 3 = 0")
    model = toxicity.learn(docs, labels)
    tests = ["grobnik " + made_up(900, 50), made_up(901, 50), "ZULFAX!", "", None, *ODD_TEXTS]
    found = [r.score for r in sorted(toxicity.score(documents(spark, tests), model).collect())]
    assert found[0] > 0.5 > found[1] and found[2] > 0.5
    assert all(0 <= s < 0.5 for s in found[3:])
    none = toxicity.learn(docs, labels.where("false"))
    assert {r.score < 0.5 for r in toxicity.score(docs, none).collect()} == {True}


def test_rare_toxic_words_and_repeated_ids(spark):
    # Made-up words stand for toxic ones: each of 300 stands in 20 texts of 1,200.
    rows = [(k, made_up(k, 30) + ("".join(f" zq{(5 * k + j) % 300:03d}" for j in range(5)) if k < 1200 else "")) for k in range(6000)]
    docs = spark.createDataFrame(rows + rows[:1] * 2000, "doc_id long, text string")
    model = toxicity.learn(docs, docs.where("doc_id < 1200").select("doc_id", F.lit(1).alias("toxic")))
    assert len(model["words"]) >= 300
    once = toxicity.learn(spark.createDataFrame(rows, docs.schema), docs.where("doc_id < 1200").select("doc_id", F.lit(1).alias("toxic")))
    assert np.array_equal(model["words"], once["words"]) and np.allclose(model["weights"], once["weights"])
    empty = docs.where("false")
    assert toxicity.score(empty, toxicity.learn(empty, empty.select("doc_id", F.lit(1).alias("toxic")))).count() == 0


BASE = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.sub("[ -]", "", t)) <= 19
         and personal_data.luhn(re.sub("[ -]", "", t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15)]


def test_anchored_spans_equal_a_search_of_the_whole_text():
    r = random.Random(8)
    pieces = ["a.b@c.de", "@", "x@y", "@@", "1.2.3.4", "1.2.3", "256.1.1.1", ".", "+", "+1 (743) 555-3824", "4111 1111 1111 1111",
              "-", " ", "7", "42", "é", "https://", "account 12345678", "@b.c", "x", "\n", "0001.2.3.4", "5500-0000-0000-0004"]
    for _ in range(4000):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(1, 14)))
        expected = [(k, m.start(), m.end()) for k, p, valid in BASE for m in re.finditer(p, text) if valid(m.group())]
        found = [s for s in personal_data.find(text) if s[0] in personal_data.BASE_KINDS]
        assert found == expected, text


def test_long_texts_full_of_cues_take_little_time():
    # Made-up text; each cue would read on to the end if matches were unbounded.
    for text in ("ACCOUNT NO ABC " * 20_000, "ACCT1" * 60_000, "ACCT1 " * 60_000):
        begin = time.process_time()
        personal_data.find(text)
        assert time.process_time() - begin < 5


def test_personal_data_columns(spark):
    # Made-up personal data.
    texts = [*ODD_TEXTS, "mail a@b.cd, account no. 1234 5678 90.", "see ftp://user:secret@host/x and 10.0.0.1"]
    docs = documents(spark, texts).withColumn("spans", F.lit(3))
    found = sorted(personal_data.mark_personal_data(docs, redacted=True).collect())
    assert found[0].text is None and found[0].spans == ""
    assert found[-2].text == "mail <email>, account no. <account>."
    assert (found[-1].n_ip, found[-1].text) == (1, "see ftp://<address>/x and <ip>")
    assert [r.text for r in found[:-2]] == ODD_TEXTS


def test_leaks_with_other_values(spark):
    item = ("A farmer named Old Tomas sells 12 apples for 3 euros each and then 12 pears for 5 euros each "
            "at the market; how much money does the farmer take home?")
    changed = item.replace("12", "40").replace("Tomas", "Henrik").replace("for 3", "for 9")
    one = item.replace("12 apples", "40 apples")  # one value becomes two
    texts = ["Before it. " + item + " After it.", "x " + changed, one, item[:60], made_up(1, 80), *ODD_TEXTS,
             "1 2 3 4 5 6 7 8 9 10"]
    benchmark = spark.createDataFrame([(1, item), (2, made_up(2, 30)), (3, "1 2 3 4 5 6"), (4, None), (5, ""), (None, item)],
                                      "item_id long, text string").withColumn("doc_id", F.lit("other"))
    docs = documents(spark, texts)
    found = sorted((r.doc_id, r.item_id, r.exact) for r in decontamination.find_leaks(docs, benchmark).collect())
    assert found == [(0, 1, True), (1, 1, False), (2, 1, False)]
    kept = decontamination.without_leaks(docs.unionByName(docs.select(F.lit(None).cast("long").alias("doc_id"), "text")),
                                         benchmark)
    assert kept.count() == 2 * len(texts) - 3
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_leaks_of_short_questions(spark):
    items = ["What is the capital of France?", "Who wrote Hamlet?", "Is Tomas Henrik Olsen Danish?", "(Name) the largest ocean",
             "Days of rain in Oslo", "Why?"]
    # Invented documents that quote the questions.
    texts = ['It asks: "What is the capital of France?"', "they asked What is the capital of France, and left",
             "that Paris is the capital of France", "A quiz: 'Who wrote Hamlet?'", "Who wrote Faust?",
             "then [Is Tomas Henrik Olsen Danish?]", "Is Anna Maria Berg Danish?", "please *name the largest ocean*.",
             "What is the capital of Spain?", "Why? There were 5 days of rain in Oslo."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.exact) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect())
    assert found == [(0, 0, True), (1, 0, True), (3, 1, True), (5, 2, True), (7, 3, True), (8, 0, False), (9, 4, True)]


def test_scattered_phrases_are_no_leak(spark):
    item = made_up(5, 30).split()
    pieces = [" ".join(item[k:k + 5]) for k in range(26)]
    random.Random(2).shuffle(pieces)
    scattered = " ".join(piece + " " + made_up(700 + k, 9) for k, piece in enumerate(pieces))
    inserted = " ".join([*item[:12], "really", *item[12:]])
    # Invented texts that share phrases with the questions.
    texts = [scattered, "Nobody knows what is the capital of it. Someone said Austin is the capital of Texas.",
             made_up(6, 400) + " " + " ".join(item) + " " + made_up(7, 400), inserted]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, "What is the capital of France?")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.exact) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect())
    assert found == [(2, 0, True), (3, 0, True)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{x:"</p>"}}</style></head><body>
<nav><ul><li><a href="/a">{menu}</a><li><a href="/b">more</a></ul></nav><script>var t="</p><p>no";</script>
<div class="ad">{ad}</div><!-- <p>not this</p> --><article><h1>{title}</h1><p>{one} &amp; <b>bold</b><br>x
<p>{two}   spaced&nbsp;text</p></article><footer>&copy; {menu}</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(k, PAGE.format(menu=made_up(k, 2), ad=made_up(k + 500, 8), title=made_up(k, 5), one=made_up(k + 1, 20),
                            two=made_up(k + 2, 30))) for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    model = page_text.learn(pages)
    other = PAGE.format(menu="menu words", ad="buy this now", title="Title here", one=made_up(1, 20), two=made_up(2, 20))
    for extra in ('<aside><p>Read also this one</p></aside>', '<div class="comments"><p>I think so too.</p></div>',
                  '<form><label>Your mail</label><input></form>', '<div id="cookie-notice"><p>We use cookies.</p></div>'):
        for at in ("</article>", "<footer>"):
            found = page_text.extract(spark.createDataFrame([(0, other.replace(at, extra + at))], "page_id long, html string"),
                                      model).first()
            assert found.text == f"Title here\n\n{made_up(1, 20)} & bold x\n\n{made_up(2, 20)} spaced text", (extra, at)
            assert found.n_chars == len(found.text)
    odd = spark.createDataFrame(list(enumerate([None, "", "<", "<p", "<!--", "<script>x", "&amp;", *ODD_TEXTS])),
                                "page_id long, html string").withColumn("text", F.lit(1))
    assert page_text.extract(odd, model).where("text is null or n_chars != length(text)").count() == 0


def test_parts_left_out_within_a_block():
    for part in ('<span class="ad">buy <span>this</span> now</span>', '<b style="display:none">x</b>', '<a class="sponsored" href="x">y</a>'):
        assert [b[0] for b in page_text.blocks(f"<p>One {part} two</p><p>three</p>")] == ["One two", "three"]
    for page in ('<p>One <span class="ad">buy</p><p>three</p>', '<p>One <span class="ad">buy<p>three'):
        assert [b[0] for b in page_text.blocks(page)] == ["One", "three"]


def test_word_vector_counts_every_word():
    text = made_up(1, 900) + " é 𝒳 " + "x" * 5000
    expected = np.zeros(page_text.WORD_FEATURES)
    for word in text.split(" "):
        expected[(sum(map(ord, word)) * 31 + len(word)) % page_text.WORD_FEATURES] += 1 / len(text.split(" "))
    np.testing.assert_allclose(page_text.word_vector(text), expected)


def test_pages_without_telling_names_keep_all_blocks(spark):
    pages = spark.createDataFrame([(k % 3, "<div>One</div><div>two</div>") for k in range(9)], "page_id long, html string")
    assert {r.text for r in page_text.extract(pages, page_text.learn(pages)).collect()} == {"One\n\ntwo"}
    empty = pages.where("false")
    assert page_text.extract(empty, page_text.learn(empty)).count() == 0


def test_gradient_of_the_block_labeller():
    random_ = np.random.default_rng(0)
    model = page_text.BlockLabeller(width=3, hidden=2)
    x, mask = page_text.pad([random_.normal(size=(n, 3)) for n in (4, 2)])
    score, (joined, a, b) = model.scores(x, mask, keep=True)
    slope = np.where(mask, score, 0)  # of half the squared scores
    dh = slope[..., None] * model.weights[2][:4]
    gradients = [model._back(a, dh[..., :2], model.weights[0]), model._back(b, dh[::-1, :, 2:], model.weights[1])]
    for w, g in zip(model.weights, gradients, strict=False):
        for at in ((0, 0), (2, 3), (4, 5), (5, 7)):
            loss = []
            for step in (1e-5, -2e-5):
                w[at] += step
                loss.append((np.where(mask, model.scores(x, mask)[0], 0) ** 2).sum() / 2)
            w[at] += 1e-5
            assert g[at] == pytest.approx((loss[0] - loss[1]) / 2e-5, rel=1e-3, abs=1e-6)


def _plain_targets(sizes, weights, most=3):
    """Shares all words by weight, one source after another stopping at its most."""
    out, left = {}, sum(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: sizes[k] / weights[k]):
        share = left * weights[k] / sum(w for i, w in enumerate(weights) if i not in out)
        out[k] = min(share, most * sizes[k])
        left -= out[k]
    return [out[k] for k in range(len(sizes))]


def test_mix_meets_its_targets(spark):
    r = random.Random(4)
    rows = [(k, made_up(k, r.randrange(0, 60)), r.choice(["a", "b", "c", "d", None, "ü", ""])) for k in range(1500)]
    rows += [(2000 + k, t, "odd") for k, t in enumerate(ODD_TEXTS)] + [(None, "x y", "a"), (7, rows[7][1], rows[7][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    plan = mixing.plan_mix(docs, shards=5).collect()
    assert len(plan) == len(rows)
    assert sorted(plan, key=repr) == sorted(mixing.plan_mix(docs, shards=5).collect(), key=repr)
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for row in plan:
        assert row.size == len(words(row.text)) and row.taken == row.size * len(row.draws) <= 3 * row.size
        taken[row.source] += row.taken
        size[row.source] += row.size
        target[row.source] = row.target
    names = sorted([s for s in size if s is not None]) + [None]
    expected = _plain_targets([size[s] for s in names], [(5, 2, 1)[k % 3] for k in range(len(names))])
    assert [target[s] for s in names] == pytest.approx(expected)
    assert sum(expected) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in names if s != "odd")
    assert mixing.plan_mix(docs.where("false")).count() == 0
    mixed = mixing.shuffled(mixing.plan_mix(docs, shards=5))
    assert mixed.groupBy("doc_id").count().where("count > 6").count() == 0


def test_mix_fills_the_room_beside_a_very_long_document(spark):
    rows = [(k, "w " * 100, "a") for k in range(1000)] + [(k, "w " * 100_000, "a") for k in range(1000, 1003)]
    docs = spark.createDataFrame([*rows, (2000, "w " * 400_000, "b")], "doc_id long, text string, source string")
    for seed in range(2):
        taken = {r.source: (r.taken, r.target) for r in mixing.plan_mix(docs, shards=3, seed=seed, weights=(1, 7))
                 .groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
        assert abs(taken["a"][0] - taken["a"][1]) <= 50, taken


def test_mix_of_more_sources_than_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUPS", 7)
    r = random.Random(6)
    rows = [(k, "w " * r.randrange(1, 9), f"s{r.randrange(300):03d}" if k % 3 else "s007") for k in range(3000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=6).collect()
    size, taken, target, draws = collections.Counter(), collections.Counter(), {}, collections.Counter()
    for row in plan:
        size[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
        draws.update(row.draws)
    names = sorted(size)
    assert [target[s] for s in names] == pytest.approx(_plain_targets([size[s] for s in names], [(5, 2, 1)[k % 3] for k in range(len(names))]))
    assert all(abs(taken[s] - target[s]) <= 8 for s in names)
    assert set(draws) == set(range(6))


def test_splitting_tree_keeps_every_quota():
    quotas = np.array([100, 3, 0, 57, 1])
    shard, source, n = mixing.split(quotas, np.array([23] * 7), seed=2)
    parts = np.zeros((7, 5), int)
    parts[shard, source] = n
    assert (n > 0).all() and len(n) == np.count_nonzero(parts)
    assert (parts.sum(axis=0) == quotas).all() and (parts >= 0).all()
    assert parts.sum(axis=1).max() - parts.sum(axis=1).min() <= 3
