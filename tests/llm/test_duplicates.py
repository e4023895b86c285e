"""Near duplicates and repeated passages against plain versions."""

import hashlib
import random

import numpy as np
import pytest

from stationlens.llm import graph, near_duplicates, substrings
from stationlens.llm.storage import join_spread
from tests.llm.helpers import ODD_TEXTS, VOCABULARY, documents, made_up, words


def _edited(text, edits, seed):
    r, out = random.Random(seed), text.split(" ")
    for _ in range(edits):
        out[r.randrange(len(out))] = r.choice(VOCABULARY) + "x"
    return " ".join(out)


def _texts():
    base = [made_up(k, 60) for k in range(6)]
    out = [*base, *ODD_TEXTS, *ODD_TEXTS]
    out += [_edited(base[0], k % 7, k) for k in range(80)]
    out += [_edited(base[1], 1 + k % 12, 100 + k) for k in range(60)]
    return out + [base[2].upper(), base[2] + "\n", "a b", "A  B", "a b c", "b"]


def _expected(texts, width):
    sets = []
    for t in texts:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(t)]
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    up = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                a, b = up[i], up[j]
                up = [min(a, b) if x in (a, b) else x for x in up]
    return [(i, len(sets[i]), up[i], up[i] == i) for i in range(len(texts))]


@pytest.mark.parametrize(("width", "group", "shingles"),
                         [(2, 2000, 2_000_000), (2, 15, 2_000_000), (2, 2000, 900), (5, 2000, 2_000_000)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, width, group, shingles):
    monkeypatch.setattr(near_duplicates, "GROUP_DOCUMENTS", group)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", shingles)
    texts = _texts()
    found = near_duplicates.near_duplicates(documents(spark, texts), width=width)
    assert sorted(map(tuple, found.collect())) == _expected(texts, width)


def test_spread_join_equals_plain_join(spark):
    # One key holds two thirds of all rows; one key has no partner.
    many = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, id % 50, 7) as k")
    one = spark.range(49).selectExpr("id as k", "id * 2 as twice")
    rows = many.groupBy("k").count().withColumnRenamed("count", "n")
    found, plain = join_spread(many, one, "k", rows), many.join(one, "k")
    assert found.columns == plain.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
    assert join_spread(many.where("false"), one, "k", rows.where("false")).count() == 0


def test_near_duplicates_without_ids_or_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c"), (4, "a b c")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.near_duplicates(df, width=2).collect()), key=repr)
    assert found == sorted([(None, 2, None, True)] * 2 + [(3, 2, 3, True)] * 2 + [(4, 2, 3, False)], key=repr)
    assert near_duplicates.near_duplicates(df.where("false")).count() == 0


def test_odd_sketches_estimate_high_similarity():
    random_ = np.random.default_rng(5)
    for common in (300, 380):
        a = random_.integers(0, 1 << 48, 400, np.uint64)
        b = np.concatenate([a[:common], random_.integers(0, 1 << 48, 400 - common, np.uint64)])
        values, cuts = np.concatenate([a, b]), np.array([0, 400, 800])
        sketch = near_duplicates.odd_sketches(near_duplicates.minhash(values, cuts)).view(np.uint64)
        bits = np.bitwise_count(sketch[:1] ^ sketch[1:]).sum(axis=1, dtype=np.int64)
        assert abs(near_duplicates.estimate(bits)[0] - common / (800 - common)) < 0.15


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(31)] + [(i, 100) for i in range(100, 140)]


def test_removed_passages_equal_a_plain_search(spark):
    shared = [made_up(50 + k, 13 + k) for k in range(5)]
    texts = [*ODD_TEXTS]
    for k in range(40):
        r = random.Random(k)
        texts.append("  ".join([made_up(200 + k, r.randrange(0, 40)), r.choice(shared), made_up(300 + k, 5),
                                r.choice(shared)[:r.randrange(20, 90)]]))
    texts += ["word " * 40, texts[20], texts[21] + " end"]
    first = {}
    for i, t in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    expected = []
    for i, t in enumerate(texts):
        w = words(t)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    found = substrings.remove_repeats(documents(spark, texts)).select(
        "doc_id", "n_words", "n_removed", "kept_sha256", "kept_text")
    assert sorted(map(tuple, found.collect())) == expected


def test_removed_passages_with_clashing_columns(spark):
    text = made_up(1, 20)
    df = spark.createDataFrame([(None, text, "x"), (5, text, "y"), (5, text, "z")],
                               "doc_id long, text string, n_words string")
    found = sorted(map(tuple, substrings.remove_repeats(df).select("doc_id", "n_words", "n_removed").collect()), key=repr)
    assert found == [(5, 20, 0), (5, 20, 0), (None, 20, 20)]
    assert substrings.remove_repeats(df.where("false")).count() == 0
