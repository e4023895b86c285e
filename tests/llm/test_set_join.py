"""The exact Jaccard join against all pairs."""

import random

import pytest

from stationlens.llm import set_join
from tests.llm.helpers import ODD_TEXTS, VOCABULARY, documents, made_up, words


def _edited(w, edits, r):
    out = list(w)
    for _ in range(edits):
        out[r.randrange(len(out))] = r.choice(VOCABULARY) + "x"
    return out


def _texts():
    """Copies with few and many edits, versions, shortened copies and passages
    that otherwise different texts share."""
    r, out = random.Random(9), []
    base = [made_up(k, 150).split() for k in range(5)]
    other_version = _edited(base[0], 5, r)
    passage = made_up(77, 40).split()
    for k in range(60):
        out += [_edited(base[0], k % 8, r), _edited(other_version, k % 5, r), base[1][:150 - k], base[2][k // 2:],
                made_up(200 + k, 12).split() + passage + made_up(300 + k, k % 20).split(), _edited(base[3][:20], k % 3, r),
                base[4] + made_up(400 + k, k % 30).split()]
    return [*ODD_TEXTS, *(" ".join(w) for w in out), " ".join(base[0]).upper(), *ODD_TEXTS, "a b c", "A  B c", "a b c d e f g h i j k"]


def _expected(texts, width, percent):
    sets = []
    for t in texts:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(t)]
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    up = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if up[i] != up[j] and common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = up[i], up[j]
                up = [min(a, b) if x in (a, b) else x for x in up]
    return [(i, len(sets[i]), up[i]) for i in range(len(texts))]


@pytest.mark.parametrize(("short", "width", "percent"), [(6, 4, 85), (32, 2, 80)])
def test_groups_equal_all_pairs(spark, monkeypatch, short, width, percent):
    monkeypatch.setattr(set_join, "SHORT", short)
    texts = _texts()
    found = sorted(map(tuple, set_join.jaccard_groups(documents(spark, texts), width, percent).collect()))
    expected = _expected(texts, width, percent)
    assert len({e[2] for e in expected}) > 100
    assert found == expected


def test_null_and_repeated_ids(spark):
    text = made_up(1, 60)
    rows = [(None, text, 1), (None, text, 1), (4, text + " end", 2), (4, "x", 3), (9, None, 4), (None, "lone", 5), (7, text, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int")
    found = sorted(map(tuple, set_join.jaccard_groups(df).collect()), key=repr)
    assert found == sorted([(None, 57, 4)] * 2 + [(4, 58, 4), (4, 1, 4), (9, 0, 9), (None, 1, None), (7, 57, 4)], key=repr)
    assert set_join.jaccard_groups(df.where("false")).count() == 0


def test_rare_shingles_come_first_and_lone_ones_are_left_out(spark):
    rows = [(1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 10), (3, 40)]
    found = set_join._rarest_first(spark.createDataFrame(rows, "node long, shingle long"), "shingle", ["node"])
    assert sorted(map(tuple, found.select("node", "k", "shingle", "known").collect())) == [
        (1, 0, 20, 2), (1, 1, 10, 2), (2, 0, 20, 2), (2, 1, 10, 2), (3, 0, 10, 1)]
