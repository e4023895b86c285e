"""Periodic runs against a plain search over all periods."""

import hashlib
import random

import numpy as np

from stationlens.llm import periodic_runs
from tests.llm.helpers import ODD_TEXTS, documents, made_up, words


def _plain(w):
    """Runs of a word list, found by trying every period from the smallest."""
    found, taken = [], set()
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            end = i
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            length = end - i + q
            # A stretch that also has a smaller period was found with that one.
            if end > i and length >= max(6, 4 * q) and (i, length) not in taken:
                taken.add((i, length))
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    r = random.Random(3)
    out = [*ODD_TEXTS, "a b " * 4, "a b " * 3, "a " * 5, "a " * 6, "a a a a a a b " * 9, "", "a b c " * 4 + "a b"]
    for k in range(150):
        w = []
        while len(w) < r.randrange(1, 120):
            cycle = made_up(r.randrange(99), r.randrange(1, 12)).split() if k % 2 else [r.choice("ab") for _ in range(r.randrange(1, 9))]
            repeated = cycle * r.randrange(1, 8)
            w += repeated[:len(repeated) - r.randrange(len(cycle))]
        out.append("  ".join(w))
    return [*out, made_up(1, 300) + " " + " ".join(made_up(2, 300).split() * 5), " ".join(made_up(4, 900).split() * 2)]


def test_runs_and_digests_equal_a_plain_search(spark):
    texts, expected = _texts(), []
    for i, t in enumerate(texts):
        w = words(t)
        runs = _plain(w)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-(r[1] * 10**12 // r[2]), r[0], r[2]), default=None)
        expected.append((i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
                         hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest()))
    assert sum(e[1] for e in expected) > 200
    assert sorted(map(tuple, periodic_runs.run_digests(documents(spark, texts)).collect())) == expected


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    df = spark.createDataFrame([(None, "x " * 9, "y", 1), (2, "x " * 9, "y", 2), (2, "x " * 9, "y", 3)],
                               "doc_id long, text string, runs string, n_words int")
    found = periodic_runs.collapse_runs(df).collect()
    assert {(r.doc_id, r.n_words, r.collapsed_text, *r.runs[0]) for r in found} == {(None, 9, "x", 0, 9, 1), (2, 9, "x", 0, 9, 1)}
    assert len(found) == 3
    assert periodic_runs.run_digests(df.where("false")).count() == 0


def test_one_extension_for_each_stretch(monkeypatch):
    asked = []
    agreeing = periodic_runs._agreeing
    monkeypatch.setattr(periodic_runs, "_agreeing", lambda a, b: asked.append(len(a)) or agreeing(a, b))
    hashes = np.tile(np.arange(7, dtype=np.uint64), 5000)
    assert periodic_runs.find_runs(hashes, np.array([0, len(hashes)])).tolist() == [[0, 0, 35000, 7]]
    assert len(asked) == 2
