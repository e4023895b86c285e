"""The manifest against trees built in plain Python."""

import hashlib
from itertools import groupby

import pytest

from stationlens.llm import manifest
from tests.llm.helpers import ODD_TEXTS


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, i in zip(proofs, at, strict=True):
            proof.append(("".join(level[i // 8 * 8:i]), "".join(level[i + 1:i // 8 * 8 + 8])))
        at = [i // 8 for i in at]
        level = [_h(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], proofs


def _expected(rows):
    rows = sorted(rows, key=lambda r: ((r[2] is not None, (r[2] or "").encode()), r[0]))
    trees, out = [], []
    for _, group in groupby(rows, key=lambda r: r[2]):
        group = list(group)
        leaves = [[_h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*r[:4], text))) for text in r[4:]] for r in group]
        trees.append((group, leaves, *_tree([own for own, _ in leaves])))
    root, tops = _tree([t[2] for t in trees])
    for (group, leaves, subroot, proofs), top in zip(trees, tops, strict=True):
        for r, (own, arrived), proof in zip(group, leaves, proofs, strict=True):
            found = arrived
            for before, after in [*proof, *top]:
                found = _h(before, found, after)
            out.append((r[0], own, subroot, root, _h(*(a + b for a, b in [*proof, *top])), found, found == root))
    return sorted(out)


@pytest.mark.parametrize(("levels", "shares"), [(4, 3), (1, 3), (2, 40), (4, 1)])
def test_manifest_equals_plain_trees(spark, levels, shares):
    langs = [None, "", "é", "z", "Z", *(f"l{k}" for k in range(40))][:shares]
    rows = []
    for i in range(700):
        text = ODD_TEXTS[i % len(ODD_TEXTS)] if i % 5 == 0 and i < 60 else f"Text {i}"
        rows.append((i, None if i % 7 == 0 else "web", "one" if i == 3 else langs[i * i % len(langs) if i % 3 else 0],
                     None if i % 11 == 0 else i, text, text.lower() if text and i % 3 == 0 else text))
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, arrived_text string")
    found = sorted(map(tuple, manifest.verify_delivery(df, "arrived_text", levels=levels).collect()))
    assert found == _expected(rows)
    assert {f[-1] for f in found} == {True, False}


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    df = spark.createDataFrame([(None, "a", 1, "x"), (5, "a", 2, "y"), (5, "a", 2, "y"), (None, "a", 1, "x")],
                               "doc_id long, lang string, tree int, root string")
    leaves = df.withColumn("leaf", manifest.leaf_digest(df.doc_id, df.tree))
    found = manifest.with_proofs(leaves, "lang", ["doc_id"]).collect()
    low, high = _h("-", "1:1"), _h("1:5", "1:2")
    assert sorted((r.leaf, r.tree, r.proof[0].before, r.proof[0].after) for r in found) == sorted([
        (low, 1, "", low + high + high), (low, 1, low, high + high), (high, 2, low + low, high), (high, 2, low + low + high, "")])
    assert {r.root for r in found} == {_h(low, low, high, high)}
    assert manifest.with_proofs(leaves.where("false"), "lang", ["doc_id"]).count() == 0
