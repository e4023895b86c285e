"""The stages of the corpus pipeline, one after the other, on odd documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import ODD_TEXTS, made_up


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    item = made_up(77, 40)
    # Invented documents: a leak, a near copy, personal data and odd texts.
    texts = [made_up(k, 60) for k in range(30)]
    texts += [made_up(99, 10) + ". " + item, texts[3] + " end", "write to some.one@example.org " + made_up(55, 20)]
    rows = [(k, t, "aa" if k % 2 else None, f"s{k % 3}" if k % 7 else None, len(t or "")) for k, t in enumerate([*texts, *ODD_TEXTS])]
    own = ("score", "spans", "size", "target", "n_email")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.select("*", *((F.col("doc_id") * 10).alias(c) for c in own))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        kept[name] = {r.doc_id for r in docs.collect()}
        assert docs.where(" or ".join(f"{c} is distinct from doc_id * 10" for c in own)).count() == 0
    names = [n for n, _ in corpus_pipeline.STAGES]
    assert set(range(33)) <= kept[names[0]]
    assert kept[names[0]] - kept[names[1]] == {31}
    assert kept[names[1]] - kept[names[2]] == {30}
    assert kept[names[2]] == kept[names[3]] >= kept[names[4]]
    assert docs.where("text like '%@%'").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 20


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(0, "some words", None), (1, "123", None), (2, None, None), (3, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, None), (3, None)]
