"""The corpus pipeline on a few invented documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages_keep_clean_documents(spark, scratch):
    text = prose(1, 200)
    # Made-up documents: clean, exact copy, near copy, no letters, personal data, NULL.
    texts = [text, text, text + " more", "123 456", prose(2, 50) + " jo@x.example", None, prose(3, 50)]
    docs = spark.createDataFrame([(i, x, "aa" if i else None, "s", len(x or "")) for i, x in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[0, 1, 2, 4, 6], [1, 2, 4, 6], [1, 4, 6], [1, 4, 6]]
    assert "[EMAIL]" in docs.filter("doc_id = 4").first().text
    pieces = corpus_pipeline.pack_sequences(spark, docs, scratch)
    assert {r.doc_id for r in pieces.collect()} == {1, 4, 6}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).isEmpty(), name


def test_unlabelled_documents_stay(spark, scratch):
    # Made-up texts; the last three have no letters.
    texts = [prose(1, 20), "\n1 \u00e9", "\u65e5\u672c", "123 456", "", None]
    docs = spark.createDataFrame([(i, x, None, "s", len(x or "")) for i, x in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(0, None), (1, None), (2, None)]
