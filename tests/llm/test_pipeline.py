"""The pipeline from documents to packed sequences, on made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    pick = random.Random(8)
    vocabulary = ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(3, 9))) for _ in range(2000)]
    prose = [" ".join(pick.choices(vocabulary, k=120)) + "." for _ in range(40)]
    junk = [" ".join(pick.choices(["buy", "now", "$$$", "click"], k=120)) for _ in range(40)]
    changed = prose[0].split(" ")
    changed[60] = "other"
    texts = [*prose, *junk, " ".join(changed), prose[1], f"{' '.join(pick.choices(vocabulary, k=90))}\n{prose[2]}", None]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    kept = {r["doc_id"] for r in good.collect()}
    assert good.columns == docs.columns and set(range(40)) <= kept and not kept & set(range(40, 80))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert set(range(40)) <= set(tokens) <= kept
    # Copies leave nothing but their end, and the text around a copied line stays.
    assert tokens.get(80, 1) == tokens.get(81, 1) == 1 and 1 < tokens[82] < tokens[2] + 120
    assert sum(r["length"] for r in pieces) == sum(tokens.values())
