"""The whole pipeline over one data folder: what each stage drops, and that the rest is packed whole."""

from __future__ import annotations

import pytest

import corpus_pipeline
from trxlens.sources.tables import read_table


def test_stages_over_a_folder(spark, odd_dir):
    documents = read_table(spark, odd_dir, "documents")
    kept = [documents]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(corpus_pipeline.cut_lineage(stage(spark, kept[-1], odd_dir)))
        assert kept[-1].columns == documents.columns and kept[-1].exceptAll(kept[-2]).isEmpty()
    counts = [k.count() for k in kept]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0] and counts[0] > counts[1] > counts[2] > counts[3]
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.where("piece = 0").count() == counts[-1]


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_documents_in_a_small_folder(spark, tmp_path, labelled):
    # Made-up documents; the columns beside the text have names that operators use themselves.
    texts = [f"this is page number {chr(97 + i)} of the {'red blue green grey'.split()[i % 4]} book about words" for i in range(20)]
    rows = [(i, t, "en" if labelled else None, "s", len(t), 1, "r") for i, t in enumerate(texts)]
    rows += [(3, texts[3], None, "s", 0, 1, None), (100, None, None, None, None, None, None), (101, " \n", "en", "s", 2, 1, "r"), (102, "long words " * 20_000, "en" if labelled else None, "s", 9, 1, "r")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, piece long, row string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert {*range(20), 102} <= ids and (labelled or {100, 101} & ids)
    assert sum(r.doc_id == 3 and r.piece == 0 for r in packed) == 1
    assert max(r.offset + r.length for r in packed) <= 1024


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
