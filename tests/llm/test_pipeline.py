"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from stayscope.llm.storage import stored
from stayscope.session import new_warehouse
from tests.llm.texts import ODD, documents, prose


def landed(spark, docs):
    """A folder with small made-up documents, labels and benchmark."""
    folder = new_warehouse(spark, "landed")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.where("doc_id is not null").selectExpr("doc_id", "if(text like '%$$$%', 0, 1) quality", "0 toxic").distinct()
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 20))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark):
    texts = [(i, prose(i, 80)) for i in range(30)]
    texts += [(100 + i, " ".join(w + "$$$" for w in prose(i, 60).split())) for i in range(30)]
    texts += [(200, prose(3, 80) + " end"), (201, prose(201, 40) + " " + prose(77, 20)), (202, prose(202, 60) + " to lee@example.org now")]
    docs = documents(spark, texts, extra=True)
    folder = landed(spark, docs)
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "personal_data":
            row = docs.where("doc_id = 202").first()
            assert "<email>" in row.text and row.n_chars == len(row.text)
    good = set(range(30)) | {200, 201, 202}
    assert left == [good, good - {200}, good - {200, 201}, good - {200, 201}, good - {200, 201}]


def test_rows_without_or_with_repeated_ids_are_judged_alone(spark):
    leak = prose(201, 40) + " " + prose(77, 20)
    texts = [(None, prose(3, 80) + " end"), (1, prose(3, 80)), (None, leak), (2, leak + " more"), (2, prose(5, 80))]
    docs = documents(spark, texts, extra=True)
    folder = landed(spark, docs)
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert {(r.doc_id, r.text) for r in left.collect()} == {texts[1], texts[3], texts[4]}
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert {(r.doc_id, r.text) for r in left.collect()} == {texts[0], texts[1], texts[4]}


def test_a_table_keeps_its_own_row_column(spark):
    docs = documents(spark, [(1, prose(1, 30)), (2, prose(1, 30)), (3, prose(2, 30))]).selectExpr("*", "7 _ROW", "8 _row_")
    folder = landed(spark, docs)
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        docs = stored(stage(spark, docs, folder), "kept")
        assert {(r.doc_id, r._ROW, r._row_) for r in docs.collect()} == {(1, 7, 8), (3, 7, 8)}


def test_odd_rows_and_no_rows(spark):
    for texts in (ODD, []):
        docs = documents(spark, texts, extra=True)
        folder = landed(spark, docs)
        for name, stage in corpus_pipeline.STAGES:
            if name != "packing":
                assert stage(spark, docs, folder).columns == docs.columns
                stage(spark, docs, folder).write.format("noop").mode("overwrite").save()
        assert set(corpus_pipeline.run(spark, folder).columns) >= {"doc_id", "ids", "sequence_id"}
