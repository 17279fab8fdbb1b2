"""Tests for the corpus pipeline. The toxic words used here are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import length, shiftright

import corpus_pipeline
from tallyhouse.sources.tables import table_path
from tallyhouse.workspace import materialize
from tests.llm.corpora import corpus, make_edge_case_documents, prose
from tests.support import make_df


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: prose(rng, 100) for doc_id in range(100)}
    benchmark_text = prose(rng, 20)
    texts |= {doc_id: f"{texts[doc_id]} grok grok grok" for doc_id in range(20)}
    texts |= {
        101: texts[30],
        102: f"{texts[31]} and so on",
        103: f"{prose(rng, 50)}\n{benchmark_text}",
    }
    texts[104] = f"{texts[32]}\nnew"
    tables = {
        "documents": corpus(
            spark, [*texts.items(), *make_edge_case_documents()]
        ).withColumn("n_chars", length("text").cast("long")),
        "labels": make_df(
            spark, "doc_id long, toxic int", [(n, int(n < 20)) for n in range(2, 90)]
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, benchmark_text), (None, None)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(str(tmp_path), name))

    docs, removed_by_stage = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        input_ids, output_ids = (
            {row.doc_id for row in df.select("doc_id").collect()}
            for df in (input_docs, docs)
        )
        removed_by_stage[name] = input_ids - output_ids
        if name != "packing":
            assert docs.dtypes == input_docs.dtypes
            assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert removed_by_stage == {
        "toxicity": set(range(20)),
        "line_dedup": {101},
        "jaccard_join": {102},
        "decontamination": {103},
        "packing": set(),
    }
    assert {row.doc_tokens for row in docs.filter("doc_id = 104").collect()} == {2}


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_packing_stage_sizes_shards_using_all_documents(spark, tmp_path):
    documents = corpus(spark, [(n, f"word{n:04d} " * 450) for n in range(4200)])
    documents.write.parquet(table_path(str(tmp_path), "documents"))
    chunks = corpus_pipeline.run(spark, str(tmp_path), ["packing"]).filter("start = 0")
    shard_sizes = chunks.groupBy(shiftright("sequence_id", 32)).count()
    assert [row["count"] for row in shard_sizes.collect()] == [1400] * 3


def test_running_document_filters_first_catches_matches_masked_by_line_dedup(
    spark, tmp_path
):
    rng = random.Random(2)
    lines = [prose(rng, 60) for _ in range(8)]
    question = prose(rng, 20)
    documents = [
        (1, "\n".join(lines)),
        (2, "\n".join([*lines[:5], *(f"{line} extended" for line in lines[5:])])),
        (3, f"{question}\n{prose(rng, 30)}"),
        (4, f"{question}\nthe answer is {prose(rng, 30)}"),
        (5, None),
    ]
    tables = {
        "documents": corpus(spark, documents),
        "labels": make_df(spark, "doc_id long, toxic int", [(1, 0)]),
        "benchmark": make_df(spark, "item_id long, text string", [(1, question)]),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(str(tmp_path), name))
    chunks = corpus_pipeline.run(
        spark, str(tmp_path), corpus_pipeline.DOCUMENT_FILTERS_FIRST_ORDER
    )
    assert {chunk.doc_id for chunk in chunks.collect()} == {1, 5}
