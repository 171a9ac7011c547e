"""Tests for each corpus pipeline stage, including edge-case rows, and for end-to-end runs from an input directory."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from tokenizers import Tokenizer

import corpus_pipeline
from heliofleet.llm.queries import PACKING_TOKENIZER
from heliofleet.llm.subwords import get_tokenizer_path
from heliofleet.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_dicts,
    junk,
    prose,
    words,
)
from tests.support import table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (
            doc_id,
            prose(doc_id, 60 + doc_id),
            "en",
            ["a", "a", "a", "b", None][doc_id % 5],
        )
        for doc_id in range(90)
    ]
    clean_rows += [(90, prose(90, 20_000), None, "a"), (None, prose(91, 80), "en", "b")]
    duplicate_rows = [
        clean_rows[0],
        (100, clean_rows[1][1], "en", "b"),
        (101, f"{clean_rows[2][1]} more", "en", "b"),
    ]
    junk_rows = [(doc_id, junk(doc_id, 80), "en", "a") for doc_id in range(200, 230)]
    non_alpha_rows = [
        (doc_id, text, "en", "a")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS[:3], "12 345"], 300)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in [*range(60), *range(200, 220)]]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = input_df = documents(
        spark, clean_rows + duplicate_rows + junk_rows + non_alpha_rows
    )
    results = {}
    for name, stage in corpus_pipeline.FILTER_STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results[name] = collect_dicts(docs_df)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }
    id_counts["packing"] = Counter(
        row["doc_id"] for row in results["packing"] if not row["start"]
    )
    assert id_counts["language_id"] == Counter(
        row[0] for row in clean_rows + duplicate_rows + junk_rows
    )
    assert id_counts["quality_classifier"] == Counter(
        row[0] for row in clean_rows + duplicate_rows
    )
    assert id_counts["near_dedup"] == Counter(row[0] for row in clean_rows)
    assert {id_counts["mixing"][row[0]] for row in clean_rows if row[3] != "a"} == {3}
    assert {id_counts["mixing"][row[0]] for row in clean_rows if row[3] == "a"} == {
        0,
        1,
    }
    assert id_counts["packing"] == id_counts["mixing"]
    assert sum(row["length"] for row in results["packing"]) > sum(
        len(words(row["text"])) for row in results["mixing"]
    )


def test_pipeline_packs_only_high_quality_documents_and_cli_writes_token_ids(
    spark, small_fleet, tmp_path
):
    chunks_df = corpus_pipeline.run(spark, small_fleet)
    labelled_df = (
        chunks_df.select("doc_id")
        .distinct()
        .join(spark.read.parquet(f"{small_fleet}/labels.parquet"), "doc_id")
    )
    n_labelled, min_quality = labelled_df.agg(count("*"), F.min("quality")).first()
    assert n_labelled > 40 and min_quality == 1

    corpus_pipeline.main([small_fleet, f"{tmp_path}/sequences"])
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(spark.read.parquet(f"{tmp_path}/sequences"))
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(spark.read.parquet(f"{small_fleet}/documents.parquet"))
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    for chunk in collect_dicts(chunks_df):
        token_ids = [
            *tokenizer.encode(texts[chunk["doc_id"]], add_special_tokens=False).ids,
            1,
        ]
        actual = np.frombuffer(
            sequences[chunk["sequence_id"]], "<u4", chunk["length"], 4 * chunk["offset"]
        )
        assert actual.tolist() == token_ids[chunk["start"] :][: chunk["length"]]


def test_language_filter_keeps_configured_languages_and_skips_unlabelled_corpus(
    spark, caplog
):
    session = spark.newSession()
    input_df = documents(
        session, [(1, prose(1, 50), "en"), (2, prose(2, 50, "ка ри мо", "и"), "ru")]
    )
    session.conf.set(corpus_pipeline.LANGUAGES, "ru")
    assert [
        row["doc_id"]
        for row in collect_dicts(
            corpus_pipeline.filter_by_language(session, input_df, "")
        )
    ] == [2]
    with pytest.raises(ValueError, match="ru"):
        corpus_pipeline.filter_by_language(session, input_df.filter("doc_id = 1"), "")
    unlabelled_df = input_df.withColumn("lang", lit(None).cast("string"))
    assert (
        corpus_pipeline.filter_by_language(session, unlabelled_df, "").count() == 2
        and "No document" in caplog.text
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
