"""Tests for the built-in corpus queries on a realistic sample, against reference SQL or expected properties."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from heliofleet.llm import queries, queries_sql
from heliofleet.llm.__main__ import main
from heliofleet.llm.subwords import get_tokenizer_path
from tests.llm.corpus import collect_dicts, split_lowercase_words
from tests.support import assert_same_rows


def read_column_by_doc_id(data_dir: str, table_name: str, name: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=["doc_id", name])
            .to_pydict()
            .values()
        )
    )


def held_out(rows: list[dict], fold: int, n_folds: int) -> list[dict]:
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold)
        for row in rows
    )
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.quality_rules, queries_sql.QUALITY_RULES_SQL, "documents"),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL, "embeddings"),
        (queries.hard_negatives, queries_sql.HARD_NEGATIVES_SQL, "embeddings"),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL, "documents"),
    ],
    ids=["quality_rules", "nearest_vectors", "hard_negatives", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_fleet, query, statement, table):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_fleet}/{table}.parquet'"
        )
        assert_same_rows(
            query(spark, sample_fleet).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


def test_packed_sequence_checksums_match_token_ids(spark, sample_fleet):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    texts = read_column_by_doc_id(sample_fleet, "documents", "text")
    chunks = collect_dicts(queries.packed_sequences(spark, sample_fleet))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    assert all(
        chunk["ids_crc32"]
        == zlib.crc32(token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]])
        for chunk in chunks
    )
    n_tokens = sum(chunk["length"] for chunk in chunks)
    assert (
        n_tokens
        == sum(map(len, token_ids.values()))
        > 0.95 * 2048 * len({chunk["sequence_id"] for chunk in chunks})
    )


def test_quality_predictions_are_accurate_on_held_out_documents(spark, sample_fleet):
    labels = read_column_by_doc_id(sample_fleet, "labels", "quality")
    rows = held_out(collect_dicts(queries.quality_scores(spark, sample_fleet)), 1, 3)
    assert (
        np.mean(
            [
                row["predicted"] == labels[row["doc_id"]]
                for row in rows
                if row["doc_id"] in labels
            ]
        )
        > 0.97
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_fleet):
    languages = read_column_by_doc_id(sample_fleet, "documents", "lang")
    rows = held_out(
        collect_dicts(queries.document_languages(spark, sample_fleet)), 0, 5
    )
    assert (
        np.mean([row["lang_pred"] == languages[row["doc_id"]] for row in rows]) > 0.98
    )


def test_language_model_generalizes_and_beats_unigram_baseline(spark, sample_fleet):
    rows = collect_dicts(queries.language_model_scores(spark, sample_fleet))
    held_out_perplexity, overall_perplexity = (
        np.median([row["perplexity"] for row in subset])
        for subset in (held_out(rows, 2, 7), rows)
    )
    assert held_out_perplexity < 1.2 * overall_perplexity < 80

    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.SCORING_TOKENIZER)
    )
    texts = read_column_by_doc_id(sample_fleet, "documents", "text")
    counts = {True: Counter(), False: Counter()}
    for row in rows:
        encoded_words = tokenizer.encode(split_lowercase_words(texts[row["doc_id"]]))
        counts[row["held_out"]].update(
            [None, *(token_id for word in encoded_words for token_id in word)]
        )
    smoothed_total = counts[False].total() + 0.1 * (len(tokenizer) + 1)
    unigram_score = sum(
        n * np.log10((counts[False][token_id] + 0.1) / smoothed_total)
        for token_id, n in counts[True].items()
    )
    assert sum(row["score"] for row in rows if row["held_out"]) > 0.85 * unigram_score


def test_main_texts_extracts_article_blocks(spark, sample_fleet):
    expected = {}
    for page in pq.read_table(f"{sample_fleet}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = [
            " ".join(
                html.unescape(re.sub("<[^>]*>", "", block.replace("<br>", " "))).split()
            )
            for block in blocks
        ]
        expected[page["page_id"]] = "\n\n".join(filter(None, texts))
    assert {
        row["page_id"]: row["text"]
        for row in collect_dicts(queries.main_texts(spark, sample_fleet))
    } == expected


def test_shard_listing_totals_match_corpus(spark, small_fleet):
    texts = read_column_by_doc_id(small_fleet, "documents", "text")
    shards = collect_dicts(queries.shard_listing(spark, small_fleet))
    assert sum(shard["n_documents"] for shard in shards) == len(texts)
    assert sum(shard["n_bytes"] for shard in shards) == sum(
        len(text.encode()) for text in texts.values()
    )


@pytest.mark.parametrize(
    "name",
    [
        "source_mix",
        "document_shards",
        "near_duplicates",
        "main_texts",
        "manifest_entries",
    ],
)
def test_cli_writes_one_row_per_input_row(spark, small_fleet, tmp_path, name):
    main([name, small_fleet, f"{tmp_path}/out.parquet"])
    input_table = pq.read_table(
        f"{small_fleet}/{'pages' if name == 'main_texts' else 'documents'}.parquet"
    )
    assert sorted(pq.read_table(f"{tmp_path}/out.parquet")[0].to_pylist()) == sorted(
        input_table[0].to_pylist()
    )
