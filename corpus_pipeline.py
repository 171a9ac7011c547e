"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is materialized as
Parquet and read back to truncate lineage between stages. Every stage except the last preserves its input columns.
All stages return empty output for empty input, process texts without truncation, and are independent of row order.

``python corpus_pipeline.py <folder> <output>`` writes the padded sequences for training.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heliofleet.llm.language_id import filter_languages, train_language_identifier
from heliofleet.llm.mixing import cyclic_weights, plan_mix
from heliofleet.llm.near_duplicates import drop_near_duplicates
from heliofleet.llm.quality_classifier import (
    filter_by_quality_score,
    train_quality_classifier,
)
from heliofleet.llm.queries import padded_sequences, piece_digests, read_table
from heliofleet.session import build_session
from heliofleet.workspace import materialize_and_clean_up, scratch_scope

log = logging.getLogger(__name__)

# Spark config key for the comma-separated list of target languages.
LANGUAGES = "spark.heliofleet.languages"


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents detected as one of the configured ``LANGUAGES`` (default: any language in the corpus).

    A document's own ``lang`` may be null. Texts are dropped if they are null, contain no letters, or have no target
    language with a share of at least 50%. If there are no ``lang`` labels to train on, log a warning and keep all rows.
    """
    identifier = train_language_identifier(docs)
    if not identifier.languages:
        log.warning(
            "No document has a language to learn from, so none is rejected for its language"
        )
        return docs
    target_languages = spark.conf.get(LANGUAGES, "").replace(",", " ").split()
    if unknown := sorted(set(target_languages) - set(identifier.languages)):
        raise ValueError(
            f"No document is labelled with these languages: {', '.join(unknown)}"
        )
    return filter_languages(docs, identifier, target_languages or None)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a predicted quality probability of at least 0.5, or all documents if none is labelled."""
    return filter_by_quality_score(
        docs, train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ``doc_id`` from each cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match cyclic source weights of 1, 2 and 3, with at most three copies of each.

    The total word count is preserved, and null is treated as a separate source.
    """
    return plan_mix(docs, cyclic_weights, budget=1.0, max_repeats=3).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, including every copy of an upsampled document."""
    return piece_digests(docs)


FILTER_STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("near_dedup", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return materialize_and_clean_up(
        spark, partial(_apply, FILTER_STAGES, spark, sf_dir), "pipeline"
    )


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Like ``run``, but write the packed sequences and their IDs to a new Parquet table instead of returning digests."""
    with scratch_scope(spark):
        padded_sequences(_apply(FILTER_STAGES[:-1], spark, sf_dir)).write.parquet(
            output_path
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Filter, deduplicate and mix a corpus, and write it as padded training sequences."""
    parser = argparse.ArgumentParser("corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--languages",
        nargs="+",
        help="the languages to keep; by default all of the corpus's",
    )
    args = parser.parse_args(argv)
    spark = build_session(
        settings={LANGUAGES: ",".join(args.languages)} if args.languages else None
    )
    write_sequences(spark, args.folder, args.output)


def _apply(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


if __name__ == "__main__":
    main()
