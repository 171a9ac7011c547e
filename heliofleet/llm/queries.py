"""Predefined corpus queries. Each takes a SparkSession and the folder containing the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    crc32,
    expr,
    length,
    sha2,
    size,
)

from heliofleet.llm.hard_negatives import mine_hard_negatives
from heliofleet.llm.html_extraction import extract_main_text
from heliofleet.llm.language_id import train_language_identifier
from heliofleet.llm.language_model import score_documents
from heliofleet.llm.manifest import build_manifest
from heliofleet.llm.mixing import cyclic_weights, plan_mix
from heliofleet.llm.near_duplicates import find_near_duplicates
from heliofleet.llm.packing import assemble_sequences, pack_documents
from heliofleet.llm.quality_classifier import train_quality_classifier
from heliofleet.llm.quality_rules import apply_quality_rules
from heliofleet.llm.sharding import build_shard_directory, text_bytes, write_shards
from heliofleet.llm.substring_dedup import remove_repeated_substrings
from heliofleet.llm.subwords import get_tokenizer_path
from heliofleet.llm.top_k import quantize, top_k
from heliofleet.llm.words import split_words
from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize, create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC-32 of its id cast to a string."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold_index


def piece_digests(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), capacity=2048, end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def padded_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return them with their token ids, ready for training."""
    return assemble_sequences(
        pack_documents(
            documents, get_tokenizer_path(PACKING_TOKENIZER), capacity=2048, end_id=1
        )
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return piece_digests(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 5-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), threshold=0.85
    ).drop("n_rows")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one third of the labels held out."""
    documents = read_table(spark, folder, "documents")
    is_held_out = in_fold(1, 3)
    classifier = train_quality_classifier(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and rule results. ``base_failed`` means too short or too repetitive."""
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbors by inner product for each embedding whose id is divisible by 100."""
    vectors = materialize(
        quantize(read_table(spark, folder, "embeddings"), scale=1024), "quantized"
    )
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken per document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    mix = plan_mix(
        read_table(spark, folder, "documents"),
        cyclic_weights,
        budget=1.0,
        max_repeats=3,
    )
    return mix.report().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards of at most 16 MiB of text, then read back each document with its shard metadata."""
    documents = read_table(spark, folder, "documents")
    directory = build_shard_directory(documents, max_bytes=16 << 20)
    written = write_shards(
        documents, directory, f"{create_scratch_folder(spark, 'shards')}/files"
    )
    assignments = written.select("doc_id", text_bytes().alias("n_bytes"), "shard_id")
    enriched = lookup_join(assignments, directory.shards, ["shard_id"], spread=None)
    return enriched.select("doc_id", "n_bytes", *directory.shards.columns)


def shard_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hash prefix and the actual document and byte counts of each shard written by ``document_shards``."""
    shards = document_shards(spark, folder).groupBy("shard_id", "oversized")
    shard_stats = shards.agg(
        count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes")
    )
    prefix = expr("substr(bin(shard_id), 2) AS hash_prefix")
    return shard_stats.select("shard_id", prefix, "n_documents", "n_bytes", "oversized")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and span count, holding out one fifth of the documents from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = in_fold(0, 5)
    identifier = train_language_identifier(documents.filter(~is_held_out))
    return documents.select("doc_id", identifier.identify().alias("found")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a word model and an attention model, with one seventh held out."""
    documents = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 7)
    scores = score_documents(
        documents, get_tokenizer_path(SCORING_TOKENIZER), training=~is_held_out
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's template boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 20 or more words that already occur earlier in the corpus."""
    return remove_repeated_substrings(read_table(spark, folder, "documents"), window=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words ``deduplicated_texts`` removes per document and a hash of the remaining words."""
    text_hash = sha2(array_join(split_words(col("text")), " "), 256).alias(
        "kept_sha256"
    )
    n_repeats = size("repeats").alias("n_repeats")
    return deduplicated_texts(spark, folder).select(
        "doc_id", "n_words", "n_removed", text_hash, n_repeats
    )


def manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's leaf in the corpus Merkle tree, with its inclusion proof."""
    return build_manifest(read_table(spark, folder, "documents"), fan_out=3).entries


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine 10 hard negatives for each of the top 5 positives of every embedding whose id is divisible by 100."""
    vectors = quantize(
        read_table(spark, folder, "embeddings"), scale=256, kept=["label"]
    )
    return mine_hard_negatives(vectors, expr("vec_id % 100 = 0"))


QUERIES = (
    main_texts,
    document_languages,
    quality_rules,
    quality_scores,
    near_duplicates,
    deduplicated_texts,
    repeated_passages,
    language_model_scores,
    nearest_vectors,
    hard_negatives,
    source_mix,
    document_shards,
    shard_listing,
    packed_sequences,
    manifest_entries,
)
