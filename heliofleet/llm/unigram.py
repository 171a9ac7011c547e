"""Unigram model with add-one (Laplace) smoothing, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it is never collected on one node. Each block's word counts are shuffled by
word hash range and aggregated, and the corpus-wide counts of those words are joined back to the block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_list,
    explode,
    lit,
    struct,
)

from heliofleet.llm.arrays import BatchIterator, pack_binary, sums, unpack_binary
from heliofleet.llm.blocks import read_blocks
from heliofleet.llm.words import iter_chunks
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.workspace import materialize

ENTRIES_PER_TASK = 1 << 20
RANGES_PER_TASK = 8
MIN_TASKS = 2


def compute_unigram_scores(blocks: DataFrame) -> DataFrame:
    """Return ``block, train_tokens`` and the arrays ``n_tokens, n_known, base_score``, with one element per document.

    A document's tokens are its words plus one end-of-text token. Its score is the sum of
    ``log10((c + 1) / (N + V + 1))`` over its tokens, where ``c`` is the token's training count, ``N`` is the total
    number of training tokens and ``V`` is the vocabulary size.
    """
    totals = blocks.agg(
        F.sum("n_distinct"), F.sum("n_training_texts"), F.sum("n_training_words")
    ).first()
    n_entries, n_end_tokens, n_words = (total or 0 for total in totals)
    corpus_counts = materialize(
        _compute_corpus_counts(blocks, max(n_entries // ENTRIES_PER_TASK, MIN_TASKS)),
        "word-counts",
    )
    vocab_size = (corpus_counts.agg(F.sum("n_owned")).first()[0] or 0) + (
        n_end_tokens > 0
    )
    log_total = math.log10(n_words + n_end_tokens + vocab_size + 1)

    def score_blocks(batches: BatchIterator) -> BatchIterator:
        for block in read_blocks(batches):
            counts, _ = unpack_binary(block.totals.values, np.int64)
            n_tokens = np.diff(block.word_offsets).astype(np.int64) + 1
            log_count_sums = sums(
                np.log10(counts + 1)[block.codes], block.word_offsets
            ) + math.log10(n_end_tokens + 1)
            yield pa.record_batch(
                {
                    "block": [block.block],
                    "n_tokens": [n_tokens],
                    "n_known": [
                        sums((counts > 0)[block.codes], block.word_offsets, np.int64)
                        + (n_end_tokens > 0)
                    ],
                    "base_score": [log_count_sums - n_tokens * log_total],
                }
            )

    sorted_totals = array_sort(collect_list(struct("hash_range", "totals")))[
        "totals"
    ].alias("totals")
    texts = blocks.select("block", "word_offsets", "codes")
    with_counts = sort_merge_join(
        texts, corpus_counts.groupBy("block").agg(sorted_totals), ["block"], "left"
    )
    with_counts = with_counts.withColumn("totals", coalesce("totals", array()))
    schema = "block long, n_tokens array<long>, n_known array<long>, base_score array<double>"
    return with_counts.mapInArrow(score_blocks, schema).withColumn(
        "train_tokens", lit(n_words + n_end_tokens).cast("long")
    )


def _compute_corpus_counts(blocks: DataFrame, n_tasks: int) -> DataFrame:
    """Return ``block, hash_range, totals, n_owned``, where ``n_owned`` sums to the number of distinct training words.

    Each task reads its rows twice, first to aggregate counts and then to look them up, so it holds only its own
    partition's distinct words in memory.
    """
    range_width = np.uint64(2**64 // (n_tasks * RANGES_PER_TASK))

    def split_by_hash_range(batches: BatchIterator) -> BatchIterator:
        for block in read_blocks(batches):
            hash_ranges, range_starts = np.unique(
                (block.hashes // range_width).astype(np.int64), return_index=True
            )
            offsets = np.append(range_starts, len(block.hashes))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block.block, len(range_starts)),
                    "hash_range": hash_ranges,
                    "hashes": pack_binary(block.hashes, offsets),
                    "counts": pack_binary(block.counts, offsets),
                }
            )

    def aggregate_and_look_up(batches: BatchIterator) -> BatchIterator:
        vocab = np.empty(0, np.uint64)
        totals = np.empty(0, np.int64)
        n_reported = 0
        for chunk in iter_chunks(batches, "hashes"):
            n_count_rows = chunk["asking"].false_count
            count_rows = chunk.slice(0, n_count_rows)
            lookup_rows = chunk.slice(n_count_rows)
            if count_rows.num_rows:
                vocab, inverse = np.unique(
                    np.append(vocab, unpack_binary(count_rows["hashes"], np.uint64)[0]),
                    False,
                    True,
                )
                counts = np.append(
                    totals, unpack_binary(count_rows["counts"], np.int32)[0]
                )
                totals = np.zeros(len(vocab), int)
                np.add.at(totals, inverse, counts)
            if lookup_rows.num_rows:
                hashes, offsets = unpack_binary(lookup_rows["hashes"], np.uint64)
                n_owned = np.zeros(lookup_rows.num_rows, np.int64)
                n_owned[0], n_reported = np.count_nonzero(
                    totals
                ) - n_reported, np.count_nonzero(totals)
                result_columns = {
                    "totals": pack_binary(
                        totals[np.searchsorted(vocab, hashes)], offsets
                    ),
                    "n_owned": n_owned,
                }
                yield pa.record_batch(
                    {
                        "block": lookup_rows["block"],
                        "hash_range": lookup_rows["hash_range"],
                        **result_columns,
                    }
                )

    entries = blocks.select("block", "hashes", "counts")
    range_counts = entries.mapInArrow(
        split_by_hash_range, "block long, hash_range long, hashes binary, counts binary"
    )
    two_pass_rows = range_counts.repartition(n_tasks, "hash_range").withColumn(
        "asking", explode(lit([False, True]))
    )
    schema = "block long, hash_range long, totals binary, n_owned long"
    return two_pass_rows.sortWithinPartitions("asking").mapInArrow(
        aggregate_and_look_up, schema
    )
