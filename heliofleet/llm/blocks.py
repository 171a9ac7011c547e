"""Pre-tokenized corpus storage for jobs that make several passes over the data.

Each row is a block of documents: a vocabulary with hashes, training counts and subword ids, plus the texts
dictionary-encoded against it. Corpus statistics then shuffle one entry per block and word instead of one per token.
"""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from heliofleet.llm.arrays import BatchIterator, pack_binary, share, take_lists
from heliofleet.llm.subwords import SubwordTokenizer
from heliofleet.llm.words import (
    Words,
    limit_arrow_batch_size,
    repartition_by_content,
    hash_strings,
    text_or_empty,
)
from heliofleet.workspace import materialize

BLOCK_BYTES = 8 << 20
ARRAYS = {
    "training": np.bool,
    "word_offsets": np.int32,
    "codes": np.int32,
    "hashes": np.uint64,
    "counts": np.int32,
    "spellings": np.int32,
    "spelling_lengths": np.int32,
}
# Rows are megabytes in size, so write one per Parquet row group to let filter pushdown skip them.
LARGE_ROWS = {
    "parquet.block.size": "1024",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def encode_blocks(
    documents: DataFrame, training: Column, subwords: SubwordTokenizer
) -> DataFrame:
    """Materialize ``doc_id, text`` as blocks of ASCII-lowercased text, each with its vocabulary sorted by hash.

    Documents are hash-partitioned by ``part``, and each partition is one block unless duplicates make it oversized.
    The blocks therefore depend only on the input rows, not on their order or partitioning.
    """
    limit_arrow_batch_size(documents.sparkSession)
    shared_tokenizer = share(documents.sparkSession, subwords)

    def encode(batches: BatchIterator) -> BatchIterator:
        for chunk in _coalesce_batches(batches, 3 * BLOCK_BYTES // 2):
            words = Words.split(pc.ascii_lower(chunk["text"]))
            hashes = hash_strings(words.vocabulary)
            order = np.argsort(hashes)
            inverse_order = np.empty(len(order), np.int32)
            inverse_order[order] = np.arange(len(order))
            codes = inverse_order[words.codes]
            training_mask = chunk["training"].to_numpy(zero_copy_only=False)
            subword_ids, subword_offsets = shared_tokenizer.value.spell(
                words.vocabulary.take(order)
            )
            arrays = {
                "training": training_mask,
                "word_offsets": words.offsets,
                "codes": codes,
                "hashes": hashes[order],
                "counts": np.bincount(
                    codes[np.repeat(training_mask, words.counts)], minlength=len(order)
                ),
                "spellings": subword_ids,
                "spelling_lengths": np.diff(subword_offsets),
            }
            yield pa.record_batch(
                {
                    "part": chunk["part"][:1],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, chunk.num_rows], chunk["doc_id"]
                    ),
                    "n_distinct": [len(order)],
                    "n_training_texts": [training_mask.sum()],
                    "n_training_words": [arrays["counts"].sum()],
                    **{
                        name: pack_binary(arrays[name].astype(dtype, copy=False)[None])
                        for name, dtype in ARRAYS.items()
                    },
                }
            )

    is_training = coalesce(training, lit(False)).alias("training")
    texts = documents.select(col("doc_id").cast("long"), text_or_empty(), is_training)
    partitioned = repartition_by_content(texts, BLOCK_BYTES).sortWithinPartitions(
        "doc_id", "text", "training"
    )
    schema = "part int, doc_ids array<long>, n_distinct long, n_training_texts long, n_training_words long"
    blocks = partitioned.mapInArrow(
        encode, ", ".join([schema, *[f"{name} binary" for name in ARRAYS]])
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()),
        "blocks",
        LARGE_ROWS,
        ["part"],
    )


def _coalesce_batches(batches: BatchIterator, target_bytes: int) -> BatchIterator:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= target_bytes:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)
    pa.default_memory_pool().release_unused()


def read_blocks(batches: BatchIterator) -> Iterator[SimpleNamespace]:
    """Yield each row as a namespace of its selected columns, with ``ARRAYS`` columns decoded to NumPy arrays."""
    for batch in batches:
        for row in range(batch.num_rows):
            fields = {name: batch[name][row] for name in batch.schema.names}
            arrays = {
                name: np.frombuffer(fields[name].as_buffer(), ARRAYS[name])
                for name in fields.keys() & ARRAYS
            }
            yield SimpleNamespace(**fields | arrays)


def get_subword_ids(block: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated subword ids of a block's texts, and the offsets of each text."""
    ids, offsets = take_lists(
        block.spellings, np.append(0, block.spelling_lengths.cumsum()), block.codes
    )
    return ids, offsets[block.word_offsets]
