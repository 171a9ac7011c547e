"""Exact substring deduplication for repeated passages such as licenses, quotations and copied paragraphs.

Near-duplicate removal operates on whole documents. This module keeps the first occurrence of each long word sequence
and removes later occurrences wherever they appear, so the rest of each document remains available for training.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from heliofleet.llm.arrays import (
    BatchIterator,
    ranges_to_mask,
    lengths_to_offsets,
    pack_binary,
    sums,
    find_true_runs,
    unpack_binary,
)
from heliofleet.llm.passages import DOCUMENT_KEYS, find_candidate_passages
from heliofleet.llm.suffix_trees import later_windows
from heliofleet.llm.words import (
    limit_arrow_batch_size,
    iter_chunks,
    text_or_empty,
    find_word_bounds,
)
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.workspace import (
    materialize_and_clean_up,
    materialize,
    releasing_shuffles,
)

RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, length: long>>, text string"
MAX_DOC_ID = 2**63 - 1
# Suffixes are compressed in the shuffle, so a wave twice the corpus size uses less disk than the corpus text.
WAVE_CORPORA, MIN_GROUPS_PER_WAVE = 2, 64


def remove_repeated_substrings(
    documents: DataFrame, window: int = 20, group_bytes: int = 16 << 20
) -> DataFrame:
    """Remove from ``doc_id, text`` every sequence of ``window`` consecutive words that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or starts earlier in the same text. Words are compared exactly,
    ignoring the whitespace between them, and duplicates are detected on the original input. Each output row has
    ``n_words, n_removed``, the maximal removed spans in ``repeats`` (``start`` and ``length`` in words), and the
    remaining ``text`` with its formatting preserved. Each task builds a suffix tree from about ``group_bytes`` of
    suffixes; this setting does not affect the result.

    Null text is treated as empty, text shorter than the window is unchanged, and very long text is searched in full.
    Null ids sort last, and different texts with the same id are ordered by hash. Duplicate rows count as one document,
    and each receives its result. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    texts = texts.withColumns(
        {
            "doc_key": coalesce("doc_id", lit(MAX_DOC_ID)),
            "text_key": xxhash64(*texts.columns),
        }
    )

    def find_duplicate_windows() -> DataFrame:
        corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        passages = materialize(
            find_candidate_passages(texts.drop("doc_id"), window), "passages"
        )
        wave_bytes = max(WAVE_CORPORA * corpus_bytes, MIN_GROUPS_PER_WAVE * group_bytes)
        duplicates = later_windows(passages, window, group_bytes, wave_bytes)
        return duplicates.groupBy(DOCUMENT_KEYS).agg(
            collect_set(struct("start", "n_windows", "is_first")).alias("later")
        )

    with releasing_shuffles(spark):
        duplicates = materialize_and_clean_up(
            spark, find_duplicate_windows, "later-windows"
        )
    return sort_merge_join(texts, duplicates, DOCUMENT_KEYS, "left").mapInArrow(
        partial(_remove_repeated_spans, window=window), RESULT_SCHEMA
    )


def _remove_repeated_spans(batches: BatchIterator, window: int) -> BatchIterator:
    """Remove each repeated span along with its trailing whitespace."""
    for chunk in iter_chunks(batches):
        (data, word_starts, _, offsets), byte_offsets = (
            find_word_bounds(chunk["text"]),
            unpack_binary(chunk["text"], np.uint8)[1],
        )
        starts, n_windows, is_first = (
            field.to_numpy(False) for field in chunk["later"].flatten().flatten()
        )
        starts = starts + np.repeat(
            offsets[:-1], pc.list_value_length(chunk["later"]).fill_null(0).to_numpy()
        )
        is_duplicate = ranges_to_mask(starts, starts + n_windows, len(word_starts))
        is_duplicate[starts[is_first]] = False
        _, starts, ends = find_true_runs(is_duplicate, offsets)
        doc_indices, starts, ends = find_true_runs(
            ranges_to_mask(starts, ends + window - 1, len(word_starts)), offsets
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        repeats = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - starts], ["start", "length"]
        )

        byte_starts = word_starts[starts]
        byte_ends = np.minimum(
            np.append(word_starts, len(data))[ends], byte_offsets[doc_indices + 1]
        )
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(data),
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": sums(ends - starts, span_offsets, np.int64),
                "repeats": pa.ListArray.from_arrays(span_offsets, repeats),
                "text": pack_binary(
                    retained_bytes,
                    byte_offsets
                    - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
                ).view(pa.string()),
            }
        )
