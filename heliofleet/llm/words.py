"""Whitespace tokenization, as Spark expressions and as array operations within a task.

A word is a run of characters other than ASCII whitespace. Tasks process texts in bounded-size chunks and handle each
distinct word once per chunk, which keeps the Python overhead low enough for full corpora.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from heliofleet.llm.arrays import lengths_to_offsets, unpack_binary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``CHUNK_BYTES``, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, which can reach 64 MB by default.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(2 * CHUNK_BYTES))


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def repartition_by_content(texts: DataFrame, partition_bytes: int) -> DataFrame:
    """Hash-partition on ``doc_id, text``, targeting ``partition_bytes`` of text each, and add the id as ``part``.

    The partition count comes from the actual text size, so the partitioning depends only on the rows, not on how they
    were stored or computed.
    """
    n_partitions = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // partition_bytes + 1
    partition_id = pmod(xxhash64("doc_id", "text"), lit(n_partitions)).cast("int")
    return texts.withColumn("part", partition_id).repartitionById(
        max(n_partitions, 2), "part"
    )


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized chunks with about ``max_bytes`` of ``column`` each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = unpack_binary(batch[column], np.uint8)
        target_offsets = np.linspace(
            0, offsets[-1], max(round(offsets[-1] / max_bytes), 1), endpoint=False
        )
        row_bounds = np.unique(
            [*np.searchsorted(offsets, target_offsets), batch.num_rows]
        )
        for start, stop in zip(row_bounds, row_bounds[1:]):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. ``starts`` and ``ends`` are each
    word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize an array of non-null texts."""
        data, starts, ends, offsets = find_word_bounds(texts)
        word_bytes = data[~is_space(data)]
        buffers = pa.py_buffer(
            lengths_to_offsets(ends - starts).astype(np.int32)
        ), pa.py_buffer(word_bytes)
        encoded = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def find_word_bounds(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the concatenated text bytes, each word's start and end byte offsets, and each text's word offset."""
    data, byte_offsets = unpack_binary(texts, np.uint8)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return data, starts, ends, np.searchsorted(starts, byte_offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the strings and each string's offset into them."""
    data, byte_offsets = unpack_binary(strings, np.uint8)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    return code_points, byte_offsets - np.searchsorted(
        continuation_indices, byte_offsets
    )
