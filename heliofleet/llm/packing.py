"""Pack documents into training sequences using sum-of-squares online bin packing (Csirik et al., 2006).

``N[h]`` is the number of partially filled sequences holding ``h`` tokens. Each incoming document is assigned to the
fill level that minimizes the sum of ``N[h]**2``. This keeps a few sequences open at many levels, so most later
documents find an exact fit.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    struct,
    when,
)

from heliofleet.llm.arrays import (
    BatchIterator,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    ranges,
    share,
)
from heliofleet.llm.subwords import SubwordTokenizer
from heliofleet.llm.words import (
    limit_arrow_batch_size,
    iter_chunks,
    repartition_by_content,
    text_or_empty,
)

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
SEQUENCES_PER_STREAM = 1 << 36


class SumOfSquaresPacker:
    """Online bin packer that assigns items to fixed-capacity sequences, numbered from 0."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        self.levels = np.zeros(capacity + 1, np.int64)
        self._open_at: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of 1 to ``capacity`` tokens and return its sequence id and its offset in that sequence."""
        level = self._best_level(size)
        if level:
            sequence_id = self._open_at[level].pop()
            self.levels[level] -= 1
        else:
            sequence_id = self.n_sequences
            self.n_sequences += 1
        if level + size < self.capacity:
            self._open_at[level + size].append(sequence_id)
            self.levels[level + size] += 1
        return sequence_id, level

    def _best_level(self, size: int) -> int:
        """Return the fill level that minimizes the sum of squares, where level 0 opens a new sequence.

        Empty and full sequences are excluded from the sum. Ties go to the fullest sequence.
        """
        candidates = np.append(
            self.levels[: self.capacity - size + 1].nonzero()[0][::-1], 0
        )
        removal_delta = (1 - 2 * self.levels[candidates]) * (candidates > 0)
        insertion_delta = (1 + 2 * self.levels[candidates + size]) * (
            candidates + size < self.capacity
        )
        return int(candidates[(removal_delta + insertion_delta).argmin()])


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    stream_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize ``doc_id, text`` and pack it into sequences of at most ``capacity`` tokens, one row per piece.

    Each document is encoded as its token ids followed by ``end_id``. A document that fits in one sequence is never
    split; a longer one fills whole sequences and its remainder is packed. ``ids`` holds the piece as little-endian
    32-bit integers, ``start`` is its position in the document, and ``offset`` is its position in the sequence, which
    is filled contiguously from 0.

    Documents are hash-partitioned into streams of about ``stream_bytes`` of text. Each stream has its own packer and
    a fixed sort order, so the same rows produce the same sequences regardless of input order or partitioning. Only
    sequences still open at the end of a stream need padding, so the shortest texts are packed last to fill them.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and empty input returns no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    limit_arrow_batch_size(documents.sparkSession)
    shared_tokenizer = share(documents.sparkSession, SubwordTokenizer(tokenizer_path))

    def pack_partition(batches: BatchIterator) -> BatchIterator:
        packer = SumOfSquaresPacker(capacity)
        for chunk in iter_chunks(batches):
            token_ids, offsets = shared_tokenizer.value.encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
            starts = ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            sequence_ids, sequence_offsets = np.array(
                [packer.place(length) for length in lengths.tolist()]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": pack_binary(
                        token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                    ),
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": chunk["part"][0].as_py() * SEQUENCES_PER_STREAM
                    + sequence_ids,
                    "offset": sequence_offsets,
                }
            )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    partitioned = repartition_by_content(texts, stream_bytes)
    return partitioned.sortWithinPartitions(
        octet_length("text").desc(), "doc_id", "text"
    ).mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``sequence_id, n_tokens, doc_ids, offsets, ids`` rows, ready to write for training.

    Each sequence is padded to ``capacity`` unless its length is a power of two. ``offsets`` holds the start of each
    document, for building attention masks.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        rpad(
            token_ids,
            (4 * padded_length).cast("int"),
            lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )
