"""Document scoring with a causal self-attention model trained on the corpus itself.

Training runs one epoch of local SGD: in each round, every block trains its own replica of the model, and the replicas
are averaged. Blocks and rounds depend only on the documents and a ``TrainingSchedule``, so the model is reproducible
on any cluster. Each round is one Spark job, so failed tasks are simply retried.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit

from heliofleet.llm.arrays import BatchIterator, share, sum_over_partitions, sums
from heliofleet.llm.attention import Architecture, AttentionModel
from heliofleet.llm.blocks import encode_blocks, read_blocks, get_subword_ids
from heliofleet.llm.subwords import SubwordTokenizer
from heliofleet.llm.unigram import compute_unigram_scores
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.workspace import materialize_and_clean_up, releasing_shuffles

LEARNING_RATE = 1.0
# Minibatches start small so that even a small corpus gets many updates, then grow to the most efficient size for NumPy.
FIRST_STEP_WINDOWS = 16
STEP_WINDOWS = 4096
STEP_SHARE = 0.005
ENCODED_TEXT_COLUMNS = ["word_offsets", "codes", "spellings", "spelling_lengths"]


@dataclass(frozen=True)
class TrainingSchedule:
    """Controls the number of blocks in each training round.

    Rounds start at one block and double up to ``copies`` blocks. Later rounds read a ``growth`` fraction of the blocks
    processed so far. Small rounds are more sample-efficient, while large ones improve cluster utilization. With the
    defaults, 1 GB takes about 20 rounds, and each tenfold increase adds about 40 more.
    """

    copies: int = 6
    growth: float = 1 / 16

    def rounds(self, n_blocks: int) -> Iterator[range]:
        """Yield the range of block indices for each round."""
        n_scheduled = 0
        while n_scheduled < n_blocks:
            round_size = max(
                min(n_scheduled, self.copies), int(self.growth * n_scheduled), 1
            )
            yield range(
                n_scheduled, n_scheduled := min(n_scheduled + round_size, n_blocks)
            )


def score_documents(
    documents: DataFrame,
    tokenizer_path: str,
    training: Column | None = None,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
    seed: int = 0,
) -> DataFrame:
    """Train on the ``doc_id, text`` rows matching the ``training`` predicate (default: all), then score every row.

    Texts are split into words, with ASCII letters lowercased. ``score`` is the model's log10 probability of a text's
    ``n_subwords`` token ids, including the end-of-text token, and ``perplexity`` is the per-token perplexity.
    ``n_tokens, n_known, train_tokens`` and ``base_score`` come from an add-one smoothed word unigram model fitted on
    the same training rows.

    Null or empty text is scored as just the end-of-text token, and long text is scored in full, one window at a time.
    Duplicate rows and rows with a null ``doc_id`` are counted and scored normally. A null ``training`` value is treated
    as false, and the model stays untrained if no rows match. Other columns are ignored, and empty input returns no
    rows. Scores are independent of row order and partitioning, up to floating-point rounding.
    """

    def train_and_score() -> DataFrame:
        tokenizer = SubwordTokenizer(tokenizer_path)
        with releasing_shuffles(documents.sparkSession):
            blocks = encode_blocks(
                documents, lit(True) if training is None else training, tokenizer
            )
        model = train_model(blocks, tokenizer.size, architecture, schedule, seed)
        scored_df = sort_merge_join(
            score_blocks(blocks, model), compute_unigram_scores(blocks), ["block"]
        )
        document_scores = arrays_zip(
            "doc_id", "n_tokens", "n_known", "base_score", "score", "n_subwords"
        )
        return scored_df.select("train_tokens", inline(document_scores)).select(
            *"doc_id n_tokens n_known train_tokens base_score score n_subwords".split(),
            F.pow(10, -col("score") / col("n_subwords")).alias("perplexity"),
        )

    return materialize_and_clean_up(documents.sparkSession, train_and_score, "scores")


def train_model(
    blocks: DataFrame,
    vocab_size: int,
    architecture: Architecture,
    schedule: TrainingSchedule = TrainingSchedule(),
    seed: int = 0,
) -> AttentionModel:
    """Build the model's output tree from the training token counts, then train for one epoch."""

    def count_tokens(batches: BatchIterator) -> np.ndarray:
        counts = np.zeros(vocab_size + 1)
        for block in read_blocks(batches):
            counts += np.bincount(
                block.spellings,
                np.repeat(block.counts, block.spelling_lengths),
                vocab_size + 1,
            )
            counts[-1] += block.training.sum()
        return counts

    subwords_df = blocks.select("training", "counts", "spellings", "spelling_lengths")
    model = AttentionModel(
        sum_over_partitions(subwords_df, count_tokens, vocab_size + 1),
        architecture,
        seed,
    )
    n_windows_seen = 0
    for part_range in schedule.rounds(
        blocks.selectExpr("coalesce(max(part) + 1, 0)").first()[0]
    ):
        n_windows_seen += _train_round(
            model,
            blocks.filter(col("part").between(part_range[0], part_range[-1])),
            n_windows_seen,
            seed,
        )
    return model


def score_blocks(blocks: DataFrame, model: AttentionModel) -> DataFrame:
    """Return one row per ``block``, with arrays ``doc_id, score, n_subwords`` holding one element per document."""
    broadcast_model = share(blocks.sparkSession, model)

    def score_partition(batches: BatchIterator) -> BatchIterator:
        for block in read_blocks(batches):
            token_ids, offsets = get_subword_ids(block)
            windows, window_offsets = broadcast_model.value.windows(token_ids, offsets)
            minibatches = np.split(
                windows, range(STEP_WINDOWS, len(windows), STEP_WINDOWS)
            )
            log_probs = np.concatenate(
                [
                    broadcast_model.value.log_probabilities(minibatch)
                    for minibatch in minibatches
                ]
            )
            yield pa.record_batch(
                {
                    "block": [block.block],
                    "doc_id": pa.array([block.doc_ids.values], pa.list_(pa.int64())),
                    "score": [
                        sums(log_probs.ravel(), window_offsets * log_probs.shape[1])
                        / math.log(10)
                    ],
                    "n_subwords": [np.diff(offsets) + 1],
                }
            )

    schema = (
        "block long, doc_id array<long>, score array<double>, n_subwords array<long>"
    )
    return blocks.select("block", "doc_ids", *ENCODED_TEXT_COLUMNS).mapInArrow(
        score_partition, schema
    )


def _train_round(
    model: AttentionModel, blocks: DataFrame, n_prior_windows: int, seed: int
) -> int:
    """Apply the mean of the per-block updates in place, weighted by window count. Return the total window count."""

    def train_partition(batches: BatchIterator) -> np.ndarray:
        weighted_sum = np.zeros(0)
        for block in read_blocks(batches):
            local_model = copy.deepcopy(broadcast_model.value)
            n_windows_seen = 0
            windows, window_offsets = local_model.windows(*get_subword_ids(block))
            train_indices = np.random.default_rng(seed).permutation(
                np.flatnonzero(np.repeat(block.training, np.diff(window_offsets)))
            )
            while n_windows_seen < len(train_indices):
                batch_size = min(
                    FIRST_STEP_WINDOWS
                    + int(STEP_SHARE * (n_prior_windows + n_windows_seen)),
                    STEP_WINDOWS,
                )
                local_model.learn(
                    windows[
                        train_indices[n_windows_seen : n_windows_seen + batch_size]
                    ],
                    LEARNING_RATE,
                )
                n_windows_seen += batch_size
            deltas = [
                (local_model.weights - broadcast_model.value.weights).ravel(),
                local_model.squares - broadcast_model.value.squares,
                [1],
            ]
            weighted_sum = len(train_indices) * np.concatenate(deltas) + (
                weighted_sum if weighted_sum.size else 0
            )
        return weighted_sum

    broadcast_model = share(blocks.sparkSession, model)
    encoded_df = blocks.select("training", *ENCODED_TEXT_COLUMNS)
    weighted_sum = sum_over_partitions(
        encoded_df, train_partition, model.weights.size + model.squares.size + 1
    )
    broadcast_model.destroy()
    mean_delta = weighted_sum[:-1] / max(weighted_sum[-1], 1)
    model.weights += mean_delta[: model.weights.size].reshape(model.weights.shape)
    model.squares += mean_delta[model.weights.size :]
    return int(weighted_sum[-1])
