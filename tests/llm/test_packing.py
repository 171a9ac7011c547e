"""Tests that sequence packing preserves all token IDs, follows the sum-of-squares heuristic and keeps padding low."""

import random
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from heliofleet.llm import subwords
from heliofleet.llm.arrays import share
from heliofleet.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from heliofleet.llm.subwords import SubwordTokenizer, get_tokenizer_path
from heliofleet.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_dicts, prose

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            prose(0, 30_000),
            *[prose(seed, seed % 37) for seed in range(200)],
        ]
    ),
    (3, "one"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("word_bpe_49k.json")


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_BYTES", 2000)
    encoder = SubwordTokenizer(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = st.sampled_from(
        [*"aAsStT'.,!<|> \n1é", "<|endoftext|>", "<|ENDOFTEXT|>", "ll", "́"]
    )
    texts = st.one_of(
        st.text(),
        st.sampled_from(EDGE_CASE_TEXTS[1:]),
        st.lists(fragments).map("".join),
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(texts, max_size=6))
    def assert_matches_reference(batch: list[str]) -> None:
        ids, offsets = encoder.encode(pa.array(["sliced off", *batch])[1:])
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]

    assert_matches_reference()


def test_word_encoding_matches_sentencepiece():
    path = get_tokenizer_path("piece_bpe_32k.model")
    encoder = SubwordTokenizer(path)
    tokenizer = SentencePieceProcessor(model_file=path)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.text("atTé1.,!#)'", min_size=1, max_size=6), unique=True))
    def assert_matches_reference(words: list[str]) -> None:
        ids, offsets = encoder.spell(pa.array(words, pa.string()))
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == tokenizer.encode(words)

    assert_matches_reference()


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimises_sum_of_squares(sizes):
    def sum_of_squares(loads: list[int]) -> int:
        return sum(
            count**2 for level, count in Counter(loads).items() if 0 < level < 12
        )

    packer = SumOfSquaresPacker(12)
    loads = [0] * len(sizes)
    for size in sizes:
        candidates = [
            [*loads[:i], load + size, *loads[i + 1 :]]
            for i, load in enumerate(loads)
            if load + size <= 12
        ]
        sequence_id, offset = packer.place(size)
        assert offset == loads[sequence_id] <= 12 - size
        loads[sequence_id] += size
        assert sum_of_squares(loads) == min(map(sum_of_squares, candidates))


def test_padding_is_under_one_percent_for_long_stream():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(256)
    sizes = [rng.randint(1, 200) for _ in range(20_000)]
    for size in sizes:
        packer.place(size)
    assert sum(sizes) > 0.99 * 256 * packer.n_sequences


def test_packs_each_token_exactly_once_without_gaps(spark, path):
    packed_df = pack_documents(
        documents(spark, ROWS), path, capacity=100, stream_bytes=50_000
    )
    chunks = collect_dicts(packed_df)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), start, *ids[start : start + 100])
            for start in range(0, len(ids), 100)
        )
    assert (
        Counter(
            (
                chunk["doc_id"],
                chunk["doc_tokens"],
                chunk["start"],
                *unpack_token_ids(chunk["ids"]),
            )
            for chunk in chunks
        )
        == expected
    )

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert (
            chunk["offset"]
            == len(sequences[chunk["sequence_id"]])
            <= 100 - chunk["length"]
        )
        sequences[chunk["sequence_id"]] += unpack_token_ids(chunk["ids"])
    assert len({sequence_id >> 36 for sequence_id in sequences}) > 1
    for sequence in collect_dicts(
        assemble_sequences(packed_df, capacity=100, pad_id=7)
    ):
        ids = sequences.pop(sequence["sequence_id"])
        assert unpack_token_ids(sequence["ids"]) == ids + [7] * (
            0 if len(ids).bit_count() == 1 else 100 - len(ids)
        )
    assert not sequences


def test_packing_is_independent_of_row_order_and_partitioning(spark, path):
    input_df = documents(spark, ROWS)
    repartitioned_df = documents(spark, ROWS[::-1]).repartition(3)
    assert collect_dicts(pack_documents(input_df, path)) == collect_dicts(
        pack_documents(repartitioned_df, path)
    )


def test_joined_input_packs_identically_to_materialized_copy(spark, path):
    joined_df = documents(spark, ROWS).join(
        spark.range(10_000).toDF("doc_id"), "doc_id", "left"
    )
    actual, expected = (
        collect_dicts(pack_documents(df, path, stream_bytes=50_000))
        for df in (joined_df, materialize(joined_df))
    )
    assert actual == expected


def test_empty_input_returns_no_sequences(spark, path):
    assert (
        collect_dicts(assemble_sequences(pack_documents(documents(spark, []), path)))
        == []
    )


def test_broadcast_tokenizer_unpickles_without_package_installed(spark, path, tmp_path):
    broadcast = share(spark, SubwordTokenizer(path))
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['a']))[0][0])"
    with open(broadcast._path, "rb") as pickle_file:
        result = subprocess.run(
            [sys.executable, "-I", "-c", script],
            stdin=pickle_file,
            cwd=tmp_path,
            capture_output=True,
        )
    assert [int(result.stdout)] == Tokenizer.from_file(path).encode("a").ids
