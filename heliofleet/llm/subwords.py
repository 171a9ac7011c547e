"""Subword tokenization with a pretrained tokenizer, caching token ids so each distinct word is tokenized once."""

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from heliofleet.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    ranges,
    take_lists,
    unpack_binary,
)
from heliofleet.llm.words import Words

REMEMBERED_BYTES = 64 << 20
STRINGS_PER_CALL = 1024
MARKS = ".,;:!?#$%&*"
# A tokenizer is considered whitespace-insensitive if it encodes this text the same way whole and word by word.
PROBE = " It's  a\ttest,\n\nof 12 3 words . "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


class LoadedTokenizer(NamedTuple):
    """A batch tokenize function, its vocabulary size, and its case and punctuation guarantees for alphabetic words."""

    tokenize: Callable[[list[str]], list[list[int]]]
    n_ids: int
    folds_case: bool
    parts_marks: bool


class SubwordTokenizer:
    """Wraps a ``tokenizers`` JSON file or a SentencePiece ``.model`` file. No special tokens are added.

    The file's contents are serialized with the object, so executors do not need the file. ``share`` the object so
    that each Python worker keeps its token id cache, up to ``REMEMBERED_BYTES``, across tasks.
    """

    def __init__(self, path: str):
        self._load = partial(
            _load_sentencepiece if path.endswith(".model") else _load_json,
            Path(path).read_bytes(),
        )
        self.size = self._load().n_ids
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, identical to tokenizing each full text directly."""
        if not self._ignores_white_space:
            return self._ask(texts)
        words = Words.split(texts)
        ids, offsets = take_lists(*self.spell(words.vocabulary), words.codes)
        return ids, offsets[words.offsets]

    def spell(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode single words. ``word``, ``Word`` and ``word.`` share a cache entry if the tokenizer allows it."""
        stems, suffixes = (
            part.dictionary_encode() for part in self._stems_and_marks(vocabulary)
        )
        cache_indices = self._remember(stems.dictionary)
        stem_ids, stem_offsets = take_lists(self._ids, self._offsets, cache_indices)
        # Prefix punctuation with a dummy letter so it is tokenized as it would be at the end of a word.
        prefix_ids, *encodings = self._tokenizer.tokenize(
            [f"a{suffix}" for suffix in ["", *suffixes.dictionary.to_pylist()]]
        )
        suffix_ids, suffix_offsets = _flatten(
            [encoding[len(prefix_ids) :] for encoding in encodings]
        )
        indices = np.column_stack(
            [stems.indices.to_numpy(), suffixes.indices.to_numpy() + len(cache_indices)]
        ).ravel()
        lookup = np.append(stem_ids, suffix_ids), np.append(
            stem_offsets, suffix_offsets[1:] + len(stem_ids)
        )
        ids, offsets = take_lists(*lookup, indices)
        return ids, offsets[::2]

    def _stems_and_marks(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split trailing ``MARKS`` from alphabetic stems that end in an ASCII letter. Other words are left whole."""
        stems = pc.ascii_rtrim(words, MARKS) if self._tokenizer.parts_marks else words
        data, offsets = unpack_binary(words, np.uint8)
        stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
        is_splittable = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False) & (
            data[stem_ends - 1] < 0x80
        )
        suffix_lengths = (offsets[1:] - stem_ends) * is_splittable
        suffixes = pack_binary(
            data[ranges(stem_ends, suffix_lengths)], lengths_to_offsets(suffix_lengths)
        ).view(pa.string())
        return (
            pc.if_else(
                is_splittable,
                pc.ascii_lower(stems) if self._tokenizer.folds_case else stems,
                words,
            ),
            suffixes,
        )

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any misses.

        When the cache is full, the newer half is evicted, because frequent words tend to be seen first.
        """
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > REMEMBERED_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        ids, offsets = self._ask(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _ask(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            strings.slice(start, STRINGS_PER_CALL)
            for start in range(0, len(strings), STRINGS_PER_CALL)
        )
        return _flatten(
            chain.from_iterable(
                self._tokenizer.tokenize(batch.to_numpy(False).tolist())
                for batch in batches
            )
        )

    @cached_property
    def _tokenizer(self) -> LoadedTokenizer:
        return self._load()

    @cached_property
    def _ignores_white_space(self) -> bool:
        full_text_ids, *per_word_ids = self._tokenizer.tokenize([PROBE, *PROBE.split()])
        return full_text_ids == list(chain.from_iterable(per_word_ids))


def _flatten(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)


def _load_json(definition: bytes) -> LoadedTokenizer:
    """Load a ``tokenizers`` JSON definition, single-threaded by default since Spark already runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    no_added_words = not any(
        f"a{content}".rstrip(MARKS).isalpha() for content in added_tokens
    )
    return LoadedTokenizer(
        lambda strings: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ],
        tokenizer.get_vocab_size(),
        no_added_words
        and bool(normalizer)
        and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase,
        no_added_words
        and bool(pre_tokenizer)
        and all(len(pre_tokenizer.pre_tokenize_str(f"a{mark}")) == 2 for mark in MARKS),
    )


def _load_sentencepiece(definition: bytes) -> LoadedTokenizer:
    tokenizer = SentencePieceProcessor(model_proto=definition)
    pieces = "\n".join(map(tokenizer.id_to_piece, range(len(tokenizer))))
    letter_punct_match = re.search(f"[A-Za-z][{re.escape(MARKS)}]", pieces)
    return LoadedTokenizer(
        lambda strings: tokenizer.encode(strings, num_threads=1),
        len(tokenizer),
        False,
        not letter_punct_match,
    )
