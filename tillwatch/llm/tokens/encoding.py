"""Encode texts with a tokenizer file, caching the token ids of each distinct word."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillwatch.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    from_binary,
    split_words,
    to_binary,
)
from tillwatch.llm.tokens.stems import WORD_END, supports_stem_splitting, split_stems

_EncodeFn = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]

_WORD_CACHE_SIZE = 800_000
_WORDS_PER_CALL = 256
_SEPARATOR = " ~ "
_PROBE_TEXT = " It's  a probe:\n\n12 wörds,\tor so.\r\nEnd\x0bof\x0cit "


class Encoder:
    """An encoder backed by a `tokenizers` JSON file, read on the driver and parsed on executors.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words'
    ids. Each Python worker then keeps a bounded cache of ids per word, which is several times
    faster than encoding whole texts and gives the same result. Where the tokenizer allows it, words
    that differ only in case or trailing punctuation share a cache entry. Tokenizers that preserve
    whitespace fall back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_bytes()
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        self._state = spark.sparkContext.broadcast(
            {"json": tokenizer_json, "words": {b"": b""}}
        )

    @property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer().get_vocab().values()) + 1

    def encode(
        self,
        texts: pa.Array,
        end_id: int | None = None,
        words: TokenizedTexts | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, appending `end_id` to each text if given.

        Pass `words` to avoid splitting texts that have already been split.
        """
        if self._loaded()["by_word"]:
            words = words or split_words(texts)
            encoded = self._encode_vocabulary(words.vocabulary).take(words.codes)
            ids, word_offsets = from_binary(encoded, "<u4")
            offsets = word_offsets[words.bounds]
        else:
            ids, lengths = _encode_each(
                self._tokenizer(), texts.fill_null("").to_pylist()
            )
            offsets = lengths_to_offsets(lengths)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _loaded(self) -> dict:
        """Return the shared state, lazily adding `tokenizer` and its `by_word`/`by_stem` flags."""
        state = self._state.value
        if "tokenizer" not in state:
            # A task has one core, but the library defaults to one thread per core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(state["json"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            probes = (
                _encode_each(tokenizer, parts)[0]
                for parts in ([_PROBE_TEXT], _PROBE_TEXT.split())
            )
            by_word = np.array_equal(*probes)
            by_stem = supports_stem_splitting(tokenizer)
            state.update(tokenizer=tokenizer, by_word=by_word, by_stem=by_stem)
        return state

    def _tokenizer(self) -> Tokenizer:
        return self._loaded()["tokenizer"]

    def _stem_tokenizer(self) -> tuple[Tokenizer, np.ndarray]:
        """Return a minimal stem tokenizer using the same model, and a mask of end-of-word ids."""
        state = self._state.value
        if "stem_tokenizer" not in state:
            tokenizer = Tokenizer(self._tokenizer().model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
            tokens = map(tokenizer.id_to_token, range(self.vocabulary_size))
            is_word_end = np.array(
                [(token or "").endswith(WORD_END) for token in tokens]
            )
            state["stem_tokenizer"] = tokenizer, is_word_end
        return state["stem_tokenizer"]

    def _encode_vocabulary(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes."""
        if not self._loaded()["by_stem"]:
            return self._look_up(words, self._encode_words)
        stems, suffixes = (part.dictionary_encode() for part in split_stems(words))
        return pc.binary_join_element_wise(
            self._look_up(stems.dictionary, self._encode_stems).take(stems.indices),
            self._look_up(suffixes.dictionary, self._encode_words).take(
                suffixes.indices
            ),
            pa.scalar(b"", pa.large_binary()),
        )

    def _look_up(self, distinct_words: pa.Array, encode: _EncodeFn) -> pa.Array:
        cache = self._state.value["words"]
        words = distinct_words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(cache.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(encoded, None))
        if len(misses):
            encoded[misses] = _encode_in_batches(encode, words[misses])
            to_cache = misses[: _WORD_CACHE_SIZE - len(cache)]
            cache.update(zip(words[to_cache], encoded[to_cache]))
        return pa.array(encoded, pa.large_binary())

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        return _encode_joined(self._tokenizer(), words)

    def _encode_stems(self, stems: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenizer, is_word_end = self._stem_tokenizer()
        ids, _ = _encode_each(tokenizer, [" ".join(stems)])
        end_positions = np.flatnonzero(is_word_end[ids])
        if len(end_positions) != len(stems):
            return _encode_each(tokenizer, stems)
        return ids, np.diff(end_positions, prepend=-1)


def _encode_in_batches(encode: _EncodeFn, words: np.ndarray) -> np.ndarray:
    """Encode UTF-8 words in batches and return each word's token ids as bytes."""
    ids, lengths = zip(
        *map(encode, itertools.batched(map(bytes.decode, words), _WORDS_PER_CALL))
    )
    encoded = to_binary(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
    )
    return encoded.to_numpy(zero_copy_only=False)


def _encode_joined(
    tokenizer: Tokenizer, words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_encode_each`, but encode the words as one text and split on a separator token."""
    separator_ids, _ = _encode_each(tokenizer, [_SEPARATOR])
    ids, _ = _encode_each(tokenizer, [_SEPARATOR.join([*words, ""])])
    end_positions = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(end_positions) != len(words):
        return _encode_each(tokenizer, words)
    return np.delete(ids, end_positions), np.diff(end_positions, prepend=-1) - 1


def _encode_each(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    id_lists = [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    ids = np.fromiter(itertools.chain.from_iterable(id_lists), "<u4")
    return ids, np.fromiter(map(len, id_lists), np.int64)
