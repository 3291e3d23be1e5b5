"""Tokenization with the `tokenizers` library, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
)

# Larger slices contain more repeated words, so deduplication saves more work.
SLICE_BYTES = 2_500_000
# Per-worker memory limit for cached words and their token ids: about half a million entries.
MAX_CACHE_BYTES = 24 << 20
WORDS_PER_CALL = 256

_SPACE = ord(" ")
# A byte-level vocabulary maps each visible Latin-1 byte to itself, and the others to U+0100 onwards.
_VISIBLE = np.array([chr(byte).isprintable() and byte != _SPACE for byte in range(256)])
_ALPHABET = np.where(_VISIBLE, np.arange(256), 255 + np.cumsum(~_VISIBLE)).astype("<u2")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir` (default `$TOKENIZER_DIR`). It must exist on every executor."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@lru_cache
def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size()


def encode(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-text offsets, without adding special tokens. Nulls yield no tokens."""
    return _get_encoder(path).encode(texts)


class _Encoder:
    """Caching encoder that produces exactly the same ids as `Tokenizer.encode`.

    A byte-level tokenizer pre-tokenizes its input with a fixed regex, then encodes each word
    independently. Texts can therefore be split wherever that regex is guaranteed to split, and each
    distinct segment encoded once. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(chr(code_point) in vocabulary for code_point in _ALPHABET)
        )
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._parts = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        # Added tokens are matched before pre-tokenization, so splitting first could break one apart.
        if not self._by_word or any(map(data.tobytes().__contains__, self._added)):
            ids, sizes = flatten_lists(
                pa.array(
                    _ids(self._tokenizer, _decode_texts(texts)),
                    pa.large_list(pa.uint32()),
                )
            )
            return ids, sizes_to_offsets(sizes)

        split_mask = _find_safe_split_points(data)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        ids, byte_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(np.uint32),
            byte_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments. The cache never evicts, as frequent segments appear early."""
        segment_indices = pc.index_in(self._parts, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            segments.take(misses).view(pa.large_string()), r"^ ?\pL+$"
        ).to_numpy(False)
        words = segments.take(misses[is_word])
        non_words = segments.take(misses[~is_word])
        cache_indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            self._parts
        ) + np.arange(len(misses))

        ids = pa.concat_arrays(
            [self._ids, self._encode_words(words), self._encode_parts(non_words)]
        )
        if (
            sum(array.nbytes for array in (self._parts, words, non_words, ids))
            <= MAX_CACHE_BYTES
        ):
            self._parts, self._ids = (
                pa.concat_arrays([self._parts, words, non_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words directly with the model, since the pre-tokenizer regex would not split them further."""
        data, offsets = flatten_bytes(words)
        mapped_text = (
            np.insert(_ALPHABET[data], offsets[1:], _SPACE)
            .tobytes()
            .decode("utf-16-le")
        )
        bounds = [
            *(offsets + np.arange(len(offsets)))[::WORDS_PER_CALL].tolist(),
            len(mapped_text),
        ]
        return self._by_part(
            [
                _ids(self._model, [mapped_text[a:b]])[0]
                for a, b in zip(bounds, bounds[1:])
            ],
            offsets,
        )

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        texts = _decode_texts(segments)
        batches = [
            texts[start : start + WORDS_PER_CALL]
            for start in range(0, len(texts), WORDS_PER_CALL)
        ]
        id_batches = [
            _ids(self._tokenizer, [batch], is_pretokenized=True)[0] for batch in batches
        ]
        return self._by_part(
            id_batches, sizes_to_offsets([len(text.encode()) for text in texts])
        )

    def _by_part(self, id_batches: list[list[int]], offsets: np.ndarray) -> pa.Array:
        """Concatenate batches of token ids and regroup them by segment, given the segments' byte offsets."""
        ids = np.concatenate(
            [np.array(batch, np.uint32) for batch in [[], *id_batches]]
        )
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=2)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark bytes the regex always splits before: an ASCII non-letter after a letter, or a space before non-whitespace."""
    split_mask = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    # Control characters, the space, and the UTF-8 lead bytes of all other whitespace.
    maybe_whitespace = (data <= _SPACE) | (data == 0xC2) | (data - 0xE1 < 3)
    split_mask[:-2] |= (data[:-1] == _SPACE) & ~maybe_whitespace[1:]
    return split_mask


def _ids(tokenizer: Tokenizer, inputs: list, **options: bool) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
    ]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_numpy(False)
    ]
