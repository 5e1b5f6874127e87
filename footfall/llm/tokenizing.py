"""Encode text to token ids using a `tokenizers` vocabulary file, caching the ids of distinct words per task."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    find_split_offsets,
    lengths_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 64


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    The file is read once at construction and its contents are serialized with the encoder. With `literal_specials`,
    special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, literal_specials: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._literal_specials = literal_specials
        config = json.loads(self._definition)
        self._layout = (
            _ByteLevelLayout(config) if _is_plain_byte_level(config) else None
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all `texts` and the offsets that delimit each text's ids."""
        if self._layout is None:
            return self._encode_whole(texts)
        data, offsets = to_byte_buffer(texts)
        split_offsets = self._layout.word_bounds(data, offsets)
        words = from_byte_buffer(data, split_offsets).dictionary_encode()
        ids, word_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(split_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as binary. Cache misses are encoded and cached if there is room."""
        cache_idx = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known_words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.take(misses))]
        )
        if self._known_words.nbytes < CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode `words`, concatenating those whose tokens cannot merge in order to amortize per-call overhead."""
        data, offsets = to_byte_buffer(words)
        can_concat = np.isin(
            offsets, self._layout.word_bounds(data, offsets[:0]), kind="table"
        )
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(from_byte_buffer(data, offsets[~can_concat]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._layout.token_bytes[ids]), offsets
        )
        return from_byte_buffer(
            ids.view(np.uint8), token_offsets * TOKEN_ID_DTYPE.itemsize
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        texts = texts.cast(pa.large_string()).to_pylist()
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, TOKEN_ID_DTYPE)
            for text in texts
        ]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._literal_specials
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only applies byte-level regex pre-tokenization followed by per-word BPE merges."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


class _ByteLevelLayout:
    """The byte length of each token, and the boundaries where text can be split without changing its token ids.

    The pre-tokenizer regex always splits between a visible character and whitespace, and between a letter and
    punctuation. Only special tokens can span these boundaries.
    """

    def __init__(self, config: dict):
        added_tokens = {
            token["id"]: token["content"].encode()
            for token in config.get("added_tokens") or []
        }
        id_to_token = {
            id_: token for token, id_ in config["model"]["vocab"].items()
        } | added_tokens
        self.token_bytes = np.array(
            [len(id_to_token.get(id_, "")) for id_ in range(max(id_to_token) + 1)]
        )
        self._separable = np.zeros((256, 256), bool)
        visible_chars = string.ascii_letters + string.digits + string.punctuation
        for before, after in (
            (visible_chars, " \t\r\n"),
            (string.ascii_letters, string.punctuation),
        ):
            self._separable[np.ix_(list(before.encode()), list(after.encode()))] = True
        for content in added_tokens.values():
            for before, after in pairwise(
                _mask_two_byte_chars(np.frombuffer(content, np.uint8))
            ):
                self._separable[before, after] = False

    def word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return `offsets` merged with all other guaranteed word boundaries in the UTF-8 `data`."""
        return find_split_offsets(_mask_two_byte_chars(data), offsets, self._separable)


def _mask_two_byte_chars(data: np.ndarray) -> np.ndarray:
    """Copy `data`, replacing the last byte of each character in U+00C0 to U+07FF (never whitespace) with a digit."""
    masked = data.copy()
    masked[1:][(data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)] = ord("0")
    return masked
