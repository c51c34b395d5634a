"""Encode text with the ``tokenizers`` library one pre-token at a time, so that results can be cached.

Byte-level BPE first splits a text into pre-tokens and never merges across their boundaries. Pre-tokens repeat
heavily in a corpus, and a cache lookup is far cheaper than re-encoding.
"""

from __future__ import annotations

import json
import os
import re
import sys
from codecs import charmap_decode
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Per-worker memory budget for the pre-token cache, and the approximate overhead per entry beyond its text and ids.
CACHE_BYTES = 64 * 2**20
_CACHE_ENTRY_BYTES = 130

# Approximate number of bytes of text to split and look up at a time.
SLICE_BYTES = 2 * 2**20

# Byte-to-Unicode mapping of byte-level BPE: printable bytes map to themselves, the rest to U+0100 onwards in order.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# Character classes. The last two are whitespace.
_ALPHANUMERIC, _ASCII_SIGN, _OTHER, _LINE_FEED, _SPACE = range(5)


class CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded pre-tokens.

    Texts are split into pre-tokens only for plain byte-level BPE. Any other tokenizer receives each text whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )

        config = json.loads(definition)
        self._can_cut = _is_plain_byte_level(config)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._cache: dict[str, bytes] = {}
        self._cache_bytes = 0

    def pre_tokens(self, texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return pre-tokens that encode to exactly the same ids as the texts, and each text's offset into them."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _find_safe_boundaries(joined) & self._can_cut
        for token in self._special:
            match_start = -1
            while (match_start := joined.find(token, match_start + 1)) >= 0:
                is_boundary[match_start + 1 : match_start + len(token)] = False
        is_boundary[text_offsets] = True

        data = joined.encode()
        boundaries = np.flatnonzero(is_boundary)
        char_byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        offsets = pa.py_buffer(char_byte_offsets[boundaries])
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(data)
        )
        return pre_tokens.dictionary_encode(), boundaries.searchsorted(text_offsets)

    def encode(self, unique_pre_tokens: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each pre-token, packed as ``id_type``."""
        if self._cache_bytes > CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        keys = unique_pre_tokens.to_numpy(zero_copy_only=False)
        cached_ids = self._cache
        return pa.array(
            [cached_ids.get(key) or self._encode_new(key) for key in keys],
            pa.large_binary(),
        )

    def count(self, unique_pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return (
            pc.binary_length(self.encode(unique_pre_tokens)).to_numpy()
            // self.id_type.itemsize
        )

    def encode_texts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        _, offsets, ids = (
            self.encode(pre_tokens.dictionary).take(pre_tokens.indices).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[text_offsets]
        return (
            np.frombuffer(ids[: bounds[-1]], self.id_type),
            bounds // self.id_type.itemsize,
        )

    def _encode_new(self, pre_token: str) -> bytes:
        if self._can_cut and pre_token.removeprefix(" ").isalpha():
            # An alphabetic word is a single pre-token, so call the model directly and skip the slower pre-tokenizer.
            ids = [
                token.id
                for token in self._model.tokenize(
                    charmap_decode(pre_token.encode(), None, _BYTE_SYMBOLS)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode_batch_fast(
                [pre_token], add_special_tokens=False
            )[0].ids
        self._cache[pre_token] = packed = pack(f"<{len(ids)}{self.id_type.char}", *ids)
        self._cache_bytes += _CACHE_ENTRY_BYTES + len(pre_token) + len(packed)
        return packed


class SharedTokenizer:
    """A tokenizer file that is read once and broadcast to the executors. Loaded from ``TOKENIZER_DIR`` by default."""

    def __init__(self, spark: SparkSession, file: str | None = None) -> None:
        path = (
            Path(file)
            if file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self._definition = spark.sparkContext.broadcast(
            path.read_text(encoding="utf-8")
        )

    @cached_property
    def encoder(self) -> CachingEncoder:
        """The worker-local encoder, for use inside a task. Its cache persists across tasks."""
        return _get_worker_encoder(self._definition.value)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _find_safe_boundaries(text: str) -> np.ndarray:
    """Return a mask, over each position and the end, of pre-token boundaries that hold in any Unicode version.

    The library splits where whitespace begins, where an ASCII symbol follows a letter or digit, and after a lone
    line feed. Its few other boundaries are skipped, which only leaves some pre-tokens joined.
    """
    classes = _build_char_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    is_space = classes >= _LINE_FEED
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[1:-1] = ~is_space[:-1] & is_space[1:] | (
        classes[:-1] == _ALPHANUMERIC
    ) & (classes[1:] == _ASCII_SIGN)
    is_boundary[2:-1] |= ~is_space[:-2] & (classes[1:-1] == _LINE_FEED) & ~is_space[2:]
    return is_boundary


@cache
def _build_char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.where(characters < "\x80", _ASCII_SIGN, _OTHER).astype(np.uint8)
    classes[np.char.isalnum(characters)] = _ALPHANUMERIC
    classes[np.char.isspace(characters)] = _SPACE
    classes[ord("\n")] = _LINE_FEED
    # Python treats these four separators as whitespace, but the tokenizers library does not.
    classes[0x1C:0x20] = _ASCII_SIGN
    return classes


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            re.fullmatch(r" ?\w*", token["content"]) for token in config["added_tokens"]
        )
    )
