"""Encode texts as token ids using a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import chain, pairwise
from string import ascii_letters

import numpy as np
from tokenizers import Tokenizer

from duebook.llm.batches import concat_ranges

ID_BYTES = 4

# Preprocessing config for lowercase word-level BPE. Whitespace is dropped and no token crosses the
# boundary of a letter sequence, so words can be encoded independently and their ids concatenated.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Matches Latin-1 letters plus an optional suffix that starts with a non-letter ASCII character.
_LETTERS_AND_REST = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\[-`{-~].*)?", re.DOTALL)

# Leading bytes of added tokens and combining marks, both of which can be case-sensitive.
_CASE_SENSITIVE_BYTES = b"<\xcc\xcd"

_OTHER, _SPACE, _LETTER, _PUNCTUATION = range(4)
_CHAR_CLASSES = {
    _SPACE: " \t\n\v\f\r",
    _LETTER: ascii_letters,
    _PUNCTUATION: "!\"#$%&'()*+,-./:;?",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, chars in _CHAR_CLASSES.items()
            if chr(code) in chars
        ),
        _OTHER,
    )
    for code in range(256)
)

# The cache key is a word's first 15 bytes plus its length, so longer words always miss the cache.
_KEY_BYTES = 15
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64).view(
    np.int64
)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_IDS_PER_SLOT = 8


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


def build_text_encoder(
    tokenizer_json: str, cache_bits: int = 20
) -> Callable[[list[bytes]], list[bytes]]:
    """Build a function that encodes UTF-8 texts as token ids in ``ids_to_bytes`` format.

    The encoder adds no special tokens and never truncates. For word-level BPE, each word's ids are
    cached in a table of ``2 ** cache_bits`` slots, giving the same output several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_word_encoding(json.loads(tokenizer_json)):
        return _CachedWordEncoder(tokenizer, cache_bits).encode
    return lambda texts: [
        ids_to_bytes(_encode_without_special_tokens(tokenizer, text.decode()))
        for text in texts
    ]


def _encode_without_special_tokens(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _supports_word_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[\w|>]+", token["content"]) and not token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in space-padded data. Punctuation after a letter starts a word."""
    char_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    left, right = char_classes[:-1], char_classes[1:]
    is_boundary = ((left == _SPACE) != (right == _SPACE)) | (
        (left == _LETTER) & (right == _PUNCTUATION)
    )
    offsets = np.flatnonzero(is_boundary) + 1
    return (
        offsets[char_classes[offsets] != _SPACE],
        offsets[char_classes[offsets - 1] != _SPACE],
    )


class _CachedWordEncoder:
    """Encoder that looks up a batch of words in one vectorized pass and tokenizes only cache misses.

    The cache is direct-mapped. Each slot stores a two-integer key plus the offset and count of the
    word's ids in a shared pool. A collision evicts the old entry, and a full pool clears the cache.
    """

    def __init__(self, tokenizer: Tokenizer, cache_bits: int) -> None:
        self._bits = cache_bits
        self._slots = np.zeros((1 << cache_bits, 4), np.int64)
        self._pool = np.empty(0, np.uint32)
        self._merge = tokenizer.model.tokenize
        self._plain = lru_cache(4096)(
            partial(_encode_without_special_tokens, tokenizer)
        )
        letters = filter(_LETTERS_AND_REST.fullmatch, map(chr, range(256)))
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._byte_spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in letters
        }

    def encode(self, texts: list[bytes]) -> list[bytes]:
        normalized_texts = (
            (
                text
                if any(byte in text for byte in _CASE_SENSITIVE_BYTES)
                else text.lower()
            )
            for text in texts
        )
        data = b" ".join([b"", *normalized_texts, b" " * _KEY_BYTES])
        starts, ends = _word_bounds(data)
        pool_offsets, counts = self._look_up(data, starts, ends)
        ids = self._pool[concat_ranges(pool_offsets, counts)]
        text_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        id_bounds = np.append(0, np.cumsum(counts))[
            np.searchsorted(starts, text_bounds)
        ]
        return [ids_to_bytes(ids[start:end]) for start, end in pairwise(id_bounds)]

    def _look_up(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each word's pool offset and token count, populating the cache on a miss."""
        if len(self._pool) > _IDS_PER_SLOT * len(self._slots):
            self._slots[:], self._pool = 0, self._pool[:0]
        lengths = np.minimum(ends - starts, _KEY_BYTES + 1)
        int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
        key_low = int64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        key_high = (
            int64_view[starts + 8] & _PREFIX_MASKS[np.clip(lengths - 8, 0, 7)]
            | lengths << 56
        )
        slots = (
            (key_low * _HASH_MULTIPLIER + key_high) * _HASH_MULTIPLIER
            >> 64 - self._bits
        ) % len(self._slots)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != key_low)
            | (entries[:, 1] != key_high)
            | (lengths > _KEY_BYTES)
        )
        words = [
            data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        new_entries = np.column_stack(
            [key_low[misses], key_high[misses], *self._add_to_pool(words)]
        )
        entries[misses] = self._slots[slots[misses]] = new_entries
        return entries[:, 2:].T

    def _add_to_pool(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        word_to_index = {}
        indices = np.array(
            [word_to_index.setdefault(word, len(word_to_index)) for word in words],
            np.intp,
        )
        ids = list(map(self._ids_of, word_to_index))
        counts = np.fromiter(map(len, ids), np.int64)
        pool_offsets = len(self._pool) + np.cumsum(counts) - counts
        self._pool = np.append(
            self._pool, np.fromiter(chain.from_iterable(ids), np.uint32)
        )
        return pool_offsets[indices], counts[indices]

    def _ids_of(self, word: bytes) -> list[int]:
        if word.isalpha():
            return [token.id for token in self._merge(word.lower().decode())]
        match = _LETTERS_AND_REST.fullmatch(word.decode())
        if not match:
            return self._plain(word.decode())
        letters = match[1].lower().translate(self._byte_spelling)
        return [token.id for token in self._merge(letters)] + self._plain(
            match[2] or ""
        )
