"""Byte-level BPE tokenization with a cache, so each distinct word is encoded only once.

The tokenizer never merges across certain boundaries, such as the end of a word. Texts are split
into chunks at these boundaries, and only chunks missing from the worker's cache are encoded. Short
plain words use the vocabulary's merge rules vectorized in NumPy; the rest use the tokenizer.
"""

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwatch.llm.text import lengths_to_offsets, pack, unpack

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each worker caches up to 2 ** 20 chunks and their results, using 64 MB.
SLOT_BITS = 20
_SLOT_BYTES = 32
_SLOT_MASKS = np.tri(_SLOT_BYTES + 1, _SLOT_BYTES, -1, bool)
_HASH_FACTORS = np.random.default_rng(0).integers(
    2**64, size=_SLOT_BYTES // 4, dtype=np.uint64
)

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?")#$%&*'))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# Latin, Greek or Cyrillic letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors for use with ``encoder_for``.

    Defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Raises ``ValueError`` if
    the tokenizer is not a plain byte-level BPE.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer_json = vocab_path.read_bytes()
    if not _is_plain_byte_bpe(json.loads(tokenizer_json)):
        raise ValueError(f"{vocab_path.name} is not a plain byte-level BPE vocabulary")
    return spark.sparkContext.broadcast(tokenizer_json)


class Encoder:
    """Produces the same token ids as ``tokenizers``, without added tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize
        self._definition = tokenizer_json
        self._memory = ChunkCache(self._encode_chunks)

    def spellings(self) -> list[str]:
        """Return all token strings in id order, in the byte-level alphabet (one char per byte)."""
        return [
            self.tokenizer.id_to_token(i)
            for i in range(self.tokenizer.get_vocab_size())
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        return self._memory.apply(texts, np.uint32)

    @cached_property
    def _merges(self) -> "_Merges":
        return _Merges(json.loads(self._definition)["model"])

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = np.asarray(
            pc.match_substring_regex(chunks, rf"\A{_PLAIN_WORD.pattern}\z")
        )
        is_short_word = is_plain & (np.asarray(pc.binary_length(chunks)) < _SLOT_BYTES)
        fallback_ids = one_by_one(self._encode_chunk, chunks.filter(~is_short_word))
        return _interleave(
            is_short_word,
            self._merges.encode(chunks.filter(is_short_word)),
            fallback_ids,
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        if pretoken := to_byte_level_word(chunk):
            ids = [token.id for token in self._merge(pretoken)]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return array("I", ids).tobytes()


class _Merges:
    """Vectorized byte-pair encoding for a batch of words."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs = pd.Index(list(ranks))
        self._ranks = np.array([*ranks.values(), -1])
        self._merged = np.array([vocab[left + right] for left, right in pairs])
        self._id_of_byte = np.array([vocab[character] for character in _ALPHABET])

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode words as 32-bit ids by repeatedly merging each one's leftmost lowest-rank pair."""
        data, offsets = unpack(words)
        ids = self._id_of_byte.take(data)
        ranks = np.empty_like(ids)
        changed = np.arange(len(ids))
        while len(changed):
            pairs = ids[changed - 1] << 32 | ids.take(changed, mode="wrap")
            ranks[changed - 1] = self._ranks.take(self._pairs.get_indexer(pairs))
            ranks[offsets[1:] - 1] = -1
            # Viewed as unsigned integers, unmergeable pairs (rank -1) sort last.
            sort_keys = (ranks << 32 | np.arange(len(ids))).view(np.uint64)
            min_keys = np.minimum.reduceat(sort_keys, offsets[:-1]).view(np.int64)
            positions = min_keys[min_keys >= 0] & 0xFFFFFFFF
            ids[positions] = self._merged[ranks[positions]]
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            offsets = offsets - lengths_to_offsets(min_keys >= 0)
            positions = positions - np.arange(len(positions))
            changed = np.concatenate([positions, positions + 1])
        return pack(ids.astype(np.uint32), offsets)


def to_byte_level_word(chunk: str) -> str | None:
    """Map a plain word (a single pre-token) to the byte-level alphabet; otherwise return None."""
    is_plain = _PLAIN_WORD.fullmatch(chunk)
    return charmap_decode(chunk.encode(), None, _ALPHABET)[0] if is_plain else None


def one_by_one(func: Callable[[str], bytes], chunks: pa.Array) -> pa.Array:
    """Apply ``func`` to each chunk and return the results as a binary array."""
    return pa.array(
        list(map(func, chunks.to_numpy(zero_copy_only=False))), pa.large_binary()
    )


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: bytes) -> Encoder:
    """Return the per-process encoder for a vocabulary, so its cache is reused across tasks."""
    return Encoder(tokenizer_json)


class ChunkCache:
    """Applies a function to text chunks and stores the results in a fixed-size cache.

    The cache is direct-mapped: a chunk's hash selects its slot, and a collision evicts the old entry.
    """

    def __init__(self, func: Callable[[pa.Array], pa.Array]):
        self._function = func
        self._chunks, self._results = np.zeros(
            (2, 1 << SLOT_BITS, _SLOT_BYTES), np.uint8
        )

    def apply(self, texts: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Return all chunk results as a flat ``dtype`` array, and the offsets of each text."""
        data, text_offsets = unpack(texts)
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        chunks = pack(data, chunk_offsets).view(pa.large_string()).dictionary_encode()
        values, offsets = unpack(
            self._look_up(chunks.dictionary).take(chunks.indices), dtype
        )
        return values, offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        keys = _encode_slots(chunks)
        slots = (keys.view(np.uint32) @ _HASH_FACTORS >> (64 - SLOT_BITS)).astype(
            np.int64
        )
        is_hit = (
            self._chunks.take(slots, 0).view(np.uint64) == keys.view(np.uint64)
        ).all(axis=1)
        cached = _decode_slots(self._results.take(slots[is_hit], 0))

        misses = np.flatnonzero(~is_hit)
        computed = self._function(chunks.take(misses))
        results = _encode_slots(computed)
        cacheable = np.flatnonzero(
            np.maximum(keys[misses, -1], results[:, -1]) < _SLOT_BYTES
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._chunks[target_slots] = keys[misses[cacheable[first_indices]]]
        self._results[target_slots] = results[cacheable[first_indices]]
        return _interleave(is_hit, cached, computed)


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    indices = np.where(mask, mask.cumsum(), len(true_values) + (~mask).cumsum()) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _encode_slots(values: pa.Array) -> np.ndarray:
    """Encode values as zero-padded slots ending in a length byte (``_SLOT_BYTES`` if too long)."""
    data, offsets = unpack(values)
    lengths = np.diff(offsets).clip(max=_SLOT_BYTES)
    slots = sliding_window_view(np.pad(data, (0, _SLOT_BYTES)), _SLOT_BYTES)[
        offsets[:-1]
    ]
    slots *= _SLOT_MASKS.take(lengths, 0)
    slots[:, -1] = lengths
    return slots


def _decode_slots(slots: np.ndarray) -> pa.Array:
    return pack(
        slots[_SLOT_MASKS.take(slots[:, -1], 0)], lengths_to_offsets(slots[:, -1])
    )


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans, in the full texts or in any of their prefixes.

    Boundaries fall at text ends, at the start of whitespace, and at punctuation following a word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero(data[2:] < ord("A")) + 2
    byte = data[positions]
    prev = data[positions - 1]
    prev2 = data[positions - 2]
    after_visible = (prev > ord(" ")) & ((prev < 0x80) | ~_MAY_BE_WHITESPACE[prev2])
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    after_word = _IS_ALPHANUMERIC[prev] | (
        (prev2 == 0xC3) & (prev != 0x97) & (prev != 0xB7)
    )
    is_boundary[positions] = (_IS_WHITESPACE[byte] & after_visible) | (
        _IS_PUNCTUATION[byte] & after_word
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and all(character in model["vocab"] for character in _ALPHABET)
        and not any(model.get(option) for option in model_options)
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or (_IS_WHITESPACE | _IS_PUNCTUATION)[list(token["content"].encode())].any()
            for token in config.get("added_tokens", ())
        )
    )
