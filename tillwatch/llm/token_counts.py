"""Exact token counts for every prefix of every text, computed by dynamic programming.

Truncating an encoded text differs from encoding the truncated text, and a longer prefix can even
have fewer tokens. However, a token sequence is a valid BPE encoding if and only if every adjacent
pair is. So exactly one token ending a prefix is compatible with the last token before it, and

    count[prefix] = count[prefix without that token] + 1.

The counts are stored in an array column, so Spark expressions can answer truncation and token
budget queries without re-encoding. No shuffle is required.
"""

import re
from array import array
from functools import lru_cache, partial
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
)

from tillwatch.llm.runtime import map_slices
from tillwatch.llm.subwords import (
    ChunkCache,
    to_byte_level_word,
    encoder_for,
    one_by_one,
    broadcast_vocabulary,
)
from tillwatch.llm.text import sanitize_text

# Suffixes that form one pre-token, but are split in two if the last letter is missing.
_CONTRACTIONS = ("'ll", "'re", "'ve")


def prefix_token_counts(docs_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and the ``prefix_tokens`` array per row.

    ``prefix_tokens[n]`` is the token count of the first ``n`` characters encoded on their own.
    A special token in the text counts as one token, and no special tokens are added.

    Null text is treated as empty and yields ``[0]``. Texts are never truncated. Rows are processed
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input returns no rows.
    """
    vocab_broadcast = broadcast_vocabulary(docs_df.sparkSession, vocabulary)

    def count_tokens(batch):
        deltas, offsets = _get_prefix_counter(vocab_broadcast.value).steps.apply(
            batch["text"], np.int16
        )
        cumulative = np.concatenate(
            [[0], np.cumsum(deltas, dtype=np.int32)], dtype=np.int32
        )
        counts = cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets))
        list_offsets = offsets + np.arange(len(offsets))
        prefix_tokens = pa.ListArray.from_arrays(
            list_offsets, np.insert(counts, offsets[:-1], 0)
        )
        return (
            pc.binary_length(batch["text"]),
            np.diff(cumulative[offsets]),
            prefix_tokens,
        )

    schema = "n_bytes long, n_tokens long, prefix_tokens array<int>"
    return map_slices(
        docs_df.select("doc_id", sanitize_text()), count_tokens, schema, keep=["doc_id"]
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most ``n_chars`` characters."""
    return get(
        "prefix_tokens", least(lit(n_chars), size("prefix_tokens") - 1).cast("int")
    )


def chars_within_budget(budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens; null if none."""
    within_budget = transform("prefix_tokens", lambda n_tokens: n_tokens <= budget)
    position_from_end = nullif(array_position(reverse(within_budget), True), lit(0))
    return size("prefix_tokens") - position_from_end


class _PrefixCounter:
    """Computes the token count delta for each character of a chunk."""

    def __init__(self, tokenizer_json: bytes):
        encoder = encoder_for(tokenizer_json)
        self._model = encoder.tokenizer.model
        self._split = encoder.tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = [
            token.content
            for token in encoder.tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._tokens = ahocorasick.Automaton()
        for token in encoder.spellings():
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._fits = lru_cache(maxsize=1 << 17)(self._stay_apart)
        self.steps = ChunkCache(partial(one_by_one, self._steps))

    def _steps(self, chunk: str) -> bytes:
        pretoken = to_byte_level_word(chunk)
        counts = (
            _select_at_char_boundaries(self._by_byte(pretoken, 0), chunk)
            if pretoken
            else self._counts(chunk)
        )
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _counts(self, chunk: str) -> list[int]:
        """Return the token count after 0, 1, 2 ... characters, handling special tokens."""
        counts = [0]
        for match in self._special.finditer(chunk):
            # An incomplete special token is tokenized as ordinary text.
            counts += self._by_character(
                chunk[len(counts) - 1 : match.end() - 1], counts[-1]
            )
            counts.append(counts[match.start()] + 1)
        return counts + self._by_character(chunk[len(counts) - 1 :], counts[-1])

    def _by_character(self, text: str, base_count: int) -> list[int]:
        """Return the token count after each character of ordinary text, plus ``base_count``."""
        counts = []
        prev_start = 0
        prev_base_count = base_count
        for pretoken, (start, end) in self._split(text):
            counts_by_byte = self._by_byte(pretoken, base_count)
            counts += _select_at_char_boundaries(counts_by_byte, text[start:end])[1:]
            if pretoken in _CONTRACTIONS:
                counts[start + 1] = base_count + 2
            # The last character of a whitespace run is split off only if more text follows.
            if start and len(resplit := self._split(text[prev_start : start + 1])) == 1:
                counts[start] = self._by_byte(resplit[0][0], prev_base_count)[-1]
            prev_start = start
            prev_base_count = base_count
            base_count = counts_by_byte[-1]
        return counts

    def _by_byte(self, pretoken: str, base_count: int) -> list[int]:
        """Return the token count after 0, 1, 2 ... bytes of one pre-token, plus ``base_count``."""
        counts = [base_count] * (len(pretoken) + 1)
        last_token = [""] * (len(pretoken) + 1)
        is_valid_pair = self._fits
        for end, token in self._tokens.iter(pretoken):
            end += 1
            if not last_token[end] and is_valid_pair(
                last_token[start := end - len(token)], token
            ):
                last_token[end] = token
                counts[end] = counts[start] + 1
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether ``left + right`` encodes back to the same tokens. ``left`` may be empty."""
        tokens = [token.value for token in self._model.tokenize(left + right)]
        return tokens == ([left, right] if left else [right])


def _select_at_char_boundaries(counts_by_byte: list[int], text: str) -> list[int]:
    if text.isascii():
        return counts_by_byte
    return [
        counts_by_byte[end]
        for end in accumulate(map(len, map(str.encode, text)), initial=0)
    ]


@lru_cache(maxsize=1)
def _get_prefix_counter(tokenizer_json: bytes) -> _PrefixCounter:
    return _PrefixCounter(tokenizer_json)
