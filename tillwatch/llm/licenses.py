"""Detect licence names and notices using a positional index of rare words.

The first pass computes the document frequency of each template word. The rarest word in each key
phrase is then indexed with its template and position. In the second pass, each occurrence of an
indexed word yields a candidate start position for the template. Candidates supported by all of the
template's postings are verified: key phrases must match exactly, and enough of the other words,
weighted by IDF, must appear near their expected positions. Because key phrases are required, the
index introduces no false negatives.

The index size depends only on the templates, not the corpus, and no text is shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tillwatch.llm.runtime import map_slices
from tillwatch.llm.text import (
    lengths_to_offsets,
    pack,
    split_words,
    unpack,
    sanitize_text,
)

SCAN_SCHEMA = """
    n_words long,
    matches array<struct<start: long, end: long, template: string, label: string, score: double>>
"""

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

# Positions are encoded as row index * stride + word offset, spaced so that no match can span rows.
_ROW_STRIDE = 1 << 32


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches``, sorted by position, for each row.

    Words are runs of ASCII alphanumeric and non-ASCII characters; ASCII letters are lowercased.
    Each match has a ``template``, a ``label``, word offsets from ``start`` to ``end`` (exclusive),
    and a ``score`` giving the fraction of the template's total IDF that matched.

    Null text is treated as empty and has no matches. Texts are never truncated. Null and duplicate
    ids pass through, and tied matches are all returned. Other columns are ignored, and empty input
    returns no rows.

    Args:
        min_score: The minimum score for a match.
        slack: The maximum number of words that insertions or deletions may shift a notice's text.
    """
    text_df = docs_df.select("doc_id", sanitize_text())
    vocabulary = _tokenize(pa.array([template.wording for template in templates]))[
        0
    ].unique()
    template_index = _TemplateIndex(
        templates, vocabulary, _compute_idf(text_df, vocabulary), slack
    )

    def scan_batch(batch):
        doc_index = _PositionalIndex(batch["text"], vocabulary)
        return doc_index.n_words, template_index.matches(doc_index, min_score)

    return map_slices(text_df, scan_batch, SCAN_SCHEMA, keep=["doc_id"])


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    content, offsets = unpack(texts)
    normalized = np.frombuffer(
        content.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    return split_words(pack(normalized, offsets).view(pa.large_string()))


def _compute_idf(text_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each word's smoothed IDF, using an extra trailing entry to count all documents."""

    def count_doc_frequencies(batch):
        doc_index = _PositionalIndex(batch["text"], vocabulary)
        doc_word_ids = np.unique(
            doc_index.words * len(batch) + doc_index.places // _ROW_STRIDE
        ) // len(batch)
        word_ids, n_docs = np.unique(doc_word_ids, return_counts=True)
        return np.append(word_ids, len(vocabulary)), np.append(n_docs, len(batch))

    counts_df = map_slices(
        text_df.select("text"), count_doc_frequencies, "word long, n_docs long"
    )
    n_docs = np.zeros(len(vocabulary) + 1)
    for word_id, total in counts_df.groupBy("word").agg(F.sum("n_docs")).collect():
        n_docs[word_id] = total
    return 1 + np.log((1 + n_docs[-1]) / (1 + n_docs[:-1]))


class _PositionalIndex:
    """An index of vocabulary word occurrences in a batch of texts, sorted by word and position."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words, row_indices = _tokenize(texts)
        self.n_words = np.bincount(row_indices, minlength=len(texts))
        word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(word_ids >= 0)
        in_vocab = in_vocab[np.argsort(word_ids[in_vocab], kind="stable")]
        self.words = word_ids[in_vocab].astype(np.int64)
        self.places = (
            row_indices[in_vocab] * _ROW_STRIDE
            + in_vocab
            - lengths_to_offsets(self.n_words)[row_indices[in_vocab]]
        )
        self._bounds = np.searchsorted(self.words, np.arange(len(vocabulary) + 1))

    def places_of(self, word_id: int) -> np.ndarray:
        return self.places[self._bounds[word_id] : self._bounds[word_id + 1]]


class _Posting(NamedTuple):
    """The position of a key phrase's rarest word in a template, and the span of the phrase."""

    template: LicenseTemplate
    position: int
    phrase: range


class _TemplateIndex:
    """An inverted index mapping the rarest word of each key phrase to its postings."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        slack: int,
    ):
        self.idf, self.slack = idf, slack
        self.words, self.n_phrases = {}, {}
        self.postings: dict[int, list[_Posting]] = defaultdict(list)
        for template in dict.fromkeys(templates):
            segments = re.split(r"[\[\]]", template.wording)
            words, segment_indices = _tokenize(pa.array(segments))
            word_ids = self.words[template] = pc.index_in(words, vocabulary).to_numpy()
            offsets = np.searchsorted(segment_indices, np.arange(len(segments)))
            phrases = [
                range(start, end) for start, end in zip(offsets[1::2], offsets[2::2])
            ]
            if not phrases or not all(phrases):
                raise ValueError(
                    f"{template.name} needs key phrases of at least one word"
                )
            self.n_phrases[template] = len(phrases)
            for phrase in phrases:
                rarest_position = phrase[idf[word_ids[phrase]].argmax()]
                self.postings[word_ids[rarest_position]].append(
                    _Posting(template, rarest_position, phrase)
                )

    def matches(
        self, doc_index: _PositionalIndex, min_score: float
    ) -> list[list[tuple]]:
        """Return the sorted matches for each document."""
        hits = {}
        for template, candidates in self._look_up(doc_index).items():
            common_starts = self._intersect(list(candidates.values()))
            if len(candidates) == self.n_phrases[template] and len(common_starts):
                verified = [
                    self._verify(doc_index, *candidate)
                    for candidate in candidates.items()
                ]
                starts = self._intersect(verified)
                scores = self._scores(doc_index, template, starts)
                hits[template] = (
                    starts[scores >= min_score],
                    scores[scores >= min_score],
                )

        matches = [[] for _ in doc_index.n_words]
        for template, (starts, scores) in hits.items():
            keep_mask = np.ones(len(starts), bool)
            for preferred_template in (
                other for other in hits if other.label in template.yields_to
            ):
                max_distance = min(self.slack, len(self.words[template]) - 1)
                keep_mask &= ~_is_within_slack(
                    starts, hits[preferred_template][0], max_distance
                )
            for position, score in zip(
                starts[keep_mask].tolist(), scores[keep_mask].tolist()
            ):
                row = (position + _ROW_STRIDE // 2) // _ROW_STRIDE
                start = position - row * _ROW_STRIDE
                end = min(start + len(self.words[template]), doc_index.n_words[row])
                matches[row].append(
                    (max(start, 0), end, template.name, template.label, score)
                )
        return [sorted(doc_matches) for doc_matches in matches]

    def _look_up(
        self, doc_index: _PositionalIndex
    ) -> dict[LicenseTemplate, dict[_Posting, np.ndarray]]:
        """Return candidate start positions from rare-word hits, keyed by template and posting."""
        hits = [
            (posting, positions)
            for word_id, postings in self.postings.items()
            if len(positions := doc_index.places_of(word_id))
            for posting in postings
        ]
        candidates = defaultdict(dict)
        for posting, positions in sorted(hits, key=lambda hit: hit[0].position):
            candidates[posting.template][posting] = positions - posting.position
        return candidates

    def _intersect(self, candidates: list[np.ndarray]) -> np.ndarray:
        starts = candidates[0]
        for other_starts in candidates[1:]:
            starts = starts[_is_within_slack(starts, other_starts, self.slack)]
        return starts

    def _verify(
        self, doc_index: _PositionalIndex, posting: _Posting, starts: np.ndarray
    ) -> np.ndarray:
        """Return the start positions for which the posting's full phrase matches exactly."""
        word_ids = self.words[posting.template]
        for position in posting.phrase:
            starts = starts[
                _is_within_slack(
                    starts + position, doc_index.places_of(word_ids[position]), 0
                )
            ]
        return starts

    def _scores(
        self, doc_index: _PositionalIndex, template: LicenseTemplate, starts: np.ndarray
    ) -> np.ndarray:
        word_ids = self.words[template]
        missing_idf = np.zeros(len(starts))
        for position, word_id in enumerate(word_ids):
            missing_idf += self.idf[word_id] * ~_is_within_slack(
                starts + position, doc_index.places_of(word_id), self.slack
            )
        return 1 - missing_idf / self.idf[word_ids].sum()


def _is_within_slack(
    targets: np.ndarray, positions: np.ndarray, slack: int
) -> np.ndarray:
    """Return whether each target is within ``slack`` of any of the sorted ``positions``."""
    return positions.searchsorted(targets - slack) < positions.searchsorted(
        targets + slack, "right"
    )
