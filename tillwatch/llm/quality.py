"""Filter low-quality documents by comparing their histograms with per-language profiles.

Each profile has two distributions fitted on the whole corpus: character class frequencies and
common word frequencies. All-caps text, tables and symbol noise shift the first, while keyword
lists and gibberish shift the second. Documents are scored by Jensen-Shannon distance, which ranges
from 0 to 1. Short documents have noisy histograms, so their thresholds are relaxed, and below a
minimum length the check is skipped.

The corpus itself contains low-quality text. For robustness, character frequencies are medians over
documents, words are ranked by document frequency, and documents are weighted equally regardless
of length.
"""

import sys
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, median, row_number, struct

from tillwatch.llm.runtime import SLICE_BYTES, map_slices
from tillwatch.llm.text import split_words, sanitize_text

CHARACTER_CLASSES = (
    "blank",
    "lower",
    "upper",
    "digit",
    "stop",
    "symbol",
    "punctuation",
    "other",
)
_BLANK, _LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL, _PUNCTUATION, _OTHER = range(8)

VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string,
    nearest_lang string, char_distance double, word_distance double
"""

REPEAT_WINDOW = 8

# Frequencies are summed as fixed-point integers, so the result does not depend on row order.
_SHARE_SCALE = 1 << 20


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: Documents with fewer words are rejected.
        max_repeat_percent: Maximum percentage of a document's words in repeated n-grams.
        max_char_distance: Maximum character histogram distance for a long document.
        max_word_distance: Maximum common word histogram distance for a long document.
        guard_chars: Documents with fewer characters skip the character histogram check.
        guard_words: Documents with fewer words skip the word histogram check.
        common_words: Number of words in a language's histogram, plus one bin for all others.
        reference_words: Minimum number of words in the corpus for a language to get a profile.
        max_languages: Maximum number of profiles, largest first; bounds the data sent to tasks.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.14
    max_word_distance: float = 0.28
    guard_chars: int = 80
    guard_words: int = 50
    common_words: int = 20
    reference_words: int = 1000
    max_languages: int = 500


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for a language. The last ``word_shares`` bin is all other words."""

    lang: str
    char_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: list[LanguageProfile] | None = None,
) -> DataFrame:
    """Return the id, metrics and verdict for each row of ``doc_id``, ``text`` and ``lang``.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated 8-grams. ``base_failed`` flags text that is too short
    or too repetitive. ``kept`` also checks the distances to ``nearest_lang``, so it tolerates an
    incorrect language label. ``reason`` names the first failed check.

    Null text is treated as empty and fails as too short. Texts are never truncated. Null languages
    are grouped under the empty string. The word check is skipped for languages without a profile;
    if there are no profiles, the distances are null and only the count-based checks apply. Ties go
    to the language with more words in the corpus. Null and duplicate ids pass through. Other
    columns are ignored, and empty input returns no rows.

    Args:
        profiles: Output of ``fit_language_profiles`` on trusted text. Fitted on ``docs`` if None.
    """
    return _apply_quality_rules(
        docs.select("doc_id", *_input_columns()), rules, profiles
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: list[LanguageProfile] | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns. No text is shuffled."""
    df = docs.select(struct("*").dropFields("text").alias("row"), *_input_columns())
    passed = _apply_quality_rules(df, rules, profiles, keep=["text"]).filter("kept")
    return passed.select("row.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Fit profiles on all documents of at least ``min_words`` words, largest language first."""
    texts = docs.select(*_input_columns())
    char_stats = _median_char_shares(texts, rules)
    common_words = defaultdict(dict)
    for lang, word, scaled_share in _find_common_words(texts, list(char_stats), rules):
        common_words[lang][word] = scaled_share / _SHARE_SCALE
    profiles = []
    for lang, (n_docs, char_shares) in char_stats.items():
        shares = [total / n_docs for total in common_words[lang].values()]
        word_shares = (*shares, max(0.0, 1 - sum(shares)))
        profiles.append(
            LanguageProfile(lang, char_shares, tuple(common_words[lang]), word_shares)
        )
    return profiles


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 distance between each row of counts and the expected distribution."""
    observed = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)

    def entropy(p):
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _input_columns() -> list:
    return [sanitize_text(), sanitize_text("lang")]


def _median_char_shares(
    texts: DataFrame, rules: QualityRules
) -> dict[str, tuple[int, tuple]]:
    """Return the document count and median character class frequencies for each language."""

    def compute_char_shares(batch):
        counts = _count_char_classes(batch["text"])
        # Round to thousandths to limit the distinct values that the exact median has to track.
        shares = np.rint(
            1000 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )
        n_words = np.bincount(split_words(batch["text"])[1], minlength=len(batch))
        return n_words, *shares.T.astype(np.int32)

    ddl = ", ".join(["n_words long", *(f"{name} int" for name in CHARACTER_CLASSES)])
    medians = array(*map(median, CHARACTER_CLASSES)).alias("medians")
    lang_stats = (
        map_slices(texts, compute_char_shares, ddl, keep=["lang"])
        .filter(col("n_words") >= max(rules.min_words, 1))
        .groupBy("lang")
        .agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"), medians)
        .filter(col("n_words") >= rules.reference_words)
        .orderBy(desc("n_words"), "lang")
    )
    return {
        row.lang: (
            row.n_docs,
            tuple(share / max(sum(row.medians), 1) for share in row.medians),
        )
        for row in lang_stats.take(rules.max_languages)
    }


def _find_common_words(
    texts: DataFrame, languages: list[str], rules: QualityRules
) -> list:
    """Return each language's top words by document frequency, with their summed scaled shares."""

    def count_words(batch):
        vocab, word_ids, row_ids = _normalize_words(batch["text"])
        n_words = np.bincount(row_ids, minlength=len(batch))
        eligible = n_words[row_ids] >= rules.min_words
        pairs, counts = np.unique(
            (row_ids * len(vocab) + word_ids)[eligible], return_counts=True
        )
        row_ids, word_ids = np.divmod(pairs, max(len(vocab), 1))
        langs = batch["lang"].dictionary_encode()
        scaled_shares = counts * _SHARE_SCALE // n_words[row_ids]
        table = pa.table(
            {
                "lang": langs.indices.take(row_ids),
                "word": word_ids,
                "units": scaled_shares,
            }
        )
        grouped = table.group_by(["lang", "word"], use_threads=False)
        sums = grouped.aggregate([("units", "count"), ("units", "sum")])
        lang, word, n_docs, scaled_shares = (
            column.combine_chunks() for column in sums.columns
        )
        return langs.dictionary.take(lang), vocab.take(word), n_docs, scaled_shares

    ddl = "lang string, word string, n_docs long, units long"
    selected_texts = texts.filter(col("lang").isin(languages))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n_docs"), "word"))
    return sorted(
        map_slices(selected_texts, count_words, ddl, size=4 * SLICE_BYTES)
        .filter(col("word") != "")
        .groupBy("lang", "word")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("units").alias("units"))
        # Spark applies the rank limit within each task before shuffling by language.
        .withColumn("rank", rank)
        .filter(col("rank") <= rules.common_words)
        .select("lang", "word", "units")
        .collect()
    )


def _apply_quality_rules(
    df: DataFrame, rules: QualityRules, profiles: list[LanguageProfile] | None, keep=()
) -> DataFrame:
    if profiles is None:
        profiles = fit_language_profiles(df, rules)

    def assess_batch(batch):
        contents = batch["text"].cast(pa.large_binary()).to_pylist()
        n_words, n_dup_lines, n_repeats = np.array(
            [_count_repetitions(text) for text in contents]
        ).T
        char_counts = _count_char_classes(batch["text"])
        n_chars = pc.utf8_length(batch["text"]).to_numpy()
        failures = {
            "too_short": n_words < rules.min_words,
            "repetitive": 100 * n_repeats > rules.max_repeat_percent * n_words,
        }
        base_failed = failures["too_short"] | failures["repetitive"]
        nearest = char_distance = word_distance = [None] * len(batch)
        if profiles:
            nearest, char_distance, word_distance = _nearest_profile_distances(
                batch["text"], char_counts, profiles
            )
            char_limit = _adjust_distance_threshold(
                rules.max_char_distance, len(CHARACTER_CLASSES), n_chars / 4
            )
            word_limit = _adjust_distance_threshold(
                rules.max_word_distance, rules.common_words + 1, n_words
            )
            has_profile = np.isin(batch["lang"].to_pylist(), [p.lang for p in profiles])
            should_check_words = has_profile & (n_words >= rules.guard_words)
            failures["characters"] = (n_chars >= rules.guard_chars) & (
                char_distance > char_limit
            )
            failures["common_words"] = should_check_words & (word_distance > word_limit)
        reason = np.select(list(failures.values()), list(failures), "")
        counts = (
            n_words,
            n_chars - char_counts[:, _BLANK],
            char_counts[:, _SYMBOL],
            n_dup_lines,
            n_repeats,
        )
        verdict = base_failed, reason == "", pa.array(reason, mask=reason == "")
        return *counts, *verdict, nearest, char_distance, word_distance

    return map_slices(df, assess_batch, VERDICT_SCHEMA, keep=[df.columns[0], *keep])


def _adjust_distance_threshold(
    threshold: float, n_bins: int, n_samples: np.ndarray
) -> np.ndarray:
    """Relax a distance threshold by twice the divergence expected from sampling noise.

    Characters of the same class occur in runs, so about four count as one independent sample.
    """
    sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_samples, 1))
    return np.sqrt(threshold**2 + 2 * sampling_noise)


def _nearest_profile_distances(
    texts: pa.Array, char_counts: np.ndarray, profiles: list[LanguageProfile]
) -> tuple:
    """Return each text's nearest language by common words, with character and word distances."""
    vocab, word_ids, row_ids = _normalize_words(texts)
    common_words = sorted({word for profile in profiles for word in profile.words})
    bins = pc.index_in(vocab, pa.array(common_words, vocab.type)).fill_null(
        len(common_words)
    )
    n_bins = len(common_words) + 1
    counts = np.bincount(
        row_ids * n_bins + bins.to_numpy()[word_ids], minlength=len(texts) * n_bins
    )
    counts = counts.reshape(len(texts), n_bins)
    n_words = counts.sum(axis=1)
    distances = []
    for profile in profiles:
        profile_counts = counts[:, np.searchsorted(common_words, profile.words)]
        histograms = np.column_stack(
            [profile_counts, n_words - profile_counts.sum(axis=1)]
        )
        distances.append(
            jensen_shannon_distance(histograms, np.array(profile.word_shares))
        )
    nearest = [profiles[i] for i in np.argmin(distances, axis=0)]
    char_distance = jensen_shannon_distance(
        char_counts, np.array([p.char_shares for p in nearest])
    )
    return [p.lang for p in nearest], char_distance, np.min(distances, axis=0)


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase words and trim punctuation; return the vocabulary and each word's id and row."""
    words, row_ids = split_words(texts)
    encoded = words.dictionary_encode()
    cleaned = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), ".,;:!?\"'()#*$%&|<>")
    cleaned = cleaned.dictionary_encode()
    return (
        cleaned.dictionary,
        cleaned.indices.to_numpy()[encoded.indices.to_numpy()],
        row_ids,
    )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's characters by class.

    A run of digits counts once, so a few long numbers do not skew the histogram of normal prose.
    """
    class_lookup = _classes_by_code_point()
    counts = []
    for text in texts.to_pylist():
        classes = class_lookup.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        counts.append(np.bincount(classes, minlength=len(CHARACTER_CLASSES)))
        if counts[-1][_DIGIT]:
            counts[-1][_DIGIT] -= (
                (classes[1:] == _DIGIT) & (classes[:-1] == _DIGIT)
            ).sum()
    return np.array(counts)


@cache
def _classes_by_code_point() -> np.ndarray:
    """Build the character class lookup table. Caseless letters and marks count as lowercase."""
    by_category = {
        "Lu": _UPPER,
        "L": _LOWER,
        "M": _LOWER,
        "N": _DIGIT,
        "P": _PUNCTUATION,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classify = cache(
        lambda name: by_category.get(name, by_category.get(name[0], _OTHER))
    )
    classes = np.fromiter(map(classify, categories), np.uint8)
    for characters, class_id in (
        (b" \t\n\v\f\r", _BLANK),
        (b".,", _STOP),
        (b"#*$%&|<>", _SYMBOL),
    ):
        classes[list(characters)] = class_id
    return classes


def _count_repetitions(content: bytes) -> tuple[int, int, int]:
    """Count a text's words, duplicate lines, and words in repeated n-grams."""
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]

    def iter_ngrams():
        return zip(*(islice(words, n, None) for n in range(REPEAT_WINDOW)))

    # Find candidates cheaply by hash, then compare the words to rule out collisions.
    hashes = np.fromiter(map(hash, iter_ngrams()), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    n_repeats = 0
    if len(duplicate_hashes):
        candidates = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
        ngrams = [
            b" ".join(words[start : start + REPEAT_WINDOW]) for start in candidates
        ]
        ngram_counts = Counter(ngrams)
        starts = [
            start for start, ngram in zip(candidates, ngrams) if ngram_counts[ngram] > 1
        ]
        n_repeats = np.diff(starts, append=len(words)).clip(max=REPEAT_WINDOW).sum()
    return len(words), len(lines) - len(set(lines)), int(n_repeats)
