"""Line-level deduplication of exact duplicates and near-duplicates (one character or word edit).

Two lines are one edit apart if and only if deleting a character from one or both, at the same
position, makes them equal (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries",
2007). Each line emits these deletion variants as hashed join keys, is joined to the earliest line
with the same key, and is then verified. All lines sharing a key are within one edit of each other,
so no all-pairs comparison is needed. The same approach applies to word-level edits.

Most variants cannot match and are pruned in bulk, because an edit leaves the text outside its span
(the span's context) unchanged. A half of a line, and then a block of that half, is expanded only if
another line has the same context. This pruning has no false negatives, for lines of any length.

Only built-in Spark functions are used. To handle skew, frequent lines and keys are pre-aggregated
before each shuffle and salted in each join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_repeat,
    array_size,
    bit_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    endswith,
    every,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    log2,
    pmod,
    posexplode,
    reverse,
    sequence,
    shiftright,
    sort_array,
    split,
    sqrt,
    startswith,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.runtime import store
from tillwatch.operators.skew import find_hot_keys, salted_join

# A document is keyed by its id and a hash of its text; a line by its document and line number.
_DOC_KEY = ["unnamed", "id", "content"]
_POSITION_KEY = [*_DOC_KEY, "line_no"]

# Two independent hashes that fingerprint a line's text.
_LINE_HASH_KEY = ["hash_a", "hash_b"]

_ADDED_COLUMNS = ("n_lines", "removed_lines")

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"

# Number of 64-bit slots in the bitmap that prefilters spans before a shuffle. A saturated bitmap
# is less selective but still correct.
_BITMAP_SLOTS = 1 << 18


@dataclass(frozen=True)
class _EditUnit:
    """Edit granularity (character or word): the column to read and its length and slice functions."""

    column: str
    length: Callable[..., Column]
    part: Callable[..., Column]
    rest: Callable[..., Column]


_CHAR_UNIT = _EditUnit("line", F.length, substr, substr)
_WORD_UNIT = _EditUnit(
    "words", F.size, F.slice, lambda words, start: F.slice(words, start, F.size(words))
)

# A line has four half spans per unit, indexed consecutively in this order.
_EDIT_UNITS = (_CHAR_UNIT, _WORD_UNIT)


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_shared_words: int = 9
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n`` and compared after trimming spaces, tabs and carriage returns. A line
    is removed if an earlier one, ordered by ``doc_id`` and then position, is within ``max_edits``
    insertions, deletions or substitutions of it, even if that line is itself removed. An edit
    applies to a character or to a whole word; word edits ignore spacing. ``n_lines`` is the line
    count before deduplication, and ``removed_lines`` lists the zero-based numbers of removed lines.
    Lines without a letter or digit, such as blank lines or a closing brace, are treated as
    formatting: they are always kept and are excluded from matching.

    A null text stays null and has no lines. Texts and lines are never truncated. Null ids sort
    last, and a hash of the text breaks ties between rows that share an id. Rows with the same id
    and text are treated as one document and get the same result. Other columns pass through, unless
    their names collide with the two added columns. Empty input returns no rows.

    Args:
        max_edits: 1 to include near-duplicates, or 0 for exact duplicates only.
        min_shared_words: Minimum number of words that two lines one word edit apart must share to
            match; the default requires nine out of ten. Without this threshold, any two one-word
            headings would be duplicates.
    """
    if max_edits not in (0, 1) or min_shared_words < 1:
        raise ValueError("need max_edits of 0 or 1, and min_shared_words >= 1")
    texts = docs.select(*_doc_key_columns(), col("text").cast("string"))
    lines = _hash_lines(texts, min_shared_words)
    duplicates = _filter_after_first_occurrence(
        lines.drop("halves"), _LINE_HASH_KEY
    ).select(*_POSITION_KEY)
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(lines, texts, min_shared_words)
        )
    lines_to_remove = store(
        duplicates.groupBy(*_DOC_KEY).agg(collect_set("line_no").alias("removed"))
    )
    return _remove_lines(docs, lines_to_remove)


def _doc_key_columns() -> list[Column]:
    return [
        isnull("doc_id").alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64(col("text").cast("string")).alias("content"),
    ]


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r")).alias("line")


def _split_words(line_col: str) -> Column:
    return split(line_col, "[ \t\r]+")


def _hash_lines(texts: DataFrame, min_shared_words: int) -> DataFrame:
    """Materialize each line's position, hashes and half-span contexts (``halves``), without its text."""
    lines = texts.select(
        *_DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(*_POSITION_KEY, _trim_line(col("line")))
    lines = lines.withColumns({"size": F.length("line"), "words": _split_words("line")})
    char_contexts, word_contexts = (
        array(*(span["context"] for span in _half_spans(unit, size)))
        for unit, size in zip(_EDIT_UNITS, (col("size"), F.size("words")))
    )
    word_contexts = when(F.size("words") >= min_shared_words, word_contexts).otherwise(
        array()
    )
    return store(
        lines.filter(col("line").rlike(_ALPHANUMERIC_PATTERN)).select(
            *_POSITION_KEY,
            *(xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_KEY),
            concat(char_contexts, word_contexts).alias("halves"),
        )
    )


def _make_span(
    unit: _EditUnit,
    text: Column,
    context: Column,
    extra: Column,
    start: Column,
    end: Column,
) -> Column:
    """Build a span that may contain an edit, with a hash of the surrounding text as ``context``.

    ``extra`` is 1 when the line is treated as the longer of a pair. Its span is then one unit
    longer, and ``start`` and ``end`` are offsets in the shorter line.
    """
    return struct(
        _hash_context(unit, text, context, start, end + extra).alias("context"),
        extra.alias("extra"),
        unit.part(text, start + 1, end + extra - start).alias("stretch"),
    )


def _hash_context(
    unit: _EditUnit, text: Column, context: Column, start: Column, end: Column
) -> Column:
    """Hash the text before and after a gap.

    Arrays are hashed as if concatenated, so ``start`` is included to mark the gap's position.
    """
    return xxhash64(
        context, start, unit.part(text, lit(1), start), unit.rest(text, end + 1)
    )


def _half_spans(unit: _EditUnit, length: Column) -> list[Column]:
    """Build spans for both halves of a line, to match lines of equal length or one unit shorter."""
    spans = []
    for extra in (0, 1):
        size = length - extra
        midpoint = shiftright(size, 1)
        context = xxhash64(lit(unit.column), size)
        for start, end in ((lit(0), midpoint), (midpoint, size)):
            spans.append(
                _make_span(unit, col(unit.column), context, lit(extra), start, end)
            )
    return spans


def _find_near_duplicate_lines(
    lines: DataFrame, texts: DataFrame, min_shared_words: int
) -> DataFrame:
    """Return the first position of each distinct line that is one edit from an earlier line."""
    half_spans = lines.select(
        *_POSITION_KEY, *_LINE_HASH_KEY, posexplode("halves").alias("half", "context")
    )
    half_spans = _filter_shared_contexts(
        half_spans.withColumn("extra", shiftright("half", 1) % 2)
    )
    candidates = _get_first_occurrences_with_text(half_spans, texts)

    char_variants, word_variants = (
        _generate_deletion_variants(
            unit,
            store(
                _filter_shared_contexts(
                    _split_into_blocks(
                        unit, _get_candidate_half_spans(unit, candidates)
                    )
                )
            ),
        )
        for unit in _EDIT_UNITS
    )
    matches = _filter_after_first_occurrence(
        char_variants.union(word_variants), ["variant"]
    )
    pairs = store(
        matches.groupBy(*_POSITION_KEY, "first").agg(every("by_word").alias("by_word"))
    )

    hot_keys = find_hot_keys(pairs.groupBy("first").count(), ["first"], "count")
    earlier_lines = candidates.select(
        struct(*_POSITION_KEY).alias("first"), col("line").alias("earlier")
    )
    later_lines = _add_salt(pairs.join(candidates, _POSITION_KEY))
    pairs = salted_join(later_lines, earlier_lines, ["first"], hot_keys, "spread")
    is_near_duplicate = when(
        col("by_word"), _within_one_word("line", "earlier", min_shared_words)
    )
    return pairs.filter(
        is_near_duplicate.otherwise(_within_one_edit("line", "earlier"))
    ).select(*_POSITION_KEY)


def _within_one_word(left_col: str, right_col: str, min_shared_words: int) -> Column:
    """Check whether two lines' common prefix and suffix cover all but at most one word.

    The lines must also share at least ``min_shared_words`` words.
    """

    def common_prefix_length(left: Column, right: Column) -> Column:
        is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
        return array_position(array_append(is_equal, False), False) - 1

    left = _split_words(left_col)
    right = _split_words(right_col)
    affix_length = common_prefix_length(left, right) + common_prefix_length(
        reverse(left), reverse(right)
    )
    n_shared = least(affix_length, F.size(left), F.size(right))
    return n_shared >= greatest(
        F.size(left) - 1, F.size(right) - 1, lit(min_shared_words)
    )


def _within_one_edit(left_col: str, right_col: str) -> Column:
    """Check whether the Levenshtein distance between two lines is at most 1.

    Spark's edit distance takes quadratic time, so matching halves are stripped first.
    """

    def strip_common_half(texts: Column, _: Column) -> Column:
        half_length = shiftright(least(F.length(texts[0]), F.length(texts[1])), 1)
        suffixes = transform(texts, lambda text: substr(text, half_length + 1))
        prefixes = transform(
            texts, lambda text: F.left(text, F.length(text) - half_length)
        )
        return (
            when(startswith(texts[0], F.left(texts[1], half_length)), suffixes)
            .when(endswith(texts[0], F.right(texts[1], half_length)), prefixes)
            .otherwise(texts)
        )

    def is_within_threshold(texts: Column) -> Column:
        return levenshtein(texts[0], texts[1], 1) >= 0

    iterations = array_repeat(lit(0), log2(F.length(left_col) / 32).cast("int"))
    return aggregate(
        iterations, array(left_col, right_col), strip_common_half, is_within_threshold
    )


def _filter_shared_contexts(spans: DataFrame) -> DataFrame:
    """Keep spans whose context is shared by distinct lines, at least one with ``extra`` of 0."""
    context_stats = spans.groupBy("context").agg(
        count("*").alias("n_rows"),
        ((F.min("hash_a") != F.max("hash_a")) & (F.min("extra") == 0)).alias(
            "is_shared"
        ),
    )
    shared_contexts = store(context_stats.filter("is_shared").drop("is_shared"))
    hot_keys = find_hot_keys(shared_contexts, ["context"], "n_rows")
    prefiltered = _add_salt(_prefilter_spans(spans, shared_contexts))
    return salted_join(
        prefiltered, shared_contexts, ["context"], hot_keys, "spread", "semi"
    ).drop("spread")


def _prefilter_spans(spans: DataFrame, shared_contexts: DataFrame) -> DataFrame:
    """Prefilter spans against a broadcast bitmap of shared contexts, without shuffling the spans.

    False positives are possible, but every span with a shared context is kept.
    """
    slot = pmod(shiftright("context", 6), lit(_BITMAP_SLOTS))
    bit_mask = expr("shiftleft(1L, int(context & 63))")
    bitmap = shared_contexts.groupBy(slot.alias("slot")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (slot == col("slot")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return spans.join(broadcast(bitmap), is_set, "semi")


def _get_first_occurrences_with_text(
    half_spans: DataFrame, texts: DataFrame
) -> DataFrame:
    """Materialize the first occurrence of each distinct line in ``half_spans``, with its text."""
    first_occurrences = half_spans.groupBy(*_LINE_HASH_KEY).agg(
        F.min(struct(*_POSITION_KEY)).alias("first"),
        collect_set("half").alias("halves"),
    )
    lines_to_fetch = collect_list(struct("line_no", "hash_a", "halves")).alias("wanted")
    lines_by_doc = (
        first_occurrences.select("first.*", "hash_a", "halves")
        .groupBy(*_DOC_KEY)
        .agg(lines_to_fetch)
    )
    joined = texts.join(lines_by_doc, _DOC_KEY).withColumn("lines", split("text", "\n"))
    joined = joined.select(*_DOC_KEY, "lines", inline("wanted"))
    joined = joined.select(
        *_POSITION_KEY, "hash_a", "halves", _trim_line(get("lines", "line_no"))
    )
    return store(joined.dropDuplicates(_POSITION_KEY))


def _get_candidate_half_spans(unit: _EditUnit, candidates: DataFrame) -> DataFrame:
    """Rebuild the spans listed in each candidate's ``halves`` for the given edit unit."""
    halves = candidates.withColumn("half", explode("halves"))
    halves = halves.filter(shiftright("half", 2) == _EDIT_UNITS.index(unit))
    halves = halves.withColumn("words", _split_words("line")).withColumn(
        "size", unit.length(unit.column)
    )
    span = get(array(*_half_spans(unit, col("size"))), col("half") % 4).alias("half")
    return halves.select(*_POSITION_KEY, "hash_a", span).select(
        *_POSITION_KEY, "hash_a", "half.*"
    )


def _split_into_blocks(unit: _EditUnit, spans: DataFrame) -> DataFrame:
    """Split each span of n units into about sqrt(n) blocks."""
    sized_spans = spans.withColumn("size", unit.length("stretch") - col("extra"))
    sized_spans = sized_spans.withColumn(
        "width", greatest(sqrt("size").cast("int"), lit(16))
    )
    # One half of a single-character line is empty, but still needs a block to match an insertion.
    last_offset = greatest(col("size") - 1, lit(0))
    starts = explode(sequence(lit(0), last_offset, col("width")))
    end = least(col("start") + col("width"), col("size"))
    block = _make_span(unit, *map(col, ("stretch", "context", "extra", "start")), end)
    blocks = sized_spans.withColumn("start", starts).select(
        *_POSITION_KEY, "hash_a", block.alias("block")
    )
    return blocks.select(*_POSITION_KEY, "hash_a", "block.*")


def _generate_deletion_variants(unit: _EditUnit, spans: DataFrame) -> DataFrame:
    """Generate a hashed join key for each single-unit deletion and insertion point in a span."""
    length = unit.length("stretch")
    n_deleted = explode(sequence(col("extra"), least(length, lit(1))))
    position = explode(sequence(lit(0), length - col("deleted")))
    exploded = spans.withColumn("deleted", n_deleted).withColumn("position", position)
    start = col("position")
    end = col("position") + col("deleted")
    variant = _hash_context(unit, col("stretch"), col("context"), start, end)
    return exploded.select(
        *_POSITION_KEY,
        variant.alias("variant"),
        lit(unit is _WORD_UNIT).alias("by_word"),
    )


def _filter_after_first_occurrence(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows after the first occurrence of their key, adding that position as ``first``."""
    position = struct(*_POSITION_KEY)
    groups = df.groupBy(*keys).agg(
        F.min(position).alias("first"), count("*").alias("n_rows")
    )
    groups = store(groups.filter(col("n_rows") > 1))
    joined = salted_join(
        _add_salt(df), groups, keys, find_hot_keys(groups, keys, "n_rows"), "spread"
    )
    return joined.filter(position > col("first"))


def _add_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("spread", F.hash(*_POSITION_KEY))


def _remove_lines(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Remove the lines listed in the ``removed`` column from each document's text."""

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda i: get(lines, i)), "\n")

    lines = split("row.text", "\n")
    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    text = when(isnotnull("removed"), transform(array(lines), rebuild_text)[0])
    keyed_docs = docs.drop(*_ADDED_COLUMNS).select(
        *_doc_key_columns(), struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(lines_to_remove, _DOC_KEY, "left").select(
        col("row").withField("text", text.otherwise(col("row.text"))).alias("row"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        sort_array(coalesce("removed", array())).alias("removed_lines"),
    )
    return deduplicated.select("row.*", *_ADDED_COLUMNS)
