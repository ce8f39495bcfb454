"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.corpus import make_document_rows, make_edge_case_rows, generate_prose
from tillwatch.llm import line_dedup, queries
from tillwatch.operators import skew


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    n = len(commonprefix([a, b]))
    return a[n + 1 :] == b[n + 1 :] or a[n:] == b[n + 1 :] or a[n + 1 :] == b[n:]


def within_one_word(a, b, min_shared_words):
    return max(len(a), len(b)) - (a != b) >= min_shared_words and within_one_edit(a, b)


def reference_line_dedup(texts, max_edits=1, min_shared_words=9):
    seen_lines = {}
    for text in texts:
        output_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            if not any(character.isalnum() for character in line):
                output_lines.append(raw_line)
                continue
            words = re.split("[ \t\r]+", line)
            is_near_duplicate = max_edits and any(
                within_one_edit(line, seen_line)
                or within_one_word(words, seen_words, min_shared_words)
                for seen_line, seen_words in seen_lines.items()
            )
            if not (line in seen_lines or is_near_duplicate):
                output_lines.append(raw_line)
            seen_lines[line] = words
        n_lines = text.count("\n") + 1
        yield "\n".join(output_lines), n_lines, n_lines - len(output_lines)


def generate_edited_texts():
    """Generate texts whose lines vary in length and have up to two random edits.

    A small alphabet makes runs of repeated characters common.
    """
    rng = random.Random(0)
    base_lines = [
        "".join(rng.choices("ab é😀", k=n))
        for n in (3, 10, 19, 20, 21, 33, 64, 65, 700)
    ]
    lines = []
    for _ in range(900):
        line = rng.choice(base_lines)
        for _ in range(rng.choice([0, 1, 2, 2, 2])):
            size = len(line)
            pos = rng.choice([0, size, size - 1, size // 2, rng.randrange(size)])
            line = (
                line[:pos]
                + rng.choice(["", "a", "é", "Z"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line + rng.choice(["", "", "\r"]))
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


def test_dedup_with_salted_keys_matches_brute_force(
    spark, folder_of, sample_rows, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    texts = generate_edited_texts() + [row[1] for row in sample_rows]
    result = sorted(
        queries.deduplicated_lines(
            spark, folder_of(make_document_rows(texts))
        ).collect()
    )
    assert [row[1:] for row in result] == list(reference_line_dedup(texts))


def test_detects_single_character_edit_at_any_position_and_in_long_lines(docs_of):
    texts = []
    for size, positions in (
        (70, range(71)),
        (71, range(72)),
        (200_000, (0, 99_999, 150_001)),
    ):
        for pos in positions:
            for inserted, n_deleted in (("#", 0), ("#", 1), ("", 1)):
                line = f"{len(texts) * 7919:07}{generate_prose(len(texts), 200, line_words=999)}"
                line = (line.replace(" ", "_") * 200)[:size]
                edited = line[:pos] + inserted + line[pos + n_deleted :]
                texts.append(f"{line}\n{edited}\n%%{line[2:-2]}%%")
    result = (
        line_dedup.dedup_lines(docs_of(make_document_rows(texts)))
        .select("removed_lines")
        .collect()
    )
    assert [row.removed_lines for row in result] == [[1]] * len(texts)


def test_detects_single_word_edit_at_any_position_and_in_long_lines(docs_of):
    texts = ["Home\nContact", "The cat sat.\nThe horse sat."]
    for size, positions in (
        (9, range(10)),
        (10, range(11)),
        (71, range(72)),
        (20_000, (0, 10_000)),
    ):
        for pos in positions:
            for inserted, n_deleted in ((["other"], 0), (["other"], 1), ([], 1)):
                words = [f"w{len(texts)}x{n}" for n in range(size)]
                edited = words[:pos] + inserted + words[pos + n_deleted :]
                edited_twice = ["first", *words[1:-1], "last"]
                texts.append(
                    "\n".join(
                        [" ".join(words), " \t".join(edited), " ".join(edited_twice)]
                    )
                )
    result = (
        line_dedup.dedup_lines(docs_of(make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        expected[0] for expected in reference_line_dedup(texts)
    ]
    assert [row.removed_lines for row in result[:2] + result[32:]] == [[], []] + [
        [1]
    ] * 255


def test_deduplicates_large_document_with_downstream_filter(docs_of):
    lines = [f"entry {n:06} is number {n:06}" for n in range(30_000)]
    text = "\n".join([*lines, *lines, *(f"{line}!" for line in lines[::10])])
    result = line_dedup.dedup_lines(docs_of(make_document_rows([text]))).filter(
        "text != ''"
    )
    assert [row.text for row in result.collect()] == ["\n".join(lines)]


def test_removes_short_duplicates_and_preserves_formatting_lines(docs_of):
    texts = [
        "Menu\n\n}\n---\nRead more.\n7\nab",
        "Menu\n\n}\n---\nRead more!\n7\n#7\nb\n漢\nEnd",
    ]
    result = line_dedup.dedup_lines(docs_of(make_document_rows(texts))).orderBy(
        "doc_id"
    )
    assert [row.text for row in result.collect()] == [texts[0], "\n}\n---\nEnd"]


def test_zero_max_edits_removes_only_exact_duplicates(docs_of):
    texts = generate_edited_texts()
    result = line_dedup.dedup_lines(
        docs_of(make_document_rows(texts)), max_edits=0
    ).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [
        expected[0] for expected in reference_line_dedup(texts, 0)
    ]


def test_edge_case_rows_and_extra_columns_pass_through(docs_of):
    shared = "A line that three documents share."
    rows = make_edge_case_rows()
    extra_rows = [
        (None, shared),
        (-1, f"{shared}\n\n{shared}"),
        (-1, f"{shared}\n\n{shared}"),
    ]
    docs = docs_of(rows + extra_rows)
    result = line_dedup.dedup_lines(docs.withColumnRenamed("rank", "n_lines"))
    assert result.columns == [*docs.drop("rank").columns, "n_lines", "removed_lines"]
    expected = [row[:2] for row in rows] + [
        (None, ""),
        (-1, f"{shared}\n"),
        (-1, f"{shared}\n"),
    ]
    actual = result.filter("lines = 'clash'").select("doc_id", "text")
    assert Counter(actual.collect()) == Counter(expected)


def test_rejects_max_edits_above_one(docs_of):
    with pytest.raises(ValueError, match="max_edits"):
        line_dedup.dedup_lines(docs_of([]), max_edits=2)


def test_empty_input_returns_no_rows(spark, folder_of):
    assert queries.deduplicated_lines(spark, folder_of([])).collect() == []
