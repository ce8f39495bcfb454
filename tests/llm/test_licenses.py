"""Test license name detection at any position and fuzzy matching of license notices."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    random_texts,
)
from tillwatch.llm import licenses, queries
from tillwatch.llm.license_templates import TEMPLATES, LicenseTemplate

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TEMPLATE_TEXTS = {
    template.name: re.sub(r"[\[\]]", "", template.wording) for template in TEMPLATES
}


def reference_base_metrics(text):
    normalized = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", normalized)
    matches = [
        (position, label)
        for position in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_base_license_metrics_match_brute_force_search(spark, folder_of, sample_rows):
    fragments = "MIT mit license License, licenseé apache general public lesser - _ \n é 2".split(
        " "
    )
    rows = (
        make_edge_case_rows()
        + sample_rows
        + make_document_rows(random_texts(fragments, 400, 30, " "))
    )
    rows += make_document_rows(
        ["ends in mit", "license starts", "word " * 50_000 + "MIT_license"]
    )
    result = queries.license_scan(spark, folder_of(rows)).collect()
    expected = Counter(
        (doc_id, *reference_base_metrics(text)) for doc_id, text, *_ in rows
    )
    assert Counter(row[:6] for row in result) == expected
    for row in result:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.6 <= row.score <= 1 if row.labels else row.score == 0


def test_each_template_matches_its_own_text(docs_of):
    texts = [
        f"{generate_prose(0, 20)} {text} {generate_prose(1, 20)}"
        for text in TEMPLATE_TEXTS.values()
    ]
    for row in licenses.scan_licenses(docs_of(make_document_rows(texts))).collect():
        matches = {(match.template, match.start, match.score) for match in row.matches}
        assert (TEMPLATES[row.doc_id].name, 20, 1.0) in matches


def test_notice_match_requires_key_phrases_in_position(spark, folder_of):
    # Synthetic notices, deliberately altered for this test.
    mit = TEMPLATE_TEXTS["mit notice"]
    cases = {
        mit.replace("any person", "each and every reader").replace(
            "associated ", ""
        ): "mit",
        mit.replace("free of charge", "for a charge"): "",
        mit.replace("without restriction", "restriction without"): "",
        mit.replace("to deal", generate_prose(0, 40)): "",
        TEMPLATE_TEXTS["bsd 3-clause notice"]: "bsd-3-clause",
        TEMPLATE_TEXTS["bsd 2-clause notice"]: "bsd-2-clause",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Text: CC BY, data: CC BY-SA": "cc-by,cc-by-sa",
        "GNU Lesser General Public License": "gpl,lgpl",
        generate_prose(1): "",
    }
    result = sorted(
        queries.license_scan(spark, folder_of(make_document_rows(cases))).collect()
    )
    assert [row.labels for row in result] == list(cases.values())
    assert 0.6 < result[0].score < 1


def test_rejects_template_without_key_phrase(docs_of):
    with pytest.raises(ValueError, match="key phrase"):
        licenses.scan_licenses(
            docs_of([]), [LicenseTemplate("loose", "x", "no brackets here")]
        )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert queries.license_scan(spark, folder_of([])).collect() == []
