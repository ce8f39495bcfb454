"""Tests for the output and edge-case handling of each corpus pipeline stage."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, generate_prose
from tillwatch.llm.runtime import store


def test_stages_filter_expected_documents_and_pack_the_rest(spark, docs_of, encode):
    # The low-quality and duplicate documents are synthetic.
    clean_texts = [generate_prose(n, 200) for n in range(80)]
    essay = generate_prose(99, 3000, line_words=9999)
    notice = "Please subscribe to the newsletter."
    injected_texts = {
        "junk": clean_texts[0].upper(),
        "exact copy": clean_texts[1],
        "essay": essay,
        "near copy": essay + " The end.",
        "first notice": f"{generate_prose(90)}\n{notice}",
        "second notice": f"{generate_prose(91)}\n{notice[:-1]}!",
    }
    ids = {name: 80 + n for n, name in enumerate(injected_texts)}
    texts = enumerate([*clean_texts, *injected_texts.values()])
    rows = [
        (n, text, "en", "web" if n % 5 else "books", len(text)) for n, text in texts
    ]
    docs = docs_of(rows)

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
        assert docs.columns == corpus_pipeline.COLUMNS
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
    quality_filtered, line_deduped, near_deduped, mixed = stage_outputs
    assert set(range(len(rows))) - quality_filtered.keys() == {ids["junk"]}
    assert quality_filtered.keys() - line_deduped.keys() == {ids["exact copy"]}
    assert line_deduped.items() - quality_filtered.items() == {
        (ids["second notice"], generate_prose(91))
    }
    assert line_deduped.keys() - near_deduped.keys() == {ids["near copy"]}
    assert len(near_deduped) / 4 < len(mixed) and mixed.items() < near_deduped.items()

    packed_tokens = defaultdict(list)
    for segment in (
        corpus_pipeline.pack_sequences(spark, docs, "").orderBy("start").collect()
    ):
        packed_tokens[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert packed_tokens == {
        doc_id: [*encode(text), 1] for doc_id, text in mixed.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, docs_of, name):
    rows = make_edge_case_rows()
    stage = dict(corpus_pipeline.STAGES)[name]
    output_ids = [row.doc_id for row in stage(spark, docs_of(rows), "").collect()]
    input_ids = [row[0] for row in rows]
    expected = {
        "quality_rules": [100, 100, 101, 101, None],
        "line_dedup": input_ids,
        "simhash_near_dedup": [0, *range(3, 9), 100, 101, 101, None],
    }
    if name in expected:
        assert sorted(output_ids, key=str) == sorted(expected[name], key=str)
    elif name == "source_mixing":
        assert set(output_ids) <= set(input_ids) and output_ids.count(100) in (0, 2)
    else:
        assert set(output_ids) == set(input_ids)


def test_empty_table_passes_through_all_stages(spark, folder_of):
    result = corpus_pipeline.run(spark, folder_of([]))
    assert "sequence_id" in result.columns and result.collect() == []
