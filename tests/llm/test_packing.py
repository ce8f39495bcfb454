"""Tests that sequence packing preserves all tokens, minimizes padding and balances steps."""

import random
import zlib
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
from hypothesis import given, settings, strategies

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillwatch.llm import packing, queries


def test_segments_cover_documents_and_fill_sequences(
    spark, folder_of, sample_rows, encode
):
    rows = make_document_rows(EDGE_CASE_TEXTS) + sample_rows
    token_ids_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text, *_ in rows
    }
    segments = queries.packed_sequences(spark, folder_of(rows)).collect()

    tokens_covered = Counter()
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            tokens_covered[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        tokens_covered[segment.doc_id] += segment.length
    assert tokens_covered == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }

    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.length > 0
            and segment.offset == sequence_lengths[segment.sequence_id, segment.tier]
        )
        sequence_lengths[segment.sequence_id, segment.tier] += segment.length
    assert {tier for _, tier in sequence_lengths} == set(packing.TIERS)
    assert len({sequence_id for sequence_id, _ in sequence_lengths}) == len(
        sequence_lengths
    )
    pad_lengths = sorted(
        tier - length for (_, tier), length in sequence_lengths.items()
    )
    assert pad_lengths[0] == pad_lengths[-2] == 0


def test_sequences_preserve_tokens_of_edge_case_and_duplicate_rows(docs_of, encode):
    rows = make_edge_case_rows()
    sequences = packing.assemble_sequences(
        packing.pack_documents(docs_of(rows), 50256)
    ).collect()
    packed_tokens = Counter(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    )
    assert packed_tokens == Counter(
        token_id for _, text, *_ in rows for token_id in [*encode(text), 50256]
    )
    assert all(
        row.offsets[0] == 0 and len(row.ids) <= 4 * row.tier for row in sequences
    )


def test_pools_are_independent_of_partitioning_and_have_disjoint_ids(docs_of):
    docs = docs_of(
        make_document_rows(
            [generate_prose(n % 7, 30 + 11 * (n % 50)) for n in range(300)]
        )
    )
    baseline, repartitioned = (
        sorted(packing.pack_documents(df, 1, pool_bytes=100_000).collect())
        for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned
    assert len({segment.sequence_id >> 32 for segment in baseline}) > 3
    assert len({(segment.sequence_id, segment.offset) for segment in baseline}) == len(
        baseline
    )


def test_duplicate_rows_are_distributed_evenly_across_pools(docs_of, encode):
    text = generate_prose(0, 40)
    segments = packing.pack_documents(
        docs_of([(None, text)] * 2000), 1, pool_bytes=50_000
    ).collect()
    tokens_per_pool = Counter()
    for segment in segments:
        tokens_per_pool[segment.sequence_id >> 32] += segment.length
    assert tokens_per_pool.total() == 2000 * (len(encode(text)) + 1)
    assert len(tokens_per_pool) > 10 and max(tokens_per_pool.values()) < 1.5 * mean(
        tokens_per_pool.values()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.integers(1, 90), max_size=60), strategies.integers(1, 4)
)
def test_only_last_step_can_be_partial(lengths, step_size):
    steps = list(packing.plan_steps(lengths, (8, 16, 32), step_size))
    windows = [(tier, window) for tier, step in steps for window in step]
    pad_lengths = [
        tier - sum(segment.length for segment in window) for tier, window in windows
    ]
    assert all(len(step) == step_size for _, step in steps[:-1])
    assert all(window for _, window in windows)
    assert (
        min(pad_lengths, default=0) >= 0
        and sum(pad_length > 0 for pad_length in pad_lengths) <= 1
    )
    segments = [segment for _, window in windows for segment in window]
    tokens = [
        (segment.row, segment.start + n)
        for segment in segments
        for n in range(segment.length)
    ]
    assert sorted(tokens) == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]


def test_steps_are_balanced_and_short_documents_are_rarely_split():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) + 1 for _ in range(3000)]
    segment_counts = defaultdict(int)
    idle_fractions = []
    n_fillers = 0
    for tier, step in packing.plan_steps(lengths, packing.TIERS, 8):
        costs = list(map(packing.attention_cost, step))
        idle_fractions.append(1 - mean(costs) / max(costs))
        for segment in (segment for window in step for segment in window):
            segment_counts[segment.row] += 1
            n_fillers += tier == 2048 and lengths[segment.row] <= 512
    assert mean(idle_fractions) < 0.02 and n_fillers > 0
    assert (
        mean(
            segment_counts[row] > 1
            for row, length in enumerate(lengths)
            if length <= 2048
        )
        < 0.05
    )


def test_empty_table_returns_no_rows(spark, folder_of):
    assert queries.packed_sequences(spark, folder_of([])).collect() == []
