"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import make_document_rows, make_edge_case_rows, generate_prose
from tillwatch.llm import queries, simhash
from tillwatch.llm.runtime import store
from tillwatch.operators import skew


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = (
        sum(n for h, n in hash_counts.items() if h >> bit & 1) for bit in range(64)
    )
    return sum(
        1 << bit for bit, n_set in enumerate(bit_counts) if 2 * n_set > len(shingles)
    )


def reference_groups(fingerprints):
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 3:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def generate_near_duplicate_chain(count):
    """Generate a chain of near-duplicate documents, each one word different from the previous."""
    rng = random.Random(0)
    words = generate_prose(0, 900).split()
    texts = []
    for n in range(count):
        words[rng.randrange(len(words))] = f"edit{n}"
        texts.append(" ".join(words))
    return [(500 - n, text, "en", "web", 0) for n, text in enumerate(texts)]


def test_groups_match_pairwise_reference(spark, folder_of, sample_rows, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 40)
    rows = make_edge_case_rows() + sample_rows + generate_near_duplicate_chain(60)
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = reference_groups(value for _, value in fingerprints)

    def get_min_doc_id(fingerprint):
        return min(
            {n for n, other in fingerprints if other in groups[fingerprint]} - {None},
            default=None,
        )

    result = queries.simhash_groups(spark, folder_of(rows)).collect()
    assert Counter(map(tuple, result)) == Counter(
        (n, f"{v:016x}", get_min_doc_id(v)) for n, v in fingerprints
    )
    assert any((a ^ b).bit_count() > 3 for a in groups for b in groups[a])


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(0, 256), (3, 256), (3, 12), (5, 256)]
)
def test_finds_all_near_duplicate_pairs_in_skewed_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [0, 5, 31, *range(32, 64, 3), 63]
    bit_flips = (rng.sample(variable_bits, rng.randint(0, 5)) for _ in range(200))
    unsigned = {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = sorted(value - (value >> 63 << 64) for value in unsigned)
    df = store(spark.createDataFrame(zip(fingerprints), "fingerprint long"))
    actual_pairs = list(
        map(
            tuple,
            simhash.find_near_duplicate_pairs(df, max_distance, bucket_size).collect(),
        )
    )
    all_pairs = combinations(fingerprints, 2)
    expected_pairs = {
        (a, b) for a, b in all_pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    assert set(actual_pairs) == expected_pairs
    assert bucket_size < len(fingerprints) or len(actual_pairs) == len(expected_pairs)


def test_keeps_exactly_one_row_per_group(docs_of):
    a = generate_prose(1, 900)
    b = generate_prose(2)
    c = generate_prose(3)
    rows = make_document_rows([b, a.upper(), a, a + " more", None, "", b])
    rows += [(7, c), (7, c), (None, b), (0, generate_prose(4))]
    docs = docs_of(rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(0, b), (0, generate_prose(4)), (1, a.upper()), (4, None), (7, c)]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_empty_table_returns_no_rows(spark, folder_of):
    assert queries.simhash_groups(spark, folder_of([])).collect() == []
