"""Tests for co-purchase groups and connected components against a brute-force reference."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tests.results import row_multiset, rows
from tillwatch.operators import baskets
from tillwatch.operators.components import connected_components


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def assert_groups_match_reference(
    spark, invoices, min_shared=3, min_share=Fraction(1, 5)
):
    lines = [
        (str(invoice_no), f"P{code}")
        for invoice_no, codes in enumerate(invoices)
        for code in codes
    ]
    invoices_by_product = defaultdict(set)
    for invoice, code in lines:
        invoices_by_product[code].add(invoice)
    edges = [
        (src, dst)
        for (src, src_invoices), (dst, dst_invoices) in combinations(
            invoices_by_product.items(), 2
        )
        if len(src_invoices & dst_invoices)
        >= max(min_shared, min_share * max(len(src_invoices), len(dst_invoices)))
    ]
    groups = reference_connected_components(invoices_by_product, edges)
    df = spark.createDataFrame(lines, "invoice_no string, stock_code string")
    result = baskets.co_purchase_groups(df, min_shared, min_share)
    assert row_multiset(result) == Counter(
        (code, min(group), len(group)) for code, group in groups.items()
    )
    return {frozenset(group) for group in groups.values()}


def random_invoices(seed):
    """Generate many small invoices with nearby product codes, plus a few very large invoices."""
    rng = random.Random(seed)
    small_invoices = []
    for _ in range(1500):
        base_code = int(600 * rng.random() ** 2)
        small_invoices.append(
            {base_code + rng.randrange(30) for _ in range(rng.randint(1, 4))}
        )
    return small_invoices + [rng.sample(range(630), size) for size in (40, 40, 300)]


@pytest.mark.parametrize(
    "seed, min_shared, min_share",
    [(1, 3, "1/5"), (2, 3, "1/5"), (3, 1, "1/2"), (4, 4, "1/10")],
)
def test_random_invoices(spark, seed, min_shared, min_share):
    groups = assert_groups_match_reference(
        spark, random_invoices(seed), min_shared, Fraction(min_share)
    )
    assert sum(len(group) > 1 for group in groups) > 1


def test_groups_products_that_co_occur_only_in_large_invoices(spark):
    identical_invoices = [range(400)] * 3
    overlapping_invoices = [range(1000, 1400), range(1100, 1500), range(1390, 1800)]
    groups = assert_groups_match_reference(
        spark, [*identical_invoices, *overlapping_invoices, [5], [5, 6], [1391]]
    )
    assert sorted(len(group) for group in groups if len(group) > 1) == [10, 400]


@pytest.mark.parametrize("seed, coverage", [(6, 0.9), (7, 0.15)])
def test_repeated_bulk_orders_across_product_range(spark, monkeypatch, seed, coverage):
    monkeypatch.setattr(baskets, "LARGE_INVOICE", 10)
    monkeypatch.setattr(baskets, "HUGE_INVOICE", 20)
    rng = random.Random(seed)
    code_ranges = [range(200)] * 7 + [range(300, 550)] * 7 + [range(150, 350)]
    bulk_invoices = [
        [code for code in codes if rng.random() < coverage] for codes in code_ranges
    ]
    groups = assert_groups_match_reference(spark, random_invoices(seed) + bulk_invoices)
    assert len(groups) > 10 and max(map(len, groups)) > 20


def test_large_invoice_pairs_are_aggregated_without_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(baskets, "LARGE_INVOICE", 10)
    monkeypatch.setattr(baskets, "BLOCK_LINES", 2)
    original_candidates = baskets._candidates

    def explain_candidates(*args):
        (df := original_candidates(*args)).explain()
        return df

    monkeypatch.setattr(baskets, "_candidates", explain_candidates)
    rng = random.Random(8)
    large_invoices = [rng.sample(range(300, 800), 25) for _ in range(100)] + [
        range(900, 925)
    ] * 3
    groups = assert_groups_match_reference(spark, random_invoices(8) + large_invoices)
    assert sum(len(group) > 1 for group in groups) > 5
    plan_above_union = capsys.readouterr().out.partition("Union")[0]
    assert (
        "Exchange"
        not in plan_above_union[plan_above_union.index("functions=[sum(count") :]
    )


def test_min_share_threshold_is_inclusive(spark):
    invoices = [[1, 2]] * 3 + [[1]] * 12 + [[3, 4]] * 3 + [[3]] * 13
    groups = assert_groups_match_reference(spark, invoices)
    assert groups == {frozenset(codes) for codes in (["P1", "P2"], ["P3"], ["P4"])}


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(300, 400)],
        (500, 500),
    ]
    edges += [(600, 601), (601, 600), (601, 602), (602, 600)]
    groups = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = rows(
        connected_components(spark.createDataFrame(edges, "one int, other int"))
    )
    assert sorted(result) == sorted(
        (n, min(group)) for n, group in groups.items() if n > min(group)
    )
