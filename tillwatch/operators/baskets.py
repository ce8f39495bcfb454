"""Group products that are frequently purchased together.

Two products are linked if their shared invoice count meets both an absolute minimum and a minimum
fraction of each product's invoices. Generating all pairs is quadratic in invoice size. Two exact
optimizations avoid that cost, so no invoice has to be dropped for being too large.

*Prefix filtering* (Chaudhuri, Ganti and Kaushik, 2006). For a product that requires ``k`` shared
invoices, fewer than ``k`` of its largest invoices form the suffix and the rest form the prefix.
Every link must appear in at least one prefix invoice, so only the prefix generates candidates.
Candidates that could still meet their threshold are then verified against the suffix.

*Cores.* A wholesaler who repeatedly orders the whole catalogue creates too many huge invoices to
fit in the suffix. These products are first tested against a few hub products, which connects most
of them. Pairs that are already connected cannot change the result, so no pairs are generated within
the largest connected component (the core) of such an invoice.

The remaining pairs from large invoices are never shuffled. Products are hashed into blocks, and
each pair of blocks (a *cell*) is assigned to one task. Each line is replicated to every cell of its
block, so all invoices shared by two products are co-located and counted in one partition.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.columns import value_if_or_zero
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from tillwatch.schemas import LINE_KEY
from tillwatch.session import shuffle_partitions
from tillwatch.sources.scratch import materialize

MIN_SHARED_INVOICES = 3
MIN_SHARE = Fraction(1, 5)

# Line count thresholds: large invoices generate pairs per cell, and huge ones also skip core pairs.
LARGE_INVOICE = 256
HUGE_INVOICE = 1024

HUBS_PER_PRODUCT = 3

# The block count targets this many cells per task and about this many lines of the largest invoice
# per block, which bounds the size of the arrays collected in each task.
CELLS_PER_TASK = 4
BLOCK_LINES = 50_000

_LINK_COLUMNS = ("stock_code", "partner")
_PAIR_COLUMNS = ("id", "partner_id", "bar")


def co_purchase_groups(
    sales: DataFrame,
    min_shared: int = MIN_SHARED_INVOICES,
    min_share: Fraction = MIN_SHARE,
) -> DataFrame:
    """Return each sold product with the size and smallest stock code of its connected component."""
    lines = materialize(sales.select(*LINE_KEY).distinct())
    lines = materialize(
        with_group_aggregates(lines, ["invoice_no"], "size", spread_by="stock_code")
    )
    profiles = _profile_products(lines, min_shared, min_share)
    products = materialize(profiles.withColumn("id", monotonically_increasing_id()))

    hub_links = _find_hub_links(lines, products)
    if hub_links is None:
        ungrouped = products.withColumn("group_code", lit(None).cast("string"))
        links = _find_prefix_links(lines, ungrouped, cores=False)
    else:
        grouped = materialize(_with_group_code(products, hub_links))
        links = _find_prefix_links(lines, grouped, cores=True).union(hub_links)

    members = _with_group_code(products.select("stock_code"), links)
    groups = with_group_aggregates(
        members, ["group_code"], "group_size", spread_by="stock_code"
    )
    return groups.select("stock_code", "group_code", "group_size")


def _with_group_code(products: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``group_code``, the smallest stock code in each product's connected component."""
    roots = connected_components(links).toDF("stock_code", "group_code")
    grouped = products.join(roots, "stock_code", "left")
    return grouped.withColumn("group_code", coalesce("group_code", "stock_code"))


def _profile_products(
    lines: DataFrame, min_shared: int, min_share: Fraction
) -> DataFrame:
    """Compute each product's invoice count (``invoices``) and minimum link overlap (``need``).

    ``aside`` counts the suffix invoices, those larger than ``size_limit``. Both come from a
    histogram of invoice sizes, which avoids ranking a hot product's invoices in a single task.
    """
    product_window = Window.partitionBy("stock_code")
    share_threshold = ceil(
        col("invoices") * min_share.numerator / min_share.denominator
    )
    histogram = (
        lines.groupBy("stock_code", "size")
        .count()
        .withColumn(
            "this_large", F.sum("count").over(product_window.orderBy(desc("size")))
        )
        .withColumn("invoices", F.sum("count").over(product_window))
        .withColumn("need", greatest(lit(min_shared), share_threshold))
    )
    # Small invoices use only half the suffix budget, so incidental co-occurrences need no lookup.
    min_overlap = col("need")
    suffix_budget = when(col("size") > LARGE_INVOICE, min_overlap).otherwise(
        least(min_overlap, min_overlap / 2 + 1)
    )
    in_suffix = col("this_large") < suffix_budget
    return histogram.groupBy("stock_code", "invoices", "need").agg(
        F.sum(value_if_or_zero(in_suffix, "count")).alias("aside"),
        F.max(value_if_or_zero(~in_suffix, "size")).alias("size_limit"),
    )


def _join_by_product(
    lines: DataFrame, lookup: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    return salted_join(lines, lookup, ["stock_code"], hot_keys, spread_by="invoice_no")


def _find_hub_links(lines: DataFrame, products: DataFrame) -> DataFrame | None:
    """Find hub links for products with huge prefix invoices, or ``None`` if no product has any.

    Each product samples a few of its huge invoices by min-hash and is tested against their hubs.
    Among the products that sampled an invoice, the hub is the one with the most huge invoices in
    excess of its minimum overlap.
    """
    bulk_products = products.filter(col("size_limit") > HUGE_INVOICE)
    if bulk_products.isEmpty():
        return None
    hot_keys = find_hot_keys(bulk_products, ["stock_code"], "invoices")
    huge_invoice_lines = lines.filter(col("size") > HUGE_INVOICE)
    sample_exprs = [
        min_by("invoice_no", xxhash64(lit(seed), "invoice_no"))
        for seed in range(HUBS_PER_PRODUCT)
    ]
    sampled = materialize(
        _join_by_product(huge_invoice_lines, bulk_products, hot_keys)
        .groupBy("stock_code", "need")
        .agg(
            (count("*") - col("need")).alias("spare"),
            array(*sample_exprs).alias("draws"),
        )
        .select("stock_code", "need", "spare", explode("draws").alias("invoice_no"))
    )
    hub = F.max(struct("spare", "stock_code", "need")).alias("hub")
    pairs = (
        with_group_aggregates(
            sampled, ["invoice_no"], "n_drawn", hub, spread_by="stock_code"
        )
        .selectExpr(
            "stock_code", "hub.stock_code partner", "greatest(need, hub.need) missing"
        )
        .distinct()
    )
    return materialize(
        _verify_candidate_pairs(
            _join_by_product(huge_invoice_lines, pairs, hot_keys), huge_invoice_lines
        )
    )


def _find_prefix_links(lines: DataFrame, products: DataFrame, cores: bool) -> DataFrame:
    """Use prefix filtering to find all links between products not yet sharing a ``group_code``."""
    hot_keys = find_hot_keys(products, ["stock_code"], "invoices")
    eligible_lines = _join_by_product(
        lines, products.filter("invoices >= need"), hot_keys
    )
    prefix_lines = eligible_lines.filter("size <= size_limit")
    prefix_lines = (
        _with_core_flag(prefix_lines)
        if cores
        else prefix_lines.withColumn("in_core", lit(False))
    )
    candidates = materialize(_candidates(prefix_lines, products))
    suffix_lines = eligible_lines.filter("size > size_limit").select(*LINE_KEY)
    lookups = _join_by_product(suffix_lines, candidates.filter("missing > 0"), hot_keys)
    return (
        candidates.filter("missing <= 0")
        .select(*_LINK_COLUMNS)
        .union(_verify_candidate_pairs(lookups, lines))
    )


def _verify_candidate_pairs(lookups: DataFrame, lines: DataFrame) -> DataFrame:
    """Return pairs whose partner is on at least ``missing`` of their invoices in ``lookups``."""
    partner_lines = lines.select("invoice_no", col("stock_code").alias("partner"))
    matches = lookups.join(partner_lines, partner_lines.columns, "semi")
    return (
        matches.groupBy(*_LINK_COLUMNS, "missing")
        .count()
        .filter("count >= missing")
        .select(*_LINK_COLUMNS)
    )


def _with_core_flag(prefix_lines: DataFrame) -> DataFrame:
    """Add ``in_core``, which flags the lines of the largest product group in each huge invoice."""
    cores = materialize(
        prefix_lines.filter(col("size") > HUGE_INVOICE)
        .groupBy("invoice_no", "group_code")
        .count()
        .groupBy("invoice_no")
        .agg(
            max_by("group_code", "count").alias("core"), F.sum("count").alias("n_lines")
        )
    )
    hot_keys = find_hot_keys(cores, ["invoice_no"], "n_lines")
    joined = salted_join(
        prefix_lines,
        cores,
        ["invoice_no"],
        hot_keys,
        spread_by="stock_code",
        how="left",
    )
    return joined.withColumn("in_core", col("group_code").eqNullSafe(col("core")))


def _candidates(prefix_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Generate candidate pairs with the number of shared invoices still required (``missing``).

    ``stock_code`` is the product with the lower size limit. Every shared invoice up to that limit
    has been counted, so any others must be in its suffix. Pairs far outnumber lines, so they are
    aggregated by integer ID, and stock codes are joined back only after filtering.
    """
    product_stats = struct(
        "id", "size_limit", "aside", "need", "invoices", "group_code"
    )
    lines = prefix_lines.select(
        "invoice_no", "size", "in_core", product_stats.alias("product")
    )
    small_invoice_lines = lines.filter(col("size") <= LARGE_INVOICE).select(
        "invoice_no", "product"
    )
    pairs = small_invoice_lines.toDF("invoice_no", "one").join(
        small_invoice_lines.toDF("invoice_no", "other"), "invoice_no"
    )
    counts = (
        _filter_candidate_pairs(pairs.filter("one.id < other.id"))
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )

    max_size = products.agg(F.max("size_limit")).first()[0] or 0
    if max_size > LARGE_INVOICE:
        n_partitions = shuffle_partitions(prefix_lines.sparkSession)
        n_blocks = max(
            math.isqrt(2 * CELLS_PER_TASK * n_partitions), max_size // BLOCK_LINES + 1
        )
        large_invoice_pairs = _count_pairs_by_cell(
            lines.filter(col("size") > LARGE_INVOICE), n_blocks, n_partitions
        )
        cell = _cell_id(_block_id("id", n_blocks), _block_id("partner_id", n_blocks))
        # Both inputs are co-partitioned, so the sum needs no further shuffle.
        small_invoice_pairs = counts.withColumn("cell", cell).repartition(
            n_partitions, "cell"
        )
        combined = small_invoice_pairs.unionByName(
            _filter_candidate_pairs(large_invoice_pairs, "cell", "count")
        )
        counts = combined.groupBy("cell", *_PAIR_COLUMNS).agg(
            F.sum("count").alias("count")
        )

    partners = products.selectExpr("id as partner_id", "stock_code as partner")
    candidates = (
        counts.filter("count >= bar").join(products, "id").join(partners, "partner_id")
    )
    return candidates.selectExpr(*_LINK_COLUMNS, "bar + aside - count as missing")


def _filter_candidate_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep pairs that could form a new link and add ``bar``, their minimum prefix overlap."""
    order_condition = """(
        one.size_limit < other.size_limit or one.size_limit = other.size_limit and one.id < other.id
    )"""
    return (
        pairs.filter("one.invoices >= other.need and other.invoices >= one.need")
        .filter("(one.group_code = other.group_code) is not true")
        .selectExpr(
            f"if({order_condition}, one.id, other.id) as id",
            f"if({order_condition}, other.id, one.id) as partner_id",
            f"greatest(one.need, other.need) - if({order_condition}, one.aside, other.aside) as bar",
            *extra_cols,
        )
    )


def _count_pairs_by_cell(
    lines: DataFrame, n_blocks: int, n_partitions: int
) -> DataFrame:
    """Generate product pairs with an invoice ``count``, partitioned by ``cell``.

    Invoices with identical products in a cell are expanded once. Pairs within a core are skipped.
    """
    source_block = _block_id("product.id", n_blocks)
    target_block = col("visited")
    replicated = lines.withColumn(
        "visited", explode(sequence(lit(0), lit(n_blocks - 1)))
    )

    def collect_products(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("product"))))

    is_left = source_block <= target_block
    is_right = source_block >= target_block
    in_core = col("in_core")
    sides = (
        struct(
            collect_products(left_filter).alias("ones"),
            collect_products(right_filter).alias("others"),
        )
        for left_filter, right_filter in (
            (is_left & ~in_core, is_right),
            (is_left & in_core, is_right & ~in_core),
        )
    )
    return (
        replicated.withColumn("cell", _cell_id(source_block, target_block))
        .repartition(n_partitions, "cell")
        .groupBy(
            "cell", (source_block != target_block).alias("has_two_blocks"), "invoice_no"
        )
        .agg(array(*sides).alias("sides"))
        .groupBy("cell", "has_two_blocks", "sides")
        .count()
        .select("*", inline("sides"))
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter("has_two_blocks or one.id < other.id")
    )


def _block_id(id_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(n_blocks))


def _cell_id(block: Column, other_block: Column) -> Column:
    return shiftleft(least(block, other_block), 32) + greatest(block, other_block)
