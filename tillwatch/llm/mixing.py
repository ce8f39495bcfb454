"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Reweighting sources shifts the language distribution, and vice versa. Iterative proportional fitting
(raking; Deming and Stephan, 1940) rescales the rates one dimension at a time until all shares
converge. A document's sampling rate is the product of one factor per dimension, and a hash makes
the sampling deterministic. A value with too few tokens for its target is saturated (sampled at the
maximum rate), and its shortfall is redistributed among the other values.

Spark sums the tokens per cell (a combination of one level per dimension), and only non-empty cells
are fitted. Targets may list any number of values; all unlisted values share one level. Factors are
attached with broadcast joins, which avoids a shuffle, so a skewed source adds no extra cost.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwatch.llm.runtime import store
from tillwatch.llm.topics import with_tokens_and_topic

log = logging.getLogger(__name__)

# Maps each column to a weight per value. The key ``None`` covers null and all unlisted values;
# if it is omitted, they keep their original share of the corpus.
Targets = Mapping[str, Mapping[object, float]]

DIMENSIONS = ("source", "lang", "topic")

# Default token budget, as a fraction of all tokens per allowed copy.
SAMPLE_FRACTION = 0.6


@dataclass(frozen=True)
class Calibration:
    """Sampling rate factors fitted to target shares.

    Attributes:
        values: Per column, the values listed in the targets, as strings.
        factors: Per column, a factor for unlisted values followed by one for each listed value.
            Saturated values have an infinite factor.
        max_copies: The maximum sampling rate.
        token_budget: The expected number of tokens in a sample.
        share_error: The maximum absolute difference between a fitted share and its target.
    """

    values: Mapping[str, Sequence[str]]
    factors: Mapping[str, Sequence[float]]
    max_copies: int
    token_budget: float
    share_error: float


def mix_documents(
    docs: DataFrame,
    targets: Targets | None = None,
    token_budget: int | None = None,
    max_copies: int = 1,
    seed: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Compute the sampling rate and copy count of each document.

    Returns ``doc_id``, ``source``, ``lang``, ``n_tokens``, ``topic``, ``rate`` and ``copies`` for
    each row. ``copies`` is the number of times the document is sampled, and ``rate`` is its
    expected value. Topics are inferred from the text; for a table that already has topics, use
    ``calibrate`` and ``sample_copy_counts`` directly. Targets default to the result of
    ``compute_smoothed_targets``; see ``calibrate`` for the other arguments.

    A null text counts as zero tokens and is sampled like any other document in its cell. Long texts
    are not truncated. Null sources and languages are treated as unlisted values. Rows with null ids
    are included. Duplicate rows are all counted and get the same copy count. Other columns are
    ignored, and empty input returns no rows.
    """
    return _calibrate_and_sample(
        docs, targets, token_budget, max_copies, seed, vocabulary
    ).drop("draw_key")


def sample_documents(
    docs: DataFrame,
    targets: Targets | None = None,
    token_budget: int | None = None,
    max_copies: int = 1,
    seed: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Return the rows sampled by ``mix_documents`` with all their columns, one row per copy."""
    copy_counts = _calibrate_and_sample(
        docs, targets, token_budget, max_copies, seed, vocabulary
    )
    sampled = copy_counts.filter("copies > 0").select(
        struct("doc_id", "draw_key").alias("doc"), "copies"
    )
    keyed_docs = docs.select(
        struct("doc_id", _sampling_key()).alias("doc"), struct("*").alias("row")
    )
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        keyed_docs.join(store(sampled.distinct()), "doc")
        .select("row", copy_index)
        .select("row.*")
    )


def compute_smoothed_targets(
    df: DataFrame, dimensions: Iterable[str] = DIMENSIONS, exponent: float = 0.7
) -> Targets:
    """Weight each value by its total ``n_tokens ** exponent``; exponents below 1 upweight rare values."""
    targets = {}
    for name in dimensions:
        token_counts = df.groupBy(col(name).cast("string").alias("value")).agg(
            _tokens()
        )
        valid_counts = (
            token_counts.filter("value is not null and n_tokens > 0")
            .toArrow()
            .sort_by("value")
        )
        targets[name] = {
            value: count**exponent
            for value, count in zip(*valid_counts.to_pydict().values())
        }
    return targets


def calibrate(
    df: DataFrame,
    targets: Targets,
    token_budget: int | None = None,
    max_copies: int = 1,
) -> Calibration:
    """Fit sampling rates by raking the ``n_tokens`` totals to the target shares.

    A value with too few tokens for its target is included in full, ``max_copies`` times, and its
    shortfall is redistributed among the other values. Conflicting targets are fitted on a
    best-effort basis. In both cases, a warning is logged if a share is off by more than 0.001.

    Args:
        token_budget: Defaults to ``SAMPLE_FRACTION`` of the tokens not excluded by a zero weight,
            multiplied by ``max_copies``.
        max_copies: The maximum number of times a document may be sampled.
    """
    weights = {
        name: {
            str(value): weight for value, weight in target.items() if value is not None
        }
        for name, target in targets.items()
    }
    if not targets or any(
        w < 0 for target in targets.values() for w in target.values()
    ):
        raise ValueError("targets must be given, and no weight may be negative")
    values = {name: list(listed) for name, listed in weights.items()}
    level_ids = {
        name: np.arange(len(listed) + 1, dtype="int32")
        for name, listed in values.items()
    }
    encoded = _lookup_by_level(df, values, level_ids).select("found.*", "row.n_tokens")
    cells = encoded.groupBy(*values).agg(_tokens()).filter("n_tokens > 0").toArrow()
    *levels, tokens = map(
        np.asarray, cells.sort_by([(name, "ascending") for name in weights])
    )

    marginals = [
        np.bincount(level, tokens, len(w) + 1)
        for level, w in zip(levels, weights.values())
    ]
    shares = [
        _compute_target_shares(
            marginal, list(weights[name].values()), targets[name].get(None)
        )
        for name, marginal in zip(weights, marginals)
    ]
    is_allowed = np.all(
        [share[level] > 0 for share, level in zip(shares, levels)], axis=0
    )
    available = tokens * is_allowed * float(max_copies)
    if token_budget is None:
        token_budget = SAMPLE_FRACTION * available.sum()
    if token_budget > available.sum() or (tokens.any() and not available.any()):
        log.warning(
            "the targets cannot all be met; they allow only %d tokens", available.sum()
        )
        token_budget = available.sum()
    preserve_unlisted = [targets[name].get(None) is None for name in weights]
    quotas, saturated = _compute_quotas(
        levels, available, shares, preserve_unlisted, token_budget
    )
    factors, _ = rake(levels, tokens, quotas, max_copies, whole=saturated)
    expected_tokens = tokens * _compute_rates(levels, factors, max_copies)
    residuals = [
        np.bincount(level, expected_tokens, len(s)) - token_budget * s
        for level, s in zip(levels, shares)
    ]
    error = float(np.abs(np.concatenate(residuals)).max() / max(token_budget, 1e-9))
    if error > 0.001:
        log.warning("the targets cannot all be met; a share is off by %.3f", error)
    return Calibration(
        values,
        {name: factor.tolist() for name, factor in zip(weights, factors)},
        max_copies,
        float(token_budget),
        error,
    )


def sample_copy_counts(
    df: DataFrame, calibration: Calibration, key_col: str, seed: int = 0
) -> DataFrame:
    """Add ``rate`` and ``copies`` columns. Sampling is deterministic given the seed and row key."""
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed).cast("long"), key_col), 11) / 2.0**53
    )
    with_factors = _lookup_by_level(df, calibration.values, calibration.factors)
    product = math.prod(col("found")[name] for name in calibration.values)
    rate = least(nanvl(product, lit(0.0)), lit(float(calibration.max_copies)))
    with_rate = with_factors.select(
        col("row").withField("rate", rate).alias("row")
    ).select("row.*")
    return with_rate.withColumn("copies", ceil(col("rate") - uniform_hash).cast("int"))


def rake(
    levels: Sequence[np.ndarray],
    tokens: np.ndarray,
    target_marginals: Sequence[np.ndarray],
    max_rate: float,
    max_iterations: int = 1000,
    whole: Sequence[np.ndarray] = (),
) -> tuple[list[np.ndarray], float]:
    """Run iterative proportional fitting and return per-dimension factors and the residual error.

    Args:
        levels: Per dimension, the level index of each cell.
        tokens: The token count of each cell.
        target_marginals: Per dimension, the target token count of each level.
        max_rate: The upper bound on any cell's sampling rate.
        whole: Per dimension, a mask of the saturated levels, which are fixed at ``max_rate``.
    """
    factors = [(target > 0).astype(float) for target in target_marginals]
    for factor, is_saturated in zip(factors, whole):
        factor[is_saturated] = np.inf
    budget = max(*(target.sum() for target in target_marginals), 1e-9)
    for _ in range(max_iterations):
        error = 0.0
        for level, factor, target in zip(levels, factors, target_marginals):
            fitted = np.bincount(
                level, tokens * _compute_rates(levels, factors, max_rate), len(target)
            )
            error = max(error, float(np.abs(fitted - target).max() / budget))
            factor *= np.divide(target, fitted, out=np.sign(target), where=fitted > 0)
        # Some factors diverge when the targets are infeasible.
        max_factor = max(
            factor.max(initial=0, where=np.isfinite(factor)) for factor in factors
        )
        if error < 1e-7 or max_factor > 1e50:
            break
    return factors, error


def _compute_rates(
    levels: Sequence[np.ndarray], factors: Sequence[np.ndarray], max_rate: float
) -> np.ndarray:
    """Compute each cell's sampling rate. Excluded levels take precedence over saturated ones."""
    with np.errstate(invalid="ignore"):
        rates = math.prod(factor[level] for factor, level in zip(factors, levels))
    return np.nan_to_num(rates.clip(max=max_rate))


def _calibrate_and_sample(
    docs, targets, token_budget, max_copies, seed, vocabulary
) -> DataFrame:
    keyed_docs = docs.select("doc_id", "source", "lang", _sampling_key(), "text")
    enriched = store(with_tokens_and_topic(keyed_docs, vocabulary=vocabulary))
    resolved_targets = targets or compute_smoothed_targets(enriched)
    return sample_copy_counts(
        enriched,
        calibrate(enriched, resolved_targets, token_budget, max_copies),
        "draw_key",
        seed,
    )


def _sampling_key() -> Column:
    column_hashes = (
        xxhash64(col(name).cast("string")) for name in ("source", "lang", "text")
    )
    return xxhash64(col("doc_id").cast("long"), *column_hashes).alias("draw_key")


def _tokens() -> Column:
    return F.sum("n_tokens").alias("n_tokens")


def _lookup_by_level(
    df: DataFrame,
    values: Mapping[str, Sequence[str]],
    level_entries: Mapping[str, Sequence],
) -> DataFrame:
    """Look up the entry for each row's level in every dimension, using broadcast joins.

    Returns the input columns in a ``row`` struct and the entries in a ``found`` struct. A column's
    first entry is the default for unlisted values; the rest follow the order of its ``values``.
    """
    joined = df.select(struct("*").alias("row"))
    result_cols = []
    for i, (name, listed) in enumerate(values.items()):
        entries = np.asarray(level_entries[name])
        key_col = f"value_{i}"
        entry_col = f"figure_{i}"
        table = pa.table(
            {key_col: pa.array(listed, pa.string()), entry_col: entries[1:]}
        )
        lookup = broadcast(df.sparkSession.createDataFrame(table))
        joined = joined.join(
            lookup, col("row")[name].cast("string") == col(key_col), "left"
        )
        result_cols.append(coalesce(entry_col, lit(entries[0].item())).alias(name))
    return joined.select("row", struct(*result_cols).alias("found"))


def _compute_quotas(
    levels: Sequence[np.ndarray],
    available: np.ndarray,
    shares: Sequence[np.ndarray],
    preserve_unlisted: Sequence[bool],
    budget: float,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each level's token quota and a mask of the saturated levels, per dimension."""

    def sum_by_level(cell_tokens: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(level, cell_tokens, len(share))
            for level, share in zip(levels, shares)
        ]

    capacities = sum_by_level(available)
    is_fixed = np.zeros(len(available), bool)
    while True:
        # A cell saturated in one dimension counts towards its levels' lower bounds in all others.
        constraints = zip(
            shares, sum_by_level(available * is_fixed), capacities, preserve_unlisted
        )
        quotas = [_allocate_budget(budget, *constraint) for constraint in constraints]
        saturated = [
            (quota >= capacity) & (capacity > 0)
            for quota, capacity in zip(quotas, capacities)
        ]
        in_saturated_level = np.any(
            [is_saturated[level] for is_saturated, level in zip(saturated, levels)],
            axis=0,
        )
        if not (in_saturated_level & ~is_fixed).any():
            return quotas, saturated
        is_fixed |= in_saturated_level
        # Saturated levels that jointly exceed the budget conflict, so fall back to plain raking.
        if available[is_fixed].sum() > budget:
            return quotas, []


def _allocate_budget(
    budget: float,
    shares: np.ndarray,
    min_tokens: np.ndarray,
    max_tokens: np.ndarray,
    preserve_unlisted: bool,
) -> np.ndarray:
    """Allocate a budget in proportion to the shares, subject to each level's bounds."""
    min_tokens = min_tokens.astype(float)
    max_tokens = max_tokens.astype(float)
    if preserve_unlisted:
        unlisted_quota = np.clip(
            budget * shares[0],
            budget - max_tokens[1:].sum(),
            budget - min_tokens[1:].sum(),
        )
        min_tokens[0] = max_tokens[0] = np.clip(
            unlisted_quota, min_tokens[0], max_tokens[0]
        )
    low = 0.0
    high = 2 * (max_tokens[shares > 0] / shares[shares > 0]).max(initial=0)
    while budget > 0 and low < (mid := (low + high) / 2) < high:
        if (mid * shares).clip(min_tokens, max_tokens).sum() <= budget:
            low = mid
        else:
            high = mid
    return (low * shares).clip(min_tokens, max_tokens)


def _compute_target_shares(
    marginal: np.ndarray, listed_weights: list[float], unlisted_weight: float | None
) -> np.ndarray:
    weights = np.array([unlisted_weight or 0.0, *listed_weights]) * (marginal > 0)
    corpus_shares = marginal / max(marginal.sum(), 1)
    if not weights.any():
        return corpus_shares
    shares = weights / weights.sum()
    if unlisted_weight is None:
        shares = shares * (1 - corpus_shares[0])
        shares[0] = corpus_shares[0]
    return shares
