"""Pack documents into training sequences of several context lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Short documents do not need a long
context window, and a training step is as slow as its most expensive sequence. Each document is
therefore assigned to the smallest tier that fits it, each tier is packed, gaps are filled from
smaller tiers, and sequences of equal length and similar attention cost are batched into steps.

Documents are hash-partitioned into pools of bounded size. This single shuffle also randomizes the
corpus order and makes the result independent of the input partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillwatch.llm.copies import number_duplicates
from tillwatch.llm.runtime import (
    SLICE_BYTES,
    arrow_schema,
    prepare_workers,
    slice_batch,
)
from tillwatch.llm.subwords import Encoder, encoder_for, broadcast_vocabulary
from tillwatch.llm.text import sanitize_text

TIERS = (512, 1024, 2048)
POOL_BYTES = 4 << 20

PIECES_SCHEMA = """
    doc_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long, tier int, step_id long
"""

# Per-row overhead added to the text size, so that empty texts also count towards the pool size.
_ROW_BYTES = 64


class Piece(NamedTuple):
    """A contiguous token span of the document at index ``row`` in a pool."""

    length: int
    row: int
    start: int


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_size: int = 8,
    vocabulary: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its position.

    A piece contains ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    encoded as little-endian 32-bit ``ids``. It is placed at ``offset`` in a sequence of ``tier``
    tokens. No token is dropped or duplicated. Each pool has at most one partially filled sequence
    and one incomplete step.

    Null text is treated as empty and encodes to ``end_id`` alone. Long texts are split into full
    windows plus a remainder. Null ids pass through, and duplicate rows are packed once per
    occurrence. Ties are broken by id and text. Other columns are ignored, and empty input returns
    no rows.

    Args:
        end_id: End-of-document token id, appended to each document.
        tiers: Context lengths in tokens.
        step_size: Sequences per training step, such as one per data-parallel worker.
        pool_bytes: Target bytes of text that one task packs at a time.
    """
    if not tiers or min(*tiers, step_size) < 1:
        raise ValueError("tiers and step_size must be positive")
    prepare_workers(docs.sparkSession)
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    schema = arrow_schema(PIECES_SCHEMA)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = pool["doc_id"].to_pylist()
        tokens = list(_encode(pool, encoder_for(vocab_broadcast.value), end_id))
        base_id = key[0].as_py() << 32
        rows = []
        for step_idx, (tier, step) in enumerate(
            plan_steps(map(len, tokens), tiers, step_size)
        ):
            for sequence_id, window in enumerate(step, base_id + step_idx * step_size):
                offsets = accumulate((piece.length for piece in window), initial=0)
                for (length, row, start), offset in zip(window, offsets):
                    ids = tokens[row][start : start + length].tobytes()
                    position = (sequence_id, offset, tier, base_id + step_idx)
                    rows.append(
                        (doc_ids[row], start, length, ids, len(tokens[row]), *position)
                    )
        return pa.table([list(column) for column in zip(*rows)], schema=schema)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return (
        _assign_pools(texts, pool_bytes)
        .groupBy("pool")
        .applyInArrow(pack_pool, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``offsets`` where attention resets."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    keys = ["step_id", "sequence_id", "tier"]
    sequences = pieces.groupBy(*keys).agg(parts)
    return sequences.select(
        *keys, ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def plan_steps(
    lengths: Iterable[int], tiers: Sequence[int], step_size: int
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield ``(tier, windows)`` for each training step, given the document lengths."""
    sizes = sorted(set(tiers), reverse=True)
    pending = [Piece(length, row, 0) for row, length in enumerate(lengths)]
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        pending = sorted(
            part for piece in pending for part in _split_piece(piece, size)
        )
        n_tokens = _tokens(pending)
        tier_start = bisect_left(pending, (next_size + 1,))
        pending, tier_pieces = pending[:tier_start], pending[tier_start:]
        windows = []
        while tier_pieces:
            windows.append(_fill_gap_best_fit(tier_pieces, size))

        # Round up to whole steps where there are enough tokens. The smallest tier takes the rest.
        n_steps = min(-(-len(windows) // step_size), n_tokens // (size * step_size))
        n_windows = n_steps * step_size if next_size else n_tokens // size
        windows.sort(key=_tokens, reverse=True)
        pending = sorted(
            [*pending, *(piece for window in windows[n_windows:] for piece in window)]
        )
        windows = windows[:n_windows] + [[] for _ in range(n_windows - len(windows))]

        for fill_gap in (_fill_gap_best_fit, _fill_gap_by_splitting):
            for window in windows:
                window += fill_gap(pending, size - _tokens(window))
        if pending and not next_size:
            windows.append(pending)
        windows.sort(key=attention_cost, reverse=True)
        for start in range(0, len(windows), step_size):
            yield size, windows[start : start + step_size]


def attention_cost(window: Iterable[Piece]) -> int:
    """Count the attended token pairs when attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in window)


def _assign_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Hash rows into pools, spreading out large sources and even exact duplicates."""
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    numbered, total_bytes = number_duplicates(
        texts, texts.columns, row_bytes, pool_bytes // 4
    )
    pool = pmod(xxhash64(*numbered.columns), lit(max(1, -(-total_bytes // pool_bytes))))
    return numbered.select(*texts.columns, pool.alias("pool"))


def _encode(pool: pa.Table, encoder: Encoder, end_id: int) -> Iterator[np.ndarray]:
    for batch in pool.to_batches():
        for chunk in slice_batch(batch, "text", 2 * SLICE_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield from np.split(
                terminated_ids, offsets[1:-1] + np.arange(1, len(chunk))
            )


def _tokens(pieces: Iterable[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _split_piece(piece: Piece, size: int) -> Iterator[Piece]:
    for offset in range(0, piece.length, size):
        yield Piece(min(size, piece.length - offset), piece.row, piece.start + offset)


def _fill_gap_best_fit(pieces: list[Piece], gap: int) -> list[Piece]:
    """Pop the longest pieces that fit the gap, or an exactly fitting pair, from a sorted list."""
    selected = []
    while n_fitting := bisect_right(pieces, (gap + 1,)):
        candidates = range(n_fitting - 1, -1, -1)[:32]
        exact_fits = (
            i
            for i in candidates
            if _contains_length(pieces, gap - pieces[i].length, before=i)
        )
        selected.append(pieces.pop(next(exact_fits, n_fitting - 1)))
        gap -= selected[-1].length
    return selected


def _contains_length(pieces: list[Piece], length: int, before: int) -> bool:
    idx = bisect_left(pieces, (length,), hi=before)
    return length == 0 or (idx < before and pieces[idx].length == length)


def _fill_gap_by_splitting(pieces: list[Piece], gap: int) -> list[Piece]:
    """Fill the gap from the shortest pieces first, so that few documents are split."""
    selected = []
    while gap and pieces:
        length, row, start = pieces.pop(0)
        selected.append(Piece(min(length, gap), row, start))
        if length > gap:
            insort(pieces, Piece(length - gap, row, start + gap))
        gap -= selected[-1].length
    return selected
