"""Extract the main text of web pages using two-pass block classification.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The
first pass classifies each block by length, link density and stop-word density. The second resolves
uncertain blocks using the labels of their nearest good or bad neighbours. Both passes also use
markup that identifies the article or boilerplate such as menus and footers, where available.
"""

import re
from enum import Enum
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.html_blocks import Block, extract_blocks
from tillwatch.llm.runtime import map_slices
from tillwatch.llm.text import sanitize_text

# Minimum lengths for a block to be classified, and to be accepted, without context.
SHORT_BLOCK_CHARS = 70
LONG_BLOCK_CHARS = 160

# Minimum stop-word densities for a block to count as possible prose and as definite prose.
STOP_WORD_DENSITY_LOW = 0.08
STOP_WORD_DENSITY_HIGH = 0.16

# Maximum fraction of characters in links, for blocks outside and inside a marked article.
MAX_LINK_DENSITY = 0.35
MAX_ARTICLE_LINK_DENSITY = 0.7

# The most common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the
    their they this to was we were which will with you
    à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas plus pour
    que qui se son sont sur un une vous
    als auch auf aus bei das dem den der des die ein eine er es für hat ich im in ist mit nach nicht
    sich sie sind und von wie wird zu
    al como con de del el en es la las lo los más no o para pero por que se su sus un una y
    """.split())

_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|\b(?:uses?|accept) (?:all )?cookies\b", re.IGNORECASE
)
_ADVERT_LABELS = ("advertisement", "sponsored", "publicité", "anzeige", "publicidad")


class BlockLabel(Enum):
    """The first-pass classification of a block."""

    GOOD = "good"
    BAD = "bad"
    LIKELY = "likely"
    UNCLEAR = "unclear"


def extract_main_text(
    pages_df: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Extract each row's main text, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The input needs ``page_id``, ``url`` and ``html``; other columns are ignored. The text contains
    the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed. Null or empty HTML and pages without an article produce an empty string.
    Pages are parsed in full, even if long or malformed. Rows are processed independently, so null
    and duplicate ids pass through. Empty input returns no rows.
    """

    def extract_batch(batch):
        return [
            [extract_page_text(html, stop_words) for html in batch["html"].to_pylist()]
        ]

    html_df = pages_df.select("page_id", "url", sanitize_text("html"))
    text_df = map_slices(
        html_df, extract_batch, "text string", keep=["page_id", "url"], sized_by="html"
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """Extract the main text of a single page."""
    blocks = extract_blocks(html)
    labels = [classify_block(block, stop_words) for block in blocks]
    if BlockLabel.GOOD not in labels:
        labels = _promote_best_run(blocks, labels)
    return "\n".join(
        block.text
        for block, keep in zip(blocks, classify_by_context(blocks, labels))
        if keep
    )


def classify_block(block: Block, stop_words: frozenset[str]) -> BlockLabel:
    """Classify a block using only its own features (first pass)."""
    length = len(block.text)
    is_title = block.in_article and block.heading_level == 1
    link_density = 0 if is_title else block.link_chars / length
    if block.is_furniture or link_density > (
        MAX_ARTICLE_LINK_DENSITY if block.in_article else MAX_LINK_DENSITY
    ):
        return BlockLabel.BAD
    if (
        not block.in_article
        and length < 2 * LONG_BLOCK_CHARS
        and _LEGAL_NOTICE_PATTERN.search(block.text)
    ):
        return BlockLabel.BAD
    if length < SHORT_BLOCK_CHARS:
        return (
            BlockLabel.BAD
            if block.text.lower() in _ADVERT_LABELS
            else BlockLabel.UNCLEAR
        )
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= STOP_WORD_DENSITY_HIGH and (
        length >= LONG_BLOCK_CHARS or block.in_article
    ):
        return BlockLabel.GOOD
    if stop_density >= STOP_WORD_DENSITY_LOW:
        return BlockLabel.LIKELY
    # Tables, code and other languages also lack stop words, so only reject blocks that have links.
    return (
        BlockLabel.BAD
        if block.link_chars and not block.in_article
        else BlockLabel.UNCLEAR
    )


def classify_by_context(blocks: list[Block], labels: list[BlockLabel]) -> list[bool]:
    """Return whether to keep each block, based on its nearest good or bad neighbours (second pass).

    Page boundaries count as bad neighbours. A block between a good and a bad neighbour takes the
    label of the one closer in the element tree, and a heading takes the label of the content after
    it. Inside a marked article or a container with accepted prose, a bad neighbour is treated as
    embedded boilerplate and does not end the content.
    """
    classified = [
        i if label in (BlockLabel.GOOD, BlockLabel.BAD) else None
        for i, label in enumerate(labels)
    ]
    prev_classified = list(accumulate(classified, _last_non_null))
    next_classified = list(accumulate(reversed(classified), _last_non_null))[::-1]
    prose_containers = {
        b.container for b, label in zip(blocks, labels) if label is BlockLabel.GOOD
    }

    def should_keep(i: int) -> bool:
        block = blocks[i]
        neighbours = [
            j for j in (prev_classified[i], next_classified[i]) if j is not None
        ]
        good_neighbours = [j for j in neighbours if labels[j] is BlockLabel.GOOD]
        if classified[i] is not None or len(good_neighbours) == 2:
            return bool(good_neighbours)
        if (
            block.heading_level > 1
            and next_classified[i] == i + 1
            and not blocks[i + 1].is_furniture
        ):
            return i + 1 in good_neighbours
        if block.in_article or (
            block.container.depth and block.container in prose_containers
        ):
            return True
        if not good_neighbours or block.heading_level:
            return next_classified[i] in good_neighbours
        shared_depths = {j: block.shared_depth(blocks[j]) for j in neighbours}
        depth_margin = shared_depths.pop(good_neighbours[0]) - max(
            shared_depths.values(), default=0
        )
        is_sibling = block.container is blocks[good_neighbours[0]].container
        return depth_margin > 0 or (
            is_sibling and (labels[i] is BlockLabel.LIKELY or block.is_paragraph)
        )

    return [should_keep(i) for i in range(len(blocks))]


def _last_non_null(earlier: int | None, later: int | None) -> int | None:
    return earlier if later is None else later


def _promote_best_run(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """For a page with no good blocks, accept the longest block in the longest uncertain run."""
    groups = groupby(
        range(len(blocks)), lambda i: (labels[i] is BlockLabel.BAD, blocks[i].container)
    )
    runs = [list(run) for (is_bad, _), run in groups if not is_bad]
    lengths = [len(block.text) for block in blocks]
    best_run = max(runs, key=lambda run: sum(lengths[i] for i in run), default=[])
    if sum(lengths[i] for i in best_run) < SHORT_BLOCK_CHARS:
        return labels
    longest_index = max(best_run, key=lengths.__getitem__)
    return [
        BlockLabel.GOOD if i == longest_index else label
        for i, label in enumerate(labels)
    ]
