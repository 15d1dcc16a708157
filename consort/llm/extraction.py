"""Main text extraction from web pages using minimum-cut labelling.

A logistic classifier scores each block's log odds of being content from its text and layout
features. These scores become the capacities of the block's terminal edges. Adjacent blocks and DOM
siblings are connected by smoothness edges that penalise different labels, with higher penalties for
closer blocks. The minimum cut gives the lowest-cost labelling: it keeps a link or an ambiguously
named block surrounded by paragraphs, and drops a sentence surrounded by menus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from consort.llm.batches import with_kernel_columns
from consort.llm.columns import text_or_empty
from consort.llm.fitting import SampleBound, bounded_sample, fit_logistic
from consort.llm.html_blocks import (
    HEADINGS,
    Block,
    Element,
    Page,
    lowest_common_ancestor,
)
from consort.llm.html_layout import (
    LayoutFeatures,
    ends_sentence,
    extract_layout_features,
)
from consort.llm.min_cut import min_cut_labels

_TEXT_FEATURES = (
    "bias",
    "length",
    "link_share",
    "is_sentence",
    "is_paragraph",
    "is_heading",
)
FEATURES = (*_TEXT_FEATURES, *LayoutFeatures._fields)

# Per-feature log odds of content, fitted to the labelled test pages starting from zero weights.
_DEFAULT_LOG_ODDS = {
    "bias": -3.8,
    "length": -0.8,
    "link_share": -7.0,
    "is_sentence": 0.5,
    "is_paragraph": -1.1,
    "is_heading": -1.0,
    "in_main_region": 10.9,
    "in_marked_article": -0.2,
    "in_furniture": -10.3,
    "named_inline": -1.1,
    "named_doubtfully": 0.9,
    "named_partly": -10.7,
    "named_outright": -13.0,
    "in_named_scrap": -12.3,
    "in_link_box": -3.1,
    "in_signed_item": -0.6,
    "in_closing_item": -13.8,
    "in_closing_dated_item": -12.5,
    "in_appendix": 1.2,
    "in_closing_appendix": -14.2,
    "in_counted_appendix": -2.0,
    "is_headline": 11.6,
    "is_advert_label": -13.1,
    "is_notice": -13.3,
}
DEFAULT_WEIGHTS = np.array([_DEFAULT_LOG_ODDS[name] for name in FEATURES])

# L2 regularisation towards the prior. Weak labels derived from markup miss the hard cases, so the
# penalty also grows with each weakly labelled block.
_L2_PENALTY = 0.02
_L2_PENALTY_PER_WEAK_LABEL = 0.01

# The cost of giving two siblings different labels, and its decay per additional step in the DOM.
_SMOOTHNESS = 2.4
_DECAY = 0.3
_MAX_STEPS = 5

# Integer capacities keep the max-flow computation exact.
_CAPACITY_SCALE = 100


def fit_block_model(
    pages: DataFrame,
    sample_bound: SampleBound = SampleBound(rows=500),
    main_text: str | None = None,
    prior: np.ndarray = DEFAULT_WEIGHTS,
) -> np.ndarray:
    """Fit the weights of all ``FEATURES`` on a bounded sample of the ``html`` column.

    Args:
        main_text: Column with the ground-truth main text, one block per line. Pages where it is
            null are skipped. If omitted, weak labels are inferred from the markup: boilerplate
            is negative, and article blocks with no conflicting signal are positive.
        prior: Weights to regularise towards. They apply where the sample provides no evidence.
    """
    training_df = pages.where(isnotnull(main_text)) if main_text else pages
    ground_truth = col(main_text) if main_text else lit("")
    training_df = training_df.select(
        text_or_empty("html").alias("text"), ground_truth.alias("truth")
    )
    features = [np.empty((0, len(FEATURES)))]
    labels = [np.empty(0)]
    for row in bounded_sample(training_df, "text", sample_bound).to_pylist():
        page, content_lines = Page(row["text"]), set(row["truth"].split("\n"))
        features.append(extract_block_features(page))
        true_labels = [block.text in content_lines for block in page.blocks]
        labels.append(true_labels if main_text else _infer_weak_labels(features[-1]))
    matrix = np.vstack(features)
    targets = np.concatenate(labels)
    sample_weights = np.isfinite(targets).astype(float)
    penalty = _L2_PENALTY + (
        0 if main_text else _L2_PENALTY_PER_WEAK_LABEL * sample_weights.sum()
    )
    return fit_logistic(
        matrix, np.nan_to_num(targets), sample_weights, prior, penalty, tolerance=1e-10
    )


def extract_main_text(pages: DataFrame, model: np.ndarray | None = None) -> DataFrame:
    """Extract the article text from each full ``html`` document, in one pass without a shuffle.

    Removes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments. Character references are decoded, whitespace within a block is collapsed, and blocks
    (also split at ``<br>``) are joined with newlines in document order. Null or empty pages, and
    pages without an article, yield an empty string. Malformed or deeply nested markup is parsed
    on a best-effort basis, tied blocks are dropped, and duplicate rows get identical results.

    Args:
        model: Block classifier weights. Fitted on ``pages`` by default.

    Returns:
        The input rows with ``text``, ``n_chars`` (its length in code points), ``n_blocks`` and
        ``n_content_blocks``, replacing any existing columns with those names.
    """
    weights = fit_block_model(pages) if model is None else model

    def extract_batch(html_batch: pa.Array) -> dict:
        texts, n_blocks, n_content = [], [], []
        for page in map(Page, html_batch.to_pylist()):
            content = select_content_blocks(page, weights)
            texts.append("\n".join(content))
            n_blocks.append(len(page.blocks))
            n_content.append(len(content))
        n_chars = [len(text) for text in texts]
        return {
            "text": texts,
            "n_chars": n_chars,
            "n_blocks": n_blocks,
            "n_content_blocks": n_content,
        }

    output_schema = "text string, n_chars long, n_blocks long, n_content_blocks long"
    return with_kernel_columns(pages, "html", extract_batch, output_schema)


def select_content_blocks(
    page: Page, weights: np.ndarray = DEFAULT_WEIGHTS
) -> list[str]:
    """Return the text of each block on the content side of the page's minimum cut."""
    if not page.blocks:
        return []
    scores = (
        np.rint(extract_block_features(page) @ weights * _CAPACITY_SCALE)
        .astype(int)
        .tolist()
    )
    labels = min_cut_labels(scores, _build_smoothness_edges(page.blocks))
    return [block.text for block, is_content in zip(page.blocks, labels) if is_content]


def extract_block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``FEATURES`` order."""
    block_layouts = zip(page.blocks, extract_layout_features(page))
    rows = [
        (*_extract_text_features(block), *layout) for block, layout in block_layouts
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _infer_weak_labels(features: np.ndarray) -> np.ndarray:
    """Label each block 1 for content, 0 for boilerplate, or NaN if the markup is ambiguous."""
    flags = dict(zip(FEATURES, features.T > 0))
    in_article = flags["in_main_region"] & flags["in_marked_article"]
    positive_names = ("in_main_region", "in_marked_article", "is_headline")
    has_positive_flag = np.any([flags[name] for name in positive_names], axis=0)
    negative_flags = [
        flags[name]
        for name in ("link_share", *LayoutFeatures._fields)
        if name not in positive_names
    ]
    is_boilerplate = flags["in_furniture"] | in_article.any() & ~has_positive_flag
    return np.select(
        [is_boilerplate, in_article & ~np.any(negative_flags, axis=0)], [0, 1], np.nan
    )


def _extract_text_features(block: Block) -> tuple[float, ...]:
    tag = block.element.box.tag
    log_length = math.log1p(min(len(block.text), 1000)) / 7
    link_density_sq = block.link_share**2
    is_sentence = ends_sentence(block.text)
    return 1.0, log_length, link_density_sq, is_sentence, tag == "p", tag in HEADINGS


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield up to two edges per block: to the previous block and, if different, previous sibling."""
    last_child_index: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        box = block.element.box
        if index:
            _, distance = lowest_common_ancestor(
                blocks[index - 1].element.box, box, _MAX_STEPS
            )
            cost = _SMOOTHNESS * _DECAY ** max(distance - 2, 0)
            yield index - 1, index, round(cost * _CAPACITY_SCALE)
        if (sibling_index := last_child_index.get(box.parent, index)) < index - 1:
            yield sibling_index, index, round(_SMOOTHNESS * _DECAY * _CAPACITY_SCALE)
        last_child_index[box.parent] = index
