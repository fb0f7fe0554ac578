"""Main-text extraction from web pages, using a conditional random field (CRF) over each page's DOM tree.

A node is content if it is or contains a main-text block, and boilerplate otherwise. Two rows of weights score a node's
features: one for being content, and one for being content under a boilerplate parent (an entry transition). Boilerplate
under a content parent has no penalty, so boilerplate children can never outweigh the element containing an article.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from vocalog.llm import dom
from vocalog.llm.batches import map_texts
from vocalog.llm.documents import text_of
from vocalog.llm.training import run_adagrad, fit_in_shards, hash_sample

MAX_TRAINING_PAGES = 3000

# Prior means of the (content, entry) weights. They apply where the labelled pages provide no evidence.
_PRIOR = {
    **dict.fromkeys(
        (
            *dom.BOILERPLATE_SIGNALS,
            *(f"below_{signal}" for signal in dom.BOILERPLATE_SIGNALS),
            "link_share",
        ),
        (-2, 0),
    ),
    **dict.fromkeys(("in_article", "in_main", "in_bulk"), (2, 0)),
    "bias": (-1, -6),
}
PRIOR_WEIGHTS = np.array([_PRIOR.get(name, (0, 0)) for name in dom.FEATURES], float).T


@dataclass(frozen=True)
class Forest:
    """A batch of DOM trees: node `features`, `parents`, and non-root node indices grouped by depth in `levels`."""

    features: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, trees: list[list[dom.Node]]) -> "Forest":
        sizes = np.array([len(tree) for tree in trees])
        parents, depths = np.array(
            [(node.parent, node.depth) for tree in trees for node in tree]
        ).T
        levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()
        )[1:-1]
        features = np.concatenate([dom.features(tree) for tree in trees])
        return cls(features, parents + np.repeat(sizes.cumsum() - sizes, sizes), levels)


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return one row per input row with `page_id`, `url`, the main `text` of the full `html`, and its `n_chars`.

    The text consists of the blocks with a content probability strictly above 0.5, one per line in document order.
    Character references are decoded and whitespace, including <br>, is collapsed to single spaces. The text is empty if
    the HTML is null or empty, or if no block qualifies. There is no shuffle: duplicate rows and null ids or URLs are
    preserved, other column names cannot collide, and empty input gives empty output. Each task holds about 1 MB of
    pages in memory, or one larger page, plus roughly 500 bytes per node.
    """

    def extract_batch(batch: list[str]) -> list[list[str]]:
        trees = [dom.parse(html) for html in batch]
        is_content = compute_marginals(weights, Forest.of(trees))[0] > 0.5
        content_masks = np.split(is_content, np.cumsum([len(tree) for tree in trees]))
        return [
            [
                _join_content_blocks(tree, mask)
                for tree, mask in zip(trees, content_masks)
            ]
        ]

    extracted = map_texts(
        pages.select("page_id", "url", text_of("html").alias("text")),
        lambda: extract_batch,
        "main string",
    )
    return extracted.withColumnRenamed("main", "text").withColumn(
        "n_chars", length("text").cast("long")
    )


def fit_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES, epochs: int = 40
) -> np.ndarray:
    """Fit weights that maximize the likelihood of `main_text` given `html`, on a sample of about `max_pages` pages.

    `main_text` has one block per line; null marks a page without content. Empty input returns the prior weights.
    """

    def fit_shard(examples: list[dict]) -> np.ndarray:
        batches = []
        for batch in batched(examples, 32):
            trees = [dom.parse(example["html"]) for example in batch]
            forest = Forest.of(trees)
            labels = np.concatenate(
                [
                    _label_nodes(tree, example["main_text"])
                    for tree, example in zip(trees, batch)
                ]
            )
            observed = np.array([labels, labels & ~labels[forest.parents]])
            batches.append((forest, observed))
        return run_adagrad(
            PRIOR_WEIGHTS, batches, _gradient, epochs, rate=0.5, pull=1e-5
        )

    training_pairs = labelled.select(
        text_of("html").alias("html"), text_of("main_text").alias("main_text")
    )
    return fit_in_shards(
        hash_sample(training_pairs, max_pages), PRIOR_WEIGHTS, fit_shard
    )


def compute_marginals(weights: np.ndarray, forest: Forest) -> np.ndarray:
    """Compute each node's exact content and entry-transition probabilities using the sum-product algorithm.

    With only two states, each message is a scalar: the log odds of content.
    """
    log_odds, entry_scores = weights @ forest.features.T
    messages = np.zeros_like(log_odds)
    for nodes in reversed(forest.levels):
        messages[nodes] = np.logaddexp(0, log_odds[nodes]) - np.logaddexp(
            0, entry_scores[nodes] + log_odds[nodes]
        )
        np.add.at(log_odds, forest.parents[nodes], messages[nodes])
    marginals = np.zeros((2, len(log_odds)))
    for nodes in forest.levels:
        inside = log_odds[nodes]
        outside = log_odds[forest.parents[nodes]] - messages[nodes]
        log_entry = entry_scores[nodes] + inside
        log_content = np.logaddexp(log_entry, outside + inside)
        log_boilerplate = np.logaddexp(0, outside)
        marginals[1, nodes] = np.exp(
            log_entry - np.logaddexp(log_content, log_boilerplate)
        )
        log_odds[nodes] = log_content - log_boilerplate
    marginals[0] = np.exp(-np.logaddexp(0, -log_odds))
    return marginals


def _gradient(weights: np.ndarray, batch: tuple[Forest, np.ndarray]) -> np.ndarray:
    forest, observed = batch
    return (
        (compute_marginals(weights, forest) - observed)
        @ forest.features
        / len(forest.parents)
    )


def _join_content_blocks(tree: list[dom.Node], content_mask) -> str:
    return "\n".join(
        node.text
        for node, is_content in zip(tree, content_mask)
        if is_content and node.text
    )


def _label_nodes(tree: list[dom.Node], main_text: str) -> np.ndarray:
    """Label the blocks that match the lines of `main_text` in order, and all their ancestors, as content."""
    lines = [" ".join(line.split()) for line in reversed(main_text.split("\n"))]
    node_texts = {node.text for node in tree}
    pending_lines = [line for line in lines if line and line in node_texts]
    n_blocks = np.zeros(len(tree), int)
    for k, node in enumerate(tree):
        if pending_lines and node.text == pending_lines[-1]:
            n_blocks[k] = bool(pending_lines.pop())
    for k in range(len(tree) - 1, 0, -1):
        n_blocks[tree[k].parent] += n_blocks[k]
    return n_blocks > 0
