"""Extract a page's main text with a tree-structured conditional random field (CRF) over its DOM.

Each node is labelled as boilerplate, a wrapper around the article, or content. The potential between parent and
child states is log-linear in the child's features. An upward and a downward pass of sum-product message passing
give exact marginals. Nodes are therefore classified in context: a one-word paragraph in the article is kept, while
a long comment outside it is dropped. Message passing is vectorised across a batch of pages, one level at a time.
"""

from collections import Counter
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from drawlake.llm.arrays import make_batch_udf, to_struct_array
from drawlake.llm.dom import Forest
from drawlake.llm.tables import bounded_sample, with_struct_fields

BOILERPLATE, WRAPPER, CONTENT = _STATES = range(3)

_PAGES_PER_STEP = 40
_MIN_PAGES_PER_TOKEN = 3
_INDEPENDENT_CHILDREN = 8

# Bin edges for discretising lengths, counts and ratios into features.
_LENGTH_BIN_EDGES = (1, 8, 20, 50, 120, 300, 1000)
_COUNT_BIN_EDGES = (1, 2, 3, 5, 8, 15, 30)
_RATIO_BIN_EDGES = (1e-9, 0.05, 0.2, 0.4, 0.6, 0.85, 0.999)
_NUM_BINS = 8
_NUM_STATISTICS = 12

# Matches an article element that starts with the page's h1 and contains only prose.
_PLAIN_ARTICLE_PATTERN = (
    r"<article>\s*(<h1>(?:[^<]++|</?(?:h[1-6]|p|b|i|em|strong|br)>)*+)</article>"
)


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: feature indices of known markup tokens, and feature weights per parent and child state."""

    marks: dict[str, int]
    weights: np.ndarray

    def extract(self, pages: pa.Array) -> pa.StructArray:
        """Compute the `extract_main_text` output columns for a batch of pages."""
        forest = Forest.parse(pages.to_pylist())
        marginals = edge_marginals(
            forest,
            _compute_potentials(*_extract_features(forest, self.marks), self.weights),
        ).sum(axis=1)
        is_content = (marginals[:, CONTENT] >= marginals[:, BOILERPLATE]).tolist()
        texts = [
            "\n".join(
                forest.texts[node]
                for node in nodes
                if is_content[node] and forest.texts[node]
            )
            for nodes in forest.page_ranges
        ]
        return to_struct_array(
            text=pa.array(texts, pa.string()),
            n_chars=pa.array(map(len, texts), pa.int64()),
        )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its ``n_chars``, in a single pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order. A block is kept unless it is more likely boilerplate than content. Null or empty HTML
    yields empty text, malformed markup is parsed on a best-effort basis, and identical pages yield identical text.
    """
    return with_struct_fields(
        pages,
        make_batch_udf(model.extract, "text string, n_chars bigint", 1 << 20)("html"),
    )


def label_plain_articles(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Automatically label up to ``max_pages`` pages with unambiguous markup, returning ``html`` and ``main_text``."""

    def extract_visible_text(fragments: pa.Array) -> pa.Array:
        texts = (Forest.parse([fragment]).texts for fragment in fragments.to_pylist())
        return pa.array(
            ["\n".join(filter(None, blocks)) for blocks in texts], pa.string()
        )

    sample = bounded_sample(
        pages.select("html").filter(col("html").rlike(_PLAIN_ARTICLE_PATTERN)),
        max_pages,
    )
    article = regexp_extract("html", _PLAIN_ARTICLE_PATTERN, 1)
    return sample.withColumn(
        "main_text", make_batch_udf(extract_visible_text, "string")(article)
    )


def train_tree_model(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_page_chars: int = 200_000,
    steps: int = 450,
    learning_rate: float = 0.4,
    l2_penalty: float = 0.01,
) -> TreeModel:
    """Train the CRF by maximum likelihood on ``html`` pages labelled with ``main_text`` (one block per line).

    Samples at most ``max_pages`` pages of at most ``max_page_chars`` characters, ignoring rows where either column
    is null. A model trained on no pages keeps all visible text.
    """
    valid_pages = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .filter(F.length("html") <= max_page_chars)
    )
    page_batches = list(
        batched(bounded_sample(valid_pages, max_pages).collect(), _PAGES_PER_STEP)
    )
    forests = [
        Forest.parse(page.html for page in page_batch) for page_batch in page_batches
    ]
    vocabulary = _build_markup_vocabulary(forests)
    batches = [
        (
            forest,
            *_extract_features(forest, vocabulary),
            _labelled_edges(forest, [page.main_text for page in page_batch]),
        )
        for forest, page_batch in zip(forests, page_batches)
    ]

    # AdaGrad. The last row of weights is shared by all parent states, so a token has a similar effect under each.
    num_features = _NUM_STATISTICS * _NUM_BINS + len(vocabulary)
    weights, squared_grad_sum = np.zeros(
        (2, len(_STATES) + 1, len(_STATES), num_features)
    )
    for step in range(steps if batches else 0):
        forest, nodes, features, labels = batches[step % len(batches)]
        errors = (
            edge_marginals(
                forest, _compute_potentials(nodes, features, weights[:-1] + weights[-1])
            )
            - labels
        )
        edge_gradient = np.array(
            [
                [
                    np.bincount(features, errors[nodes, a, b], num_features)
                    for b in _STATES
                ]
                for a in _STATES
            ]
        )
        gradient = (
            np.concatenate([edge_gradient, edge_gradient.sum(axis=0, keepdims=True)])
            + l2_penalty * weights
        )
        squared_grad_sum += gradient**2
        weights -= learning_rate * gradient / np.sqrt(squared_grad_sum + 1)
    return TreeModel(vocabulary, weights[:-1] + weights[-1])


def edge_marginals(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Compute each node's joint distribution over (parent state, own state) from log potentials of the same shape.

    A root's parent is treated as a wrapper. Siblings are correlated, so their messages are down-weighted to count
    as at most `_INDEPENDENT_CHILDREN` children. Otherwise an article's length alone could outweigh all other features.
    """
    shifted_parents = np.array(forest.parents) + 1
    message_weights = np.minimum(
        _INDEPENDENT_CHILDREN / np.bincount(shifted_parents)[shifted_parents], 1
    )
    child_messages = np.zeros((len(potentials) + 1, len(_STATES)))
    conditionals = np.empty_like(potentials)
    for nodes, parents in forest.levels[::-1]:
        beliefs = potentials[nodes] + child_messages[nodes, None, :]
        messages = np.logaddexp.reduce(beliefs, axis=2)
        conditionals[nodes] = np.exp(beliefs - messages[:, :, None])
        np.add.at(child_messages, parents, messages * message_weights[nodes, None])

    marginals = np.zeros_like(child_messages)
    joint = conditionals
    marginals[-1, WRAPPER] = 1
    for nodes, parents in forest.levels:
        joint[nodes] *= marginals[parents, :, None]
        marginals[nodes] = joint[nodes].sum(axis=1)
    return joint


def _compute_potentials(
    nodes: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sums = [
        [np.bincount(nodes, weights[a, b, features]) for b in _STATES] for a in _STATES
    ]
    return np.ascontiguousarray(np.transpose(sums, (2, 0, 1)))


def _build_markup_vocabulary(forests: list[Forest]) -> dict[str, int]:
    page_counts = Counter(
        token
        for forest in forests
        for nodes in forest.page_ranges
        for token in {token for node in nodes for token in forest.marks[node]}
    )
    frequent_tokens = sorted(
        token for token, count in page_counts.items() if count >= _MIN_PAGES_PER_TOKEN
    )
    return {
        token: index
        for index, token in enumerate(frequent_tokens, _NUM_STATISTICS * _NUM_BINS)
    }


def _extract_features(
    forest: Forest, vocabulary: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of node and feature indices: one bin per statistic, plus any known markup tokens."""
    binned_features = (
        np.array(_bin_node_statistics(forest))
        + _NUM_BINS * np.arange(_NUM_STATISTICS)[:, None]
    )
    token_features = [
        (node, vocabulary[token])
        for node, tokens in enumerate(forest.marks)
        for token in tokens
        if token in vocabulary
    ]
    nodes, features = np.array(token_features, np.intp).reshape(-1, 2).T
    return np.append(
        np.tile(np.arange(len(forest.parents)), _NUM_STATISTICS), nodes
    ), np.append(binned_features, features)


def _bin_node_statistics(forest: Forest) -> list[np.ndarray]:
    """Compute text and structure statistics for each node's subtree and context, as bin indices."""
    node_ids = np.arange(len(forest.parents))
    roots = forest.roots
    parents = np.maximum(forest.parents, forest.roots)
    text_lengths = np.array([len(text) for text in forest.texts])
    tags = np.array([tokens[0] for tokens in forest.marks], object)
    char_counts = forest.gathered(text_lengths)
    block_counts = forest.gathered(text_lengths > 0)
    non_link_chars = char_counts - forest.gathered(forest.link_chars)
    sentence_blocks = forest.gathered(
        [text.endswith((".", "!", "?", "。")) for text in forest.texts]
    )

    # Non-link characters in each node's single-block children. The node with the most is usually the article body.
    direct_chars = np.bincount(
        parents, non_link_chars * (block_counts == 1), len(node_ids)
    )
    max_direct_chars = forest.gathered(direct_chars, np.maximum)
    h1_counts = forest.gathered(tags == "h1")
    cumulative_h1 = np.cumsum(tags == "h1")
    control_counts = forest.gathered((tags == "form") | (tags == "button"))

    def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.digitize(numerator / np.maximum(denominator, 1), _RATIO_BIN_EDGES)

    return [
        np.digitize(char_counts, _LENGTH_BIN_EDGES),
        np.digitize(char_counts / np.maximum(block_counts, 1), _LENGTH_BIN_EDGES),
        np.digitize(block_counts, _COUNT_BIN_EDGES),
        np.digitize(
            forest.gathered(forest.depths, np.maximum) - forest.depths, _COUNT_BIN_EDGES
        ),
        bin_ratio(char_counts - non_link_chars, char_counts),
        bin_ratio(sentence_blocks, block_counts),
        bin_ratio(non_link_chars, non_link_chars[roots]),
        bin_ratio(non_link_chars, non_link_chars[parents]),
        bin_ratio(direct_chars, max_direct_chars[roots]),
        bin_ratio(max_direct_chars, max_direct_chars[roots]),
        (h1_counts > 0)
        + 2 * (h1_counts[parents] > 0)
        + 4 * (cumulative_h1 > cumulative_h1[roots]),
        np.digitize(control_counts, _COUNT_BIN_EDGES),
    ]


def _labelled_edges(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Derive one-hot edge labels from the main texts, with the same shape as the output of `edge_marginals`."""
    is_main_text = np.zeros(len(forest.parents), bool)
    for nodes, main_text in zip(forest.page_ranges, main_texts):
        text_nodes = [node for node in nodes if forest.texts[node]]
        matcher = SequenceMatcher(
            None,
            [forest.texts[node] for node in text_nodes],
            main_text.split("\n"),
            autojunk=False,
        )
        for start, _, length in matcher.get_matching_blocks():
            is_main_text[text_nodes[start : start + length]] = True

    subtree_matches = forest.gathered(is_main_text)
    parents = np.array(forest.parents)
    states = np.append(np.where(subtree_matches > 0, CONTENT, BOILERPLATE), WRAPPER)
    states[
        parents[
            (subtree_matches > 0)
            & (subtree_matches == subtree_matches[forest.roots])
            & ~is_main_text
        ]
    ] = WRAPPER
    edge_labels = np.zeros((len(parents), len(_STATES), len(_STATES)))
    edge_labels[np.arange(len(parents)), states[parents], states[:-1]] = 1
    return edge_labels
