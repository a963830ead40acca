"""Feature extraction for a page's DOM nodes, based on their names, content and position.

Position is measured relative to three reference nodes. `headline` is the highest-scoring `h1`,
`story` is its nearest ancestor that adds prose, and `core` is the block with the most prose in its
own paragraphs. These are heuristics, not hard rules; the model learns how much weight to give each.
"""

from functools import cached_property

import numpy as np

from tallyhouse.llm.dom import TAG_KINDS, Page
from tallyhouse.llm.random_field import Forest

_KIND = {name: index for index, name in enumerate(TAG_KINDS)}
_KIND_OF_TAG = {
    tag: _KIND[name] for name, tags in TAG_KINDS.items() for tag in tags.split()
}
_IS_BOILERPLATE = np.isin(
    list(_KIND), ("navigation", "header", "footer", "aside", "form")
)


def build_page_tree(page: Page) -> Forest:
    """Build a tree of the page's nodes with a feature vector for each node."""
    nodes = _NodeArrays(page)
    layout = nodes.layout
    parents = nodes.parents
    non_link_chars = nodes.plain
    headline = nodes.headline
    story = nodes.story
    core = nodes.core

    # Treat an `article` nested in boilerplate, such as comments or teasers, as a generic block.
    is_article = nodes.is_article & (nodes.doubts <= nodes.doubts[core])
    kinds = np.where(nodes.are("article") & ~is_article, _KIND["other"], nodes.kinds)

    contains_headline = layout.holds(headline)
    contains_core = layout.holds(core)
    in_story = layout.within(story)
    in_core = layout.within(core)
    in_article = layout.count_above(is_article) > 0
    contains_article = layout.holds_any(is_article)
    containers = np.flatnonzero(contains_core & (is_article | nodes.named_content))
    in_container = layout.within(containers[-1] if len(containers) else None)
    off_path = ~(contains_headline | contains_core | in_story | in_core | in_container)
    is_headline_boilerplate = nodes.is_furniture & contains_headline
    features = [
        nodes.named_content,
        nodes.named_furniture,
        nodes.named_content & nodes.named_furniture,
        nodes.is_furniture & contains_core,
        is_headline_boilerplate,
        is_headline_boilerplate & contains_core,
        is_headline_boilerplate & in_article,
        is_headline_boilerplate & nodes.named_content,
        contains_headline & (non_link_chars == 0),
        contains_headline & contains_core[story or 0],
        in_core & (kinds == _KIND["other"]) & nodes.are("page")[parents],
        nodes.are("heading") & contains_core[parents],
        (nodes.characters - non_link_chars) / np.maximum(nodes.characters, 1),
        non_link_chars == 0,
        non_link_chars / max(non_link_chars[0], 1),
        np.log1p(non_link_chars) / 5,
        contains_headline,
        contains_core,
        contains_article,
        in_story,
        in_core,
        in_article,
        in_container,
        off_path,
        off_path & ~off_path[parents],
        off_path & (headline is None),
        is_article.any() & ~(in_article | contains_article),
        layout.before(headline),
    ]
    return Forest(parents, np.hstack([np.eye(len(_KIND))[kinds], np.array(features).T]))


class _NodeArrays:
    """Columnar view of a page's nodes.

    `plain` counts non-link characters, `is_furniture` flags boilerplate nodes, and `doubts` counts
    the boilerplate nodes on the path from the root to each node, inclusive.
    """

    def __init__(self, page: Page) -> None:
        node_stats = [
            (node.parent, node.characters, node.linked) for node in page.nodes
        ]
        name_flags = [(node.named_content, node.named_furniture) for node in page.nodes]
        self.parents, self.characters, link_chars = np.array(node_stats).T
        self.named_content, self.named_furniture = np.array(name_flags).T
        self.kinds = np.array(
            [_KIND_OF_TAG.get(node.tag, _KIND["other"]) for node in page.nodes]
        )
        self.layout = _TreeLayout(self.parents)
        self.plain = self.characters - link_chars
        self.is_furniture = _IS_BOILERPLATE[self.kinds] | self.named_furniture
        self.is_article = self.are("article") & ~self.is_furniture
        self.doubts = self.layout.count_above(self.is_furniture)

    def are(self, kind: str) -> np.ndarray:
        return self.kinds == _KIND[kind]

    @cached_property
    def headline(self) -> int | None:
        scores = self.layout.count_above(2 * self.is_article + self.named_content)
        titles = np.flatnonzero(self.are("title"))
        return (
            titles[np.argmax((scores - 2 * self.doubts)[titles])]
            if len(titles)
            else None
        )

    @cached_property
    def story(self) -> int | None:
        node = self.headline
        while node and (
            self.plain[node] == self.plain[self.headline] or self.is_furniture[node]
        ):
            node = self.parents[node]
        return node

    @cached_property
    def core(self) -> int:
        texts = np.flatnonzero(self.are("text"))
        blocks = self.parents[texts]
        is_paragraph = (self.characters[blocks] == self.characters[texts]) | self.are(
            "paragraph"
        )[blocks]
        containers = np.maximum(np.where(is_paragraph, self.parents[blocks], blocks), 0)
        weights = 0.05**self.doubts * np.where(self.layout.within(self.story), 1, 0.2)
        return np.bincount(
            containers, (self.plain * weights)[texts], len(weights)
        ).argmax()


class _TreeLayout:
    """Ancestor and descendant queries on a preorder tree, where each subtree is an index range."""

    def __init__(self, parents: np.ndarray) -> None:
        self._places = np.arange(len(parents))
        subtree_ends = list(range(1, len(parents) + 1))
        for node, parent in reversed(list(enumerate(parents.tolist()))[1:]):
            subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[node])
        self._ends = np.array(subtree_ends)
        self._nowhere = np.zeros(len(parents), bool)

    def holds(self, node: int | None) -> np.ndarray:
        return (
            self._nowhere
            if node is None
            else (self._places <= node) & (node < self._ends)
        )

    def within(self, node: int | None) -> np.ndarray:
        if node is None:
            return self._nowhere
        return (node <= self._places) & (self._places < self._ends[node])

    def before(self, node: int | None) -> np.ndarray:
        return self._nowhere if node is None else self._ends <= node

    def holds_any(self, mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(mask))
        return prefix_sums[self._ends] > prefix_sums[:-1]

    def count_above(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` along the path from the root to each node, including the node itself."""
        exit_weights = np.bincount(self._ends, weights, len(weights) + 1)[:-1]
        return np.cumsum(weights - exit_weights)
