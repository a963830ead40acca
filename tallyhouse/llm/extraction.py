"""Main text extraction from web pages using a random field over the DOM tree.

Each node is labelled as content, if it is or contains main text, or as boilerplate. Node features
define a unary potential, and pairwise potentials link each node to its parent. Sum-product belief
propagation runs up and down the tree, so a paragraph inside a comment section scores lower, and an
unnamed block that contains prose scores higher. The output consists of the text nodes whose
marginal probability of being content meets a threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, rebatch_by_bytes, map_batches
from tallyhouse.llm.dom import Page
from tallyhouse.llm.page_features import build_page_tree
from tallyhouse.llm.random_field import Forest, RandomField
from tallyhouse.llm.relations import bounded_sample
from tallyhouse.session import ship_package

_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class ContentModel:
    """A fitted random field and the minimum marginal probability for keeping a text node."""

    field: RandomField
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 1000,
        max_nodes: int = 1000,
        penalty: float = 0.1,
    ) -> "ContentModel":
        """Train on `html` in which `dom.LABEL_ATTRIBUTE` marks the main text.

        Uses at most `max_pages` pages, sampled by hash, and at most `max_nodes` nodes per page.
        """
        sample_df = bounded_sample(
            pages.select(F.col("html").cast("string")), ["html"], max_pages
        )
        schema = "parents ARRAY<BIGINT>, features ARRAY<DOUBLE>, labels ARRAY<BOOLEAN>"
        examples = map_batches(
            sample_df, partial(_build_training_examples, max_nodes), schema
        ).toArrow()
        if not examples.num_rows:
            raise ValueError("There are no labelled pages to learn from.")
        parents, features, labels = (column.to_numpy() for column in examples.columns)
        trees = [
            Forest(page_parents, page_features.reshape(len(page_parents), -1))
            for page_parents, page_features in zip(parents, features, strict=True)
        ]
        return cls(
            RandomField.fit(Forest.side_by_side(trees), np.concatenate(labels), penalty)
        )

    def main_texts(self, htmls: Sequence[str | None]) -> list[str]:
        """Return the main text of each page. Requires at least one page."""
        pages = [Page.parse(html) for html in htmls]
        marginals = self.field.marginals(
            Forest.side_by_side([build_page_tree(page) for page in pages])
        )
        content_flags = iter((marginals >= self.threshold).tolist())
        return [
            " ".join(
                [node.text for node in page.nodes if next(content_flags) and node.text]
            )
            for page in pages
        ]


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add the main `text` extracted from the full `html`, and its code point count as `n_chars`.

    Removes menus, headers, footers, sidebars, notices, adverts, forms and reader comments, as well
    as markup, scripts, styles and hidden elements. Character references are decoded, whitespace is
    collapsed, and blocks are joined in document order with a single space.

    Null or empty HTML yields an empty string. Malformed markup is repaired, and there is no limit
    on page length or depth. Rows are processed independently, with no deduplication or shuffle.
    Existing `text` and `n_chars` columns are overwritten.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.record_batch({"html": htmls})], "html", _BATCH_BYTES
        )
        texts = (
            text
            for batch in batches
            for text in model.main_texts(batch["html"].to_pylist())
        )
        return pa.array(texts, pa.string())

    extracted_df = pages.withColumn("text", main_text_udf(F.col("html").cast("string")))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _build_training_examples(max_nodes: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "html", _BATCH_BYTES):
        pages = [Page.parse(html) for html in batch["html"].to_pylist()]
        trees = [build_page_tree(page) for page in pages]
        yield pa.record_batch(
            {
                "parents": [tree.parents[:max_nodes] for tree in trees],
                "features": [tree.features[:max_nodes].ravel() for tree in trees],
                "labels": [page.labels()[:max_nodes] for page in pages],
            }
        )
