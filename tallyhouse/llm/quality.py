"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad from its own features and those of its two neighbours. Features
describe character classes and repetition rather than vocabulary, so one model works across many
languages. A document's score is the length-weighted mean of its lines' forward-backward marginals,
which is the expected fraction of its text that is good.

Lines inherit their document's label. Each training chain concatenates excerpts from several
documents, so the model also sees transitions between good and bad lines.
"""

import sys
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.batches import Batches, rebatch_by_bytes, map_batches, concat_ranges
from tallyhouse.llm.random_field import Forest, RandomField
from tallyhouse.llm.relations import bounded_sample
from tallyhouse.session import ship_package

KEEP_THRESHOLD = 0.3

_BATCH_BYTES = 2**20
_DOCUMENTS_PER_CHAIN = 3

_LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
_PROSE_PUNCTUATION = ".,;:'\"()-‘’“”«»–—…。，、"
_SENTENCE_ENDS = tuple('.?!…。？！"”»)')

_NUM_RATIOS = 8
_NUM_LINE_FEATURES = 3 * _NUM_RATIOS + 6
_NUM_FEATURES = _NUM_LINE_FEATURES + 2 * _NUM_RATIOS


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF and the default score for null or blank documents."""

    field: RandomField
    empty_score: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_lines: int = 8,
        penalty: float = 1.0,
    ) -> "QualityModel":
        """Train on the documents whose `doc_id` has a `quality` of 1 (good) or 0 (bad) in `labels`.

        Samples up to `max_documents` documents by hash and takes an excerpt of up to `max_lines`
        lines from each. Null labels are ignored, and conflicting labels resolve to 0.
        If there are no labels, every non-blank text scores 0.5.
        """
        labelled = labels.filter(F.col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        labelled = labelled.join(documents.select("doc_id"), "doc_id", "left_semi")
        labelled = labelled.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
        sampled_labels = bounded_sample(labelled, ["doc_id"], max_documents)
        texts = documents.select("doc_id", F.col("text").cast("string"))
        texts = texts.join(F.broadcast(sampled_labels), "doc_id")
        texts = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "good", "text")
        schema = "draw BIGINT, good BOOLEAN, features ARRAY<FLOAT>"
        excerpts = map_batches(texts, partial(_sample_excerpts, max_lines), schema)
        excerpts = (
            excerpts.dropDuplicates(["draw"])
            .orderBy("draw")
            .limit(max_documents)
            .toArrow()
        )
        return cls(RandomField.fit(*_build_excerpt_chains(excerpts), penalty))

    def line_marginals(self, texts: Sequence[str | None]) -> tuple["Lines", np.ndarray]:
        """Return the non-blank lines of `texts` and the probability that each line is good."""
        lines = Lines.of(texts)
        return lines, self.field.marginals(lines.chains)

    def score(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's `score` and the `line_scores` of its non-blank lines."""

        @F.arrow_udf("score DOUBLE, line_scores ARRAY<FLOAT>")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_bytes(
                [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
            )
            return pa.concat_arrays([self._judge(batch["text"]) for batch in batches])

        return score_texts(as_column(text).cast("string"))

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        lines, marginals = self.line_marginals(texts.to_pylist())
        text_indices = np.repeat(np.arange(len(texts)), lines.counts)
        chars = np.bincount(text_indices, lines.lengths, len(texts))
        good_chars = np.bincount(text_indices, lines.lengths * marginals, len(texts))
        scores = np.where(
            chars > 0, good_chars / np.maximum(chars, 1), self.empty_score
        ).clip(0, 1)
        offsets = np.append(0, np.cumsum(lines.counts)).astype(np.int32)
        line_scores = pa.ListArray.from_arrays(offsets, marginals.astype(np.float32))
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 for each `text`, along with its `line_scores`.

    Null or blank text scores `model.empty_score`. Scores depend only on the text, not on the id.
    Existing columns with the same names are overwritten. No shuffle is required.
    """
    ship_package(documents.sparkSession)
    scores = model.score("text")
    return documents.withColumns(
        {name: scores[name] for name in ("score", "line_scores")}
    )


def drop_low_quality_documents(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `threshold`, preserving all columns."""
    ship_package(documents.sparkSession)
    return documents.filter(model.score("text")["score"] >= threshold)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts: counts per text, line lengths and line features."""

    counts: np.ndarray
    lengths: np.ndarray
    chains: Forest

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> "Lines":
        """Split texts into lines and compute their features."""
        lines, counts, is_duplicate = [], [], []
        for text in texts:
            text_lines = list(filter(None, map(str.strip, (text or "").split("\n"))))
            frequencies = Counter(text_lines)
            lines += text_lines
            counts.append(len(text_lines))
            is_duplicate += [frequencies[line] > 1 for line in text_lines]
        counts = np.array(counts, int)
        lengths = np.array(list(map(len, lines)), int)
        parents = np.arange(len(lines)) - 1
        parents[(np.cumsum(counts) - counts)[counts > 0]] = -1
        features = (
            _compute_line_features(lines, lengths, is_duplicate, parents)
            if lines
            else np.zeros((0, _NUM_FEATURES))
        )
        return cls(counts, lengths, Forest(parents, features))


def _compute_line_features(
    lines: list[str], lengths: np.ndarray, is_duplicate: list[bool], parents: np.ndarray
) -> np.ndarray:
    """Build the feature matrix. Each ratio r appears as r, sqrt(r) and sqrt(r) * log length."""
    code_points = np.frombuffer(
        "".join(lines).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    bins = (
        np.repeat(np.arange(len(lines)) * 6, lengths)
        + _character_classes()[code_points]
    )
    char_ratios = (
        np.bincount(bins, minlength=6 * len(lines)).reshape(-1, 6) / lengths[:, None]
    )
    words, distinct, repeats, bigrams = np.array(list(map(_word_counts, lines))).T
    repetition_ratios = [
        1 - distinct / words,
        repeats / words,
        (words - 1 - bigrams) / words,
    ]
    ratios = np.column_stack([char_ratios[:, _CAPITAL:], *repetition_ratios])

    log_lengths = np.log1p(lengths)[:, None] / 5
    weighted_ratios = np.sqrt(ratios) * log_lengths
    has_previous = parents[:, None] >= 0
    return np.column_stack(
        [
            np.ones(len(lines)),
            ~has_previous,
            log_lengths,
            [line.endswith(_SENTENCE_ENDS) for line in lines],
            [line[0].islower() for line in lines],
            is_duplicate,
            ratios,
            np.sqrt(ratios),
            weighted_ratios,
            np.roll(weighted_ratios, 1, axis=0) * has_previous,
            np.roll(weighted_ratios * has_previous, -1, axis=0),
        ]
    )


def _word_counts(line: str) -> tuple[int, int, int, int]:
    """Count a line's words, distinct words, consecutive word repeats and distinct bigrams."""
    words = line.split()
    next_words = words[1:]
    bigrams = set(zip(words, next_words, strict=False))
    return len(words), len(set(words)), sum(map(eq, words, next_words)), len(bigrams)


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    by_category = {"Lu": _CAPITAL, "Nd": _DIGIT, "Zs": _SPACE}
    by_category |= dict.fromkeys(("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), _LETTER)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.array(
        [by_category.get(name, _SYMBOL) for name in categories], np.uint8
    )
    classes[list(map(ord, _PROSE_PUNCTUATION))] = _PUNCTUATION
    classes[ord("\t")] = _SPACE
    return classes


def _sample_excerpts(max_lines: int, batches: Batches) -> Batches:
    """Yield features for up to `max_lines` consecutive lines per text, from a hash-based offset."""
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        lines = Lines.of(batch["text"].to_pylist())
        sizes = np.minimum(lines.counts, max_lines)
        starts = batch["draw"].to_numpy() % (lines.counts - sizes + 1)
        line_indices = concat_ranges(
            np.cumsum(lines.counts) - lines.counts + starts, sizes
        )
        offsets = (np.append(0, np.cumsum(sizes)) * _NUM_FEATURES).astype(np.int32)
        values = lines.chains.features[line_indices].astype(np.float32).ravel()
        features = pa.ListArray.from_arrays(offsets, values)
        yield batch.select(["draw", "good"]).append_column("features", features).filter(
            sizes > 0
        )


def _build_excerpt_chains(excerpts: pa.Table) -> tuple[Forest, np.ndarray]:
    """Concatenate consecutive excerpts into training chains and return them with line labels."""
    sizes = pc.list_value_length(excerpts["features"]).to_numpy() // _NUM_FEATURES
    features = (
        pc.list_flatten(excerpts["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    parents = np.arange(len(features)) - 1
    parents[(np.cumsum(sizes) - sizes)[::_DOCUMENTS_PER_CHAIN]] = -1
    return Forest(parents, features), np.repeat(excerpts["good"].to_numpy(), sizes)
