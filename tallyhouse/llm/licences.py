"""Finding licence notices with a paragraph classifier, in built-in functions alone.

A multinomial logistic regression over a paragraph's words and word pairs names a licence family or
`unknown`. An L1 penalty keeps it sparse. The odds of `unknown` are calibrated on examples that the
fit did not see. A prediction is confirmed if the paragraph also contains most of the word pairs of
one of that family's templates.

The features are the n-grams of the templates, so the model's size does not depend on the corpus. It
is applied as an expression within the scan, and only the notices that it finds are shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import with_columns_once
from tallyhouse.llm.licence_texts import FUNCTION_WORDS, HARD_NEGATIVES, TEMPLATES
from tallyhouse.llm.relations import bounded_sample, nested_literal, create_constant_df
from tallyhouse.sources.scratch import materialise_to_scratch

UNKNOWN = "unknown"

Templates = Mapping[str, Sequence[str]]

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_END = r"\n(?:[ \t\r]*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
_NON_WORD_PATTERN = "[^a-z0-9À-ɏ]+"

_VARIANTS = 24
_WORD_REPLACEMENT_RATE = 0.12
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class LicenceModel:
    """For each n-gram that counts, and for the empty paragraph, the log-odds of each family.

    They are odds against `unknown`. The calibrated log-odds of any known family are `slope` times
    the raw ones, plus `shift`.
    """

    templates: Templates
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        templates: Templates = TEMPLATES,
        max_examples: int = 50_000,
    ) -> "LicenceModel":
        """Learn from at most `max_examples` rows of a `paragraph` and its `family`.

        A family that is null, or has no templates, counts as unknown. One example in four is held
        back for calibration.
        """
        families = [UNKNOWN, *templates]
        label = F.greatest(
            F.array_position(F.lit(families), F.col("family")) - 1, F.lit(0)
        )
        examples = materialise_to_scratch(
            examples.select("paragraph", label.alias("label")), "examples"
        )
        examples = bounded_sample(examples, ["paragraph", "label"], max_examples)
        examples = _with_ngrams(
            examples.select("label", "paragraph"), _build_vocabulary(templates)
        )
        is_held = F.pmod(F.xxhash64("paragraph"), F.lit(_CALIBRATION_FOLDS)) == 0
        counted = examples.groupBy("label", "grams", is_held.alias("held")).count()
        counted = materialise_to_scratch(counted.coalesce(1), "examples")

        model = cls._regression(counted.filter(~F.col("held")), templates)
        weighed = F.filter("grams", lambda gram: _is_in(gram, list(model.weights)))
        held = counted.filter("held").withColumn("grams", weighed)
        held = held.select(
            array_to_vector(F.array(_log_sum_exp(model._odds()))).alias("features"),
            (F.col("label") > 0).cast("double").alias("label"),
            "count",
        )
        if held.select("label").distinct().count() < 2:
            return model
        platt = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(held)
        return replace(model, slope=float(platt.coefficients[0]), shift=platt.intercept)

    @classmethod
    def _regression(cls, examples: DataFrame, templates: Templates) -> "LicenceModel":
        vocabulary = _build_vocabulary(templates)
        vectoriser = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features"
        )
        classes = {"ml_attr": {"type": "nominal", "num_vals": len(templates) + 1}}
        fitted = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=4e-5,
            elasticNetParam=0.5,
            standardization=False,
            tol=1e-4,
        ).fit(vectoriser.transform(examples).withMetadata("label", classes))
        matrix = fitted.coefficientMatrix.toArray()
        intercepts = fitted.interceptVector.toArray()
        columns = zip(vocabulary, (matrix[1:] - matrix[0]).T.round(4), strict=True)
        weights = {gram: column.tolist() for gram, column in columns if column.any()}
        return cls(templates, weights, (intercepts[1:] - intercepts[0]).tolist())

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add the `family` of each `paragraph`, which may be `UNKNOWN`, and its `confidence`."""
        return self._judge(_with_ngrams(paragraphs, list(self.weights)))

    def similarity(self, paragraph: Column, family: Column) -> Column:
        """The greatest share of the word pairs of one of a family's templates in a paragraph."""
        known = {
            name: [
                sorted({f" {pair} " for pair in _template_pairs(text)})
                for text in texts
            ]
            for name, texts in self.templates.items()
        }
        spaced = F.concat(F.lit(" "), F.array_join(_words(paragraph), " "), F.lit(" "))

        def share(pairs: Column, text: Column) -> Column:
            found = F.filter(pairs, lambda pair: text.contains(pair))
            return F.try_divide(F.array_size(found), F.array_size(pairs))

        templates = nested_literal(known, "MAP<STRING, ARRAY<ARRAY<STRING>>>")[family]
        texts = F.array_repeat(spaced, F.array_size(templates))
        return F.array_max(F.zip_with(templates, texts, share))

    def _odds(self) -> Column:
        weights = nested_literal(self.weights, "MAP<STRING, ARRAY<DOUBLE>>")
        return F.aggregate(
            "grams",
            nested_literal(self.intercepts, "ARRAY<DOUBLE>"),
            lambda sums, gram: F.zip_with(
                sums, weights[gram], lambda total, more: total + more
            ),
        )

    def _judge(self, rows: DataFrame) -> DataFrame:
        odds = F.col("odds")
        rows = with_columns_once(rows, {"odds": self._odds()})
        known = (1 + F.tanh((self.slope * _log_sum_exp(odds) + self.shift) / 2)) / 2
        best = known * F.exp(F.array_max(odds) - _log_sum_exp(odds))
        place = F.array_position(odds, F.array_max(odds)).cast("int")
        family = F.when(
            best > 1 - known, F.element_at(F.lit(list(self.templates)), place)
        )
        verdict = {
            "family": family.otherwise(UNKNOWN),
            "confidence": F.greatest(best, 1 - known),
        }
        return with_columns_once(rows, verdict).drop("grams", "odds")


def generate_training_examples(
    documents: DataFrame, templates: Templates = TEMPLATES, max_documents: int = 500
) -> DataFrame:
    """Labelled paragraphs for `LicenceModel.fit`, for a corpus that has no licence labels.

    Templates and look-alike sentences come in variants with a few words replaced. The paragraphs of
    at most `max_documents` documents stand for ordinary text, unless they resemble a template.
    """
    wordings = [(family, text) for family, texts in templates.items() for text in texts]
    wordings += [(UNKNOWN, text) for text in HARD_NEGATIVES]
    seeds = create_constant_df(
        documents.sparkSession, wordings, "family STRING, text STRING"
    )
    seeds = seeds.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(_VARIANTS)))
    )

    def altered(word: Column, place: Column) -> Column:
        draw = F.pmod(F.xxhash64("text", "variant", place), F.lit(1000)) / 1000
        return F.when(draw < _WORD_REPLACEMENT_RATE, F.lit("other")).otherwise(word)

    words = F.transform(F.split("text", " "), altered)
    variant = F.concat_ws(" ", words, F.concat(F.lit("variant"), "variant"))

    chosen = bounded_sample(documents.select("doc_id"), ["doc_id"], max_documents)
    ordinary = _paragraphs(documents.join(F.broadcast(chosen), "doc_id", "left_semi"))
    pairs = [gram for gram in _build_vocabulary(templates) if " " in gram]
    ordinary = _with_ngrams(ordinary, pairs).filter(F.array_size("grams") < 2)
    return seeds.select("family", variant.alias("paragraph")).union(
        ordinary.select(F.lit(UNKNOWN), "paragraph")
    )


def find_notices(
    documents: DataFrame, model: LicenceModel, min_similarity: float = 0.6
) -> DataFrame:
    """One row for each paragraph, of any whole `text`, for which the model names a family.

    It has the `doc_id`, the `paragraph` and its `paragraph_no` from 0, the `family`, the model's
    `confidence`, the `similarity` to the family's nearest template, and whether it is `confirmed`.
    Null and empty texts have no paragraphs, and a repeated row's notices are repeated. Of
    equally likely families the first counts. Other columns are ignored.
    """
    words = sorted(
        {word for gram in model.weights for word in gram.split()} - {*FUNCTION_WORDS}
    )

    # Every n-gram that counts has one of these words, so other paragraphs are surely unknown.
    has_evidence = F.exists(
        _words(F.col("paragraph")), lambda word: _is_in(word, words)
    )
    named = model.classify(_paragraphs(documents).filter(has_evidence))
    named = named.filter(F.col("family") != UNKNOWN)
    similarity = model.similarity(F.col("paragraph"), F.col("family"))
    compared = with_columns_once(named, {"similarity": similarity})
    return compared.withColumn(
        "confirmed", F.zeroifnull("similarity") >= min_similarity
    )


def document_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per `doc_id`, null too, that sums up the confirmed notices of `find_notices`.

    `family`, `confidence` and `similarity` are those of the notice closest to a template, and are
    `UNKNOWN`, null and null without any. `families` lists all that are confirmed, in order, and
    `n_unconfirmed` counts the paragraphs that a person should look at.
    """
    confirmed = F.col("confirmed")
    found = find_notices(documents, model).drop("paragraph", "paragraph_no")
    rows = found.unionByName(documents.select("doc_id"), allowMissingColumns=True)
    summary = rows.groupBy("doc_id").agg(
        F.max(F.when(confirmed, F.struct("similarity", "confidence", "family"))).alias(
            "best"
        ),
        F.array_sort(F.collect_set(F.when(confirmed, F.col("family")))).alias(
            "families"
        ),
        F.count_if(~confirmed).alias("n_unconfirmed"),
    )
    return summary.select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
        "best.confidence",
        "best.similarity",
        "families",
        "n_unconfirmed",
    )


def _paragraphs(documents: DataFrame) -> DataFrame:
    pieces = F.split(F.col("text").cast("string"), _PARAGRAPH_END)
    return documents.select(
        "doc_id", F.posexplode(pieces).alias("paragraph_no", "paragraph")
    )


def _words(text: Column) -> Column:
    return F.split(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), _NON_WORD_PATTERN
    )


def _template_words(text: str) -> list[str]:
    return re.sub(
        _NON_WORD_PATTERN, " ", text.lower().replace("licenc", "licens")
    ).split()


def _template_pairs(text: str) -> list[str]:
    return [" ".join(pair) for pair in pairwise(_template_words(text))]


def _build_vocabulary(templates: Templates) -> list[str]:
    texts = [text for wordings in templates.values() for text in wordings]
    grams = {
        gram
        for text in texts
        for gram in (*_template_words(text), *_template_pairs(text))
    }
    return sorted(gram for gram in grams if not set(gram.split()) <= {*FUNCTION_WORDS})


def _is_in(value: Column, allowed: Sequence[str]) -> Column:
    return value.isin(allowed) if allowed else F.lit(False)


def _with_ngrams(paragraphs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add the distinct words and word pairs of `vocabulary` that each `paragraph` has."""
    rows = with_columns_once(
        paragraphs, {"words": _words(F.coalesce("paragraph", F.lit("")))}
    )
    following = F.slice("words", 2, F.array_size("words"))
    pairs = F.zip_with(
        "words", following, lambda word, after: F.concat(word, F.lit(" "), after)
    )
    grams = F.filter(F.concat("words", pairs), lambda gram: _is_in(gram, vocabulary))
    return with_columns_once(
        rows, {"grams": F.sort_array(F.array_distinct(grams))}
    ).drop("words")


def _log_sum_exp(odds: Column) -> Column:
    """The log-odds of any known family. Terms are capped where more would change nothing."""
    terms = F.transform(odds, lambda x: F.exp(F.least(x, F.lit(600.0))))
    return F.log(F.aggregate(terms, F.lit(1e-300), lambda total, term: total + term))
