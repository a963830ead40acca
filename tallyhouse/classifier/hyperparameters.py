"""Classifier hyperparameters and their search order."""

from dataclasses import dataclass

TARGET_ACCURACY = 0.77
CONFIDENCE_THRESHOLD = 0.80


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters for feature extraction and model training.

    Attributes:
        min_df: Minimum document frequency of a term, as a number of training rows.
        max_df: Maximum document frequency of a term, as a fraction of the training rows.
        ngram: Maximum n-gram length, in words.
        c: Inverse L2 regularisation strength: the weight of the summed loss relative to half the
            sum of the squared weights.
        amount_weight: Standard deviation of the amount feature after scaling.
    """

    min_df: int = 2
    max_df: float = 0.95
    ngram: int = 2
    c: float = 5.0
    amount_weight: float = 0.1


DEFAULTS = Hyperparameters()

# Candidate hyperparameters, in the order that model selection tries them.
SEARCH_ORDER = (
    DEFAULTS,
    Hyperparameters(min_df=1),
    Hyperparameters(ngram=3),
    Hyperparameters(min_df=1, max_df=0.9),
    Hyperparameters(min_df=1, ngram=3),
    Hyperparameters(c=10.0),
    Hyperparameters(min_df=1, c=10.0),
    Hyperparameters(c=0.5),
    Hyperparameters(min_df=1, max_df=0.9, ngram=3),
    Hyperparameters(min_df=1, c=1.0),
    Hyperparameters(amount_weight=0.2),
    Hyperparameters(min_df=1, max_df=0.9, c=10.0),
)
