"""Quality filtering by weak supervision (Ratner et al., 2016), using built-in Spark functions.

Each rule is a labelling function that votes good, votes bad or abstains. No ground-truth labels are
needed: expectation-maximisation estimates each rule's accuracy from how the rules agree across the
corpus. Documents are scored by their posterior probability of being good, so a single unreliable
rule cannot reject one.

Texts are read once and never shuffled. Fitting needs only the document count for each vote pattern,
a table whose size is bounded by the number of possible patterns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, log, struct, try_divide, when

from tabscore.cluster import checkpoint
from tabscore.llm.text_statistics import compute_text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_VOTE_PATTERNS = 1_000_000

# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20.0


def vote(good: Column | None = None, bad: Column | None = None) -> Column:
    """Return -1 if ``bad`` is true, otherwise 1 if ``good`` is true, otherwise 0 (abstain)."""
    good, bad = (
        lit(False) if condition is None else condition for condition in (good, bad)
    )
    return when(bad, -1).when(good, 1).otherwise(0)


def build_prose_rules() -> dict[str, Column]:
    """Build rules over the ``compute_text_statistics`` columns, inspired by Rae et al. (2021)."""
    n_words = col("n_words")

    def per_word(col_name: str) -> Column:
        return try_divide(col_name, n_words)

    is_long = n_words >= 30
    lexical_diversity = try_divide(log("n_distinct_words"), log(n_words))
    is_diverse = lexical_diversity >= 0.8
    noise_ratio = (
        per_word("n_symbols") + per_word("n_mark_runs") + per_word("n_stutters")
    )
    return {
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "mark_runs": vote(bad=per_word("n_mark_runs") > 0.25),
        "capitals": vote(bad=per_word("n_capital_runs") > 0.4),
        "word_length": vote(bad=~per_word("word_chars").between(2.5, 12)),
        "duplicate_lines": vote(bad=try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_passages": vote(bad=per_word("n_repeat_words") > 0.2),
        "stutter": vote(bad=per_word("n_stutters") > 0.25),
        "variety": vote(bad=lexical_diversity < 0.7),
        "tidiness": vote(good=noise_ratio < 0.1, bad=noise_ratio > 0.3),
        "function_words": vote(
            good=is_diverse & (per_word("n_function_words") >= 0.12),
            bad=is_long & (per_word("n_function_words") < 0.03),
        ),
        "sentences": vote(
            good=is_diverse & per_word("n_sentence_breaks").between(0.03, 0.35),
            bad=is_long & (per_word("n_sentence_breaks") < 0.01),
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[str, float]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given a struct of votes."""
        weighted_votes = [
            votes[name] * float(_logit(accuracy))
            for name, accuracy in self.accuracies.items()
        ]
        return 1 / (1 + exp(-sum(weighted_votes, lit(float(_logit(self.good_share))))))


def fit_label_model(
    votes: DataFrame, max_iter: int = 500, tolerance: float = 1e-9
) -> LabelModel:
    """Fit the label model by EM on a DataFrame with one vote column per rule.

    Accuracies are floored at 0.5, so a rule can get zero weight but its vote is never inverted.
    """
    pattern_counts = (
        votes.groupBy(array(*votes.columns)).count().limit(MAX_VOTE_PATTERNS + 1)
    )
    histogram = sorted(pattern_counts.collect())
    if len(histogram) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The rules vote in more than {MAX_VOTE_PATTERNS} patterns; use fewer."
        )
    patterns = np.array([pattern for pattern, _ in histogram]).reshape(
        -1, len(votes.columns)
    )
    counts = np.array([count for _, count in histogram], float)

    class_prior = 0.5
    accuracy = np.full(len(votes.columns), PRIOR_ACCURACY)
    for _ in range(max_iter):
        n_good = counts / (
            1 + np.exp(-_logit(class_prior) - patterns @ _logit(accuracy))
        )
        n_correct = n_good @ (patterns > 0) + (counts - n_good) @ (patterns < 0)
        estimate = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ abs(patterns) + PRIOR_VOTES
        )
        prev_accuracy = accuracy
        accuracy = np.maximum(estimate, 0.5)
        class_prior = (n_good.sum() + 1) / (counts.sum() + 2)
        if np.abs(accuracy - prev_accuracy).max() < tolerance:
            break
    return LabelModel(float(class_prior), dict(zip(votes.columns, accuracy.tolist())))


def _logit(probability):
    return np.log(probability / (1 - probability))


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score document quality with a label model fitted on the rules' votes.

    Returns the ``compute_text_statistics`` columns plus ``votes``, ``quality_probability``,
    ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or more
    than 20% of their words in repeated n-grams. These are always rejected; other texts are kept if
    their probability is at least ``min_probability``. Texts are never truncated. Every input row
    produces an output row and contributes to the fit, including duplicates and rows with a null id.
    Extra columns are ignored, and empty input produces an empty result.
    """
    rules = build_prose_rules() if rules is None else rules
    votes = struct(*[rule.alias(name) for name, rule in rules.items()])
    with_votes = checkpoint(compute_text_statistics(documents)).withColumn(
        "votes", votes
    )
    model = fit_label_model(with_votes.select("votes.*"))

    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_votes.withColumn(
        "quality_probability", model.probability(col("votes"))
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("quality_probability") >= min_probability),
        }
    )
