"""Quality filtering with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation (EM) uses the rules'
agreement to estimate each one's accuracy on good and on bad documents, without any labels. Documents are then filtered
on their posterior probability of being good, so a single unreliable negative vote doesn't reject a document, as it
would if all rules had to pass.

The model can't distinguish documents with identical votes, so it is fitted on corpus-wide counts of vote patterns, of
which there are at most 3^rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, tanh, when

from wickline.llm.text_signals import with_signals

MAX_RULES = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Priors, and their weight as a pseudo-count of documents. Each rule detects one defect and most bad documents have a
# different one, so the prior accuracy on bad documents is much lower.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 20
_MOST_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by SQL predicates on the `SIGNALS` columns. It abstains if neither is true."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return the vote as a column: 1 for good, -1 for bad, or 0 to abstain."""
        return when(expr(self.bad_if), -1).when(expr(self.good_if), 1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.85 * word_chars", "n_letters < 0.75 * word_chars"),
    Rule(
        "letter_words",
        "n_letter_words > 0.9 * n_words",
        "n_letter_words < 0.8 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule(
        "word_length",
        "word_chars > 3.5 * n_words and word_chars < 8 * n_words",
        "word_chars < 3 * n_words or word_chars > 10 * n_words",
    ),
    Rule(
        "duplicate_lines",
        "n_lines > 2 and n_dup_lines < 0.1 * n_lines",
        "n_dup_lines > 0.5 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 5 * sqrt(n_words)",
        "n_distinct_words < 3 * sqrt(n_words)",
    ),
    Rule("stutter", "n_stutters < 0.05 * n_words", "n_stutters > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents, excluding abstentions."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def _evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and each rule's log-likelihood ratios for good and bad votes."""
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        prior = np.log(self.good_share / (1 - self.good_share))
        return (
            float(prior),
            np.log(acc_good / (1 - acc_bad)),
            np.log((1 - acc_good) / acc_bad),
        )

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of being good for each row of votes."""
        prior, pos_weights, neg_weights = self._evidence()
        return 0.5 + 0.5 * np.tanh(
            0.5 * (prior + (votes > 0) @ pos_weights + (votes < 0) @ neg_weights)
        )

    def judge(self, signals: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add `p_good`, `base_failed` and `kept` to a DataFrame that has the signal columns.

        `base_failed` flags texts that are too short to evaluate or mostly repetition. They are never kept.
        """
        prior, pos_weights, neg_weights = self._evidence()
        log_odds = lit(prior)
        for rule, pos_weight, neg_weight in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist(), strict=True
        ):
            log_odds += (
                when(expr(rule.bad_if), neg_weight)
                .when(expr(rule.good_if), pos_weight)
                .otherwise(0.0)
            )
        base_failed = expr(
            f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        )
        scored = signals.withColumns(
            {"p_good": 0.5 + 0.5 * tanh(0.5 * log_odds), "base_failed": base_failed}
        )
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("p_good") >= min_probability)
        )


def estimate_accuracies(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Estimate rule accuracies with EM over vote patterns weighted by `counts`.

    Each rule is constrained to be no worse than chance, which prevents label switching.
    """

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)

    def run_m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        acc_good = smooth_rate(
            good_counts @ (votes > 0), good_counts @ (votes != 0), _PRIOR_ON_GOOD
        )
        acc_bad = smooth_rate(
            bad_counts @ (votes < 0), bad_counts @ (votes != 0), _PRIOR_ON_BAD
        )
        good_share = smooth_rate(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), _PRIOR_GOOD_SHARE
        )
        return LabelModel(
            tuple(rules), float(good_share), acc_good, np.maximum(acc_bad, 1 - acc_good)
        )

    model = run_m_step(np.zeros(len(counts)), np.zeros(len(counts)))
    p_good = model.posteriors(votes)
    for _ in range(_MOST_ITERATIONS):
        model = run_m_step(counts * p_good, counts * (1 - p_good))
        prev_p_good = p_good
        p_good = model.posteriors(votes)
        if np.all(np.abs(p_good - prev_p_good) < _TOLERANCE):
            break
    return model


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from all rows of `signals`. Empty input falls back to the priors."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    vote_cols = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    patterns = np.array(
        sorted(signals.groupBy(*vote_cols).count().collect()), np.int64
    ).reshape(-1, len(rules) + 1)
    return estimate_accuracies(rules, patterns[:, :-1], patterns[:, -1])


def rate_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit a label model on `docs` and add the `SIGNALS` columns, `p_good`, `base_failed` and `kept`.

    The texts are scanned twice, once to fit and once to score, and are never shuffled or persisted.

    A null, empty or blank text has all signals 0 and fails the base check. Texts are never truncated. The
    `min_probability` threshold is inclusive. Every row contributes to the fit and is scored independently, including
    duplicates and rows with a null id. Existing output columns are overwritten, and empty input returns no rows.
    """
    return fit_label_model(with_signals(docs.select("text")), rules).judge(
        with_signals(docs), min_probability
    )
