"""A noisy-OR model of the probability that a text is toxic, given its lexicon mentions.

A mention is abusive if it is a true match for the term and its context is not mitigating. Both
probabilities are logistic. A text is toxic if any mention is abusive, and a leak term accounts for
toxicity that the lexicon misses.
"""

from typing import NamedTuple

import numpy as np

MAX_EDITS = 2

# Prior log odds. Weights move away from these only where the labels provide evidence.
_PRIOR_LEAK = -4.0
_PRIOR_BY_EDITS = (2.0, -0.5, -1.5)
_PRIOR_COOCCURRENCE = 1.0
_PRIOR_CONTEXT_WEIGHTS = (-5.0, -1.5, 1.0)
_PLAIN_CONTEXT = 3.0
_PRIOR_VARIANCE = 2.0
_FITTING_STEPS = 200


class MentionFeatures(NamedTuple):
    """Distinct combinations of mention features per `text`, with occurrence counts in `times`.

    `has_company` flags co-occurrence: another word in the same text matches a term exactly.
    """

    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    has_company: np.ndarray
    context: np.ndarray
    times: np.ndarray


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class Weights(NamedTuple):
    """Model weights in log odds: the leak term and the contribution of each mention feature."""

    unexplained: np.ndarray
    edits: np.ndarray
    term_edits: np.ndarray
    company: np.ndarray
    contexts: np.ndarray

    @classmethod
    def prior(cls, num_terms: int) -> "Weights":
        """Return the prior weights, which apply when there are no labels."""
        return cls(
            np.array([_PRIOR_LEAK]),
            np.array(_PRIOR_BY_EDITS),
            np.zeros((num_terms, MAX_EDITS + 1)),
            np.array([_PRIOR_COOCCURRENCE]),
            np.array(_PRIOR_CONTEXT_WEIGHTS),
        )

    def _chances(self, features: MentionFeatures) -> tuple[np.ndarray, np.ndarray]:
        edit_log_odds = (
            self.edits[features.edits] + self.term_edits[features.term, features.edits]
        )
        p_match = _sigmoid(edit_log_odds + self.company * features.has_company)
        return p_match, _sigmoid(_PLAIN_CONTEXT + features.context @ self.contexts)

    def scores(self, features: MentionFeatures, num_texts: int) -> np.ndarray:
        """Return the probability that each text is toxic."""
        p_match, p_context = self._chances(features)
        log_p_no_abuse = np.bincount(
            features.text, features.times * np.log1p(-p_match * p_context), num_texts
        )
        return -np.expm1(log_p_no_abuse - np.logaddexp(0, self.unexplained))

    def slopes(self, features: MentionFeatures, labels: np.ndarray) -> "Weights":
        """Return the gradient of the log likelihood of `labels`."""
        p_match, p_context = self._chances(features)
        scaled_residuals = labels / self.scores(features, len(labels)) - 1
        p_abuse = p_match * p_context
        mention_grad = (
            scaled_residuals[features.text] * features.times * p_abuse / (1 - p_abuse)
        )
        term_edits_grad = np.zeros_like(self.term_edits)
        np.add.at(
            term_edits_grad,
            (features.term, features.edits),
            mention_grad * (1 - p_match),
        )
        return Weights(
            scaled_residuals.sum() * _sigmoid(self.unexplained),
            term_edits_grad.sum(axis=0),
            term_edits_grad,
            (mention_grad * (1 - p_match)) @ features.has_company,
            (mention_grad * (1 - p_context)) @ features.context,
        )


def fit_weights(
    features: MentionFeatures, labels: np.ndarray, num_terms: int
) -> Weights:
    """Fit MAP weights under a Gaussian prior using resilient gradient ascent (Rprop)."""
    prior = Weights.prior(num_terms)
    weights = Weights.prior(num_terms)
    steps = [np.full_like(values, 0.1) for values in weights]
    for _ in range(_FITTING_STEPS):
        grads = weights.slopes(features, labels)
        for values, mean, grad, step in zip(weights, prior, grads, steps):
            sign = np.where(grad - (values - mean) / _PRIOR_VARIANCE < 0, -1, 1)
            step[:] = sign * np.minimum(
                abs(step) * np.where(sign * step > 0, 1.2, 0.5), 0.5
            )
            values += step
    return weights
