"""A linear-chain conditional random field (Lafferty et al., 2001) that labels lines as boilerplate or content."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LineCrf:
    """Scores a label sequence as ``features @ weights`` per content line plus ``transitions[a, b]`` per adjacent pair.

    Label 0 is boilerplate and label 1 is content.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence of lines between consecutive ``offsets``. Ties resolve to content."""
        (stay_boilerplate, enter_content), (leave_content, stay_content) = (
            self.transitions.tolist()
        )
        # With two labels, only the margin of the best content path over the best boilerplate path needs tracking.
        margins = (features @ self.weights).tolist()
        is_content = [False] * len(margins)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for line in range(start + 1, end):
                margins[line] += max(
                    enter_content, margins[line - 1] + stay_content
                ) - max(stay_boilerplate, margins[line - 1] + leave_content)
            threshold = 0.0
            for line in reversed(range(start, end)):
                is_content[line] = margins[line] >= threshold
                threshold = (
                    enter_content - stay_content
                    if is_content[line]
                    else stay_boilerplate - leave_content
                )
        return np.array(is_content, bool)

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on equal-length sequences to get content marginals and expected transition counts."""
        emissions = np.stack(
            [np.zeros(features.shape[:2]), features @ self.weights], axis=-1
        )
        emissions = np.exp(emissions - emissions.max(axis=-1, keepdims=True))
        transition_potentials = np.exp(self.transitions)
        forward = _normalise(emissions)
        backward = np.ones_like(emissions)
        for line in range(1, emissions.shape[1]):
            forward[:, line] = _normalise(
                forward[:, line - 1] @ transition_potentials * emissions[:, line]
            )
            backward[:, -line - 1] = _normalise(
                (emissions[:, -line] * backward[:, -line]) @ transition_potentials.T
            )
        pair_scores = (
            forward[:, :-1, :, None]
            * transition_potentials
            * (emissions * backward)[:, 1:, None, :]
        )
        expected_transitions = (
            pair_scores / pair_scores.sum(axis=(2, 3), keepdims=True)
        ).sum(axis=(0, 1))
        return _normalise(forward * backward)[..., 1], expected_transitions

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, prior_strength: float = 1.0
    ) -> LineCrf:
        """Return the MAP estimate for equal-length labelled sequences, under a Gaussian prior centred on this model."""
        observed_transitions = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        model = self
        parameters = prior
        squared_gradient_sum = np.full(len(prior), 1e-8)
        for _ in range(_TRAINING_STEPS):
            content_probs, expected_transitions = model.expectations(features)
            gradient = np.concatenate(
                [
                    np.tensordot(labels - content_probs, features, 2),
                    observed_transitions - expected_transitions.ravel(),
                ]
            )
            gradient -= prior_strength * (parameters - prior)
            squared_gradient_sum += gradient**2
            parameters = parameters + _LEARNING_RATE * gradient / np.sqrt(
                squared_gradient_sum
            )
            model = LineCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
        return model


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
