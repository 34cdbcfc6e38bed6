"""A character-level BiLSTM tagger with a linear-chain CRF, and its training loop.

Arrays have position as the first axis and window as the last, so each time step is vectorized across windows.
Gates and cells use clipped activations (hard sigmoid and hard tanh), at a tenth of the cost of the smooth ones.

Tags use the BIO scheme: 0 is outside any span, ``2k + 1`` begins a span of kind ``k``, and ``2k + 2`` continues it.
"""

from typing import NamedTuple

import numpy as np

# ASCII characters map to themselves, except that all digits share one code. Non-ASCII characters map to OTHER.
OTHER, N_CODES = 128, 129

_EMBEDDING_SIZE, _WIDTH = 7, 10
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_MAX_GRADIENT = 5.0


def encode_characters(code_points: np.ndarray) -> np.ndarray:
    """Map code points, or the leading UTF-8 byte of each character, to the tagger's input codes."""
    codes = np.minimum(code_points, OTHER).astype(np.uint8)
    codes[(codes > ord("0")) & (codes <= ord("9"))] = ord("0")
    return codes


class Tagger(NamedTuple):
    """Model weights. ``lstm`` maps (hidden state, embedding, 1) to three gates and a cell candidate per direction."""

    embedding: np.ndarray
    lstm: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_kinds: int, rng: np.random.Generator) -> "Tagger":
        """Initialize random weights with mid-range gate biases, a higher forget bias, and similar letter embeddings."""
        n_tags = 2 * n_kinds + 1
        embedding = rng.normal(0, 0.7, (_EMBEDDING_SIZE, N_CODES))
        letters = [
            code for code in range(N_CODES) if chr(code).isalpha() or code == OTHER
        ]
        embedding[:, letters] = embedding[:, [ord("e")]] + 0.2 * embedding[:, letters]
        lstm = rng.normal(0, 0.1, (2, 4 * _WIDTH, _WIDTH + _EMBEDDING_SIZE + 1))
        lstm[:, :, -1] = np.repeat([0.5, 0.8, 0.6, 0.0], _WIDTH)
        weights = (
            embedding,
            lstm,
            rng.normal(0, 0.3, (2, n_tags, _WIDTH)),
            np.zeros((n_tags, n_tags)),
        )
        return cls._make(array.astype(np.float32) for array in weights)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each window, skipping Viterbi where no path can outscore the all-zero path."""
        scores = self.scores(codes)
        tags = np.zeros(codes.shape, np.uint8)
        candidate_windows = np.flatnonzero(
            _gain_upper_bound(scores, self.transitions) > 0
        )
        if len(candidate_windows):
            tags[:, candidate_windows] = viterbi(
                scores.take(candidate_windows, axis=2), self.transitions
            )
        return tags

    def scores(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Compute emission scores per position and tag. Append each step's inputs, gates and cells to ``trace`` if given."""
        length, n_windows = codes.shape
        inputs = np.zeros((2, self.lstm.shape[-1], n_windows), self.lstm.dtype)
        hidden, embedded, inputs[:, -1] = inputs[:, :_WIDTH], inputs[:, _WIDTH:-1], 1
        cell = np.zeros_like(hidden)
        scores = np.zeros((length, len(self.transitions), n_windows), inputs.dtype)
        for t in range(length):
            self.embedding.take(codes[t], axis=1, out=embedded[0], mode="clip")
            self.embedding.take(codes[-1 - t], axis=1, out=embedded[1], mode="clip")
            gates = self.lstm @ inputs
            sigmoids = gates[:, : 3 * _WIDTH]
            candidate = gates[:, 3 * _WIDTH :]
            sigmoids.clip(0, 1, out=sigmoids)
            candidate.clip(-1, 1, out=candidate)
            input_gate = sigmoids[:, :_WIDTH]
            forget_gate = sigmoids[:, _WIDTH:-_WIDTH]
            output_gate = sigmoids[:, -_WIDTH:]
            cell = (forget_gate * cell + input_gate * candidate).clip(-1, 1)
            if trace is not None:
                trace.append((inputs.copy(), gates, cell))
            np.multiply(output_gate, cell, out=hidden)
            forward, backward = self.output @ hidden
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def loss_and_gradient(
        self, codes: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Compute the mean negative log-likelihood per window and its gradient by backpropagation through time."""
        trace = []
        loss, d_scores, d_transitions = _crf_loss(
            self.scores(codes, trace), self.transitions, tags
        )
        inputs, gates, cells = map(np.stack, zip(*trace))
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(inputs.dtype)
        d_hidden = self.output.mT @ d_scores

        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        d_gates = np.concatenate([candidate, prev_cells, cells, input_gate], axis=2) * (
            (gates != 0) & (abs(gates) < 1)
        )
        d_inputs = np.empty_like(inputs)
        d_hidden_next = 0
        d_cell = 0
        is_unsaturated = abs(cells) < 1
        for t in reversed(range(len(codes))):
            d_output = d_hidden[t] + d_hidden_next
            d_cell = (d_cell + d_output * output_gate[t]) * is_unsaturated[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            d_inputs[t] = self.lstm.mT @ d_gates[t]
            d_hidden_next = d_inputs[t, :, :_WIDTH]
            d_cell = d_cell * forget_gate[t]

        d_embedded = (
            d_inputs[:, 0, _WIDTH:-1] + d_inputs[::-1, 1, _WIDTH:-1]
        ).swapaxes(0, 1)
        d_embedding = np.stack(
            [np.bincount(codes.ravel(), row.ravel(), N_CODES) for row in d_embedded]
        )
        d_lstm = (d_gates @ inputs.mT).sum(axis=0)
        d_output = (d_scores @ (output_gate * cells).mT).sum(axis=0)
        return loss, self._make([d_embedding, d_lstm, d_output, d_transitions])


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the tags that maximize each window's emission and transition scores, assuming tag 0 before and after it."""
    best = scores.copy()
    best[0] += transitions[0, :, None]
    for t in range(1, len(best)):
        best[t] += (best[t - 1, :, None] + transitions[:, :, None]).max(axis=0)
    tags = np.zeros((len(best) + 1, best.shape[2]), np.uint8)
    for t in reversed(range(len(best))):
        tags[t] = (best[t] + transitions.take(tags[t + 1], axis=1)).argmax(axis=0)
    return tags[:-1]


def fit_tagger(
    codes: np.ndarray,
    tags: np.ndarray,
    n_kinds: int,
    steps: int,
    window_size: int,
    seed: int,
) -> Tagger:
    """Train a tagger with Adam on windows sampled at random from one long tagged character sequence."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(n_kinds, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = (
            np.arange(window_size)[:, None] + rng.integers(len(codes), size=_BATCH_SIZE)
        ) % len(codes)
        _, gradients = tagger.loss_and_gradient(codes[indices], tags[indices])
        clip_factor = _MAX_GRADIENT / max(
            np.sqrt(sum((grad**2).sum() for grad in gradients)), _MAX_GRADIENT
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            tagger, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_factor * grad - first_moment)
            second_moment += 0.01 * ((clip_factor * grad) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def _gain_upper_bound(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return an upper bound, per window, on the score gain of any single run of nonzero tags over a run of zeros."""
    gains = transitions - transitions[0, 0]
    entry_gain = gains[0, 1:].max()
    inside_gain = gains[1:, 1:].max()
    exit_gain = gains[1:, 0].max()
    run_gain = np.zeros(scores.shape[2])
    best_gain = np.full(scores.shape[2], -np.inf)
    for step_scores in scores:
        run_gain = (
            run_gain.clip(min=0)
            + step_scores[1:].max(axis=0)
            - step_scores[0]
            + inside_gain
        )
        np.maximum(best_gain, run_gain, out=best_gain)
    return best_gain - inside_gain + entry_gain + exit_gain


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed tag and transition counts) using forward-backward."""
    length, n_tags, n_windows = scores.shape
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    normalizers = np.empty((length, 1, n_windows))
    for t in range(length):
        unscaled = exp_scores[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        normalizers[t] = unscaled.sum(axis=0)
        forward[t] = unscaled / normalizers[t]
    backward = np.ones_like(exp_scores)
    weighted_backward = exp_scores / normalizers
    for t in range(length - 1, 0, -1):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = exp_transitions @ weighted_backward[t]

    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(np.float64)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (forward[:-1] @ weighted_backward[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(normalizers).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss / n_windows,
        (forward * backward - one_hot) / n_windows,
        (expected_counts - observed_counts) / n_windows,
    )
