"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

The model runs on every character of a corpus, so it is small and uses hard sigmoid gates: clipping costs a tenth as
much as an exponential. The batch axis comes last, and both directions are computed in the same NumPy calls.
"""

from typing import NamedTuple

import numpy as np

OUTSIDE_TAG = 0

# Each ASCII character is its own symbol. Other characters map to an ASCII placeholder for their character class.
N_SYMBOLS = 128
PADDING = ord("\n")


def _char_to_symbol(character: str) -> int:
    if character.isascii():
        return ord(character)
    placeholders = {
        "N": character.isupper(),
        "n": character.isalpha(),
        "0": character.isdigit(),
        " ": character.isspace(),
    }
    return ord(
        next(
            (placeholder for placeholder, matches in placeholders.items() if matches),
            "*",
        )
    )


_SYMBOL_TABLE = np.array(
    [_char_to_symbol(chr(code_point)) for code_point in range(2**16)], np.uint8
)


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    return _SYMBOL_TABLE.take(code_points, mode="clip")


class Network(NamedTuple):
    """BiLSTM-CRF weights. Tag 0 marks characters outside any span, and each other tag marks one kind of span.

    ``gates`` has shape ``[direction, 4 * hidden_size, hidden_size + embedding_dim + 1]``. It computes the input, forget
    and output gates and the candidate cell from the previous hidden state, the symbol's ``embedding`` and a bias term.
    ``readout`` projects each direction's hidden state to tag scores, and ``transitions[a, b]`` is the score of tag
    ``b`` following tag ``a``.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, embedding_dim: int, n_tags: int, rng: np.random.Generator
    ) -> "Network":
        gates = rng.normal(
            0, 0.08, (2, 4 * hidden_size, hidden_size + embedding_dim + 1)
        )
        gates[:, :, -1] = np.repeat([0.5, 0.8, 0.7, 0.5], hidden_size)
        readout = rng.normal(0, 0.3, (2, n_tags, hidden_size))
        transitions = 3.0 * (np.eye(n_tags) - 1)
        embedding = rng.normal(0, 0.5, (N_SYMBOLS, embedding_dim))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (embedding, gates, readout, transitions)
            )
        )

    @property
    def hidden(self) -> int:
        return self.readout.shape[2]

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return tag scores ``[step, tag, window]`` for symbols ``[step, window]``.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        (n_steps, n_windows), hidden_size, dtype = (
            symbols.shape,
            self.hidden,
            self.gates.dtype.type,
        )
        # Interleave the directions in memory so that each gate is one contiguous block across both.
        inputs, cell, gates = (
            np.zeros((n_rows, 2, n_windows), dtype).swapaxes(0, 1)
            for n_rows in (self.gates.shape[2], hidden_size, 4 * hidden_size)
        )
        inputs[:, -1] = 1
        state = inputs[:, :hidden_size]
        embedded = inputs[:, hidden_size:-1]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        scores = np.zeros((n_steps, len(self.transitions), n_windows), dtype)
        bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        for step, step_symbols in enumerate(
            np.ascontiguousarray(bidirectional_symbols)
        ):
            embedded[:] = self.embedding.take(step_symbols, axis=0).swapaxes(1, 2)
            np.matmul(self.gates, inputs, out=gates)
            gates.clip(dtype(0), dtype(1), out=gates)
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), cell.copy()))
            candidate -= dtype(0.5)
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            cell.clip(dtype(-1), dtype(1), out=cell)
            np.multiply(output_gate, cell, out=state)
            forward, backward = self.readout @ state
            scores[step] += forward
            scores[~step] += backward
        return scores

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tags ``[step, window]`` using Viterbi decoding. Ties resolve to the lowest tag."""
        scores = self.emissions(symbols)
        all_outside = np.ones(symbols.shape[1], bool)
        transition_scores = np.repeat(
            self.transitions[:, :, None], len(all_outside), axis=2
        )
        candidate_scores = np.empty_like(transition_scores)
        for step in range(1, len(scores)):
            candidate_scores[:] = scores[step - 1][:, None]
            candidate_scores += transition_scores
            max_scores = candidate_scores.max(axis=0)
            all_outside &= (
                candidate_scores[OUTSIDE_TAG, OUTSIDE_TAG] == max_scores[OUTSIDE_TAG]
            )
            scores[step] += max_scores

        # Skip backtracking for windows that end on the outside tag if that tag was always its own best predecessor.
        tags = np.zeros(symbols.shape, np.uint8)
        tags[-1] = scores[-1].argmax(axis=0)
        backtrack_windows = np.flatnonzero(~all_outside | (tags[-1] != OUTSIDE_TAG))
        if len(backtrack_windows):
            scores = scores[:, :, backtrack_windows]
            path = tags[:, backtrack_windows]
            for step in range(len(scores) - 1, 0, -1):
                path[step - 1] = (
                    scores[step - 1] + self.transitions[:, path[step]]
                ).argmax(axis=0)
            tags[:, backtrack_windows] = path
        return tags

    def chances(self, symbols: np.ndarray) -> np.ndarray:
        """Return the CRF's marginal tag probabilities, with shape ``[step, tag, window]``."""
        lattice = Lattice.of(self.emissions(symbols), self.transitions)
        return lattice.forward * lattice.backward


class Tagger(NamedTuple):
    """A trained network and its span labels: tag ``i + 1`` corresponds to ``kinds[i]``."""

    network: Network
    kinds: tuple[str, ...]


class Lattice(NamedTuple):
    """Tables of the forward-backward algorithm. ``emitted`` and ``forward`` are normalized by each step's ``scale``."""

    emitted: np.ndarray
    moves: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, emissions: np.ndarray, transitions: np.ndarray) -> "Lattice":
        exp_emissions = np.exp(
            (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
        )
        exp_transitions = np.exp(transitions.astype(np.float64))
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        scale = np.empty_like(exp_emissions[:, :1])
        for step in range(len(exp_emissions)):
            if step:
                forward[step] *= exp_transitions.T @ forward[step - 1]
            scale[step] = forward[step].sum(axis=0)
            forward[step] /= scale[step]
        exp_emissions /= scale
        for step in range(len(exp_emissions) - 1, 0, -1):
            backward[step - 1] = exp_transitions @ (
                exp_emissions[step] * backward[step]
            )
        return cls(exp_emissions, exp_transitions, forward, backward, scale)
