"""Train the tagger on labelled spans using the CRF likelihood, backpropagation through time and Adam."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lanewise.llm.pii.network import N_SYMBOLS, Lattice, Network, Tagger, to_symbols
from lanewise.llm.pii.patterns import Span

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and hyperparameters. Each of the ``steps`` samples ``windows`` random windows of ``width`` characters.

    A saturated gate has a zero derivative, so backpropagation uses ``leak`` as its slope to let it recover.
    """

    hidden: int = 8
    embedded: int = 5
    steps: int = 400
    windows: int = 32
    width: int = 96
    rate: float = 0.01
    leak: float = 0.1
    seed: int = 0


def train(
    examples: Sequence[Example], config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger for the span kinds in ``examples``. Training is deterministic for the same examples and config."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    symbols, tags = _encode_examples(examples, kinds, config.width)
    rng = np.random.default_rng(config.seed)
    network = Network.untrained(config.hidden, config.embedded, 1 + len(kinds), rng)
    momenta, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    # Hidden states are bounded to [-1, 1], so tag scores need much larger weights than the gates do.
    lr_scales = Network(embedding=3.0, gates=1.0, readout=6.0, transitions=3.0)
    for step in range(1, config.steps + 1):
        starts = rng.integers(
            0, len(symbols) - config.width, config.windows, endpoint=True
        )
        positions = np.arange(config.width)[:, None] + starts
        _, gradients = compute_loss_and_gradients(
            network, symbols[positions], tags[positions], config.leak
        )
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        lr = config.rate * min(1.0, 2.5 * (1 - step / (config.steps + 1)))
        for weights, gradient, momentum, variance, lr_scale in zip(
            network, gradients, momenta, variances, lr_scales
        ):
            gradient = gradient / max(norm, 1e-3)
            momentum += 0.1 * (gradient - momentum)
            variance += 0.01 * (gradient**2 - variance)
            weights -= (
                lr
                * lr_scale
                * momentum
                / (1 - 0.9**step)
                / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
            )
    return Tagger(network, kinds)


def compute_loss_and_gradients(
    network: Network, symbols: np.ndarray, tags: np.ndarray, leak: float
) -> tuple[float, Network]:
    """Return the mean negative log-likelihood of ``tags`` per window, and its gradients as a ``Network``."""
    cache, hidden_size = [], network.hidden
    loss, grad_emissions, grad_transitions = _crf_loss(
        network.emissions(symbols, cache), network.transitions, tags
    )
    inputs, gates, prev_cell = map(np.stack, zip(*cache))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    unclipped = forget_gate * prev_cell + input_gate * (candidate - 0.5)
    cell = unclipped.clip(-1, 1)

    grad_scores = np.stack([grad_emissions, grad_emissions[::-1]], axis=1).astype(
        gates.dtype
    )
    grad_outputs = network.readout.swapaxes(1, 2) @ grad_scores
    gate_slope = np.where(
        (gates > 0) & (gates < 1), gates.dtype.type(1), gates.dtype.type(leak)
    )
    grad_gates = (
        np.concatenate([candidate - 0.5, prev_cell, cell, input_gate], axis=2)
        * gate_slope
    )
    cell_slope = np.where(
        unclipped == cell, gates.dtype.type(1), gates.dtype.type(leak)
    )

    recurrent_weights = np.ascontiguousarray(
        network.gates[:, :, :hidden_size].swapaxes(1, 2)
    )
    grad_state = np.zeros_like(cell[0])
    grad_cell = np.zeros_like(cell[0])
    for step in reversed(range(len(gates))):
        grad_state += grad_outputs[step]
        grad_cell = (grad_cell + grad_state * output_gate[step]) * cell_slope[step]
        grad_gates[step] *= np.concatenate(
            [grad_cell, grad_cell, grad_state, grad_cell], axis=1
        )
        grad_state = recurrent_weights @ grad_gates[step]
        grad_cell = grad_cell * forget_gate[step]

    grad_embedded = network.gates[:, :, hidden_size:-1].swapaxes(1, 2) @ grad_gates
    grad_features = (grad_embedded[:, 0] + grad_embedded[::-1, 1]).swapaxes(0, 1)
    grad_embedding = np.column_stack(
        [
            np.bincount(symbols.ravel(), grad.ravel(), N_SYMBOLS)
            for grad in grad_features
        ]
    )
    grad_gate_weights = (grad_gates @ inputs.swapaxes(2, 3)).sum(axis=0)
    grad_readout = (grad_scores @ (output_gate * cell).swapaxes(2, 3)).sum(axis=0)
    return loss, Network(
        grad_embedding, grad_gate_weights, grad_readout, grad_transitions
    )


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss per window and its gradients, using the forward-backward algorithm with per-step scaling."""
    exp_emissions, exp_transitions, forward, backward, scale = Lattice.of(
        emissions, transitions
    )
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    n_tags = len(transitions)
    one_hot = np.arange(n_tags)[:, None] == tags[:, None]
    observed_counts = np.bincount(
        (tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - emissions[one_hot].sum()
        - (observed_counts * transitions).sum()
    )
    n_windows = tags.shape[1]
    return (
        loss / n_windows,
        (forward * backward - one_hot) / n_windows,
        (expected_counts - observed_counts) / n_windows,
    )


def _encode_examples(
    examples: Sequence[Example], kinds: Sequence[str], min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join the examples with newlines, pad to ``min_length``, and return the symbol and tag arrays."""
    text = "\n".join(text for text, _ in examples).ljust(min_length, "\n")
    tags, offset = np.zeros(len(text), np.int64), 0
    for example_text, spans in examples:
        for kind, start, end in spans:
            tags[offset + start : offset + end] = kinds.index(kind) + 1
        offset += len(example_text) + 1
    return to_symbols(np.frombuffer(text.encode("utf-32-le"), np.uint32)), tags
