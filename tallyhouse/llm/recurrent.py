"""Forward and backward passes for a bidirectional GRU layer with attention pooling.

Array axes are ordered as time step, gate (update, reset, candidate), direction, sequence and hidden unit, so both
directions are computed in the same matrix multiplications.
"""

from dataclasses import dataclass, field

import numpy as np

from tallyhouse.llm.training import Weights, init_weights, sigmoid


def init_recurrent_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Initialise the GRU and attention weights.

    ``heads`` projects a hidden state to an attention score and a per-token logit. A constant input feature serves
    as the gate bias.
    """
    return {
        "input": init_weights(rng, input_size, 3, 2, input_size, hidden_size),
        "state": init_weights(rng, 4 * hidden_size, 3, 2, hidden_size, hidden_size),
        "heads": init_weights(rng, hidden_size, 2, hidden_size, 2),
        "bias": np.zeros(1, np.float32),
    }


@dataclass
class ForwardCache:
    """Activations saved during the forward pass for use in the backward pass."""

    steps: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    attention: np.ndarray | None = None
    votes: np.ndarray | None = None


def _stack_directions(by_position: np.ndarray) -> np.ndarray:
    return np.stack([by_position, by_position[::-1]], axis=1)


def _sum_directions(bidirectional: np.ndarray) -> np.ndarray:
    return bidirectional[:, 0] + bidirectional[::-1, 1]


def forward(
    weights: Weights,
    embeddings: np.ndarray,
    sequences: np.ndarray,
    cache: ForwardCache | None = None,
) -> np.ndarray:
    """Return one logit per row of ``sequences``, whose values are row indices into ``embeddings``."""
    state = np.zeros((2, len(sequences), weights["state"].shape[-1]), embeddings.dtype)
    head_outputs = []
    for token_ids in _stack_directions(sequences.T):
        inputs = embeddings.take(token_ids, axis=0)
        input_proj = inputs @ weights["input"]
        state_proj = state @ weights["state"]
        update, reset = sigmoid(input_proj[:2] + state_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * state_proj[2])
        prev_state = state
        state = candidate + update * (state - candidate)
        head_outputs.append(state @ weights["heads"])
        if cache:
            cache.steps.append(
                (inputs, prev_state, update, reset, state_proj[2], candidate, state)
            )
    scores, token_logits = np.moveaxis(_sum_directions(np.stack(head_outputs)), -1, 0)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    if cache:
        cache.attention, cache.votes = attention, token_logits
    return (attention * token_logits).sum(axis=0) + weights["bias"]


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the weight gradients and the input gradients, the latter indexed by sequence and position."""
    d_token_logits = cache.attention * d_logits
    d_scores = d_token_logits * (
        cache.votes - (cache.attention * cache.votes).sum(axis=0)
    )
    d_heads = _stack_directions(np.stack([d_scores, d_token_logits], axis=-1))
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "state", "heads")
    }
    d_state, d_inputs = 0.0, []
    for d_head, step in zip(d_heads[::-1], reversed(cache.steps)):
        inputs, prev_state, update, reset, candidate_state_proj, candidate, state = step
        d_state = d_state + d_head @ weights["heads"].mT
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
        d_input_proj = np.stack([d_update, d_reset, d_candidate])
        d_state_proj = np.stack([d_update, d_reset, d_candidate * reset])
        gradients["heads"] += state.mT @ d_head
        gradients["input"] += inputs.mT @ d_input_proj
        gradients["state"] += prev_state.mT @ d_state_proj
        d_inputs.append((d_input_proj @ weights["input"].mT).sum(axis=0))
        d_state = d_state * update + (d_state_proj @ weights["state"].mT).sum(axis=0)
    gradients["bias"] = d_logits.sum(keepdims=True)
    return gradients, _sum_directions(np.stack(d_inputs[::-1])).swapaxes(0, 1)
