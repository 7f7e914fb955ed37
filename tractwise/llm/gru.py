"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

Sequences are arrays of shape (steps, rows, inputs) with a mask (steps, rows).
The network returns one logit per row.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_parameters(inputs: int, hidden: int, seed: int) -> Parameters:
    draw = np.random.default_rng(seed)
    scale = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    out = {"attend": scale(2 * hidden, hidden), "focus": scale(hidden), "out": scale(2 * hidden), "bias": np.zeros(1, np.float32)}
    for way in ("forward", "backward"):
        out |= {f"{way}_in": scale(inputs, 3 * hidden), f"{way}_state": scale(hidden, 3 * hidden),
                f"{way}_bias": np.zeros(3 * hidden, np.float32)}
    return out


def _run(projected: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of one direction; ``keep`` collects what the gradient needs."""
    steps, rows, triple = projected.shape
    hidden = triple // 3
    state = np.zeros((rows, hidden), np.float32)
    states = np.empty((steps, rows, hidden), np.float32)
    for t in range(steps):
        carried = state @ recurrent
        gates = _sigmoid(projected[t, :, :2 * hidden] + carried[:, :2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(projected[t, :, 2 * hidden:] + reset * carried[:, 2 * hidden:])
        if keep is not None:
            keep.append((state, carried[:, 2 * hidden:], update, reset, fresh))
        state = fresh + update * (state - fresh)
        states[t] = state
    return states


def _run_gradient(change: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients by the projected inputs and the recurrent weights."""
    steps, rows, hidden = change.shape
    by_input = np.empty((steps, rows, 3 * hidden), np.float32)
    by_weights = np.zeros_like(recurrent)
    carry = np.zeros((rows, hidden), np.float32)
    for t in reversed(range(steps)):
        state, carried, update, reset, fresh = kept[t]
        total = change[t] + carry
        by_fresh = total * (1 - update) * (1 - fresh ** 2)
        by_update = total * (state - fresh) * update * (1 - update)
        by_reset = by_fresh * carried * reset * (1 - reset)
        by_input[t] = np.concatenate([by_update, by_reset, by_fresh], 1)
        by_carried = np.concatenate([by_update, by_reset, by_fresh * reset], 1)
        by_weights += state.T @ by_carried
        carry = total * update + by_carried @ recurrent.T
    return by_input, by_weights


def _pool(p: Parameters, states: np.ndarray, mask: np.ndarray):
    heard = np.tanh(states @ p["attend"])
    weight = np.where(mask, heard @ p["focus"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    return heard, weight, (weight[..., None] * states).sum(0)


def logits(p: Parameters, projected: dict[str, np.ndarray], place: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """One logit per row, reading projected inputs at ``place`` (steps, rows)."""
    ahead = _run(projected["forward"][place], p["forward_state"])
    back = _run(projected["backward"][place[::-1]], p["backward_state"])[::-1]
    return _pool(p, np.concatenate([ahead, back], 2), mask)[2] @ p["out"] + p["bias"]


def gradients(p: Parameters, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[float, Parameters]:
    """Mean logistic loss and its gradients."""
    kept: dict[str, list] = {"forward": [], "backward": []}
    hidden = p["forward_state"].shape[0]
    ahead = _run(x @ p["forward_in"] + p["forward_bias"], p["forward_state"], kept["forward"])
    back = _run(x[::-1] @ p["backward_in"] + p["backward_bias"], p["backward_state"], kept["backward"])[::-1]
    states = np.concatenate([ahead, back], 2)
    heard, weight, pooled = _pool(p, states, mask)
    logit = pooled @ p["out"] + p["bias"]
    chance = _sigmoid(logit)
    loss = float(np.mean(np.logaddexp(0, logit) - label * logit))
    by_logit = ((chance - label) / len(label)).astype(np.float32)
    grown: Parameters = {"out": pooled.T @ by_logit, "bias": by_logit.sum(keepdims=True)}
    by_pooled = by_logit[:, None] * p["out"]
    by_weight = (states * by_pooled).sum(2)
    by_score = weight * (by_weight - (weight * by_weight).sum(0))
    grown["focus"] = np.einsum("tr,trh->h", by_score, heard)
    by_heard = by_score[..., None] * p["focus"] * (1 - heard ** 2)
    grown["attend"] = np.einsum("tri,trj->ij", states, by_heard)
    by_states = weight[..., None] * by_pooled + by_heard @ p["attend"].T
    for way, change, source in (("forward", by_states[..., :hidden], x), ("backward", by_states[::-1, :, hidden:], x[::-1])):
        by_input, grown[f"{way}_state"] = _run_gradient(change, p[f"{way}_state"], kept[way])
        grown[f"{way}_in"] = np.einsum("tri,trj->ij", source, by_input)
        grown[f"{way}_bias"] = by_input.sum((0, 1))
    return loss, grown


def fit(p: Parameters, x: np.ndarray, mask: np.ndarray, label: np.ndarray, epochs: int, batch: int = 256,
        rate: float = 0.01, seed: int = 0) -> Parameters:
    """Adam over shuffled batches."""
    draw = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(label))
        for low in range(0, len(order), batch):
            at = order[low:low + batch]
            step += 1
            _, slope = gradients(p, x[:, at], mask[:, at], label[at])
            for k, g in slope.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                p[k] = (p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return p
