"""Gated recurrent units in numpy: forward steps, backpropagation through time and Adam.

Arrays are laid out as (step, feature, sequence), so that each operation of a
step runs over long rows. The input part of the three gates comes ready made
(``inputs``, 3h features for h states), since both models look it up.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def step(recurrent: np.ndarray, inputs: np.ndarray, state: np.ndarray) -> None:
    """Advance ``state`` in place by one step; ``inputs`` is used up."""
    h = len(state)
    own = recurrent @ state
    gates = inputs[: 2 * h]
    gates += own[: 2 * h]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    new = own[2 * h :]
    new *= gates[h:]
    new += inputs[2 * h :]
    np.tanh(new, out=new)
    state -= new
    state *= gates[:h]
    state += new


def forward(recurrent: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step (with the zero state first), and what ``backward`` needs."""
    steps, width, n = inputs.shape
    h = width // 3
    states, saved = np.zeros((steps + 1, h, n), np.float32), []
    for t in range(steps):
        own = recurrent @ states[t]
        gates = sigmoid(inputs[t, : 2 * h] + own[: 2 * h])
        new = np.tanh(inputs[t, 2 * h :] + gates[h:] * own[2 * h :])
        states[t + 1] = new + gates[:h] * (states[t] - new)
        saved.append((gates, own[2 * h :], new))
    return states, saved


def backward(
    recurrent: np.ndarray, states: np.ndarray, saved: list, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``recurrent`` from ``wanted``, those of each step's state."""
    steps, h, n = wanted.shape
    inputs, own = np.empty((steps, 3 * h, n), np.float32), np.zeros_like(recurrent)
    carried = np.zeros((h, n), np.float32)
    for t in range(steps - 1, -1, -1):
        gates, pushed, new = saved[t]
        z, r = gates[:h], gates[h:]
        carried = carried + wanted[t]
        inner = carried * (1 - z) * (1 - new * new)
        inputs[t, :h] = carried * (states[t] - new) * z * (1 - z)
        inputs[t, h : 2 * h] = inner * pushed * r * (1 - r)
        inputs[t, 2 * h :] = inner
        through = inputs[t].copy()
        through[2 * h :] *= r
        own += through @ states[t].T
        carried = carried * z + recurrent.T @ through
    return inputs, own


class Adam:
    """Adam updates of named parameters in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float = 0.01) -> None:
        self.parameters, self.rate, self.count = parameters, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.second = {k: np.zeros_like(v) for k, v in parameters.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        """Take one step against ``gradients``."""
        self.count += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.count) / (1 - 0.9**self.count)
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            self.parameters[k] -= (scale * self.first[k] / (np.sqrt(self.second[k]) + 1e-8)).astype(np.float32)
