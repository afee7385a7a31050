"""Numerical core of the hidden Markov model: likelihoods and expected counts of symbol runs.

Texts are rows of equally long pieces, so that numpy works on all pieces at once.  A piece's
transfer matrix says how its symbols carry a distribution over states from its start to its
end.  Chaining a text's matrices gives its exact likelihood; the chain is rescaled after every
piece, and a piece is too short to underflow.  The last piece is filled up with a symbol that
all states emit with probability 1, which changes no likelihood.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PIECE = 32
#: Pieces worked on together, few enough for the processor's cache.
BLOCK = 1024


class Model(NamedTuple):
    before: np.ndarray  # distribution of the state before the first symbol
    move: np.ndarray  # states x states
    emit: np.ndarray  # symbols x states


class Pieces(NamedTuple):
    symbols: np.ndarray  # pieces x PIECE; filled up with the number of symbols
    first: np.ndarray  # index of each text's first piece
    count: np.ndarray  # pieces of each text


def cut(texts: list[np.ndarray], filler: int) -> Pieces:
    """Cut texts, none of them empty, into pieces."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    count = -(-lengths // PIECE)
    first = count.cumsum() - count
    grid = np.full(int(count.sum()) * PIECE, filler, np.int64)
    for start, text in zip((first * PIECE).tolist(), texts):
        grid[start : start + len(text)] = text
    return Pieces(grid.reshape(-1, PIECE), first, count)


def _scaled(model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Emissions divided by each symbol's highest, and the log of those; with the filler."""
    peak = model.emit.max(axis=1)
    return np.vstack([model.emit / peak[:, None], np.ones(model.emit.shape[1])]), np.append(np.log(peak), 0.0)


def _transfers(symbols: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    states = len(move)
    out = np.empty((len(symbols), states, states))
    for at in range(0, len(symbols), BLOCK):
        emitted = emit.take(symbols[at : at + BLOCK].T, axis=0)
        carried = move[:, None] * emitted[0]
        moved = np.empty_like(carried)
        for step in range(1, PIECE):
            np.matmul(carried.reshape(-1, states), move, out=moved.reshape(-1, states))
            np.multiply(moved, emitted[step], out=carried)
        out[at : at + BLOCK] = carried.transpose(1, 0, 2)
    return out


def forward(pieces: Pieces, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural log likelihood of each text, state distributions before each piece, and transfers."""
    emit, log_peak = _scaled(model)
    transfers = _transfers(pieces.symbols, model.move, emit)
    result = np.add.reduceat(log_peak.take(pieces.symbols).sum(axis=1), pieces.first)
    inward = np.empty((len(transfers), len(model.move)))
    state = np.tile(model.before, (len(pieces.first), 1))
    order = np.argsort(-pieces.count, kind="stable")
    for step in range(int(pieces.count.max())):
        texts = order[: np.searchsorted(-pieces.count[order], -step, side="left")]
        at = pieces.first[texts] + step
        inward[at] = state[texts]
        moved = np.einsum("ij,ijk->ik", state[texts], transfers[at])
        scale = moved.sum(axis=1)
        state[texts] = moved / scale[:, None]
        result[texts] += np.log(scale)
    return result, inward, transfers


def expected_counts(pieces: Pieces, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch counts in the layout of ``Model``, and the log likelihood of all texts."""
    likelihood, inward, transfers = forward(pieces, model)
    outward = np.empty_like(inward)
    emit, _ = _scaled(model)
    states, filler = len(model.move), len(model.emit)
    state = np.ones((len(pieces.first), states))
    for step in range(int(pieces.count.max())):
        texts = np.flatnonzero(pieces.count > step)
        at = pieces.first[texts] + pieces.count[texts] - 1 - step
        outward[at] = state[texts]
        moved = np.einsum("ijk,ik->ij", transfers[at], state[texts])
        state[texts] = moved / moved.sum(axis=1)[:, None]
    before = model.before * state
    before = (before / before.sum(axis=1)[:, None]).sum(axis=0)
    moves, emissions = np.zeros((states, states)), np.zeros((filler + 1, states))
    # Shares are added up for many blocks at once, as that takes a pass over all symbols.
    together = 16 * BLOCK
    shares = np.empty((states, PIECE, min(together, len(inward))))
    reached = np.empty((PIECE + 1, BLOCK, states))
    for start in range(0, len(inward), together):
        numbers = np.ascontiguousarray(pieces.symbols[start : start + together].T)
        for at in range(0, numbers.shape[1], BLOCK):
            symbols = numbers[:, at : at + BLOCK]
            width, emitted = symbols.shape[1], emit.take(symbols, axis=0)
            reached[0, :width] = inward[start + at : start + at + width]
            for step in range(PIECE):
                np.multiply(reached[step, :width] @ model.move, emitted[step], out=reached[step + 1, :width])
            later = outward[start + at : start + at + width]
            later = later / (reached[PIECE, :width] * later).sum(axis=1)[:, None]
            for step in range(PIECE - 1, -1, -1):
                shares[:, step, at : at + width] = (reached[step + 1, :width] * later).T
                emitted[step] *= later
                later = emitted[step] @ model.move.T
            emitted[symbols == filler] = 0
            moves += reached[:PIECE, :width].reshape(-1, states).T @ emitted.reshape(-1, states)
        for k in range(states):
            emissions[:, k] += np.bincount(numbers.ravel(), shares[k, :, : numbers.shape[1]].ravel(), filler + 1)
    return before, moves * model.move, emissions[:filler], float(likelihood.sum())
