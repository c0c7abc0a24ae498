"""A static range asymmetric numeral system over token ids, vectorised with numpy.

One shared frequency table serves all blocks.  A block's tokens are dealt round
robin to many interleaved coder states, so each numpy step handles one token of
every state.  Blocks are independent and can be decoded in parallel.
"""

from __future__ import annotations

import numpy as np

#: Frequencies add up to 2**SCALE; states stay in [LOWEST, LOWEST * 2**32).
SCALE = 20
LOWEST = 1 << 31
MOST_STATES = 4096


class FrequencyTable:
    """Token frequencies scaled to a power of two; every counted token keeps at least one part."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, dtype=np.int64)
        used = np.flatnonzero(counts)
        if len(used) > 1 << SCALE:
            raise ValueError(f"more than {1 << SCALE} different tokens")
        freq = np.zeros(len(counts), dtype=np.int64)
        if len(used):
            spare = (1 << SCALE) - len(used)
            exact = counts[used] / counts.sum() * spare
            freq[used] = 1 + exact.astype(np.int64)
            # What rounding left over goes to the largest remainders.
            left = (1 << SCALE) - int(freq.sum())
            freq[used[np.argsort(-(exact % 1), kind="stable")[:left]]] += 1
        self.freq = freq.astype(np.uint64)
        self.first = (np.cumsum(freq) - freq).astype(np.uint64)
        self.token_at = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)


def encode(tokens: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Final coder states and the stream of 32-bit words of one block."""
    n = len(tokens)
    width = int(np.clip(n // 64, 1, MOST_STATES))
    states = np.full(width, LOWEST, dtype=np.uint64)
    freq, first = table.freq[tokens], table.first[tokens]
    if n and not freq.all():
        raise ValueError("a token is missing from the frequency table")
    written: list[np.ndarray] = []
    scale, half, room = np.uint64(SCALE), np.uint64(32), np.uint64(63 - SCALE)
    for start in range((n - 1) // width * width if n else -1, -1, -width):
        f, c = freq[start : start + width], first[start : start + width]
        x = states[: len(f)]
        full = x >= f << room
        if full.any():
            written.append(x[full].astype(np.uint32))
            x = np.where(full, x >> half, x)
        whole = x // f
        states[: len(f)] = (whole << scale) + (x - whole * f) + c
    return states, np.concatenate(written[::-1]) if written else np.zeros(0, dtype=np.uint32)


def decode(n: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable) -> np.ndarray:
    """The ``n`` tokens of a block; raises ``ValueError`` if the states do not return to their start."""
    tokens = np.empty(n, dtype=np.uint32)
    states, width, at = states.copy(), len(states), 0
    scale, half, mask, lowest = np.uint64(SCALE), np.uint64(32), np.uint64((1 << SCALE) - 1), np.uint64(LOWEST)
    for start in range(0, n, width):
        x = states[: min(width, n - start)]
        part = x & mask
        token = table.token_at[part]
        tokens[start : start + width] = token
        x = table.freq[token] * (x >> scale) + part - table.first[token]
        empty = np.flatnonzero(x < lowest)
        if len(empty):
            x[empty] = (x[empty] << half) | words[at : at + len(empty)]
            at += len(empty)
        states[: len(x)] = x
    if at != len(words) or (states != lowest).any():
        raise ValueError("a token block is damaged")
    return tokens
