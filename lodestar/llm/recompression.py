"""Locally consistent parsing of word sequences by recompression.

Each round gives adjacent symbols a common name: a run of one symbol, or a pair
whose first symbol falls on the left and whose second on the right side of a
round-wide split of all names. A name is a digest of what it stands for, so all
tasks name the same content alike without a shared dictionary. Equal stretches
of text get equal symbols except near their ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lodestar.llm.words import mix

#: Rounds of pair naming that make the anchors, and their largest length in words.
ANCHOR_ROUNDS = 6
ANCHOR_WORDS = 12
#: Shorter anchors are left out: common phrases tell little about where text repeats.
LEAST_ANCHOR_WORDS = 5
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_RUN = np.uint64(0xA0761D6478BD642F)


@dataclass
class Symbols:
    """Names over the words [start, end); only words in [low, high) decided on each of them."""

    names: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, keep: np.ndarray) -> Symbols:
        return Symbols(self.names[keep], self.start[keep], self.end[keep], self.low[keep], self.high[keep])


def _on_right(names: np.ndarray, turn: int) -> np.ndarray:
    salt = np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return (mix(names ^ salt) >> np.uint64(63)).astype(bool)


def _pair_name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _PAIR + mix(right + _PAIR))


def anchors(hashes: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Symbols after the first rounds, each with the words that decided on it.

    bounds: each text's range of words. A symbol at the edge of a text depends on
    that edge, so its low or high lies outside the text.
    """
    count = len(hashes)
    at = np.arange(count)
    s = Symbols(hashes, at, at + 1, at, at + 1)
    first = np.zeros(count + 1, dtype=bool)
    first[bounds] = True
    for turn in range(ANCHOR_ROUNDS):
        if len(s.names) < 2:
            break
        right = _on_right(s.names, turn)
        opens = first[s.start]
        closes = first[s.end]
        fits = s.end[1:] - s.start[:-1] <= ANCHOR_WORDS
        pair = ~right[:-1] & right[1:] & ~opens[1:]
        # A symbol on the right might have been second in a pair, one on the left first.
        low, high = s.low.copy(), s.high.copy()
        low[1:] = np.where(right[1:], np.minimum(s.low[1:], s.low[:-1]), s.low[1:])
        high[:-1] = np.where(~right[:-1], np.maximum(s.high[:-1], s.high[1:]), s.high[:-1])
        low = np.where(right & opens, s.start - (1 << 40), low)
        high = np.where(~right & closes, s.end + (1 << 40), high)
        pair &= fits
        joined = np.flatnonzero(pair)
        names, end = s.names.copy(), s.end.copy()
        names[joined] = _pair_name(s.names[joined], s.names[joined + 1])
        end[joined] = s.end[joined + 1]
        low[joined] = np.minimum(s.low[joined + 1], low[joined])
        high[joined] = np.maximum(high[joined + 1], s.high[joined])
        keep = np.ones(len(names), dtype=bool)
        keep[joined + 1] = False
        s = Symbols(names, s.start, end, low, high).take(keep)
    return s


def long_symbols(s: Symbols, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Go on naming runs and pairs until every text is one symbol.

    Returns name, start and end of each symbol of at least so many words. Equal
    names at two places mean equal text there.
    """
    names, start, end = s.names, s.start, s.end
    first = np.zeros(int(bounds[-1]) + 1, dtype=bool)
    first[bounds] = True
    found = []

    def note(new: np.ndarray) -> None:
        new = new[end[new] - start[new] >= words]
        found.append((names[new], start[new], end[new]))

    turn = ANCHOR_ROUNDS
    while len(names) > 1:
        opens = first[start]
        if opens.all():
            break
        head = np.concatenate([[True], (names[1:] != names[:-1]) | opens[1:]])
        if not head.all():
            at = np.flatnonzero(head)
            size = np.diff(np.append(at, len(names)))
            names, start, end = names[at].copy(), start[at], end[at + size - 1]
            several = np.flatnonzero(size > 1)
            names[several] = mix(names[several] * _RUN + size[several].astype(np.uint64))
            note(several)
            opens = first[start]
        right = _on_right(names, turn)
        joined = np.flatnonzero(~right[:-1] & right[1:] & ~opens[1:])
        turn += 1
        if len(joined):
            keep = np.ones(len(names), dtype=bool)
            keep[joined + 1] = False
            names, end = names.copy(), end.copy()
            names[joined] = _pair_name(names[joined], names[joined + 1])
            end[joined] = end[joined + 1]
            made = np.zeros(len(names), dtype=bool)
            made[joined] = True
            names, start, end, made = names[keep], start[keep], end[keep], made[keep]
            note(np.flatnonzero(made))
    if not found:
        nothing = np.zeros(0, dtype=np.int64)
        return nothing.astype(np.uint64), nothing, nothing
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
