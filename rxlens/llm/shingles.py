"""Five-word shingles of a text as a multiset of hashes, and their BagMinHash signatures.

BagMinHash (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets",
KDD 2018) gives each element one Poisson process per strip of its weight.  The
weights here are counts, cut into the strips [0,1), [1,2), [2,4), [4,8) and so
on; a strip's process has a rate equal to its width, and a point in a partly
covered strip counts only if it lies below the element's weight.  Each point
falls into one register, which keeps its earliest point.  Two texts then agree
in a register with probability sum(min counts) / sum(max counts).  Processes
run in time order and stop once no register could still improve.
"""

from __future__ import annotations

import numpy as np

from rxlens.llm.common import WORD_BYTES

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    codes = np.frombuffer((text or b"").translate(WORD_BYTES), dtype=np.uint8)
    inside = np.concatenate(([False], codes != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE, np.uint64))
    at = np.flatnonzero(codes != 32)
    terms = _BYTE_CODES[codes[at]] * powers[at - np.repeat(starts, lengths)]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def shingle_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes and their counts; fewer than five words make one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words, np.empty(0, np.int64)
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _ODD + words[k : k + n]
    return np.unique(mix(total), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """A row of ``registers`` 64-bit values per bag; an empty bag's row is all zeros."""
    times = np.full(len(bags) * registers, np.inf)
    owner = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    element = np.concatenate([h for h, _ in bags]) if bags else np.empty(0, np.uint64)
    weight = np.concatenate([c for _, c in bags]) if bags else np.empty(0, np.int64)
    strips, level, low = [], 0, 0
    while len(element) and (covered := weight > low).any():
        width = max(1, low)
        strips.append((owner[covered], mix(element[covered] + np.uint64(level + 1) * _ODD), weight[covered] - low, np.full(covered.sum(), width)))
        level, low = level + 1, low + width
    if not strips:
        return np.zeros((len(bags), registers), np.uint64)
    owner, seed, reach, width = (np.concatenate(x) for x in zip(*strips, strict=True))
    clock = np.zeros(len(owner))
    step = 0
    while len(owner):
        step += 1
        seed = seed + _ODD
        draw = mix(seed)
        clock = clock - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        spread = mix(draw ^ _BASE)
        below = (width == 1) | ((spread >> np.uint64(32)) * width.astype(np.uint64) >> np.uint64(32)).astype(np.int64).__lt__(reach)
        slot = owner * registers + ((spread & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(times, slot[below], clock[below])
        if step & (step - 1) == 0 or step % 64 == 0:  # looking for finished processes costs as much as a step
            latest = times.reshape(-1, registers).max(axis=1)
            going = clock < latest[owner]
            owner, seed, reach, width, clock = owner[going], seed[going], reach[going], width[going], clock[going]
    values = mix(times.view(np.uint64)).reshape(-1, registers)
    values[[not len(h) for h, _ in bags]] = 0
    return values


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers; keys of different bands differ."""
    parts = signature.reshape(len(signature), -1, rows)
    key = np.zeros(parts.shape[:2], np.uint64) + np.arange(1, parts.shape[1] + 1, dtype=np.uint64)
    for k in range(rows):
        key = mix(key * _ODD + parts[:, :, k])
    return key.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared shingle occurrences over all of them: sum(min) / sum(max) of the counts."""
    (x, nx), (y, ny) = a, b
    if len(x) > len(y):
        x, nx, y, ny = y, ny, x, nx
    if not len(x):
        return 0.0
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    same = y[at] == x
    shared = int(np.minimum(nx[same], ny[at[same]]).sum())
    return shared / (int(nx.sum()) + int(ny.sum()) - shared)
