"""Word shingles of texts and their ProbMinHash signatures.

A shingle is five words in a row, in lower case and without punctuation; a
text of fewer words is one shingle. Its weight is how often the text holds it.

ProbMinHash lets every shingle arrive again and again as a Poisson process
whose rate is its weight, each time at a random register, and a register keeps
the shingle that arrives first. Two texts agree in a register with the
probability Jaccard similarity of their weighted shingles. Arrivals after the
time by which all registers are surely taken cannot matter, so a text's
process ends there.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

WORDS = 5
BANDS, ROWS = 18, 5
REGISTERS = BANDS * ROWS
WORD = re.compile(r"\w+")
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each number."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def normal_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash, weight) of the distinct shingles of at most 4096
    texts, ordered by text. Hashes have 52 bits."""
    size = np.array([len(t) for t in texts], np.int64)
    words = np.array([w for t in texts for w in t], object)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = pd.util.hash_array(words, categorize=False)
    text = np.repeat(np.arange(len(texts)), size)
    place = np.arange(len(h)) - np.repeat(np.cumsum(size) - size, size)
    start = np.flatnonzero((place + WORDS <= size[text]) | ((place == 0) & (size[text] < WORDS)))
    value = np.zeros(len(start), np.uint64)
    for k in range(WORDS):
        inside = start + k < len(h)
        at = np.minimum(start + k, len(h) - 1)
        value = mix(value + STEP + np.where(inside & (text[at] == text[start]), h[at], np.uint64(0)))
    # Text and hash in one number: sorting it is much faster than sorting by two.
    both = np.sort((text[start].astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12)))
    new = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
    weight = np.diff(np.append(new, len(both)))
    both = both[new]
    return (both >> np.uint64(52)).astype(np.int64), both & np.uint64(2**52 - 1), weight


def signatures(owner: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Registers of each text; those of a text without shingles are 0."""
    registers = np.zeros((texts, REGISTERS), np.uint64)
    horizon = REGISTERS * (np.log(REGISTERS) + 3) / np.maximum(np.bincount(owner, weight, texts), 1)
    missing = np.bincount(owner, minlength=texts) > 0
    while missing.any():
        mine = np.flatnonzero(missing[owner])
        time, seed = np.zeros(len(mine)), value[mine].copy()
        first = np.full(texts * REGISTERS, np.inf)
        points = []
        while len(mine):
            seed = mix(seed + STEP)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weight[mine]
            now = time <= horizon[owner[mine]]
            mine, time, seed = mine[now], time[now], seed[now]
            at = owner[mine] * REGISTERS + (mix(seed ^ MIX[0]) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(first, at, time)
            points.append((at, time, mine))
        at, time, mine = (np.concatenate(x) for x in zip(*points))
        won = time == first[at]
        registers.ravel()[at[won]] = value[mine[won]]
        missing &= np.isinf(first.reshape(texts, REGISTERS)).any(axis=1)
        horizon[missing] *= 2
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each band of registers; equal keys make a candidate."""
    bands = registers.reshape(len(registers), -1, ROWS)
    key = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(ROWS):
        key = mix(key * STEP + bands[:, :, k])
    return key.view(np.int64)


def similarities(left: list[list[str]], right: list[list[str]]) -> np.ndarray:
    """Jaccard similarity of the shingle sets of texts side by side."""
    n = len(left)
    owner, value, _ = shingles(left + right)
    both = np.sort(((owner % max(n, 1)).astype(np.uint64) << np.uint64(52)) | value)
    pair = (both >> np.uint64(52)).astype(np.int64)
    shared = np.bincount(pair[1:][both[1:] == both[:-1]], minlength=n)
    return shared / np.maximum(np.bincount(pair, minlength=n) - shared, 1)


def shingle_sets(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, sizes): the distinct shingles of any number of texts, one text
    after the other, and how many each text has."""
    parts = [texts[k : k + 4096] for k in range(0, len(texts), 4096)]
    found = [(value, np.bincount(owner, minlength=len(part))) for part in parts for owner, value, _ in [shingles(part)]]
    return tuple(np.concatenate(x) for x in zip(*found))
