"""Bit-parallel edit distance: one pattern in a long text, or many pairs at once."""

from __future__ import annotations

import numpy as np

#: Fill the space after the end of a left and of a right text; no characters.
PAD_LEFT, PAD_RIGHT = 0x110000, 0x110001


def closest_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any part of ``text``, and the
    end of the first such part. Myers' algorithm keeps a whole column of the
    comparison as the bits of two integers."""
    m = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        eq = where.get(c, 0)
        across = eq | down
        eq |= (((eq & up) + up) ^ up) & full
        right, left = down | ~(eq | up) & full, up & eq
        if right & top:
            distance += 1
        elif left & top:
            distance -= 1
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(across | right) & full, right & across
        if distance < best:
            best, end = distance, j
    return best, end


def symbols(texts: list) -> np.ndarray:
    """All symbols of the texts in a row: code points of strings, or the numbers
    of texts that are given as arrays."""
    if texts and not isinstance(texts[0], str):
        return np.concatenate(texts)
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def text_matrix(texts: list, pad: int, reverse: bool = False) -> np.ndarray:
    """Symbols of one text a row, filled up with ``pad``."""
    size = np.array([len(t) for t in texts])
    out = np.full((len(texts), int(size.max(initial=0)) + 1), pad, np.uint32)
    row = np.repeat(np.arange(len(texts)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out[row, np.repeat(size, size) - 1 - place if reverse else place] = symbols(texts)
    return out


def within(left: list, right: list, most: int) -> np.ndarray:
    """Whether each pair of texts has an edit distance of at most ``most``.

    Only the band of ``2 * most + 1`` diagonals that such a distance can use
    is kept, as bits of one number for each pair; all pairs advance together.
    """
    m, n = np.array([len(t) for t in left]), np.array([len(t) for t in right])
    a, b = text_matrix(left, PAD_LEFT), text_matrix(right, PAD_RIGHT)
    a = np.pad(a, ((0, 0), (most, max(0, b.shape[1] - a.shape[1]) + 2 * most + 1)), constant_values=PAD_LEFT)
    one, top = np.uint64(1), 2 * most
    width = np.uint64((1 << (top + 1)) - 1)
    up = np.full(len(left), (1 << (most + 1)) - 1 << most, np.uint64) & width
    down, distance = np.zeros(len(left), np.uint64), np.minimum(m, most)
    for j in range(b.shape[1] - 1):
        eq = np.zeros(len(left), np.uint64)
        for k in range(top + 1):
            eq |= (a[:, j + k] == b[:, j]).astype(np.uint64) << np.uint64(k)
        same = ((((eq & up) + up) ^ up) | eq | down) & width
        rise, fall = down | ~(same | up) & width, same & up
        # The last row of the comparison leaves the band's lowest diagonal
        # once the column is within ``most`` of the left text's end.
        past = j + most + 1 - m
        bit = np.clip(top - past, 0, top).astype(np.uint64)
        step = np.where(past <= 0, 1 - (same >> np.uint64(top) & one).astype(np.int64), (rise >> bit & one).astype(np.int64) - (fall >> bit & one).astype(np.int64))
        distance += np.where(j < n, step, 0)
        up, down = (fall | ~(same >> one | rise)) & width, same >> one & rise
    return (np.abs(m - n) <= most) & (distance <= most)
