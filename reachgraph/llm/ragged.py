"""Words and shingles of many texts at once, as numpy arrays.

Texts are joined into one byte array, so words are found and hashed by a few
array operations for a whole batch instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
FIRST, SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * FIRST
    x = (x ^ (x >> np.uint64(27))) * SECOND
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word ``i`` is ``data[start[i]:end[i]]`` of text ``text[i]``.

    Hashes ignore the case of A-Z and of the accented letters from À to Þ.
    """
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    sums: np.ndarray
    scale: np.ndarray

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of stretches of ``data``, equal for equal bytes wherever they stand."""
        return scramble((self.sums[end] - self.sums[start]) * self.scale[start])

    @property
    def hash(self) -> np.ndarray:
        return self.span(self.start, self.end)


def batches(texts: Iterable[str | None], size: int = 1 << 21) -> Iterator[list[bytes]]:
    """Whole texts as UTF-8, null as empty, in lists of about ``size`` bytes."""
    batch, held = [], 0
    for text in texts:
        batch.append(text.encode("utf-8", "replace") if isinstance(text, str) else b"")
        held += len(batch[-1])
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def words_of(texts: list[bytes], only_spaces_part: bool = False) -> Words:
    """The words of ``texts``: runs of letters, digits and non-ASCII characters.

    With ``only_spaces_part`` words are runs of anything but white space.
    """
    codes = np.arange(256)
    upper = (codes >= 65) & (codes <= 90)
    if only_spaces_part:
        inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)) | (codes == 0))
    else:
        inside = upper | (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(inside[data].view(np.int8))) + 1
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    text = np.searchsorted(begins, start, side="right") - 1

    # Differences of a running sum of byte * BASE^position, brought to position 0.
    powers = np.full(len(data) + 1, BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    folded = np.where(upper, codes + 32, codes).astype(np.uint64) + np.uint64(1)
    values = folded[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    values[accented] += np.uint64(32)
    np.cumsum(values * powers[:-1], out=sums[1:])
    back = np.uint64(pow(int(BASE), -len(data), 1 << 64))
    return Words(data, start, end, text, sums, powers[::-1] * back)


def shingles(words: Words, length: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each run of ``length`` words; a shorter text is one shingle."""
    hashes, owner = words.hash, words.text
    runs = np.flatnonzero(owner[: max(len(owner) - length + 1, 0)] == owner[length - 1:])
    joined = np.zeros(len(runs), dtype=np.uint64)
    for k in range(length):
        joined = (joined + hashes[runs + k]) * BASE
    counts = np.bincount(owner, minlength=texts)
    short = np.flatnonzero((counts[owner] < length))
    if len(short):
        first = np.flatnonzero(np.diff(owner[short], prepend=-1))
        place = np.arange(len(short)) - np.repeat(first, np.diff(np.append(first, len(short))))
        factors = np.multiply.accumulate(np.full(length, BASE, dtype=np.uint64))
        whole = np.add.reduceat(hashes[short] * factors[place], first)
        joined, runs = np.concatenate([joined, whole]), np.concatenate([runs, short[first]])
    return scramble(joined), owner[runs]
