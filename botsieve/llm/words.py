"""Words of many texts as 64-bit hashes, computed with numpy on whole Arrow columns instead of word by word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are worked on in slices of about this size; only a longer single text exceeds it
SLICE_TEXTS = 1 << 15
_PRIME = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_values(separates: Callable[[int], bool], keeps_case: bool = False) -> np.ndarray:
    """A random number for each byte of a word, 0 for separators; A-Z count as a-z unless ``keeps_case``."""
    lower = [b + 32 if 0x41 <= b <= 0x5A and not keeps_case else b for b in range(256)]
    values = mix(np.array(lower, np.uint64) + np.uint64(1)) | np.uint64(1)
    values[[b for b in range(256) if separates(lower[b])]] = 0
    return values


#: Words are what stands between space, tab, line feed, vertical tab, form feed and carriage return.
BLANK_SEPARATED = letter_values(lambda b: b in b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTERS_AND_DIGITS = letter_values(lambda b: b < 0x80 and not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_PRIME, pow(_PRIME, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: first row, row after the last, their UTF-8 bytes, and each text's offset."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, i + SLICE_TEXTS)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def _borders(terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end, in bytes."""
    n = len(terms)
    inside = terms != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < n)]
    begins[borders] = inside[borders]
    stops[borders - 1] = inside[borders - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def located_words(
    data: np.ndarray, offsets: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``hash_words``, followed by the bytes at which each word begins and ends."""
    hashes, first = hash_words(data, offsets, letters)
    return hashes, first, *_borders(letters[data], offsets)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, beginnings: tuple[int, ...] = ()
) -> tuple[np.ndarray, ...]:
    """Hashes of all words of the texts in ``data``, in order, and the number of the first word of each text.

    The second array has one more entry than there are texts, as ``offsets``
    has. The hash of a word is a polynomial of its letters, taken from running
    sums, so no step loops over words. For every number in ``beginnings`` another
    array follows, with the hashes of the words' first so many bytes.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *[np.zeros(0, np.uint64) for _ in beginnings]
    terms = letters[data]
    begins, stops = _borders(terms, offsets)
    powers, inverse = _powers_to(n)
    terms *= powers
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    before, inverse = sums[begins], inverse[begins]
    hashes, *parts = (
        mix((sums[x] - before) * inverse) for x in (stops, *(np.minimum(stops, begins + k) for k in beginnings))
    )
    return hashes, np.searchsorted(begins, offsets), *parts


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word (the last ``length - 1`` have none)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_PRIME) + hashes[k : k + n]
    return mix(total)
