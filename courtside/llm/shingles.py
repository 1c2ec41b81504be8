"""Hashes of word shingles, computed for a whole Arrow batch of texts at once.

Words are what stands between blanks, tabs and line ends.  A text with fewer
words than a shingle takes has one shingle of all its words; a text without
words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, from the golden ratio


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, and each text's number of words."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = data > 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    power = np.cumprod(np.full(int(spans.max()), _STEP))
    values = _BYTES[data[starts[0]:]] * power[place]
    values[~inside[starts[0]:]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0])), counts


def text_shingles(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """For each text, the 64-bit hashes of its shingles of ``width`` words in text order."""
    words, counts = word_hashes(texts)
    weights = np.cumprod(np.full(width, _STEP)) | np.uint64(1)
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        rolled += words[i:i + len(rolled)] * weights[i]
    rolled = mixed(rolled)
    found, at = [], 0
    for count in counts.tolist():
        if count >= width:
            found.append(rolled[at:at + count - width + 1])
        elif count:
            found.append(mixed((words[at:at + count] * weights[:count]).sum(keepdims=True)))
        else:
            found.append(np.zeros(0, np.uint64))
        at += count
    return found
