"""Directly addressable codes for token ids.

An id is cut into chunks of eight bits, lowest first.  Level 0 holds the first
chunk of every id, level 1 the second chunk of those ids that need one, and so
on.  A bitmap beside each level says which ids go on, and a rank directory
counts the set bits before every block of the bitmap, so the chunks of any one
id are found without decoding its neighbours.

A file holds one run of documents::

    8 bytes   b"dactoken"
    uint32    number of levels
    uint64    number of documents, then of tokens, then the chunks of each level
    int64     ids of the documents (the smallest int64 for a document without id)
    uint64    where each document ends, in tokens of this file
    per level uint8 chunks, uint8 bitmap (lowest bit first), uint64 ranks

All numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

MAGIC = b"dactoken"
BLOCK_BYTES = 64  # of the bitmap, for each entry of the rank directory
NO_ID = np.iinfo(np.int64).min


def encode_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """The file of documents with ``counts`` tokens each, ``ids`` being all their tokens."""
    levels, rest = [], ids
    while len(rest) or not levels:
        goes_on = rest > 255
        bitmap = np.packbits(goes_on, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), BLOCK_BYTES),
                                 dtype=np.uint64) if len(bitmap) else np.zeros(0, np.uint64)
        levels.append((rest.astype(np.uint8), bitmap, np.cumsum(blocks, dtype=np.uint64) - blocks))
        rest = rest[goes_on] >> 8
    head = struct.pack(f"<8sI{2 + len(levels)}Q", MAGIC, len(levels), len(doc_ids), len(ids),
                       *(len(chunks) for chunks, _, _ in levels))
    ends = np.cumsum(counts, dtype=np.uint64)
    parts = [doc_ids.astype("<i8"), ends.astype("<u8"),
             *(part for level in levels for part in level)]
    return head + b"".join(part.tobytes() for part in parts)


class TokenFile:
    """Random access to the tokens and documents of one file's bytes."""

    def __init__(self, data: bytes | memoryview) -> None:
        magic, n_levels, docs, self.tokens = struct.unpack_from("<8sI2Q", data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        sizes = struct.unpack_from(f"<{n_levels}Q", data, 28)
        at = 28 + 8 * n_levels

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, dtype=kind, count=count, offset=at)
            at += found.nbytes
            return found

        self.doc_ids = take("<i8", docs)
        self.ends = take("<u8", docs).astype(np.int64)
        self.levels = []
        for size in sizes:
            width = -(-size // 8)
            self.levels.append((take("u1", size), take("u1", width),
                                take("<u8", -(-width // BLOCK_BYTES))))

    def _rank(self, level: int, position: int) -> int:
        """How many of the level's first ``position`` chunks go on in the next level."""
        _, bitmap, ranks = self.levels[level]
        byte, bit = divmod(position, 8)
        block = byte // BLOCK_BYTES
        if block >= len(ranks):
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        inside = int(np.bitwise_count(bitmap[block * BLOCK_BYTES:byte]).sum())
        last = int(bitmap[byte]) & ((1 << bit) - 1) if bit else 0
        return int(ranks[block]) + inside + last.bit_count()

    def token(self, position: int) -> int:
        """One token, from its own chunks alone."""
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * level)
            if not bitmap[position // 8] >> (position % 8) & 1:
                break
            position = self._rank(level, position)
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """The tokens from ``start`` up to ``end``, reading only their chunks."""
        out = np.zeros(end - start, dtype="<u4")
        where = np.arange(end - start)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if start == end:
                break
            out[where] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start // 8:-(-end // 8)], bitorder="little")
            goes_on = bits[start % 8:start % 8 + end - start].astype(bool)
            start = self._rank(level, start)
            where = where[goes_on]
            end = start + len(where)
        return out

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, first token in this file, and tokens."""
        start = 0
        for doc_id, end in zip(self.doc_ids.tolist(), self.ends.tolist()):
            yield (None if doc_id == NO_ID else doc_id), start, self.slice(start, end)
            start = end
