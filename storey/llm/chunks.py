"""Tokenizing by chunks that no token crosses, each distinct chunk encoded once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from storey.llm.shingles import span_hashes


class ChunkEncoder:
    """Token ids of texts that are cut into chunks.

    Text repeats its words, so each distinct chunk goes to ``encode`` once and
    is then looked up by a 64-bit hash.  The table is emptied when it reaches
    ``most`` chunks, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.known, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        """Adds chunks, given with their sorted hashes, to the table."""
        found = self.encode(chunks)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        if len(flat) and flat.max() > np.iinfo(self.ids.dtype).max:
            self.ids = self.ids.astype(np.uint32)
        where = np.searchsorted(self.known, hashes)
        self.rows = np.insert(self.rows, where, np.arange(len(self.known), len(self.known) + len(hashes)))
        self.known = np.insert(self.known, where, hashes)
        self.ids = np.concatenate([self.ids, flat.astype(self.ids.dtype)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks ``data[start:end]`` in a row, and the offsets of each chunk's ids."""
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        unknown = ~self._has(hashes)
        if unknown.any():
            text = lambda k: data[starts[k] : ends[k]].tobytes().decode()
            if len(self.known) + int(unknown.sum()) > self.most:
                self.clear()
                unknown[:] = True
            self._learn(hashes[unknown], [text(k) for k in first[unknown].tolist()])
        rows = self.rows[np.searchsorted(self.known, hashes)]
        from_, lengths = self.ends[rows][which], (self.ends[rows + 1] - self.ends[rows])[which]
        at = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(from_ - at[:-1], lengths) + np.arange(at[-1])], at

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return self.known[at] == hashes
