"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles.

A text is represented as a sequence of shingles, each labelled with its occurrence index. Each hash
function selects the few smallest labelled shingles, which in text order form a bucket key. Two
texts share a bucket only if the selected shingles match in value, frequency and order.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from tarmac.llm.alignment import is_within_edit_distance

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and candidate search for near-duplicate texts.

    Text is lowercased and split on whitespace; a text with fewer than `shingle_words` words is a
    single shingle. Similarity is 1 - d / n, where d is the edit distance between two shingle
    sequences and n is the longer length. Near-duplicates have a similarity of at least `threshold`.

    At similarity s, two texts collide under one hash function with a probability of about
    (s / (2 - s)) ** minima. The defaults give 99.9% recall for pairs at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 4
    hashes: int = 32
    seed: int = 0

    def shingles(self, text: str) -> np.ndarray:
        """Return the hash of each shingle, in text order."""
        words = [word.encode() for word in text.lower().split()] or [b""]
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(word_hashes))
        return _hash_rows(np.lib.stride_tricks.sliding_window_view(word_hashes, width))

    def signature(self, text: str) -> np.ndarray:
        """Return the text's bucket key for each hash function."""
        shingles = self.shingles(text)
        keys = labelled(shingles)
        selected = np.empty((self.hashes, min(self.minima, len(keys))), np.int64)
        batch_size = max(1, _MAX_MATRIX_CELLS // len(keys))
        for start in range(0, self.hashes, batch_size):
            permuted = self._multipliers[start : start + batch_size, None] * keys
            for min_indices in selected[start : start + batch_size].T:
                min_indices[:] = permuted.argmin(axis=1)
                permuted[np.arange(len(permuted)), min_indices] = np.iinfo(
                    np.uint64
                ).max
        selected.sort(axis=1)
        return (_hash_rows(shingles[selected]) + self._multipliers).view(np.int64)

    def allowed_edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed when the longer text has `length` shingles."""
        return np.floor((1 - self.threshold) * length + 1e-9).astype(np.int64)

    def aligns(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two shingle sequences are near-duplicates."""
        length = max(len(first), len(second))
        max_edits = int(self.allowed_edits(length))
        shared = np.intersect1d(labelled(first), labelled(second), assume_unique=True)
        if length - len(shared) > max_edits:
            return False
        return is_within_edit_distance(first.tolist(), second.tolist(), max_edits)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        samples = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.hashes, dtype="u8"
        )
        return samples | np.uint64(1)


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Make shingles unique by hashing each repeat with its occurrence index."""
    if np.diff(np.sort(shingles)).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence = np.empty_like(shingles)
    occurrence[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return np.where(
        occurrence, _hash_rows(np.column_stack([shingles, occurrence])), shingles
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each row's values."""
    state = np.zeros(len(rows), np.uint64)
    for values in rows.T:
        state = (state ^ values) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state
