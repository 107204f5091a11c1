"""BPE merging with a bucket queue, one bucket per rank, indexed by a hierarchical bitmap.

Symbols are stored in a doubly linked list. Each adjacent pair that forms a token is queued under
that token's rank, and find-first-set on the bitmap gives the lowest non-empty bucket. Entries
invalidated by a merge are deleted lazily: they are skipped when popped. No step scans a pre-token,
so the running time stays close to linear regardless of its length.

Many pre-tokens share one list and one queue, so a whole bucket merges in a few vectorized steps.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_TOMBSTONE = -1


class RankQueue:
    """Bucket queue of list positions by rank. Each non-empty bucket or word sets its parent bit."""

    def __init__(self, num_ranks: int):
        self._ranks = num_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * ((num_ranks + 63) // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position by rank. Out-of-range ranks mean no merge and are ignored."""
        order = np.flatnonzero(ranks < self._ranks)
        if not len(order):
            return
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(order)])
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit


class BpeMerger:
    """Encodes pre-tokens as token ids, merging the lowest-ranked pair first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._none = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, results = zip(*merges, (np.iinfo(np.int64).max, self._none))
        self._pairs = np.array(pairs, np.int64)
        self._results = np.array(results, np.int32)

    def merge(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        tokens = self._symbols(pieces)
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = self._rank_of(tokens, np.roll(tokens, -1))
        queue = RankQueue(self._none)
        queue.push(pair_ranks, positions)

        while queue:
            rank, pending = queue.pop()
            pending = np.sort(pending[pair_ranks[pending] == rank])
            if not len(pending):
                continue
            left = _drop_overlapping_pairs(pending, next_pos)
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            adjacent = np.flatnonzero(before[1:] == right[:-1]) + 1
            before[adjacent] = left[adjacent - 1]
            prev_tokens = tokens[before]
            prev_tokens[adjacent] = rank
            ranks_before = self._rank_of(prev_tokens, rank)
            ranks_after = self._rank_of(rank, tokens[after])

            # If a merge creates a lower-ranked pair, that pair preempts the rest of the bucket.
            preempting = np.flatnonzero(np.minimum(ranks_before, ranks_after) < rank)
            batch = slice(preempting[0] + 1 if len(preempting) else None)
            left = left[batch]
            right = right[batch]
            before = before[batch]
            after = after[batch]

            tokens[left], tokens[right] = rank, _TOMBSTONE
            next_pos[left], prev_pos[after] = after, left
            pair_ranks[right] = self._none
            pair_ranks[left] = ranks_after[batch]
            pair_ranks[before] = ranks_before[batch]
            to_requeue = np.concatenate([before, left, pending[pending > right[-1]]])
            queue.push(pair_ranks[to_requeue], to_requeue)

        tokens = tokens[tokens != _TOMBSTONE]
        offsets = np.flatnonzero(tokens == self._none) - np.arange(len(pieces) + 1)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens[tokens != self._none]
        )

    def _symbols(self, pieces: list[bytes]) -> np.ndarray:
        """Return sentinel-delimited symbols: one per byte, or one for a piece that is a token."""
        piece_ids = np.array([self._ranks.get(piece, -1) for piece in pieces], np.int32)
        chunks = [
            b" " if in_vocab else piece
            for piece, in_vocab in zip(pieces, (piece_ids >= 0).tolist())
        ]
        tokens = self._byte_ids[np.frombuffer(b" ".join([b"", *chunks, b""]), np.uint8)]
        boundaries = np.cumsum([0, *(len(piece) + 1 for piece in chunks)])
        tokens[boundaries] = self._none
        tokens[boundaries[:-1][piece_ids >= 0] + 1] = piece_ids[piece_ids >= 0]
        return tokens

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._results[indices], self._none
        )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Deduplicate sorted pair positions and keep every other one in overlapping runs like `aaaa`."""
    positions = positions[np.append(True, positions[1:] != positions[:-1])]
    overlaps = np.append(False, next_pos[positions[:-1]] == positions[1:])
    if not overlaps.any():
        return positions
    index = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(overlaps, 0, index))
    return positions[(index - run_starts) % 2 == 0]
