"""Banded, bit-parallel edit distance between two sequences.

Each column of the distance matrix is encoded as two bit vectors of positive and negative vertical
deltas, so one step updates the whole band (Myers, JACM 1999).

A diagonal band must be as wide as the longest insertion, which takes quadratic time for large gaps,
such as a missing chapter. A narrow band is therefore tried first along anchors: items that occur
exactly once in each sequence.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

STRIP = 256
FIRST_REACH = 32
# Up to this many edits, the diagonal band is cheaper than searching for anchors.
CHEAP_LIMIT = 1024
ANCHOR_SPACING = 1024


def is_within_edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], limit: int
) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most `limit`.

    A narrow band confirms most matches. It is widened until it covers all alignments within `limit`.
    """
    longer, shorter = sorted((first, second), key=len, reverse=True)
    max_reach = (limit - (len(longer) - len(shorter))) // 2
    if max_reach < 0:
        return False
    if limit > CHEAP_LIMIT:
        anchors, nb_shared_repeats = _find_anchors(longer, shorter)
        if len(longer) - len(anchors) - nb_shared_repeats > limit:
            return False
        if _anchored_edit_distance(longer, shorter, anchors[::ANCHOR_SPACING]) <= limit:
            return True
    reach = min(FIRST_REACH, max_reach)
    while banded_distance(longer, shorter, reach) > limit:
        if reach == max_reach:
            return False
        reach = min(8 * reach, max_reach)
    return True


def banded_distance(
    longer: Sequence[Hashable], shorter: Sequence[Hashable], reach: int
) -> int:
    """Return an upper bound on the edit distance, exact if an optimal path stays within `reach`."""
    top = bottom = top_distance = vertical_pos = vertical_neg = 0
    for start in range(0, len(shorter), STRIP):
        strip = shorter[start : start + STRIP]

        # The band shifts down once per strip; `top_distance` is the distance at its upper edge.
        nb_dropped = max(0, start - reach) - top
        nb_added = (
            len(longer) - max(0, len(shorter) - start - len(strip) - reach) - bottom
        )
        vertical_pos |= _low_bits_mask(nb_added) << (bottom - top)
        top_distance += (vertical_pos & _low_bits_mask(nb_dropped)).bit_count() - (
            vertical_neg & _low_bits_mask(nb_dropped)
        ).bit_count()
        vertical_pos = vertical_pos >> nb_dropped
        vertical_neg = vertical_neg >> nb_dropped
        top, bottom = top + nb_dropped, bottom + nb_added

        match_masks = dict.fromkeys(strip, 0)
        for index, item in enumerate(longer[top:bottom]):
            if item in match_masks:
                match_masks[item] |= 1 << index
        band_mask = _low_bits_mask(bottom - top)
        for item in strip:
            match_mask = match_masks[item]
            diagonal_zero = (
                (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
                | match_mask
                | vertical_neg
            )
            horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) << 1 | 1
            horizontal_neg = (vertical_pos & diagonal_zero) << 1
            vertical_pos = (
                horizontal_neg | ~(diagonal_zero | horizontal_pos)
            ) & band_mask
            vertical_neg = horizontal_pos & diagonal_zero & band_mask
        top_distance += len(strip)
    return (
        top_distance
        + vertical_pos.bit_count()
        - vertical_neg.bit_count()
        + len(longer)
        - bottom
    )


def _find_anchors(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> tuple[list[tuple[int, int]], int]:
    """Return the anchors' index pairs and the number of shared occurrences of repeated items.

    Anchors are a longest common subsequence of the items that occur exactly once in each sequence.
    No alignment can match more items than the anchors and shared repeats combined.
    """
    first_counts = Counter(first)
    second_counts = Counter(second)
    unique_indices = {
        item: index
        for index, item in enumerate(second)
        if first_counts[item] == second_counts[item] == 1
    }
    matches = [
        (index, unique_indices[item])
        for index, item in enumerate(first)
        if item in unique_indices
    ]
    tails, predecessor_counts = [], []
    for _, second_index in matches:
        count = bisect_left(tails, second_index)
        tails[count : count + 1] = [second_index]
        predecessor_counts.append(count)
    chain = []
    for match, count in zip(reversed(matches), reversed(predecessor_counts)):
        if count + len(chain) + 1 == len(tails):
            chain.append(match)
    return chain[::-1], (first_counts & second_counts).total() - len(unique_indices)


def _anchored_edit_distance(
    first: Sequence[Hashable],
    second: Sequence[Hashable],
    anchors: list[tuple[int, int]],
) -> int:
    """Return an upper bound on the edit distance, using a narrow band between adjacent anchors."""
    boundaries = [(0, 0), *anchors, (len(first), len(second))]
    segments = (
        sorted((first[top:bottom], second[left:right]), key=len, reverse=True)
        for (top, left), (bottom, right) in pairwise(boundaries)
    )
    return sum(
        banded_distance(longer, shorter, FIRST_REACH) for longer, shorter in segments
    )


def _low_bits_mask(nb_bits: int) -> int:
    return (1 << nb_bits) - 1
