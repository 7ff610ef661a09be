"""Word-level sequence alignment."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


def lcs_length(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the length of the longest common subsequence.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). A row of the dynamic programming table
    is packed into one integer, with a zero bit wherever the LCS length increases, so each word of
    ``text`` takes only a few operations.
    """
    match_masks: dict[Hashable, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for match_mask in filter(None, map(match_masks.get, text)):
        matched = row & match_mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(pattern) - row.bit_count()
