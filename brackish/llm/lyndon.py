"""Find all maximal repetitions (runs) in a sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than all its other rotations. By the runs theorem
(Bannai et al. 2017), under one of two opposite symbol orderings, every run has a root that is the
longest Lyndon word starting at its position. So only two candidates per position need extending.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa


def lyndon_array(ranks: np.ndarray) -> np.ndarray:
    """Return the longest Lyndon word length at each position in a sequence of zero-based ranks.

    This is the first phase of Baier's suffix sorting algorithm (2016). Positions are grouped by
    their current word, and groups are processed in descending order. Words in the highest group
    are final, so each is appended to the preceding unfinished word. Extended words move to new
    groups directly above their old ones, which keeps the groups sorted without comparing words.
    """
    group_ids = ranks.tolist()
    members: list[list[int]] = [[] for _ in range(max(group_ids, default=-1) + 1)]
    for pos, rank in enumerate(group_ids):
        members[rank].append(pos)
    # Groups form a doubly linked list. Each unfinished word links to its predecessor.
    prev_group = [*range(-1, len(members) - 1)]
    next_group = [*range(1, len(members) + 1)]
    lengths = [1] * len(group_ids)
    predecessors = [*range(-1, len(group_ids))]

    current_group = len(members) - 1
    while current_group >= 0:
        extended_words = {}
        for pos in members[current_group]:
            if group_ids[pos] == current_group:
                prev_pos = predecessors[pos + lengths[pos]] = predecessors[pos]
                if prev_pos >= 0:
                    lengths[prev_pos] += lengths[pos]
                    extended_words[prev_pos] = group_ids[prev_pos], lengths[prev_pos]
        members[current_group].clear()

        subgroups = defaultdict(list)
        for pos, word_key in extended_words.items():
            subgroups[word_key].append(pos)
        # Among words extended from the same prefix, longer words sort higher.
        for word_key in sorted(subgroups, reverse=True):
            old_group, new_group = word_key[0], len(members)
            members.append(subgroups[word_key])
            prev_group.append(old_group)
            next_group.append(next_group[old_group])
            prev_group[next_group[old_group]] = next_group[old_group] = new_group
            for pos in subgroups[word_key]:
                group_ids[pos] = new_group
        current_group = prev_group[current_group]
    return np.array(lengths, np.int64)


class LceIndex:
    """Longest common extension (LCE) index for a sequence with unique first and last symbols.

    Prefix doubling gives each power-of-two window an id shared only by equal windows, so queries
    are exact and take one comparison per power of two.
    """

    def __init__(self, symbols: np.ndarray):
        self._names = [_named(symbols)]
        while (window_ids := self._names[-1]).max() < len(symbols) - 1:
            second_half_ids = np.roll(window_ids, -(1 << len(self._names) - 1))
            self._names.append(
                _named(window_ids.astype(np.int64) << 32 | second_half_ids)
            )

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the common prefix length starting at each pair of distinct positions."""
        match_lengths = np.zeros(len(a), np.int64)
        for power, ids in reversed([*enumerate(self._names)]):
            match_lengths += (ids[a + match_lengths] == ids[b + match_lengths]) * (
                1 << power
            )
        return match_lengths

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the common suffix length ending just before each pair of positions `a` < `b`."""
        match_lengths = np.zeros(len(a), np.int64)
        for power, ids in reversed([*enumerate(self._names)]):
            offsets = np.minimum(match_lengths + (1 << power), a)
            match_lengths += (ids[a - offsets] == ids[b - offsets]) * (1 << power)
        return match_lengths


def maximal_repetitions(symbols: np.ndarray, min_length: int = 2) -> np.ndarray:
    """Return sorted (start, period, length) rows for all runs of at least `min_length` symbols.

    A run spans at least twice its smallest period and cannot be extended in either direction.
    """
    alphabet, ranks = np.unique(symbols, return_inverse=True)
    max_rank = len(alphabet) + 1
    ranks = np.concatenate([[0], ranks + 1, [max_rank]])
    lce_index, runs = LceIndex(ranks), []
    for ordering in (ranks, max_rank - ranks):
        periods = lyndon_array(ordering)
        roots = np.flatnonzero(np.arange(len(ranks)) + periods < len(ranks))
        # A run's first Lyndon root must be followed by a repeat of at least its first symbol.
        roots = roots[ranks[roots] == ranks[roots + periods[roots]]]
        periods = periods[roots]
        left_lce = lce_index.backwards(roots, roots + periods)
        lengths = left_lce + periods + lce_index.forwards(roots, roots + periods)
        keep_mask = (left_lce < periods) & (
            lengths >= np.maximum(2 * periods, min_length)
        )
        runs.append(
            np.column_stack([roots - left_lce - 1, periods, lengths])[keep_mask]
        )
    return np.unique(np.vstack(runs), axis=0)


def _named(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode `values` as dense, zero-based integer ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy()
