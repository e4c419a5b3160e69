"""An FM-index over passages of word ids, with backward search vectorized across patterns."""

import numpy as np

from casebook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


class WaveletTree:
    """A sequence stored as one bitmap per symbol bit, with the nodes of each level laid out contiguously.

    This is the layout of Claude and Navarro, "The Wavelet Matrix" (2012): each level is stably partitioned
    with zeros first, so nodes need no pointers and one rank operation maps a position to the next level.
    """

    def __init__(self, symbols: np.ndarray, max_symbol: int):
        self._levels = []
        for bit in range(max_symbol.bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            words = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append((words, word_ranks, len(is_set) - int(word_ranks[-1])))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements smaller than each symbol, plus the equal ones before its position (LF mapping)."""
        for bit, (words, word_ranks, num_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
            ranks = word_ranks[word_idx] + np.bitwise_count(words[word_idx] & low_mask)
            positions = np.where(
                symbols & (1 << bit), num_zeros + ranks, positions - ranks
            )
        return positions


class RangeMinimum:
    """Range minimum queries backed by the precomputed minima of aligned blocks of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            self._levels.append(values := np.minimum(values[:-1:2], values[1::2]))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range, or the dtype's maximum value for an empty range."""
        minima = np.full(
            len(starts), np.iinfo(self._levels[0].dtype).max, self._levels[0].dtype
        )
        active = np.arange(len(starts))
        for values in self._levels:
            non_empty = starts < stops
            active = active[non_empty]
            starts = starts[non_empty]
            stops = stops[non_empty]
            if not len(active):
                break
            minima[active] = np.minimum(
                minima[active], np.minimum(values[starts], values[stops - 1])
            )
            starts, stops = (starts + 1) >> 1, stops >> 1
        return minima


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Zeros terminate the passages and are ranked as distinct sentinels, so no comparison runs past one.
    """
    is_sentinel = text == 0
    ranks = np.where(is_sentinel, np.cumsum(is_sentinel), text + is_sentinel.sum())
    prefix_length = 1
    while True:
        rank_pairs = ranks << 32 | np.roll(ranks, -prefix_length)
        order = np.argsort(rank_pairs)
        ranks[order] = np.cumsum(np.diff(rank_pairs[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(text):
            return order
        prefix_length *= 2


class FMIndex:
    """The Burrows-Wheeler transform of the passages delimited by `offsets`, each tagged with an owner id."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray):
        text = np.insert(words + 1, offsets[1:], 0)
        suffixes = _suffix_array(text)
        self._rows = len(text)
        self._preceding = WaveletTree(text[suffixes - 1], int(text.max()))
        self._owners = RangeMinimum(
            np.repeat(owner_ids, np.diff(offsets) + 1)[suffixes]
        )

    def matching_statistics(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        owner_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each non-empty pattern `words[start:stop]`.

        A pattern only matches passages whose owner id is less than its entry in `owner_limits`.
        """
        lengths = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        intervals = np.repeat([[0], [self._rows]], len(starts), axis=1)
        while len(active):
            positions = stops[active] - lengths[active] - 1
            intervals = self._preceding.sorted_position(words[positions] + 1, intervals)
            is_match = self._owners.of(*intervals) < owner_limits[active]
            lengths[active[is_match]] += 1
            can_extend = is_match & (positions > starts[active])
            active = active[can_extend]
            intervals = intervals[:, can_extend]
        return lengths

    def long_matches(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        owner_limits: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the maximal matches of at least `min_length` words, as pattern indices and ranges in `words`.

        A pattern that matches in full needs one search; the others are searched from every possible end position.
        """
        is_full = (
            self.matching_statistics(words, starts, stops, owner_limits)
            == stops - starts
        )
        num_searches = np.where(is_full, 0, stops - starts - min_length + 1)
        pattern_ids = lengths_to_segment_ids(num_searches)
        ends = concat_ranges(starts + min_length, num_searches)
        match_starts = ends - self.matching_statistics(
            words, starts[pattern_ids], ends, owner_limits[pattern_ids]
        )
        keep_mask = ends - match_starts >= min_length
        keep_mask[:-1] &= (pattern_ids[1:] != pattern_ids[:-1]) | (
            match_starts[1:] != match_starts[:-1]
        )
        columns = zip(
            (np.flatnonzero(is_full), starts[is_full], stops[is_full]),
            (pattern_ids, match_starts, ends),
        )
        return tuple(
            np.concatenate([full, partial[keep_mask]]) for full, partial in columns
        )
