"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf `p` of a piece's tree stores `rank * width + p` for the pair starting at position `p`, and each
internal node stores the minimum of its children. The root therefore identifies the leftmost pair with the
lowest rank. A merge updates three leaves, and each update propagates to the root in logarithmic time.
"""

import functools
from array import array
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from casebook.llm.arrays import (
    to_list_array,
    to_offsets_and_bytes,
    iter_group_indices,
    concat_ranges,
)

_DELETED_TOKEN = (1 << 30) - 1
_LEAF_BATCH_SIZE = 1 << 18
_FOREST_THRESHOLD = 24


@dataclass
class Merger:
    """Applies BPE merges. Rank `r` replaces `pairs[r]`, packed as `left << 30 | right`, with token `merged[r]`."""

    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @functools.cached_property
    def _rank_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @functools.cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces of similar length are batched together."""
        offsets, data = to_offsets_and_bytes(pieces)
        tokens = self.byte_tokens[data]
        lengths = np.diff(offsets)
        for height, indices in iter_group_indices(np.frexp(lengths)[1]):
            width = 1 << height
            batch_size = max(_LEAF_BATCH_SIZE // width, 1)
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                positions = concat_ranges(offsets[batch], lengths[batch])
                mask = np.arange(width) < lengths[batch, None]
                rows = np.full(mask.shape, _DELETED_TOKEN)
                rows[mask] = tokens[positions]
                if len(batch) >= _FOREST_THRESHOLD:
                    self._merge_forest(rows)
                else:
                    rows = np.array([self._merge_one(row) for row in rows.tolist()])
                tokens[positions] = rows[mask]
        remaining = np.flatnonzero(tokens != _DELETED_TOKEN)
        return to_list_array(
            np.diff(np.searchsorted(remaining, offsets)), tokens[remaining]
        )

    def _merge_one(self, tokens: list[int]) -> list[int]:
        """Apply merges to one piece, replacing the right token of each merged pair with `_DELETED_TOKEN`.

        `tokens` must be padded to a power-of-two length with at least one `_DELETED_TOKEN`.
        """
        width = len(tokens)
        ranks = self._ranks
        no_merge_rank = len(self.pairs)
        next_pos, prev_pos = (
            array("q", np.roll(np.arange(width), shift).tobytes()) for shift in (-1, 1)
        )

        def compute_leaf(pos: int) -> int:
            return (
                ranks.get(tokens[pos] << 30 | tokens[next_pos[pos]], no_merge_rank)
                * width
                + pos
            )

        tree = array("q", [0]) * width + array("q", map(compute_leaf, range(width)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < no_merge_rank * width:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self.merged[rank]), _DELETED_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], right_pos, pos):
                node = width + changed_pos
                value = compute_leaf(changed_pos)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return tokens

    def _merge_forest(self, rows: np.ndarray) -> None:
        """Run a vectorized `_merge_one` on all rows in place. Each iteration applies the merge at every tree's root."""
        (num_rows, width), tokens = rows.shape, rows.reshape(-1)
        positions = np.arange(rows.size).reshape(rows.shape)
        next_pos = np.roll(positions, -1, axis=1).ravel()
        prev_pos = np.roll(positions, 1, axis=1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._rank_index.get_indexer(
                tokens[pos] << 30 | tokens[next_pos[pos]]
            )
            return np.where(ranks < 0, len(self.pairs), ranks) * width + (
                pos & (width - 1)
            )

        trees = np.zeros((num_rows, 2 * width), np.int64)
        trees[:, width:] = compute_leaves(positions.ravel()).reshape(rows.shape)
        level_sizes = [width >> depth for depth in range(1, width.bit_length())]
        for size in level_sizes:
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        nodes = trees.reshape(-1)
        active = np.arange(num_rows)
        while len(active := active[trees[active, 1] < len(self.pairs) * width]):
            ranks, pos = np.divmod(trees[active, 1], width)
            pos += active * width
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = self.merged[ranks], _DELETED_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            changed_pos = np.concatenate([prev_pos[pos], right_pos, pos])
            tree_offset = np.tile(active * 2 * width, 3)
            node = width + (changed_pos & (width - 1))
            nodes[tree_offset + node] = compute_leaves(changed_pos)
            for _ in level_sizes:
                child = tree_offset + node
                node >>= 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])
