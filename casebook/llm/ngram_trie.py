"""One shard of an n-gram model, stored as an Elias-Fano trie in a memory-mapped file.

Each path starts at a token and continues through its preceding words in reverse order. Each level stores the
sorted ids of all sibling groups in one non-decreasing sequence, with every group offset by the last value of
the previous group, plus non-decreasing pointers from the parent level to those groups (Pibiri and Venturini,
"Efficient Data Structures for Massive N-Gram Datasets", 2017). A child is found by a successor search for its
id plus its group's offset.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from casebook.llm import elias_fano, task_files
from casebook.llm.arrays import to_list_array, lengths_to_offsets
from casebook.llm.elias_fano import EliasFano

STEPS_PER_DECADE = 1024

_SEARCH_BATCH_SIZE = 1 << 15


def quantise_logs(values: np.ndarray) -> np.ndarray:
    """Pack each row of two positive `values` into a 32-bit code, as 16-bit fixed-point base-10 logarithms."""
    return (
        np.rint(np.log10(values) * STEPS_PER_DECADE)
        .astype(np.int16)
        .view(np.int32)
        .ravel()
    )


def unpack_logs(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of two logarithms, scaled by `STEPS_PER_DECADE`."""
    return codes.view(np.int16).reshape(-1, 2)


class Ngrams(NamedTuple):
    """A batch of n-grams.

    `word` indexes into `words` and `hashes`. `history` holds the fingerprints of the preceding words, nearest first.
    """

    words: pa.BinaryArray
    hashes: np.ndarray
    word: np.ndarray
    history: list[np.ndarray]


class TrieLevel(NamedTuple):
    """One trie level. Parent `n` has children in `[pointers[n], pointers[n + 1])`; child `c` is at `ids[c + 1]`."""

    pointers: EliasFano
    ids: EliasFano

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, id), or -1 if missing. Requires sorted `parents` and ids >= 1."""
        is_new = np.diff(parents, prepend=-1) != 0
        parents = parents[is_new]
        parent_indices = np.cumsum(is_new) - 1
        starts = self.pointers.at(parents)
        stops = self.pointers.at(parents + 1)
        positions, is_exact = self.ids.successor(
            self.ids.at(starts)[parent_indices] + ids
        )
        return np.where(
            is_exact & (positions <= stops[parent_indices]), positions - 1, -1
        )


class Trie(NamedTuple):
    """An n-gram trie. `words` and `counts` form the unigram level; `codes` holds one code per node at each level."""

    words: pa.BinaryArray
    counts: np.ndarray
    fingerprints: np.ndarray
    codes: list[np.ndarray]
    levels: list[TrieLevel]

    def look_up(self, ngrams: Ngrams, codes: np.ndarray) -> np.ndarray:
        """Write the code of each n-gram's longest stored suffix to `codes`, and return the counts of `ngrams.words`."""
        unigram_nodes = (
            pc.index_in(ngrams.words, self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        fingerprint_index = pd.Index(self.fingerprints)
        # Sort the queries so that each level is read sequentially.
        queries = np.sort(unigram_nodes[ngrams.word] << 32 | np.arange(len(codes)))
        for start in range(
            np.searchsorted(queries, 0), len(queries), _SEARCH_BATCH_SIZE
        ):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            nodes, active = batch >> 32, batch & 0xFFFFFFFF
            codes[active] = self.codes[0][nodes]
            for level, level_codes, fingerprints in zip(
                self.levels, self.codes[1:], ngrams.history
            ):
                ids = fingerprint_index.get_indexer(fingerprints[active]) + 1
                order = np.argsort(nodes << 32 | ids)
                order = order[ids[order] > 0]
                nodes = level.children(nodes[order], ids[order])
                active = active[order][nodes >= 0]
                nodes = nodes[nodes >= 0]
                codes[active] = level_codes[nodes]
        return np.append(self.counts, 0)[unigram_nodes]


def build(
    ngrams: Ngrams,
    train_indices: np.ndarray,
    get_min_counts: Callable[[int, np.ndarray], np.ndarray],
    weights: np.ndarray,
    base_values: np.ndarray,
) -> Trie:
    """Build a trie from the `ngrams` at `train_indices`.

    A node's count is the larger of its number of occurrences and `get_min_counts(depth, index of one occurrence)`.
    Its two values are `base_values` plus, for each node on its path, the count times the two `weights` for that depth.
    """
    history = [fingerprints[train_indices] for fingerprints in ngrams.history]
    context_ids, fingerprints = pd.factorize(
        np.concatenate([np.empty(0, np.uint32), *history])
    )
    labels = [
        ngrams.word[train_indices],
        *(context_ids.astype(np.int32) + 1).reshape(len(history), len(train_indices)),
    ]
    del history, context_ids
    nodes = np.zeros(len(train_indices), np.int64)
    values = base_values[None]
    codes = []
    levels = []
    for depth, label in enumerate(labels):
        paths, nodes, counts = np.unique(
            nodes << 32 | label, return_inverse=True, return_counts=True
        )
        parents = paths >> 32
        ids = paths & 0xFFFFFFFF
        occurrence_indices = np.empty(len(paths), np.int32)
        occurrence_indices[nodes] = train_indices
        counts = np.maximum(counts, get_min_counts(depth, occurrence_indices))
        if depth == 0:
            words = ngrams.words.take(ids)
            word_counts = counts
        else:
            pointers = lengths_to_offsets(
                np.bincount(parents, minlength=values.shape[1])
            )
            last_ids = np.where(
                np.diff(pointers) > 0, np.append(0, ids)[pointers[1:]], 0
            )
            shifted_ids = np.append(0, ids + lengths_to_offsets(last_ids)[parents])
            levels.append(
                TrieLevel(elias_fano.encode(pointers), elias_fano.encode(shifted_ids))
            )
        values = values.take(parents, axis=0) + np.outer(counts, weights[depth])
        codes.append(quantise_logs(values))
    return Trie(words, word_counts, fingerprints, codes, levels)


def write(trie: Trie, location: str) -> None:
    """Write `trie` as an uncompressed single-row Arrow file with one column per array."""
    arrays = {
        "words": trie.words,
        "counts": trie.counts,
        "fingerprints": trie.fingerprints,
    }
    arrays |= {f"{depth}.codes": codes for depth, codes in enumerate(trie.codes)}
    for depth, level in enumerate(trie.levels, 1):
        for sequence, encoded in level._asdict().items():
            arrays |= {
                f"{depth}.{sequence}.{field}": array
                for field, array in encoded._asdict().items()
            }
    batch = pa.record_batch(
        {name: to_list_array([len(array)], array) for name, array in arrays.items()}
    )
    with task_files.create(location) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)


def open_mapped(location: str) -> Trie:
    """Load a trie from a memory-mapped file. Its arrays are zero-copy views of the mapped bytes."""
    batch = pa.ipc.open_file(task_files.open_mapped(location)).get_batch(0)
    order = sum(name.endswith(".codes") for name in batch.schema.names)

    def read_array(name: str) -> np.ndarray:
        return batch[name].values.to_numpy()

    def read_elias_fano(name: str) -> EliasFano:
        return EliasFano(
            *(read_array(f"{name}.{field}") for field in EliasFano._fields)
        )

    codes = [read_array(f"{depth}.codes") for depth in range(order)]
    levels = [
        TrieLevel(read_elias_fano(f"{depth}.pointers"), read_elias_fano(f"{depth}.ids"))
        for depth in range(1, order)
    ]
    return Trie(
        batch["words"].values,
        read_array("counts"),
        read_array("fingerprints"),
        codes,
        levels,
    )
