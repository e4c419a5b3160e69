"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import collections
import random

import numpy as np
import pytest
import xxhash

from casebook.llm import bk_tree, simhash
from tests.llm.corpus import (
    find_connected_components,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    table,
    to_row_multiset,
    split_words,
)


def compute_reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def crowd(seed, size):
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(size)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows() + [
        (1000 + i, f"{generate_text(i % 3, 500)} {generate_text(i, i % 12)}")
        for i in range(45)
    ]
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    groups = find_connected_components(
        len(rows),
        lambda left, right: distance(fingerprints[left], fingerprints[right]) <= 4,
    )
    component_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    assert len(set(map(min, groups))) < len(set(fingerprints)) - 10

    documents = table(spark, rows, clashing=True)
    actual = to_row_multiset(
        simhash.find_near_duplicate_groups(documents),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == collections.Counter(
        zip((row[0] for row in rows), fingerprints, component_ids)
    )
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert to_row_multiset(deduplicated, "doc_id") == collections.Counter(
        (component_ids[i],) for i in set(map(min, groups))
    )


@pytest.mark.parametrize("broadcast_nodes", [0, simhash.MAX_BROADCAST_NODES])
def test_oversized_shards_preserve_connected_components(spark, broadcast_nodes):
    nodes = np.concatenate([crowd(1, 200), crowd(2, 200)]).tolist()
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    edges = set(
        map(
            frozenset,
            simhash.find_spanning_links(nodes_df, 4, 16, broadcast_nodes).collect(),
        )
    )
    expected = find_connected_components(
        len(nodes), lambda left, right: distance(nodes[left], nodes[right]) <= 4
    )
    assert (
        find_connected_components(
            len(nodes), lambda left, right: {nodes[left], nodes[right]} in edges
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    trees = [crowd(1, 400), crowd(2, 1), crowd(3, 50)]
    nodes = np.concatenate(trees)
    sizes = np.array(list(map(len, trees)))
    tree_ids = np.repeat(range(3), sizes)
    values = nodes.tolist()
    batches = bk_tree.search(
        nodes, bk_tree.build_trees(nodes, sizes), sizes, nodes, tree_ids, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (probe, node)
        for probe in range(len(nodes))
        for node in range(len(nodes))
        if tree_ids[probe] == tree_ids[node]
        and distance(values[probe], values[node]) <= radius
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**4, 10**8, 10**11])
def test_fingerprints_differing_in_four_bits_share_a_shard(fingerprints):
    masks = simhash.shard_masks(fingerprints, 4)
    rng = random.Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert fingerprints / 2 ** min(distance(mask, 0) for mask in masks) <= 512


def test_handles_empty_table(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []
