"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from candleworks.llm import queries
from candleworks.llm.bktrees import BKForest
from candleworks.llm.components import connected_components
from candleworks.llm.inputs import read_table
from candleworks.llm.simhash import SimHash
from tests.llm.corpora import (
    collect_by_id,
    documents,
    least_reachable,
    generate_text,
    make_documents_with_ids,
)
from tests.support import make_dataframe, collect_sorted_rows


def fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def generate_clustered_fingerprints(
    seed, num_clusters, samples_per_cluster, num_varying_bits
):
    """Generate fingerprints clustered around random centres, each within Hamming distance 4 of its centre."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(num_clusters):
        centre, bits = rng.getrandbits(64), rng.sample(range(64), num_varying_bits)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(samples_per_cluster)
        }
    return [value - 2**63 for value in sorted(fingerprints)]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One\x0bTWO",
        "a b c d",
        "É é\xa0x\x1cy z",
        "x " * 50,
        generate_text(1, 70_000),
    ]
    actual = collect_by_id(SimHash().groups(documents(spark, texts)), "fingerprint")
    assert [value % 2**64 for value in actual] == list(map(fingerprint, texts))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_returns_same_key_fingerprints_within_radius(radius):
    fingerprints = np.array(generate_clustered_fingerprints(radius, 4, 80, 12))
    keys = np.arange(len(fingerprints)) % 3
    match_batches = BKForest.build(keys, fingerprints).search(
        keys, fingerprints, radius
    )
    actual = sorted(
        pair
        for probes, nodes in match_batches
        for pair in zip(probes.tolist(), nodes.tolist())
    )
    indexed = list(enumerate(fingerprints.tolist()))
    assert actual == [
        (i, j)
        for i, a in indexed
        for j, b in indexed
        if i % 3 == j % 3 and distance(a, b) <= radius
    ]


@pytest.mark.parametrize(
    "simhash",
    [
        SimHash(),
        SimHash(shard_nodes=20),
        SimHash(shard_nodes=20, broadcast_bytes=0),
        SimHash(max_distance=3, key_blocks=3),
    ],
    ids=["default", "crowded buckets", "shuffled shards", "wider radius"],
)
def test_links_produce_same_components_as_brute_force(spark, simhash):
    fingerprints = generate_clustered_fingerprints(
        0, 2, 250, 24
    ) + generate_clustered_fingerprints(1, 60, 4, 6)
    brute_force_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= simhash.max_distance
    ]
    edges = collect_sorted_rows(
        simhash.links(
            make_dataframe(
                spark, "fingerprint long", zip(fingerprints * 2)
            ).repartition(3)
        )
    )
    assert least_reachable(fingerprints, edges) == least_reachable(
        fingerprints, brute_force_edges
    )


def test_connected_components_handles_chains_stars_cycles_and_nulls(spark):
    chain = random.Random(3).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 801),
        (801, 800),
        (900, 900),
    ]
    roots_df = connected_components(
        make_dataframe(
            spark, "a long, b long", [*edges, (None, 5), (950, None)]
        ).repartition(3)
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    first = generate_text(1, 3000)
    second = generate_text(2, 50)
    third = generate_text(3, 50)
    assert distance(fingerprint(first), fingerprint(first + " more")) <= 2
    rows = [
        (7, first),
        (4, first + " more"),
        (None, first),
        (5, second),
        (5, second),
        (5, third),
        (8, None),
        (9, ""),
    ]
    assert set(
        collect_sorted_rows(SimHash().deduplicate(make_documents_with_ids(spark, rows)))
    ) == {rows[1], (5, second), (5, third), (8, None)}


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: fingerprint(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    roots = least_reachable(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    assert len(set(roots.values())) < len(roots)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root) for doc_id, root in roots.items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected
