"""Test SimHash fingerprints, the trie join and connected components against brute-force implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from groundstop.llm import simhash
from groundstop.llm.components import find_component_roots
from groundstop.llm.trie_join import find_near_duplicate_edges
from groundstop.runtime import create_local_df
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    fingerprint = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )
    return fingerprint - (fingerprint >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_pairs(values, max_distance):
    bits = np.array(values, np.int64).view(np.uint64)
    return [
        (values[a], values[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def make_clustered_fingerprints(seed):
    """Generate one dense cluster and many sparse clusters with members near the Hamming distance threshold."""
    rng, values = random.Random(seed), set()
    for size in (300, *[6] * 120):
        center = rng.getrandbits(64)
        values |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(size)
        }
    return sorted(value - 2**63 for value in values | {0, 2**64 - 1, 2**63})


@pytest.mark.parametrize(
    ("distance", "task_fingerprints"),
    [(3, 100_000), (3, 60), (5, 100_000), (0, 100_000)],
)
def test_trie_join_components_match_brute_force(spark, distance, task_fingerprints):
    values = make_clustered_fingerprints(distance)
    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(values), "fingerprint bigint"),
        distance,
        task_fingerprints,
    ).collect()
    assert all(edge.high > edge.low for edge in edges)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, brute_force_near_pairs(values, distance)
    )


def test_connected_components_handle_long_chains_and_large_stars(spark, as_if_large):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (1000, -7),
        (1000, -7),
    ]
    roots = find_component_roots(
        create_local_df(
            spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
        )
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark):
    original = generate_prose(1, 3000)
    duplicates = [
        (9, original),
        (3, original.upper().replace("É", "é")),
        (7, original + " more"),
    ]
    rows = [*make_edge_case_rows(), *duplicates, (1, generate_prose(2, 900))]
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )

    def get_component_id(value):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if roots[other] == roots[value] and doc_id is not None
        ]
        return min(ids, default=None)

    expected = [
        dict(doc_id=row[0], fingerprint=value, component_id=get_component_id(value))
        for row, value in zip(rows, fingerprints)
    ]
    assert [row["component_id"] for row in expected[-4:]] == [3, 3, 3, 1]
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(spark, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        -3,
        -4,
        -6,
        -7,
        -8,
        -9,
        2**62,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
