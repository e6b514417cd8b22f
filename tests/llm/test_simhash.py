"""Check SimHash fingerprints and clusters against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from reelmart.llm import simhash
from reelmart.llm.documents import SPACED_WORD
from reelmart.llm.simhash import covering_masks, simhash_components
from reelmart.session import create_local_df
from tests.helpers import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    make_dirty_documents_df,
    words,
)


def fingerprint(text: str | None) -> int:
    tokens = words(text, SPACED_WORD)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(
    fingerprints: dict[int, int], radius: int = 2
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return brute_force_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_hamming_radius_at_every_depth(radius):
    fixed_mask = 0
    for _ in range(3):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
        for flipped_bits in combinations(free_bits, radius):
            assert any(
                mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks
            )
        assert all(
            mask & fixed_mask == fixed_mask and (mask != fixed_mask or not free_bits)
            for mask in masks
        )
        fixed_mask = masks[-1]


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(5), {}
    for base_index in range(4):
        tokens = random_words(rng, 900)
        for step in range(12):
            tokens[rng.randrange(len(tokens))] = "edit"
            texts[rng.randrange(10**6)] = (
                " ".join(tokens).upper() if base_index == step else " ".join(tokens)
            )
    texts |= (
        EDGE_CASE_TEXTS
        | dict.fromkeys(range(30), "one text, many copies")
        | {40: "a b c d"}
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = cluster_fingerprints(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[cluster]).bit_count() > 2
        for doc_id, cluster in expected.items()
    )

    rows = to_sorted_tuples(simhash_components(make_dirty_documents_df(spark, texts)))
    assert [
        (doc_id, signed_hash % 2**64, cluster) for doc_id, signed_hash, cluster in rows
    ] == [(doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in sorted(texts)]


def test_splitting_oversized_buckets_preserves_connectivity(spark, no_broadcast):
    rng = random.Random(6)
    values = {sum(1 << bit for bit in rng.sample(range(34), 4)) for _ in range(500)}
    fingerprints = dict(enumerate(values))
    nodes_df = create_local_df(
        spark, list(fingerprints.items()), "node bigint, fingerprint bigint"
    )
    edges = to_sorted_tuples(simhash._find_links(nodes_df, radius=2, bucket_size=8))
    expected = cluster_fingerprints(fingerprints)
    assert brute_force_components(fingerprints, edges) == expected
    assert 20 < len(set(expected.values())) < 400


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_documents_df(spark, {})).count() == 0
