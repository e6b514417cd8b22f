"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm.arrays import (
    expand_ranges,
    flatten_values,
    offsets_to_row_indices,
    take_ranges,
)
from reelmart.llm.documents import SPACED_WORD, texts_by_id
from reelmart.llm.tasks import Columns, map_slices
from reelmart.llm.words import TokenizedBatch
from reelmart.operators.graphs import connected_components
from reelmart.operators.skew import join_lookup
from reelmart.operators.stacking import union_by_name
from reelmart.scratch import keeps_only_result, materialize

BITS = 64
HASH_SEED = 42

# The number of LSH tables is 2 ** (radius + 1) - 1.
MAX_RADIUS = 6

_COMPARISON_BATCH_SIZE = 1 << 15


@keeps_only_result
def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows by SimHash and return ``(doc_id, fingerprint, component_id)``.

    Fingerprints within Hamming distance ``radius`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component. ``bucket_size`` only affects
    performance.

    Null or empty text has fingerprint 0, and long texts are not truncated. Null and duplicate ids
    are handled as in ``deduplicate_by_id``, and other columns are ignored.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    simhashes = materialize(fingerprints(texts_by_id(documents), shingle_words))
    # Collapse any number of identical fingerprints into a single node before searching.
    node = F.min("doc_id").alias("node")
    doc_count = F.count("*").alias("copies")
    nodes = materialize(simhashes.groupBy("fingerprint").agg(node, doc_count))
    components = connected_components(
        _find_links(nodes.drop("copies"), radius, bucket_size)
    )
    component_lookup = (
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return join_lookup(simhashes, component_lookup, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` with the SimHash of each text, without a shuffle.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. A text shorter
    than ``shingle_words`` is treated as a single shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes, offsets = _hash_shingles(
            TokenizedBatch(batch["text"], SPACED_WORD), shingle_words
        )
        yield batch["doc_id"], _majority_bits(hashes, offsets)

    return map_slices(texts, fingerprint_batch, "doc_id bigint, fingerprint bigint")


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return a covering family of LSH masks that all include ``fixed_mask``.

    For any ``radius`` free bits, at least one mask excludes them all. Each free bit is labeled with
    a non-zero vector of ``radius + 1`` bits, and a vector's mask contains the bits whose labels are
    not orthogonal to it. For any ``radius`` labels, some vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = (
        fixed_mask
        | sum(
            ((label & vector).bit_count() & 1) << bit for bit, label in labels.items()
        )
        for vector in vectors
    )
    return [(mask + (1 << BITS - 1)) % (1 << BITS) - (1 << BITS - 1) for mask in masks]


def _hash_shingles(words: TokenizedBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each space-joined shingle and the per-text offsets."""
    joined, byte_offsets = take_ranges(
        np.pad(words.data, (0, 1)), words.starts, words.ends + 1
    )
    joined[byte_offsets[1:] - 1] = ord(" ")
    first, end = words.offsets[:-1], words.offsets[1:]
    starts, offsets = expand_ranges(
        first, np.minimum(np.maximum(end - size, first) + 1, end)
    )
    ends = np.minimum(starts + size, end[words.rows[starts]])
    text = joined.tobytes()
    ranges = zip(byte_offsets[starts].data, (byte_offsets[ends] - 1).data)
    hashes = (xxh64_intdigest(text[low:high], HASH_SEED) for low, high in ranges)
    return np.fromiter(hashes, "<u8", len(starts)), offsets


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes from per-byte value histograms."""
    sizes = np.diff(offsets)
    bin_offsets = 256 * offsets_to_row_indices(offsets)
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    votes = [
        np.bincount(bin_offsets + values, minlength=256 * len(sizes)).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(votes) > sizes[:, None], bitorder="little").view(
        "<i8"
    )


def _find_links(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return edges that yield the same components as linking all pairs within ``radius``.

    ``nodes`` holds distinct ``(fingerprint, node)`` rows. An oversized bucket is split by covering
    masks over its free bits, so every close pair still collides in at least one table. Each split
    halves the free bits, and ``n`` free bits allow at most ``2 ** n`` fingerprints, so all buckets
    are small after about three rounds.
    """
    is_oversized = F.col("count") > max(bucket_size, 2 << radius)
    members = nodes.withColumn("mask", F.lit(0).cast("bigint"))
    masks = [0]
    buckets = []
    while masks:
        entries = _split_buckets(members, masks, radius)
        if buckets:
            # Deduplicate, since two oversized buckets may split into the same sub-bucket.
            entries = entries.distinct()
        sizes = materialize(entries.groupBy("mask", "key").count().filter("count > 1"))
        colliding = join_lookup(entries, sizes, ["mask", "key"])
        masks = [
            row.mask
            for row in sizes.filter(is_oversized).select("mask").distinct().collect()
        ]
        if masks:
            colliding = materialize(colliding)
            members = colliding.filter(is_oversized)
        member = F.struct("fingerprint", "node")
        small_buckets = colliding.filter(~is_oversized).groupBy("mask", "key")
        buckets.append(
            small_buckets.agg(F.collect_list(member).alias("members")).select("members")
        )

    def link_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield _spanning_links(batch["members"], radius)

    schema = "node bigint, least bigint"
    return map_slices(
        union_by_name(buckets), link_batch, schema, "members", _COMPARISON_BATCH_SIZE
    )


def _split_buckets(members: DataFrame, masks: Sequence[int], radius: int) -> DataFrame:
    """Explode each member into one row per refinement of its mask, with the new bucket key."""
    families = ", ".join(
        f"{mask}L, array({', '.join(f'{finer}L' for finer in covering_masks(radius, mask))})"
        for mask in masks
    )
    finer = F.explode(F.expr(f"map({families})[mask]")).alias("mask")
    key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return members.select("fingerprint", "node", finer).withColumn("key", key)


def _spanning_links(buckets: pa.Array, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per node, to the smallest node reachable within these buckets."""
    members, offsets = flatten_values(buckets)
    simhashes = members.field("fingerprint").to_numpy().view(np.uint64)
    nodes, node_idx = np.unique(members.field("node").to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_ends = offsets[1:][offsets_to_row_indices(offsets)]
    left = np.arange(len(simhashes))
    for step in range(1, np.diff(offsets).max()):
        left = left[left + step < bucket_ends[left]]
        matched = left[
            np.bitwise_count(simhashes[left] ^ simhashes[left + step]) <= radius
        ]
        roots = _union_components(roots, node_idx[matched], node_idx[matched + step])
    has_parent = roots < np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
