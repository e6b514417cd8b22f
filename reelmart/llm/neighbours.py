"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Distinct vectors are ordered along each curve with a range-partitioned sort and split into
equal-sized blocks. Each query searches a window of blocks around its own position, and candidates
from all curves are merged by exact cosine similarity. The window width is calibrated by running a
brute-force search for a sample of the queries and choosing a width that meets the target recall.
Clustered vectors get narrow windows. Vectors with no structure need wide ones, which makes the
search about as expensive as brute force.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import flatten_values, offsets_to_row_indices, run_bounds
from reelmart.llm.documents import deduplicate_by_id
from reelmart.llm.hilbert import Curves, fit_curves
from reelmart.llm.tasks import Columns, map_batches, map_slices
from reelmart.operators.numbering import number_stored_rows, rank_rows, get_top_k_rows
from reelmart.operators.skew import join_lookup
from reelmart.scratch import keeps_only_result, materialize
from reelmart.session import create_local_df

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_CANDIDATES_SCHEMA = "asker bigint, point bigint, vec_id bigint, score double"
_PRODUCTS_AT_ONCE = 1 << 20

# A task holds one block in memory: at most 32 MB of doubles, unless the minimum block is larger.
MAX_BLOCK_VALUES = 1 << 22


class SearchConfig(NamedTuple):
    """Search parameters. ``sample_size`` caps the rows used to fit curves and calibrate windows.

    ``block_size`` is the minimum number of vectors per block.
    """

    recall: float = 0.98
    curves: int = 8
    dimensions: int = 6
    block_size: int = 1024
    sample_size: int = 512

    def block_size_for(self, reach: int, dim: int) -> int:
        """Scale the block size with ``reach``, as a query is shuffled once per block searched."""
        return max(self.block_size, min(reach // 2, MAX_BLOCK_VALUES // dim))


@keeps_only_result
def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query as ``NEIGHBOURS_SCHEMA`` rows.

    Both inputs have columns ``(vec_id, embedding)``. A query never matches the row with its own id.
    Scores are double-precision cosine similarities, with ties broken by the smaller id.

    Vectors are dropped if they are null or zero, contain a null or non-finite value, or differ from
    the corpus's most common dimension. Null and duplicate ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored.
    """
    queries, corpus = _filter_valid_vectors(queries), _filter_valid_vectors(corpus)
    dim = corpus.agg(F.mode(F.size("embedding"), True)).first()[0]
    queries, corpus = (
        df.filter(F.size("embedding") == dim) for df in (queries, corpus)
    )
    # Fetch one extra neighbour, since the results may include the query's own row.
    n_candidates = k + 1
    points = materialize(_build_points(queries, corpus, n_candidates))
    hash_ordered = points.orderBy(F.xxhash64("embedding"))
    query_sample = hash_ordered.filter("asks").limit(search.sample_size).toArrow()
    if not query_sample.num_rows:
        return create_local_df(corpus.sparkSession, [], NEIGHBOURS_SCHEMA)
    sample = (
        hash_ordered.limit(search.sample_size).toArrow()["embedding"].combine_chunks()
    )
    ranks = _rank_on_curves(
        points, fit_curves(_to_unit_vectors(sample), search.curves, search.dimensions)
    )
    reach = _needed_reach(
        _exact_neighbours(query_sample, points, n_candidates), ranks, search.recall
    )
    block_size = search.block_size_for(reach, dim)
    candidates = _search_windows(
        points, ranks, max(reach, n_candidates), block_size, n_candidates
    )
    query_points = points.filter("asks").select(
        "embedding", F.col("point").alias("asker")
    )
    candidates_by_vector = query_points.join(candidates, "asker")
    neighbours = (
        join_lookup(
            queries.toDF("query_id", "embedding"), candidates_by_vector, "embedding"
        )
        .select("query_id", F.inline("nearest"))
        .filter("query_id != vec_id")
    )
    ranked = get_top_k_rows(
        neighbours, [F.desc("score"), "vec_id"], k, per=["query_id"]
    )
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return deduplicate_by_id(df, "vec_id", "embedding").filter(is_finite & is_nonzero)


def _build_points(queries: DataFrame, corpus: DataFrame, wanted: int) -> DataFrame:
    """Return ``(point, embedding, ids, asks)`` for each distinct query or corpus vector.

    ``asks`` flags query vectors. Duplicate vectors tie on score, so only the ``wanted`` smallest
    ids of each vector can appear in the results.
    """
    top_rows = get_top_k_rows(corpus, ["vec_id"], wanted, per=["embedding"]).drop(
        "place"
    )
    ids = F.collect_list("vec_id").alias("ids")
    is_query = F.bool_or(F.isnull("vec_id")).alias("asks")
    vectors = top_rows.unionByName(
        queries.select("embedding"), allowMissingColumns=True
    )
    return number_stored_rows(
        materialize(vectors.groupBy("embedding").agg(ids, is_query)), "point"
    )


def _rank_on_curves(points: DataFrame, curves: Curves) -> DataFrame:
    """Return ``(point, curve, place)``, where ``place`` is the one-based rank along the curve."""

    def compute_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        unit_vectors = _to_unit_vectors(batch["embedding"])
        for curve in range(len(curves.shifts)):
            keys = curves.keys(unit_vectors, curve)
            yield batch["point"], np.full(len(keys), curve), keys, batch["draw"]

    # Break ties with a hash of the vector so that the order does not depend on partitioning.
    vectors = points.select("point", "embedding", F.xxhash64("embedding").alias("draw"))
    schema = "point bigint, curve int, key bigint, draw bigint"
    keyed = map_slices(vectors, compute_keys, schema, "embedding")
    return materialize(
        rank_rows(keyed, ["key", "draw"], per=["curve"]).drop("key", "draw")
    )


def _exact_neighbours(queries: pa.Table, points: DataFrame, wanted: int) -> DataFrame:
    """Find the exact nearest neighbours of a small query sample in one pass over all points."""
    queries_bc = points.sparkSession.sparkContext.broadcast(
        queries.combine_chunks().to_batches()[0]
    )

    def search_block(block: pa.RecordBatch) -> Iterator[Columns]:
        return _nearest_in_block(queries_bc.value, block, wanted)

    candidates = map_slices(points, search_block, _CANDIDATES_SCHEMA, "embedding")
    return get_top_k_rows(
        candidates, [F.desc("score"), "vec_id"], wanted, per=["asker"]
    )


def _needed_reach(neighbours: DataFrame, places: DataFrame, recall: float) -> int:
    """Return the window radius, in ranks, that meets ``recall`` using each pair's best curve."""
    pairs = neighbours.filter("asker != point").select("asker", "vec_id", "point")
    endpoints = pairs.select(
        "asker", "vec_id", F.explode(F.array("asker", "point")).alias("point")
    )
    distances = (
        join_lookup(places, endpoints, "point")
        .groupBy("asker", "vec_id", "curve")
        .agg((F.max("place") - F.min("place")).alias("distance"))
        .groupBy("asker", "vec_id")
        .agg(F.min("distance"))
        .toArrow()[-1]
    )
    return int(np.quantile(distances, recall, method="higher")) if len(distances) else 0


def _search_windows(
    points: DataFrame, places: DataFrame, reach: int, block_size: int, wanted: int
) -> DataFrame:
    """Return ``(asker, nearest)``: each query's top ``(vec_id, score)`` in its window's blocks."""
    rank = F.col("place") - 1
    ranked = points.join(places, "point")
    low = F.greatest(rank - reach, F.lit(0))
    high = F.least(rank + reach, F.lit(points.count() - 1))
    blocks = F.sequence(F.floor(low / block_size), F.floor(high / block_size))
    columns = ["curve", "point", "embedding"]
    index_rows = ranked.select(
        *columns, F.floor(rank / block_size).alias("block"), "ids"
    )
    query_rows = ranked.filter("asks").select(
        *columns, F.explode(blocks).alias("block")
    )
    partitioned = (
        index_rows.unionByName(query_rows, allowMissingColumns=True)
        .repartitionByRange("curve", "block")
        .sortWithinPartitions("curve", "block", F.isnull("ids"))
    )
    candidates = map_batches(
        partitioned, partial(_search_blocks, wanted), _CANDIDATES_SCHEMA
    )
    deduplicated = candidates.groupBy("asker", "vec_id").agg(
        F.max("score").alias("score")
    )
    return (
        get_top_k_rows(deduplicated, [F.desc("score"), "vec_id"], wanted, per=["asker"])
        .groupBy("asker")
        .agg(F.collect_list(F.struct("vec_id", "score")).alias("nearest"))
    )


def _search_blocks(wanted: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Buffer one block's points at a time, then stream its queries, which must follow them."""
    current_key, point_batches = None, []
    for batch in batches:
        curves = batch["curve"].to_numpy()
        blocks = batch["block"].to_numpy()
        is_query = np.asarray(batch["ids"].is_null())
        for start, end in pairwise(run_bounds(curves, blocks, is_query)):
            if (curves[start], blocks[start]) != current_key:
                current_key = (curves[start], blocks[start])
                point_batches = []
            if is_query[start]:
                block = pa.concat_batches(point_batches)
                yield from _nearest_in_block(batch[start:end], block, wanted)
            else:
                point_batches.append(batch[start:end])


def _nearest_in_block(
    queries: pa.RecordBatch, block: pa.RecordBatch, wanted: int
) -> Iterator[Columns]:
    """Yield each query's ``wanted`` nearest rows in a block, as ``_CANDIDATES_SCHEMA`` columns."""
    block = block.filter(pc.greater(pc.list_value_length(block["ids"]), 0))
    if not block.num_rows:
        return
    block_vectors = _to_unit_vectors(block["embedding"])
    kth = max(len(block) - wanted, 0)
    chunk_size = max(_PRODUCTS_AT_ONCE // len(block), 1)
    for chunk in (
        queries[i : i + chunk_size] for i in range(0, len(queries), chunk_size)
    ):
        estimates = _to_unit_vectors(chunk["embedding"]) @ block_vectors.T
        # Floating-point rounding in a matrix product depends on its shape, so rescore near ties.
        rows, columns = np.nonzero(
            estimates >= np.partition(estimates, kth)[:, [kth]] - 1e-12
        )
        scores = _cosine_similarities(
            chunk["embedding"], rows, block["embedding"], columns
        )
        ids, offsets = flatten_values(block["ids"].take(columns))
        pairs = offsets_to_row_indices(offsets)
        order = np.lexsort((ids.to_numpy(), -scores[pairs], rows[pairs]))
        top_k = order[
            np.arange(len(pairs)) - np.searchsorted(rows[pairs], rows[pairs]) < wanted
        ]
        pairs = pairs[top_k]
        points = chunk["point"].take(rows[pairs]), block["point"].take(columns[pairs])
        yield *points, ids.take(top_k), scores[pairs]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(
    first: pa.Array, first_rows: np.ndarray, second: pa.Array, second_rows: np.ndarray
) -> np.ndarray:
    """Compute each row pair's cosine, in chunks to bound memory when a whole block ties."""
    scores = np.empty(len(first_rows))
    chunk_size = max(_PRODUCTS_AT_ONCE // len(first[0]), 1)
    for chunk in (slice(i, i + chunk_size) for i in range(0, len(scores), chunk_size)):
        left = _to_scaled_matrix(first.take(first_rows[chunk]))
        right = _to_scaled_matrix(second.take(second_rows[chunk]))
        norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        scores[chunk] = (left * right).sum(axis=1) / norm_products
    return scores
