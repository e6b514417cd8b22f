"""Find the seeds shared by multiple documents and the first occurrence of each.

There are about as many seeds as words, and most occur once. Seeds are therefore hash-partitioned
into buckets, shuffled in packed form, and expanded to rows only if shared. Hot seeds would skew the
buckets, so their positions stay with their documents and only their aggregates are shuffled. Hot
seeds are detected by sampling, which does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    offsets_to_row_indices,
    run_bounds,
)
from reelmart.llm.joins import MAX_HOT_KEYS
from reelmart.llm.tasks import Columns, bucket_count, map_buckets, map_slices
from reelmart.scratch import keeps_only_result, materialize

# Maps a batch of texts to the hash, document id and position of each seed.
Seeder = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]

_SEEDS_SCHEMA = "seed bigint, doc_id bigint, position int"
_PACKED_TYPES = {"seed": "<i8", "doc_id": "<i8", "position": "<i4"}
_SHARED_SCHEMA = "doc_id bigint, position int, source_id bigint, source_position int, is_common boolean"
_HOT_POSITIONS_SCHEMA = (
    "doc_id bigint, places array<struct<seed: bigint, position: int>>"
)
_TOTALS_SCHEMA = (
    "seed bigint, source_id bigint, source_position int, last_id bigint, uses bigint"
)
_MATCH_COLUMNS = ["position", "source_id", "source_position", "is_common"]
_HOT_MATCHES_SCHEMA = """
    doc_id bigint,
    hot array<struct<position: int, source_id: bigint, source_position: int, is_common: boolean>>
"""

SEEDS_PER_BATCH = 1 << 17

_DRAWN_SHARE = 1 / 256
_MIN_HOT_DRAWS = 64
_SEEDS_PER_BUCKET = 1 << 19

# Each pass processes a subset of the hashes and frees its shuffle files before the next one starts.
_PASSES = 2


def shared_seeds(texts: DataFrame, seeder: Seeder) -> DataFrame:
    """Return ``(doc_id, seeds)`` listing every occurrence of seeds found in multiple documents.

    Each entry is a struct of ``_MATCH_COLUMNS``. A seed is common if it occurs three or more times.
    """
    spark = texts.sparkSession
    sample = texts.sample(_DRAWN_SHARE, seed=0)
    sampled_seeds = materialize(
        map_slices(sample, lambda batch: [seeder(batch)], _SEEDS_SCHEMA)
    )
    sample_size = sampled_seeds.count()
    is_hot = F.col("count") >= max(_MIN_HOT_DRAWS, sample_size / MAX_HOT_KEYS)
    hot_seeds = (
        sampled_seeds.groupBy("seed")
        .count()
        .filter(is_hot)
        .toArrow()["seed"]
        .combine_chunks()
    )
    hot = spark.sparkContext.broadcast(hot_seeds)
    buckets = bucket_count(
        spark, sample_size / _DRAWN_SHARE / _PASSES, _SEEDS_PER_BUCKET
    )
    pass_matches = [
        _match_regular_seeds(texts, partial(_pack_seeds, seeder, hot, buckets, i))
        for i in range(_PASSES)
    ]
    regular_matches = reduce(DataFrame.unionByName, pass_matches)
    return group_seeds_by_document(
        regular_matches,
        _match_hot_seeds(texts, seeder, hot) if len(hot_seeds) else None,
    )


def group_seeds_by_document(
    matches: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Group ``_SHARED_SCHEMA`` and any ``_HOT_MATCHES_SCHEMA`` rows into ``(doc_id, seeds)``."""
    # There is one entry per seed or pair member, so each list is bounded by its document's length.
    rows = matches.select("doc_id", F.struct(*_MATCH_COLUMNS).alias("match"))
    seeds = F.collect_list("match")
    if hot is not None:
        rows = rows.unionByName(hot, allowMissingColumns=True)
        seeds = F.concat(seeds, F.flatten(F.collect_list("hot")))
    return rows.groupBy("doc_id").agg(seeds.alias("seeds"))


@keeps_only_result
def _match_regular_seeds(
    texts: DataFrame, pack: Callable[[pa.RecordBatch], Iterator[Columns]]
) -> DataFrame:
    packed = map_slices(
        texts, pack, "bucket int, seed binary, doc_id binary, position binary"
    )
    return map_buckets(packed, _match_bucket, _SHARED_SCHEMA)


def _match_hot_seeds(texts: DataFrame, seeder: Seeder, hot: Broadcast) -> DataFrame:
    """Match hot seeds to their first occurrences, as one ``_HOT_MATCHES_SCHEMA`` row per document.

    The broadcast totals have at most ``MAX_HOT_KEYS`` rows.
    """
    positions = materialize(
        map_slices(
            texts, partial(_extract_hot_positions, seeder, hot), _HOT_POSITIONS_SCHEMA
        )
    )
    totals = (
        map_slices(positions, _hot_totals, _TOTALS_SCHEMA, "places", SEEDS_PER_BATCH)
        .groupBy("seed")
        .agg(
            F.min(F.struct("source_id", "source_position")).alias("first"),
            F.max("last_id").alias("last_id"),
            (F.sum("uses") > 2).alias("is_common"),
        )
        .filter("first.source_id < last_id")
        .select("seed", "first.*", "is_common")
    )
    firsts = texts.sparkSession.sparkContext.broadcast(totals.toArrow())
    return map_slices(
        positions,
        partial(_match_hot_batch, firsts),
        _HOT_MATCHES_SCHEMA,
        "places",
        SEEDS_PER_BATCH,
    )


def _extract_hot_positions(
    seeder: Seeder, hot: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    seed, doc_id, position = seeder(batch)
    is_hot = _is_in(seed, hot.value)
    yield _nest_by_document(
        doc_id[is_hot], seed=seed[is_hot], position=position[is_hot]
    )


def _hot_totals(batch: pa.RecordBatch) -> Iterator[Columns]:
    seeds = _flatten_hot_positions(batch)
    order = np.argsort(seeds[0])
    yield _aggregate_seeds(*(column[order] for column in seeds))


def _match_hot_batch(firsts: Broadcast, batch: pa.RecordBatch) -> Iterator[Columns]:
    seed, doc_id, position = _flatten_hot_positions(batch)
    indices = pc.index_in(pa.array(seed), firsts.value["seed"].combine_chunks())
    is_shared = np.asarray(indices.is_valid())
    matches = firsts.value.take(indices.drop_null())
    sources = {name: matches[name].combine_chunks() for name in _MATCH_COLUMNS[1:]}
    yield _nest_by_document(doc_id[is_shared], position=position[is_shared], **sources)


def _nest_by_document(doc_id: np.ndarray, **fields: np.ndarray | pa.Array) -> Columns:
    """Collect ``fields`` into a list of structs per document, whose rows must be contiguous."""
    bounds = run_bounds(doc_id)
    entries = pa.StructArray.from_arrays([*fields.values()], [*fields])
    return doc_id[bounds[:-1]], list_array(entries, bounds)


def _flatten_hot_positions(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a ``_HOT_POSITIONS_SCHEMA`` batch into ``_SEEDS_SCHEMA`` columns."""
    occurrences, offsets = flatten_values(batch["places"])
    seed, position = map(np.asarray, occurrences.flatten())
    return seed, batch["doc_id"].to_numpy()[offsets_to_row_indices(offsets)], position


def _pack_seeds(
    seeder: Seeder, hot: Broadcast, buckets: int, turn: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    seeds = seeder(batch)
    indices = np.flatnonzero(seeds[0] % _PASSES == turn)
    indices = indices[~_is_in(seeds[0][indices], hot.value)]
    bucket = (seeds[0][indices] // _PASSES % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    indices, bucket = indices[order], bucket[order]
    bounds = run_bounds(bucket)
    columns = (
        column[indices].astype(dtype)
        for column, dtype in zip(seeds, _PACKED_TYPES.values())
    )
    yield bucket[bounds[:-1]], *(binary_array(column, bounds) for column in columns)


def _match_bucket(packed: pa.RecordBatch) -> Iterator[Columns]:
    seeds = [
        flatten_bytes(packed[name])[0].view(dtype)
        for name, dtype in _PACKED_TYPES.items()
    ]
    order = _duplicate_seed_indices(seeds[0])
    if not len(order):
        return
    seed, doc_id, position = (column[order] for column in seeds)
    _, source_id, source_position, last_id, counts = _aggregate_seeds(
        seed, doc_id, position
    )
    seed_idx = np.repeat(np.arange(len(counts)), counts)
    aggregates = (source_id, source_position, counts > 2)
    shared = np.flatnonzero((source_id < last_id)[seed_idx])
    # Restore the input order so each document's rows are contiguous and compress well.
    shared = shared[np.argsort(order[shared])]
    yield doc_id[shared], position[shared], *(
        column[seed_idx[shared]] for column in aggregates
    )


def _duplicate_seed_indices(seeds: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that occur more than once, sorted by seed."""
    order = np.argsort(seeds)
    is_duplicate = np.zeros(len(seeds) + 1, bool)
    is_duplicate[1:-1] = np.diff(seeds[order]) == 0
    return order[is_duplicate[:-1] | is_duplicate[1:]]


def _aggregate_seeds(
    seed: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> Columns:
    """Aggregate occurrences, which must be sorted by seed, into ``_TOTALS_SCHEMA`` columns."""
    bounds = run_bounds(seed)
    starts, counts = bounds[:-1], np.diff(bounds)
    source_id = np.minimum.reduceat(doc_id, starts)
    last_id = np.maximum.reduceat(doc_id, starts)
    source_positions = np.where(
        doc_id == np.repeat(source_id, counts), position, position.max()
    )
    return (
        seed[starts],
        source_id,
        np.minimum.reduceat(source_positions, starts),
        last_id,
        counts,
    )


def _is_in(seeds: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(seeds), value_set).to_numpy(zero_copy_only=False)
