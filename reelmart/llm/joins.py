"""Joins for a job's largest tables, which should be shuffled at most once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.documents import ID_HEADROOM
from reelmart.operators.skew import prepare_lookup
from reelmart.scratch import materialize

# A hot key accounts for at least one in this many sampled rows, which bounds the broadcast size.
MAX_HOT_KEYS = 1 << 18

# A key is hot at roughly 500 rows or more, unless the table is so large that such keys are common.
_DRAWN_SHARE = 1 / 64
_MIN_HOT_DRAWS = 8


def with_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add exact per-key aggregates to each row of a materialized DataFrame. Keys must be non-null.

    When most keys are rare, aggregating and joining back would shuffle the table three times.
    Instead, non-skewed keys go through a single window, while hot keys are aggregated map-side and
    get their totals through a broadcast join. Hot keys are detected from a sample, which does not
    affect the result.
    """
    hot_threshold = max(_MIN_HOT_DRAWS, df.count() * _DRAWN_SHARE / MAX_HOT_KEYS)
    sample_counts = df.select(key).sample(_DRAWN_SHARE, seed=0).groupBy(key).count()
    hot_keys = sample_counts.filter(F.col("count") >= hot_threshold).select(key)
    hot_aggregates = materialize(
        df.join(F.broadcast(hot_keys), key, "left_semi")
        .groupBy(key)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    non_skewed = df.join(F.broadcast(hot_aggregates), key, "left_anti").withColumns(
        window_exprs
    )
    return non_skewed.unionByName(df.join(F.broadcast(hot_aggregates), key))


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    key: str = "doc_id",
    keep_others: bool = False,
) -> DataFrame:
    """Join documents to findings, which must have at most one row per id and be cheap to recompute.

    If the ids in ``findings`` fit in a broadcast, only the matching documents are shuffled. With
    ``keep_others``, unmatched documents are kept with nulls, as in a left join.
    """
    ids, can_broadcast = prepare_lookup(materialize(findings.select(key)), ID_HEADROOM)
    # Force a sort-merge join: findings are nested lists, whose stored size poorly predicts memory use.
    findings = findings.hint("merge")
    if not can_broadcast:
        return documents.join(findings, key, "left" if keep_others else "inner")
    matched = documents.join(F.broadcast(ids), key, "left_semi").join(findings, key)
    if not keep_others:
        return matched
    unmatched = documents.join(F.broadcast(ids), key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
