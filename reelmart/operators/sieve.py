"""Bloom filtering to find possible join matches in a large table without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import bit_mask
from reelmart.scratch import materialize

_KEYS_PER_WORD = 8

# Caps the broadcast size. The false positive rate rises once the keys exceed this capacity.
_MAX_WORDS = 1 << 21


def sift(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized ``lookup_df`` and rows that cannot.

    The lookup keys are broadcast as a Bloom filter, where each sets three bits of one 64-bit word.
    """
    dtypes = dict(df.dtypes)
    num_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in join_keys))
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words)).alias("_word")
    bit_masks = (bit_mask(F.shiftright(key_hash, shift)) for shift in (0, 6, 12))
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = materialize(
        lookup_df.groupBy(word_index).agg(F.bit_or(key_mask).alias("_bits"))
    )
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.select(df.columns), unmatched.select(df.columns)
