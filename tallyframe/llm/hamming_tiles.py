"""Assign 64-bit fingerprints to bounded-size tiles so that any pair within a Hamming radius shares a tile.

If the bits are split into ``radius + k`` bands, two fingerprints within the radius match on at least ``k`` whole
bands, so each combination of ``k`` bands defines one hash table. Most buckets are used directly as tiles. An oversized
bucket, such as one caused by a large cluster of near-duplicates, is split recursively on the bits that still vary
within it. Only when further splitting is ineffective is a bucket divided into slices, with one tile per slice pair.
"""

from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import to_list_array
from tallyframe.operators.joins import lookup_join
from tallyframe.sources.folders import stored

TILE_ROWS = 8192

_TARGET_BUCKET_ROWS = 512


def assign_tiles(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Map distinct fingerprints to (``tile``, ``fingerprint``) rows. ``tile_rows`` is a soft limit on tile size."""
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in table_masks(fingerprints.count(), radius)
        )
    )
    entries = _split_buckets(fingerprints.withColumn("bucket", F.lit(0)), masks)
    tile_dfs = []
    while True:
        bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("fact_rows"))
        oversized = stored(
            bucket_sizes.filter(F.col("fact_rows") > tile_rows), "crowded-buckets"
        )
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, tile_dfs, entries.toDF("tile", "fingerprint")
            )
        tile_dfs.append(
            lookup_join(
                entries, oversized, ["bucket"], "left_anti", key_sizes=oversized
            )
        )
        to_split = lookup_join(
            entries,
            _plan_bucket_splits(entries, oversized, radius),
            ["bucket"],
            key_sizes=oversized,
        )
        tile_dfs.append(
            _tile_slice_pairs(to_split.filter(F.size("masks") == 0), tile_rows // 2)
        )
        entries = stored(_split_buckets(to_split, F.col("masks")), "divided-buckets")


def table_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return a signed key bitmask per first-level table. More fingerprints need longer keys, and so more tables."""
    valid_ks = (
        k
        for k in range(1, 4)
        if num_fingerprints <= _TARGET_BUCKET_ROWS * 2 ** (64 * k / (radius + k))
    )
    bands_per_key = next(valid_ks, 4)
    boundaries = [
        64 * i // (radius + bands_per_key) for i in range(radius + bands_per_key + 1)
    ]
    band_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return [
        (sum(key_bands) + 2**63) % 2**64 - 2**63
        for key_bands in combinations(band_masks, bands_per_key)
    ]


def _split_buckets(entries: DataFrame, masks: Column) -> DataFrame:
    key = F.xxhash64("bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return entries.withColumn("mask", F.explode(masks)).select(
        key.alias("bucket"), "fingerprint"
    )


def _plan_bucket_splits(
    entries: DataFrame, oversized: DataFrame, radius: int
) -> DataFrame:
    """Compute ``radius + 1`` disjoint ``masks`` per oversized bucket, or none unless they should halve its pairs."""

    @F.arrow_udf("array<long>")
    def build_split_masks(bit_frequencies: pa.Array) -> pa.Array:
        bit_probs = bit_frequencies.flatten().to_numpy().reshape(-1, 64)
        match_probs = bit_probs**2 + (1 - bit_probs) ** 2
        buckets = np.arange(len(bit_probs))
        masks = np.zeros((len(bit_probs), radius + 1), np.int64)
        collision_probs = np.ones((len(bit_probs), radius + 1))
        for bits in np.argsort(match_probs, axis=1, kind="stable").T:
            least_selective = collision_probs.argmax(axis=1)
            masks[buckets, least_selective] |= 1 << bits
            collision_probs[buckets, least_selective] *= match_probs[buckets, bits]
        should_split = collision_probs.sum(axis=1) < 0.5
        return to_list_array(masks[should_split].ravel(), should_split * (radius + 1))

    bit_frequencies = F.array(
        *(F.avg(F.getbit("fingerprint", F.lit(bit))) for bit in range(64))
    )
    buckets = lookup_join(entries, oversized, ["bucket"], key_sizes=oversized).groupBy(
        "bucket", "fact_rows"
    )
    return stored(
        buckets.agg(build_split_masks(bit_frequencies).alias("masks")),
        "bucket-divisions",
    )


def _tile_slice_pairs(entries: DataFrame, slice_rows: int) -> DataFrame:
    num_slices = F.ceil(F.col("fact_rows") / slice_rows)
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    other = F.col("other")
    paired = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_slices - 1))
    ).filter(other != slice_id)
    return paired.select(
        F.xxhash64("bucket", F.least(slice_id, other), F.greatest(slice_id, other)),
        "fingerprint",
    )
