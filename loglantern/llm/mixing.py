"""Mix sources to target weights when a document may belong to multiple sources.

Spark sums the tokens for each membership pattern, which is the set of sources that a document belongs to. A min-cost
flow over these totals allocates each pattern's tokens to its sources (see ``flow``). A pattern's documents are
logically ordered by a seeded hash, repeated once per epoch, and the sources are assigned consecutive ranges of that
sequence. Only the range boundaries are computed, so documents are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from loglantern.functions.arrays import bind
from loglantern.llm.flow import allocate_capped_quotas, solve_token_flow
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize
from loglantern.session import create_small_df

MAX_EPOCHS = 3
SEED = 1

Weights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)

_SOURCE_RANGES_TYPE = "array<struct<number: int, source: string, until: struct<epoch: long, bucket: long, draw: long>>>"


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``documents`` has the input rows and columns plus ``drawn_for``: the source each copy of the document is
    assigned to, empty if it is not sampled. ``sources`` has each ``source`` with its ``source_size``, its ``target``
    and the tokens ``routed`` to it, which are below target only if sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame

    def repeated(self) -> DataFrame:
        """Return the mixed corpus, with the input columns and one row per sampled copy of each document."""
        exploded = explode(array_repeat(lit(0), F.size("drawn_for")))
        return self.documents.withColumn("drawn_for", exploded).drop("drawn_for")


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources, which are ordered by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> MixResult:
    """Compute how many times to sample each document so that each source gets its weighted share of the budget.

    ``sources`` is an array of the sources that a document belongs to, and ``size`` is its token count. The budget
    is ``budget_share`` times the total token count. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed. No document is sampled more than ``max_epochs`` times, sample counts within a
    pattern differ by at most one, and each range boundary is off by at most half a document. ``weights`` maps sources
    to weights, or is a callable that builds that mapping from the sorted sources; a source without a weight gets no
    tokens.

    Sampling depends only on ``doc_id``, sizes and ``seed``. Rows with the same ``doc_id``, including null, are
    sampled together. Null is treated as a regular source. Rows with no sources, or with a null or non-positive size,
    are never sampled. An existing ``drawn_for`` column is overwritten, and empty input produces empty output. One
    row of totals per pattern is collected to the driver.
    """
    spark = docs.sparkSession
    pattern = to_json(array_sort(array_distinct(sources.cast("array<string>"))))
    doc_hash = xxhash64(lit(seed), "doc_id")
    hashed_docs = docs.select(
        pattern.alias("pattern"),
        doc_hash.alias("draw"),
        size.cast("long").alias("size"),
    )
    hashed_docs = (
        materialize(hashed_docs, "draws")
        .withColumn("size", greatest("size", lit(0)))
        .filter("pattern != '[]'")
    )
    totals = sorted(
        hashed_docs.groupBy("pattern").agg(F.sum("size"), count("*")).collect()
    )
    pattern_sizes = {
        tuple(json.loads(pattern_json)): tokens for pattern_json, tokens, _ in totals
    }

    source_sizes: dict[str | None, int] = {}
    for members, tokens in pattern_sizes.items():
        source_sizes |= {
            source: source_sizes.get(source, 0) + tokens for source in members
        }
    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(source_names) if callable(weights) else weights
    if min([budget_share, max_epochs - 1, *weights.values()]) < 0:
        raise ValueError(
            "Weights and the budget cannot be negative, and there must be an epoch"
        )
    caps = {
        source: Fraction(max_epochs * source_sizes[source]) for source in source_names
    }
    targets = allocate_capped_quotas(
        Fraction(budget_share) * sum(pattern_sizes.values()), weights, caps
    )
    flow = solve_token_flow(
        pattern_sizes,
        {source: round(targets[source]) for source in source_names},
        max_epochs,
    )

    range_ends = []
    for (pattern_json, tokens, doc_count), members in zip(totals, pattern_sizes):
        end_offsets = accumulate(flow[source].get(members, 0) for source in members)
        for range_idx, (source, end) in enumerate(zip(members, end_offsets)):
            range_ends.append(
                (
                    pattern_json,
                    math.isqrt(doc_count),
                    range_idx,
                    source,
                    *divmod(end, max(tokens, 1)),
                )
            )
    range_ends = create_small_df(
        spark,
        range_ends,
        "pattern string, buckets long, number int, source string, epoch long, offset long",
    )
    plans = Lookup(
        materialize(_compute_source_ranges(hashed_docs, range_ends), "mix-plan"),
        ("_mix_pattern",),
    )

    def assign_sources(source_ranges: Column) -> Column:
        def find_containing_range(epoch: Column) -> Column:
            bucket = pmod(doc_hash, col("_mix_buckets"))
            position = struct(
                epoch.cast("long").alias("epoch"),
                bucket.alias("bucket"),
                doc_hash.alias("draw"),
            )
            return F.slice(
                F.filter(
                    source_ranges, lambda source_range: position < source_range["until"]
                ),
                1,
                1,
            )

        return flatten(
            transform(sequence(lit(0), lit(max_epochs - 1)), find_containing_range)
        )["source"]

    drawn_for = when(
        size > 0, bind(from_json("_mix_stretches", _SOURCE_RANGES_TYPE), assign_sources)
    )
    documents = (
        plans.attach(
            docs.drop(*plans.table.columns).withColumn("_mix_pattern", pattern)
        )
        .withColumn("drawn_for", coalesce(drawn_for, array()))
        .drop(*plans.table.columns)
    )
    report = [
        (name, source_sizes[name], float(targets[name]), sum(flow[name].values()))
        for name in source_names
    ]
    return MixResult(
        documents,
        create_small_df(
            spark, report, "source string, source_size long, target double, routed long"
        ),
    )


def _compute_source_ranges(hashed_docs: DataFrame, range_ends: DataFrame) -> DataFrame:
    """Compute the exclusive upper bound (epoch, bucket, draw) of each source's range within each pattern.

    A pattern with n documents has about sqrt(n) buckets. Running totals over the buckets locate the one containing
    a range boundary, and only that bucket's documents are sorted. A document belongs to the range that contains its
    midpoint.
    """

    def compute_start_offset(*partition_cols: str, order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_by)
        ) - col("size")

    bucket_counts = Lookup(
        range_ends.filter("number = 0").select("pattern", "buckets"), ("pattern",)
    )
    bucketed_docs = bucket_counts.attach(hashed_docs, "inner").withColumn(
        "bucket", pmod("draw", "buckets")
    )
    bucket_sizes = bucketed_docs.groupBy("pattern", "bucket").agg(
        F.sum("size").alias("size")
    )
    offset_in_bucket = col("offset") - col("start")
    boundary_buckets = (
        bucket_sizes.withColumn(
            "start", compute_start_offset("pattern", order_by="bucket")
        )
        .join(range_ends, "pattern")
        .filter((offset_in_bucket >= 0) & (offset_in_bucket < col("size")))
        .select(
            "pattern",
            "bucket",
            "buckets",
            "number",
            "source",
            "epoch",
            offset_in_bucket.alias("rest"),
        )
    )
    boundary_buckets = materialize(boundary_buckets, "last-buckets")

    boundary_lookup = Lookup(
        boundary_buckets.select("pattern", "bucket"), ("pattern", "bucket")
    )
    sizes_by_hash = (
        boundary_lookup.attach(bucketed_docs, "left_semi")
        .groupBy("pattern", "bucket", "draw")
        .agg(F.sum("size").alias("size"))
    )
    midpoints = sizes_by_hash.withColumn(
        "middle",
        compute_start_offset("pattern", "bucket", order_by="draw") + col("size") / 2,
    )
    cutoff_hash = coalesce(
        F.min(when(col("middle") >= col("rest"), col("draw"))), lit(2**63 - 1)
    )
    upper_bounds = (
        midpoints.join(boundary_buckets, ["pattern", "bucket"])
        .groupBy("pattern", "bucket", "buckets", "number", "source", "epoch")
        .agg(cutoff_hash.alias("draw"))
    )
    source_range = struct(
        "number", "source", struct("epoch", "bucket", "draw").alias("until")
    )
    return upper_bounds.groupBy(
        col("pattern").alias("_mix_pattern"), col("buckets").alias("_mix_buckets")
    ).agg(to_json(sort_array(collect_list(source_range))).alias("_mix_stretches"))
