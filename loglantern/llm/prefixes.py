"""Prefix filtering for the Jaccard join, used when many sets share the same subsets.

Items are sorted globally by ascending frequency. The overlap of two sets is bounded by the number of items each has
from their first common item onwards. Each set is therefore indexed only by its prefix items, and each entry records
its ``reach``: the largest set size that the remaining items could still match (Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection"). In a variant of a frequent text, the rare edited items sort first and
reduce its reach before any frequent item is indexed. Results are exact for any ordering; a good ordering only
shortens the posting lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    pmod,
    struct,
    when,
    xxhash64,
)

from loglantern.llm.batches import (
    arrow_schema,
    flatten,
    unflatten,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slice_batches,
)
from loglantern.llm.words import hashed_shingle_sets
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize

# Items are hashed into a fixed number of counters, so memory use is independent of the number of texts. The
# counters are split into stripes that tasks aggregate separately.
NUM_COUNTERS = 2**20
_NUM_STRIPES = 256

# A *host* entry can match a set of its own size. In a matching pair, the smaller set is a host for the first common item.
_IS_HOST = "reach >= size"


def _counter_indices(items: np.ndarray) -> np.ndarray:
    return (splitmix64(items) % np.uint64(NUM_COUNTERS)).astype(np.int64)


def _item_counts(texts: DataFrame, width: int) -> np.ndarray:
    """Return the total document frequency of the items hashed to each counter."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in slice_batches(batches, "text"):
            np.add.at(
                counts,
                _counter_indices(
                    np.concatenate(hashed_shingle_sets(batch["text"], width))
                ),
                1,
            )
        offsets = np.arange(0, NUM_COUNTERS + 1, NUM_COUNTERS // _NUM_STRIPES)
        yield pa.record_batch(
            {"stripe": np.arange(_NUM_STRIPES), "holders": unflatten(counts, offsets)}
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        total = (
            flatten(partial_counts["holders"])[0]
            .reshape(len(partial_counts), -1)
            .sum(axis=0)
        )
        return pa.table({"stripe": partial_counts["stripe"][:1], "holders": [total]})

    ddl = "stripe long, holders array<long>"
    totals = (
        texts.select("text")
        .mapInArrow(count_partition, ddl)
        .groupBy("stripe")
        .applyInArrow(merge_counts, ddl)
    )
    return flatten(totals.toArrow().sort_by("stripe")["holders"])[0]


def _prefix_entries(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build inverted index entries for the rarest items of each set.

    ``centrality`` increases with the cosine similarity between the set and the sum of all sets.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_item_counts(texts, width))
    numerator = threshold.numerator
    denominator = threshold.denominator

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = hashed_shingle_sets(batch["text"], width)
            items, sizes = np.concatenate(sets), np.array(
                [len(items) for items in sets]
            )
            doc_freqs = counts.value[_counter_indices(items)]
            set_ids = np.repeat(np.arange(len(sets)), sizes)
            weights = np.bincount(set_ids, doc_freqs, len(sets))
            offsets = lengths_to_offsets(sizes)
            prefix_indices = concat_ranges(
                offsets[:-1],
                np.minimum(sizes * (denominator - numerator) // denominator + 1, sizes),
            )
            keys = items[np.lexsort((items, doc_freqs, set_ids))[prefix_indices]].view(
                np.int64
            )
            row_indices = set_ids[prefix_indices]
            max_match_sizes = (offsets[row_indices + 1] - prefix_indices) * (
                numerator + denominator
            ) // numerator - sizes[row_indices]
            columns = [
                keys,
                batch["doc_id"].to_numpy()[row_indices],
                sizes[row_indices],
                max_match_sizes,
                weights[row_indices] / np.sqrt(sizes[row_indices]),
            ]
            yield pa.record_batch(columns, schema=schema)

    ddl = "key long, doc_id long, size long, reach long, centrality double"
    schema = arrow_schema(ddl)
    return texts.select("doc_id", "text").mapInArrow(index_partition, ddl)


def build_prefix_groups(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return candidate groups as rows of ``family``, ``doc_id``, ``size`` and ``reach``.

    Every matching pair shares a group in which each text's size is at most the other's reach. A group merges the
    posting lists that have the same highest-centrality host, whose ``doc_id`` becomes the group ID, ``family``.
    """
    entries = materialize(_prefix_entries(texts, width, threshold), "prefix-entries")
    is_host = expr(_IS_HOST)
    posting_stats = entries.groupBy("key").agg(
        count("*").alias("entries"),
        F.min(when(is_host, col("size"))).alias("smallest"),
        F.max(when(is_host, struct("centrality", "doc_id")))["doc_id"].alias("family"),
    )
    posting_stats = materialize(
        posting_stats.filter("entries > 1 AND family IS NOT NULL").drop("entries"),
        "prefix-lists",
    )
    candidates = (
        Lookup(posting_stats, ("key",))
        .attach(entries, "inner")
        .filter("reach >= smallest")
    )
    return candidates.groupBy("family", "doc_id", "size").agg(
        F.max("reach").alias("reach")
    )


def assign_blocks_by_reach(members: DataFrame, block_rows: int) -> DataFrame:
    """Split the groups from :func:`build_prefix_groups` into blocks, assigning ``block`` and its ``partners``.

    ``rows`` sums to about ``block_rows`` per block. Hosts are separated from non-hosts, and each group's largest
    ``component_id`` from the rest, before splitting in order of set size. Two blocks are partners if each one's
    minimum size is at most the other's maximum reach and they are not both in the largest component. Blocks without
    partners are dropped.
    """
    weight = F.sum("rows").alias("weight")
    size_keys = ("family", "kind", "size")
    largest_component = F.max(struct("weight", "component_id"))["component_id"].alias(
        "heaviest"
    )
    main_components = (
        members.groupBy("family", "component_id")
        .agg(weight)
        .groupBy("family")
        .agg(largest_component)
    )
    classified = (
        Lookup(materialize(main_components, "main-components"), ("family",))
        .attach(members, "inner")
        .withColumn("in_main", col("component_id") == col("heaviest"))
        .withColumn("kind", 2 * col("in_main").cast("int") + expr(_IS_HOST).cast("int"))
    )
    start = F.sum("weight").over(
        Window.partitionBy("family", "kind").orderBy("size")
    ) - col("weight")
    sizes = materialize(
        classified.groupBy(*size_keys).agg(weight).withColumn("start", start),
        "family-sizes",
    )
    position = col("start") + pmod(xxhash64("family", "doc_id"), col("weight"))
    block = 4 * floor(position / block_rows) + col("kind")
    assignments = (
        Lookup(sizes, size_keys).attach(classified, "inner").withColumn("block", block)
    )

    blocks = assignments.groupBy("family", "block", "in_main").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    partner_blocks = blocks.toDF(
        "family", "partner", "partner_in_main", "partner_size", "partner_reach"
    )
    partners = (
        blocks.join(partner_blocks, "family")
        .filter(
            "size <= partner_reach AND partner_size <= reach AND NOT (in_main AND partner_in_main)"
        )
        .groupBy("family", "block")
        .agg(collect_list("partner").alias("partners"))
    )
    paired = Lookup(
        materialize(partners, "block-partners"), ("family", "block")
    ).attach(assignments, "inner")
    return paired.select("family", "doc_id", "block", "partners")
