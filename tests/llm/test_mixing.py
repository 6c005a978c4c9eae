"""Tests for source quotas, token flow between patterns and sources, and document sampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit

from loglantern.llm.flow import (
    STEPS_PER_EPOCH,
    allocate_capped_quotas,
    solve_token_flow,
)
from loglantern.llm.mixing import mix_sources, round_robin_weights
from loglantern.session import create_small_df
from tests.comparison import assert_rows, collect_sorted_rows

SCHEMA = "doc_id long, sources array<string>, size long"


def test_quota_above_cap_is_redistributed():
    caps = {
        "a": Fraction(30),
        "b": Fraction(300),
        "c": Fraction(3000),
        "unweighted": Fraction(90),
    }
    quotas = allocate_capped_quotas(Fraction(1000), {"a": 5, "b": 2, "c": 1}, caps)
    assert quotas == {"a": 30, "b": 300, "c": 670, "unweighted": 0}


@pytest.mark.parametrize("seed", range(40))
def test_token_flow_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    subsets = [subset for size in (1, 2, 3) for subset in combinations("abc", size)]
    sizes = {pattern: rng.randint(0, 3) for pattern in rng.sample(subsets, 4)}
    quotas = {source: rng.randint(0, 6) for source in "abc"}

    def is_feasible(allocation: dict) -> bool:
        subset_totals = (
            sum(n for pattern, n in allocation.items() if set(pattern) <= set(subset))
            for subset in subsets
        )
        return all(
            tokens <= sum(map(quotas.get, subset))
            for tokens, subset in zip(subset_totals, subsets)
        )

    def score_allocation(allocation: dict) -> tuple[int, int]:
        cost = sum(
            i * STEPS_PER_EPOCH // sizes[pattern]
            for pattern, n in allocation.items()
            for i in range(n)
        )
        return sum(allocation.values()), -cost

    flow = solve_token_flow(sizes, quotas, max_epochs=2)
    assert all(sum(flow[source].values()) <= quotas[source] for source in quotas)
    assert all(
        source in pattern and n >= 0
        for source in flow
        for pattern, n in flow[source].items()
    )
    all_allocations = (
        dict(zip(sizes, counts))
        for counts in product(*(range(2 * size + 1) for size in sizes.values()))
    )
    allocation = {
        pattern: sum(flow[source][pattern] for source in pattern) for pattern in sizes
    }
    assert score_allocation(allocation) == max(
        map(score_allocation, filter(is_feasible, all_allocations))
    )


def test_overlapping_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    patterns = [
        ["web"],
        ["web"],
        ["web"],
        ["web", "code"],
        ["code", "web", "web"],
        ["code", None],
        [None],
    ]
    rows = [
        (doc_id, rng.choice(patterns), rng.randint(1, 20)) for doc_id in range(1500)
    ]
    docs_df = create_small_df(spark, rows, SCHEMA)
    mix_args = col("sources"), col("size"), {"web": 1, "code": 2, None: 2}
    mix = mix_sources(docs_df, *mix_args)

    tokens_by_source, copy_counts = Counter(), {}
    for _, sources, size, drawn_for in (
        sampled_rows := collect_sorted_rows(mix.documents)
    ):
        assert set(drawn_for) <= set(sources)
        copy_counts.setdefault(frozenset(sources), set()).add(len(drawn_for))
        for source in drawn_for:
            tokens_by_source[source] += size
    total = sum(size for *_, size in rows)
    assert tokens_by_source == pytest.approx(
        {"web": total / 5, "code": total * 2 / 5, None: total * 2 / 5}, abs=40
    )
    assert all(
        max(counts) - min(counts) <= 1 and max(counts) <= 3
        for counts in copy_counts.values()
    )
    assert (
        collect_sorted_rows(mix_sources(docs_df.repartition(3), *mix_args).documents)
        == sampled_rows
    )
    assert (
        collect_sorted_rows(mix_sources(docs_df, *mix_args, seed=2).documents)
        != sampled_rows
    )


def test_mix_handles_edge_case_rows_and_capped_source(spark):
    included_rows = [(1, ["a"], 5), (1, ["a"], 5), (None, ["a"], 10)]
    excluded_rows = [
        (2, ["a"], None),
        (3, ["a"], 0),
        (4, None, 9),
        (5, [], 9),
        (6, ["b"], 0),
        (7, ["c"], 10**12),
    ]
    docs_df = create_small_df(spark, included_rows + excluded_rows, SCHEMA).withColumns(
        dict.fromkeys(["drawn_for", "pattern"], lit(1))
    )
    mix = mix_sources(
        docs_df, col("sources"), col("size"), round_robin_weights([1, 1, 0])
    )
    assert_rows(
        mix.sources, [("a", 20, 60.0, 60), ("b", 0, 0.0, 0), ("c", 10**12, 0.0, 0)]
    )
    assert_rows(mix.repeated(), [(*row, 1) for row in included_rows] * 3)
