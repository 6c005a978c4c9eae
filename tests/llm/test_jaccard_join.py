"""Test that the Jaccard join finds the same components as a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, lit

from loglantern.llm import jaccard_join
from loglantern.llm.batches import lengths_to_offsets
from loglantern.llm.components import connected_components
from loglantern.llm.jaccard_join import drop_near_duplicates, jaccard_components
from loglantern.llm.prefixes import assign_blocks_by_reach, build_prefix_groups
from loglantern.llm.tiles import into_tiles, shared_item_counts
from loglantern.llm.words import exact_shingle_sets, hashed_shingle_sets
from loglantern.session import create_small_df
from tests.comparison import assert_rows
from tests.llm.plain import (
    apply_random_edits,
    brute_force_jaccard_components,
    generate_text,
    get_shingles,
    find_connected_components,
)

SCHEMA = "doc_id long, text string"


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Generate near-duplicates around the similarity thresholds, texts with a shared passage, and edge cases."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "One",
        "one",
        "one two",
        "ONE\ttwo ",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["x " * 50, "x x x x x"]
    texts += [
        make_numbered_words(0, end) for end in (9, 10, 11, 12, 13, 14, 20, 22, 24, 30)
    ]
    for length in (6, 15, 31, 33, 60, 66, 125, 135, 260, 700):
        for original in (generate_text(rng, length) for _ in range(6)):
            texts += [
                original,
                apply_random_edits(rng, original, rng.randint(0, 1 + length // 25)),
            ]
    shared_passage = generate_text(rng, 80)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    texts += [
        f"{generate_text(rng, rng.randint(2, 30))} {shared_passage}" for _ in range(40)
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(80)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        f"{long_text[:90_000]} {generate_text(rng, 15_000)}",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"),
    [(3, "0.9", 8), (5, "0.8", 512), (1, "0.5", 512)],
)
def test_components_match_brute_force(spark, width, threshold, block_rows):
    docs = corpus(width)
    docs += docs[30:33]
    df = create_small_df(spark, [*docs, (None, "no id")], SCHEMA)
    name_collision_df = df.withColumns(
        dict.fromkeys(["n_shingles", "component_id", "key", "family"], lit("x"))
    )
    assert_rows(
        jaccard_components(name_collision_df, width, float(threshold), block_rows),
        brute_force_jaccard_components(docs, width, threshold),
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    docs = []
    for overlap in range(4, 404, 4):
        for start, extra in (
            (overlap * 10_000, overlap // 4),
            (overlap * 10_000 + 5000, overlap // 4 + 1),
        ):
            offset = overlap % (extra + 1)
            docs += [(start, make_numbered_words(start, start + overlap + offset))]
            docs += [
                (
                    start + 1,
                    make_numbered_words(start + offset, start + overlap + extra),
                )
            ]
    expected = brute_force_jaccard_components(docs, 1, "0.8")
    assert sum(doc_id != component for doc_id, _, component in expected) == 100
    assert_rows(
        jaccard_components(create_small_df(spark, docs, SCHEMA), 1, 0.8), expected
    )


def generate_text_variants(count: int) -> list[tuple[int, str]]:
    """Generate a text, two truncated copies, and variants with 1-6 words replaced, half of them below the threshold."""
    rng = random.Random(4)
    words = make_numbered_words(0, 150).split()
    texts = [make_numbered_words(0, end) for end in (150, 138, 128)]
    for variant_id in range(count):
        positions = rng.sample(range(150), 1 + variant_id % 6)
        texts.append(
            " ".join(
                f"own{variant_id}" if i in positions else word
                for i, word in enumerate(words)
            )
        )
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


def test_large_near_duplicate_group_has_bounded_row_replication(spark, monkeypatch):
    tile_row_counts = []

    def spy_into_tiles(df):
        tile_row_counts.append(into_tiles(df).count())
        return into_tiles(df)

    monkeypatch.setattr(jaccard_join, "into_tiles", spy_into_tiles)
    docs = generate_text_variants(600)
    assert_rows(
        jaccard_components(create_small_df(spark, docs, SCHEMA), 5, 0.8, 16),
        brute_force_jaccard_components(docs, 5, "0.8"),
    )
    assert sum(tile_row_counts) <= 5 * len(docs)


def test_prefix_filter_colocates_every_similar_pair_in_a_tile(spark):
    rng = random.Random(5)
    words = make_numbered_words(0, 16).split()
    word_sets = [set(rng.sample(words, rng.randint(1, 15))) for _ in range(150)]
    docs_df = create_small_df(
        spark,
        [(doc_id, " ".join(word_set)) for doc_id, word_set in enumerate(word_sets)],
        SCHEMA,
    )
    members_df = build_prefix_groups(docs_df, 1, Fraction(4, 5)).selectExpr(
        "*", "doc_id AS component_id", "1 AS rows"
    )
    tiles = into_tiles(assign_blocks_by_reach(members_df, 2)).groupBy(
        "family", "low_block", "high_block"
    )
    candidate_pairs = {
        pair
        for *_, ids in tiles.agg(collect_list("doc_id")).collect()
        for pair in combinations(sorted(ids), 2)
    }
    all_pairs = combinations(enumerate(word_sets), 2)
    similar_pairs = {
        (i, j)
        for (i, left), (j, right) in all_pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    text = generate_text(random.Random(1), 200)
    rows = [(3, text, 1), (3, text, 1), (5, f"{text} more", 2), (4, text, 3)]
    rows += [(6, None, 4), (7, None, 5), (None, text, 6)]
    deduplicated_df = drop_near_duplicates(
        create_small_df(spark, rows, f"{SCHEMA}, count int")
    )
    assert_rows(
        deduplicated_df.select("doc_id", "count"), [(3, 1), (6, 4), (7, 5), (None, 6)]
    )


@pytest.mark.parametrize("make_sets", [hashed_shingle_sets, exact_shingle_sets])
def test_shingle_set_sizes_and_overlaps_match_reference(make_sets):
    rng = random.Random(2)
    words = ["a", "A", "a\0", "\0a", "abcdefgh", "abcdefghi"]
    words += ["abcdefghabcdefgh", "12345678abcdefgh", "abcdefgh12345678"]
    texts = [
        rng.choice(" \n\x0b").join(rng.choices(words, k=rng.randrange(12)))
        for _ in range(200)
    ]
    actual_sets = make_sets(pa.array(texts), 3)
    reference_sets = [get_shingles(text, 3) for text in texts]
    assert list(map(len, actual_sets)) == list(map(len, reference_sets))
    overlaps = shared_item_counts(
        np.concatenate(actual_sets), lengths_to_offsets(list(map(len, actual_sets)))
    )
    assert np.array_equal(
        overlaps,
        np.triu(
            [
                [len(left & right) for right in reference_sets]
                for left in reference_sets
            ],
            1,
        ),
    )


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_df(spark, edges, "id long, other long")
    )
    assert_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )
