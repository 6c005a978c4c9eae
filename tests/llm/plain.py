"""Synthetic text generators and naive reference implementations of several operators."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words."""
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        if words
        else set()
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_components(
    docs: list[tuple[int, str | None]], shingle_size: int, threshold: str
) -> list[tuple[int, int, int]]:
    """Return each document's id, shingle count and component id, using all-pairs Jaccard similarity."""
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in docs}
    min_similarity = Fraction(threshold)

    def is_similar(left: set, right: set) -> bool:
        return (
            not left.isdisjoint(right)
            and Fraction(len(left & right), len(left | right)) >= min_similarity
        )

    components = find_connected_components(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ),
    )
    return [(doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id, _ in docs]
