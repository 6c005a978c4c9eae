"""Shared fixtures for the BPE vocabulary and the reference tiktoken encoding."""

import base64
from pathlib import Path

import pytest
import tiktoken

from loglantern.llm import tables

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return tables.ranks_path()


@pytest.fixture(scope="session")
def library_encoding(ranks_path) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "tests", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
