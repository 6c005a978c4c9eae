"""Extract the main text of web pages using per-host consensus on the content container.

Each page scores its containers and votes for the tag/class path of the highest-scoring one. Spark aggregates the
votes per host. A second pass then extracts the text under the host's winning paths, so a short article is still
selected on a page where a teaser or a user comment is longer.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from loglantern.llm.batches import append_columns, slice_batches, to_valid_utf8
from loglantern.llm.html_blocks import HEADING_TAGS, Block, Page, parse_page
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize

# Minimum share of a host's votes and minimum vote count for a path to win. The share limits a host to ten winners.
MIN_SHARE = 0.1
MIN_VOTES = 2

# Fraction of a container's score propagated to its parent, so an article's innermost wrapper scores highest.
_PARENT_SCORE_DECAY = 0.7
# Score multipliers for semantic content tags, and for containers inside a form or a named sidebar.
_SEMANTIC_TAG_WEIGHTS = {"article": 2.0, "main": 1.3}
_BOILERPLATE_WEIGHT = 0.01
# Multiplier for text in the same container as the headline, to distinguish it from unnamed sibling containers.
_HEADLINE_BOOST = 3.0
# Containers that are part of an article, such as a long list, and propagate their score without decay.
_ARTICLE_PART_TAGS = frozenset("section ul ol dl blockquote figure pre header".split())
# Maximum number of ancestors of the body container to search for a headline.
_MAX_HEADLINE_DISTANCE = 3
_WHOLE_PAGE = "page"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(
        lower(
            regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
        ),
        lit(""),
    )


def _hash_container_paths(page: Page) -> list[str]:
    """Hash each container's path from the root. Unlike the full path, the hash does not grow with depth."""
    paths = [_WHOLE_PAGE]
    for container in page.containers[1:]:
        paths.append(
            hashlib.blake2b(
                f"{paths[container.parent]}>{container.step}".encode(), digest_size=8
            ).hexdigest()
        )
    return paths


def _is_headline(block: Block) -> bool:
    return block.tag == "h1" and not block.link_chars


def _find_headline_containers(page: Page) -> Iterator[int]:
    """Yield headline container indices. Skip headers and repeated siblings, which hold only part of an article."""
    sibling_counts = Counter(
        (container.parent, container.step) for container in page.containers
    )
    for idx in {block.container for block in page.blocks if _is_headline(block)}:
        container = page.containers[idx]
        if (
            container.tag != "header"
            and sibling_counts[container.parent, container.step] == 1
        ):
            yield idx


def _find_best_container(page: Page) -> int | None:
    """Return the index of the container scoring highest on non-link, non-boilerplate text, or None if there is none.

    Some sites wrap whole pages in a form or a misleadingly named ``div``, so containers in those keep a small score.
    """
    scores = [0.0] * len(page.containers)
    for block in page.blocks:
        scores[block.container] += len(block.text) - block.link_chars
    headline_scores = {
        idx: _HEADLINE_BOOST * scores[idx] for idx in _find_headline_containers(page)
    }
    for idx in range(len(scores) - 1, 0, -1):
        if not (container := page.containers[idx]).furniture:
            scores[container.parent] += scores[idx] * (
                1 if container.step in _ARTICLE_PART_TAGS else _PARENT_SCORE_DECAY
            )
    content_weights = [1.0]
    for idx, container in enumerate(page.containers[1:], 1):
        weight = (
            1
            if not container.furniture
            else _BOILERPLATE_WEIGHT if container.tag in ("form", "div") else 0
        )
        content_weights.append(content_weights[container.parent] * weight)
        factor = (
            0
            if container.furniture
            else content_weights[idx] * _SEMANTIC_TAG_WEIGHTS.get(container.tag, 1)
        )
        scores[idx] = factor * max(scores[idx], headline_scores.get(idx, 0))
    best_idx = scores.index(max(scores))
    return _expand_to_article(page, best_idx) if scores[best_idx] > 0 else None


def _expand_to_article(page: Page, body_idx: int) -> int:
    """Expand the body to its enclosing ``article``, or else a nearby ancestor that adds only a headline and lead."""
    ancestors, idx = [], body_idx
    while idx > 0 and not page.containers[idx].furniture:
        if page.containers[idx].tag == "article":
            return idx
        ancestors.append(idx)
        idx = page.containers[idx].parent
    body_blocks = _blocks_under(page, {body_idx})
    if body_blocks[0].tag not in HEADING_TAGS:
        for ancestor in ancestors[1 : 1 + _MAX_HEADLINE_DISTANCE]:
            blocks = _blocks_under(page, {ancestor})
            leading_blocks, trailing_blocks = (
                blocks[: -len(body_blocks)],
                blocks[-len(body_blocks) :],
            )
            is_lead_grouped = all(
                block.container in (ancestor, blocks[0].container)
                for block in leading_blocks
            )
            if (
                _is_headline(blocks[0])
                and is_lead_grouped
                and trailing_blocks == body_blocks
            ):
                return ancestor
    return body_idx


def _best_container_path(markup: str) -> str | None:
    page = parse_page(markup)
    best_idx = _find_best_container(page)
    return None if best_idx is None else _hash_container_paths(page)[best_idx]


def _blocks_under(page: Page, roots: set[int | None]) -> list[Block]:
    """Return the blocks in ``roots`` and their descendants, excluding nested boilerplate."""
    included = [0 in roots]
    for idx, container in enumerate(page.containers[1:], 1):
        included.append(
            idx in roots or included[container.parent] and not container.furniture
        )
    return [block for block in page.blocks if included[block.container]]


def _text_under(page: Page, roots: set[int | None]) -> str:
    return " ".join(block.text for block in _blocks_under(page, roots))


def _extract_page_text(markup: str, winners: Sequence[str]) -> tuple[str, bool]:
    """Return (text, by_consensus) for the first matching winning path, falling back to the page's best container."""
    page = parse_page(markup)
    paths = _hash_container_paths(page)
    for winner in winners:
        if roots := {
            idx
            for idx, path in enumerate(paths)
            if path == winner and not page.containers[idx].furniture
        }:
            return _text_under(page, roots), True
    return _text_under(page, {_find_best_container(page)}), False


def winning_paths(
    pages: DataFrame, min_share: float = MIN_SHARE, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return each ``host`` with its ``winners``: comma-separated path hashes in descending order of votes.

    Votes are pre-aggregated before the shuffle, so even a host with a third of all pages does not cause skew.
    """
    pages_with_host = pages.select(
        extract_host(col("url")).alias("host"), "html"
    ).filter("host IS NOT NULL")
    page_votes = append_columns(
        pages_with_host,
        to_valid_utf8("html"),
        lambda markups: [
            pa.array(
                [_best_container_path(markup) for markup in markups.to_pylist()],
                pa.string(),
            )
        ],
        "path string",
        keep=["host"],
    )
    votes = materialize(
        page_votes.filter("path IS NOT NULL").groupBy("host", "path").count(),
        "path-votes",
    )
    totals = Lookup(
        materialize(
            votes.groupBy("host").agg(F.sum("count").alias("total")), "host-votes"
        ),
        ("host",),
    )
    candidates = totals.attach(
        votes.filter((col("count") >= min_votes) & (col("path") != _WHOLE_PAGE))
    )
    ranked = sort_array(collect_list(struct(-col("count"), "path")))
    winners = candidates.filter(col("count") >= min_share * col("total"))
    return winners.groupBy("host").agg(array_join(ranked["path"], ",").alias("winners"))


def extract_main_text(
    pages: DataFrame, min_share: float = MIN_SHARE, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``by_consensus``. ``text`` is the article without menus, headers,
    footers, sidebars, notices, ads, forms, scripts, styles and user comments. Character references are decoded,
    Unicode whitespace is collapsed to a single space, and blocks are joined with a space in document order. The
    whole page is parsed, regardless of length or nesting depth.

    A page that has no host, or matches none of its host's winning paths, falls back to its own scores and has
    ``by_consensus`` set to false. Ties are broken by hash for paths and by document order for containers.
    Null or empty HTML produces empty text. Duplicate rows each vote and are each returned. Other columns are
    ignored, and empty input produces empty output.
    """
    winners = Lookup(
        materialize(winning_paths(pages, min_share, min_votes), "winning-paths"),
        ("host",),
    )

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            paths = (
                (paths_csv or "").split(",")
                for paths_csv in batch["winners"].to_pylist()
            )
            texts, by_consensus = zip(
                *map(_extract_page_text, batch["html"].to_pylist(), paths)
            )
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": list(texts),
                    "by_consensus": list(by_consensus),
                }
            )

    pages_with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        to_valid_utf8("html").alias("html"),
        extract_host(col("url")).alias("host"),
    )
    return winners.attach(pages_with_host).mapInArrow(
        extract_batches, "page_id long, url string, text string, by_consensus boolean"
    )
