"""Round-trip audit of formatted conversations: parse turns from the text and decode the tokens in the loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc_nulls_last, to_json

from loglantern.llm.batches import (
    arrow_schema,
    flatten,
    lengths_to_offsets,
    slice_batches,
)
from loglantern.llm.bpe import Tokenizer, load_tokenizer
from loglantern.llm.chat import (
    TURNS_PER_SECTION,
    ChatTemplate,
    format_conversations,
    section_index,
)
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize

AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " n_tokens long"
)
_PART_SCHEMA = (
    "conv_id long, section long, part int, turns binary, loss binary, n_turns long, loss_chars long,"
    " formatted_chars long, n_tokens long"
)
_ROWS_PER_BATCH = 1000


def audit_conversations(
    turns: DataFrame,
    ranks_path: str,
    template: ChatTemplate | None = None,
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Run ``format_conversations`` and compute per-conversation counts and checksums from its output alone.

    ``n_turns`` and ``turns_sha256`` (role, LF, text and LF per turn) come from parsing the formatted text.
    ``loss_chars`` and ``loss_sha256`` cover the tokens selected by the loss mask, decoded and unescaped; closing
    markers are excluded here. The result also includes ``formatted_chars`` and ``n_tokens``.

    Each section is parsed and decoded in the task that formatted it. Hashing is order-dependent, so the bytes of a
    multi-section conversation are then shuffled to a single task, which only streams them through the hash.
    """
    template = template or ChatTemplate()
    tokenizer = load_tokenizer(turns.sparkSession, ranks_path, template.controls)
    schema = arrow_schema(AUDIT_SCHEMA)
    part_schema = arrow_schema(_PART_SCHEMA)
    keyed_df = turns.select(
        to_json(array("conv_id")).alias("key"), "conv_id", "turn", "role", "text"
    )
    section_counts = (
        keyed_df.select("key", section_index(turns_per_section))
        .distinct()
        .groupBy("key")
        .count()
    )
    long_conv_lookup = Lookup(
        materialize(
            section_counts.filter("count > 1").select("key"), "long-conversations"
        ),
        ("key",),
    )

    def format_subset(how: str) -> DataFrame:
        return format_conversations(
            long_conv_lookup.attach(keyed_df, how),
            ranks_path,
            template,
            False,
            turns_per_section,
        )

    def decode_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "formatted"):
            yield pa.RecordBatch.from_pydict(
                _read_parts(batch, template, tokenizer), part_schema
            )

    def summarize_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in slice_batches(batches, "turns")
            for part in batch.to_pylist()
        )
        rows = (
            _summarize_conversation(conv_id, conv_parts)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    single_section_df = format_subset("left_anti").mapInArrow(
        lambda batches: summarize_parts(decode_parts(batches)), AUDIT_SCHEMA
    )
    multi_section_df = (
        format_subset("left_semi")
        .mapInArrow(decode_parts, _PART_SCHEMA)
        .repartition("conv_id")
    )
    multi_section_df = multi_section_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    return single_section_df.unionByName(
        multi_section_df.mapInArrow(summarize_parts, AUDIT_SCHEMA)
    )


def _read_parts(
    batch: pa.RecordBatch, template: ChatTemplate, tokenizer: Tokenizer
) -> dict:
    """Parse and decode formatted rows into ``_PART_SCHEMA`` columns: the bytes to hash and the counts."""
    (ids, offsets), (mask, _) = flatten(batch["token_ids"]), flatten(batch["loss_mask"])
    loss_bytes = tokenizer.decode(ids[mask], lengths_to_offsets(mask)[offsets])
    loss_texts = [template.unescape(raw.decode()) for raw in loss_bytes.to_pylist()]
    texts = batch["formatted"].to_pylist()
    parsed = list(map(template.parse, texts))
    return {
        **{name: batch[name] for name in ("conv_id", "section", "part")},
        "turns": [
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            for turns in parsed
        ],
        "loss": [text.encode() for text in loss_texts],
        "n_turns": list(map(len, parsed)),
        "loss_chars": list(map(len, loss_texts)),
        "formatted_chars": list(map(len, texts)),
        "n_tokens": offsets[1:] - offsets[:-1],
    }


def _summarize_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        for name in totals:
            totals[name] += part[name]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
