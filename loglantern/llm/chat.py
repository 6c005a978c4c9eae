"""Format and tokenize chat conversations, with a loss mask over the assistant's messages.

Each conversation is rendered in full and encoded once. The byte spans of the assistant's messages and the token byte
offsets are both sorted, so tokens are mapped to spans by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, col, lit

from loglantern.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    unflatten,
    lengths_to_offsets,
    slice_batches,
    to_valid_utf8,
)
from loglantern.llm.bpe import Tokenizer, load_tokenizer

# Long conversations are partitioned by section to limit skew: turns 0 to 1023, then the next 1024, and so on.
TURNS_PER_SECTION = 1024
# Soft limit on characters per output row. A row ends after the turn that reaches the limit.
CHARS_PER_PART = 2_000_000

TRAINED_ROLE = "assistant"
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
FORMATTED_SCHEMA = (
    "conv_id long, section long, part int, n_turns long, formatted string, token_ids array<int>,"
    " loss_mask array<boolean>"
)

Turn = tuple[str, str]


class ChatTemplate:
    """Renders and parses conversations using opening and closing control strings for each role.

    A role missing from ``markers`` is written between the first two ``other_role`` markers, and the third closes its
    turn. Message text is escaped by inserting a backslash after the first character of each control string and after
    every backslash, which prevents turn injection and lets any text round-trip.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = MARKERS,
        other_role: tuple[str, str, str] = OTHER_ROLE_MARKERS,
    ):
        self._markers = dict(markers)
        self._other_role = other_role
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        self.controls = list(
            dict.fromkeys(
                [*(marker for pair in markers.values() for marker in pair), *other_role]
            )
        )
        if len({*self._roles, other_role[0]}) <= len(markers):
            raise ValueError("Every role needs an opening marker of its own")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        suffixes = {
            control[i:] for control in self.controls for i in range(1, len(control))
        }
        if any(
            control.startswith(suffix) or suffix.startswith(control)
            for control in self.controls
            for suffix in suffixes
        ):
            raise ValueError("No control string may start inside another")
        control_pattern = "|".join(
            map(re.escape, sorted(self.controls, key=len, reverse=True))
        )
        self._control = re.compile(f"({control_pattern})")
        self._needs_backslash = re.compile(rf"\\|(?={control_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes in ``text``."""
        return (
            self._needs_backslash.sub(r"\g<0>\\", text)
            if "\\" in text or self._control.search(text)
            else text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int, int]]]:
        """Return the rendered conversation and each turn's UTF-8 byte offsets (text start, text end, turn end)."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            role_prefix, role_suffix, closing = self._other_role
            opening, closing = self._markers.get(role) or (
                role_prefix + self.escape(role) + role_suffix,
                closing,
            )
            segments += [opening, self.escape(text), closing]
            spans.append(
                tuple(
                    offset := offset + len(segment.encode())
                    for segment in segments[-3:]
                )
            )
        return "".join(segments), spans

    def split(self, formatted: str) -> list[str]:
        """Split a rendered conversation into control strings (odd indices) and the text around them (even indices)."""
        return self._control.split(formatted)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation into ``(role, text)`` turns."""
        segments = iter(self.split(formatted)[1:])
        pairs, turns = zip(segments, segments), []
        for opening, text in pairs:
            if opening in self._roles:
                turns.append((self._roles[opening], self.unescape(text)))
            else:
                turns.append((self.unescape(text), self.unescape(next(pairs)[1])))
            next(pairs)
        return turns


class _ConversationPart(NamedTuple):
    conv_id: int | None
    section: int | None
    number: int
    turns: list[Turn]
    chars: int


def section_index(turns_per_section: int = TURNS_PER_SECTION) -> Column:
    """Return the section index for each row's ``turn``."""
    return call_function("div", col("turn").cast("long"), lit(turns_per_section))


def format_conversations(
    turns: DataFrame,
    ranks_path: str,
    template: ChatTemplate | None = None,
    train_on_turn_end: bool = True,
    turns_per_section: int = TURNS_PER_SECTION,
    chars_per_part: int = CHARS_PER_PART,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as rows of ``FORMATTED_SCHEMA``.

    Each control string is encoded as one special token, with an id above the base vocabulary. ``loss_mask`` is true
    for the tokens of assistant messages and, if ``train_on_turn_end`` is set, for their closing markers.

    A typical conversation produces one row. One too large for a single task is split into several rows, to be
    concatenated in order of ``section`` (nulls last) and ``part``. Splits fall on turn boundaries, so the concatenated
    ids match those of the unsplit conversation. The parts of a section are consecutive within one partition.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    template = template or ChatTemplate()
    tokenizer = load_tokenizer(turns.sparkSession, ranks_path, template.controls)
    schema = arrow_schema(FORMATTED_SCHEMA)

    def format_parts(parts: list[_ConversationPart]) -> pa.RecordBatch:
        conv_ids, sections, part_numbers, turns_by_part, _ = zip(*parts)
        texts, spans = zip(*map(template.render, turns_by_part))
        ids, offsets = _encode_conversations(texts, template, tokenizer)
        token_starts = tokenizer.token_offsets(ids)
        loss_spans = [
            (
                part_start + text_start,
                part_start + (turn_end if train_on_turn_end else text_end),
            )
            for part_start, part_turns, part_spans in zip(
                token_starts[offsets].tolist(), turns_by_part, spans
            )
            for (role, _), (text_start, text_end, turn_end) in zip(
                part_turns, part_spans
            )
            if role == TRAINED_ROLE
        ]
        mask = (
            np.searchsorted(
                np.array(loss_spans, np.int64).ravel(), token_starts[:-1], side="right"
            )
            % 2
            == 1
        )
        columns = [
            conv_ids,
            sections,
            part_numbers,
            list(map(len, turns_by_part)),
            texts,
            unflatten(ids, offsets),
            unflatten(mask, offsets),
        ]
        return pa.record_batch(columns, schema=schema)

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for part in _group_into_parts(batches, chars_per_part):
            buffer.append(part)
            buffered_chars += part.chars
            if buffered_chars >= SLICE_BYTES:
                yield format_parts(buffer)
                buffer, buffered_chars = [], 0
        if buffer:
            yield format_parts(buffer)

    normalized_df = turns.select(
        col("conv_id").cast("long"),
        section_index(turns_per_section).alias("section"),
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
        "turn",
    )
    sorted_df = normalized_df.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.drop("turn").mapInArrow(format_partition, FORMATTED_SCHEMA)


def _group_into_parts(
    batches: Iterable[pa.RecordBatch], chars_per_part: int
) -> Iterator[_ConversationPart]:
    """Group sorted turns into conversation parts, one per output row."""
    current_key = None
    part_number = 0
    turns = []
    n_chars = 0
    for batch in slice_batches(batches, "text"):
        for conv_id, section, role, text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            same_section = (conv_id, section) == current_key
            if turns and (not same_section or n_chars >= chars_per_part):
                yield _ConversationPart(*current_key, part_number, turns, n_chars)
                part_number = part_number + 1 if same_section else 0
                turns = []
                n_chars = 0
            current_key = conv_id, section
            turns.append((role, text))
            n_chars += len(role) + len(text) + 1
    if turns:
        yield _ConversationPart(*current_key, part_number, turns, n_chars)


def _encode_conversations(
    texts: Iterable[str], template: ChatTemplate, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-conversation offsets, encoding each control string as one special token."""
    split_texts = [template.split(text) for text in texts]
    ids, id_offsets = tokenizer.encode(
        pa.array(
            [text for segments in split_texts for text in segments[::2]], pa.string()
        )
    )
    control_ids = [
        tokenizer.special_ids[control]
        for segments in split_texts
        for control in segments[1::2]
    ]
    conv_offsets = lengths_to_offsets([len(segments[::2]) for segments in split_texts])
    return np.insert(ids, np.delete(id_offsets, conv_offsets), control_ids), id_offsets[
        conv_offsets
    ] + conv_offsets - np.arange(len(conv_offsets))
