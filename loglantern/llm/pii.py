"""Redact PII and correlated terms that could re-identify it, using only built-in DataFrame functions.

Regular expressions detect the protected *entities*, such as addresses and card numbers. Masking an entity is not
enough if another term in the text, such as a rare surname, almost always co-occurs with it. Across the corpus, the
pointwise mutual information of a term t and an entity c is log(p(c | t) / p(c)), and the information content of c is
-log p(c). Their ratio is the term's *disclosure score*. A term that scores too high is generalised to a prefix if the
prefix scores low enough, and is redacted otherwise (Sánchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization").
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    from_json,
    get,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from loglantern.functions.arrays import bind
from loglantern.llm.spans import (
    split_into_chunks,
    match_spans,
    drop_nested_spans,
    replace_spans,
    substring_from_chunks,
)
from loglantern.operators.layout import with_column_no_pushdown
from loglantern.operators.lookup import Lookup
from loglantern.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class EntityKind:
    """A type of PII, detected as the leftmost non-overlapping matches of ``pattern`` that pass ``valid``.

    Invalid matches are not retried. ``hint`` is a substring of every match, used only to skip the regex on texts
    that cannot match.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: lit(True)
    hint: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and
# stack overflows on very long words or numbers.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    EntityKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        "+",
    ),
)

# A phone or card number adjacent to another number merges with it into a single match that fails validation.
# This fallback pattern matches the phone or card number on its own.
RUN_ON_NUMBER = EntityKind(
    "number",
    r"[+0-9](?:(?<=\+)[0-9](?:[\x20().-]{0,2}[0-9]){7,14}|(?<!\+|[0-9A-Za-z]{2})[0-9]{15,18})(?![0-9A-Za-z])",
    lambda value: value.startswith("+") | _is_card_number(value),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term discloses an entity.

    A term co-occurs with an entity if it appears anywhere in the same text. It is masked if its disclosure score
    reaches ``threshold``; a score of 1 means it never occurs without the entity. Its generalised form, or stem, is
    its first ``stem_chars`` characters followed by ``*``.

    A single co-occurrence is weak evidence, so a pair seen in only one document gets a count of ``single_sighting``;
    1 disables this smoothing. At 0.5, a unique term discloses a unique entity in a corpus of over 1,024 documents.
    """

    threshold: float = 0.9
    single_sighting: float = 0.5
    stem_chars: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.single_sighting <= 1:
            raise ValueError("single_sighting must be over 0 and at most 1")

    def generalise(self, term: Column) -> Column:
        """Return the term's stem, a wildcard prefix, or null if the term has at most ``stem_chars`` characters."""
        return when(
            length(term) > self.stem_chars,
            concat(substring(term, 1, self.stem_chars), lit("*")),
        )


def _span_struct(match: Column, kind: str, replacement: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def find_entity_spans(
    text: Column, kinds: Sequence[EntityKind] = ENTITY_KINDS
) -> Column:
    """Return entity spans as ``array<struct<kind, start, end, replacement>>``, ordered by kind, then position."""

    def find_spans_for_kind(kind: EntityKind) -> Column:
        valid_matches = F.filter(
            match_spans(text, kind.pattern), lambda match: kind.valid(match["value"])
        )
        spans = transform(
            valid_matches,
            lambda match: _span_struct(match, kind.name, lit(f"[{kind.name.upper()}]")),
        )
        return when(text.contains(kind.hint), spans).otherwise(array())

    return concat(*map(find_spans_for_kind, kinds))


def _append_uncovered_spans(spans: Column, candidates: Column, kind: str) -> Column:
    """Append to ``spans`` the ``candidates`` not nested in another span. All candidates must be of type ``kind``."""
    return concat(
        spans,
        F.filter(
            drop_nested_spans(concat(spans, candidates)),
            lambda span: span["kind"] == kind,
        ),
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _with_stems(terms: Column, policy: DisclosurePolicy) -> Column:
    """Extend an array of distinct terms with their distinct stems."""

    def append_stems(bound_terms: Column) -> Column:
        return concat(
            bound_terms,
            array_compact(array_distinct(transform(bound_terms, policy.generalise))),
        )

    return bind(terms, append_stems)


def _entity_keys(text: Column, spans: Column) -> Column:
    """Return a hash of each distinct normalised entity in ``spans``."""

    def hash_entity(chunks: Column, span: Column) -> Column:
        value = lower(substring_from_chunks(chunks, span["start"], span["end"]))
        value = when(
            span["kind"].isin("card", "phone", RUN_ON_NUMBER.name),
            _extract_digits(value),
        ).otherwise(value)
        return xxhash64(span["kind"], value)

    return array_distinct(
        bind(
            split_into_chunks(text),
            lambda chunks: transform(spans, lambda span: hash_entity(chunks, span)),
        )
    )


def _disclosure_score(
    pair_count: Column, term_count: Column, entity_count: Column, num_docs: int
) -> Column:
    information_content = log(num_docs / entity_count)
    pmi = log(pair_count / term_count) + information_content
    return coalesce(try_divide(pmi, information_content), lit(0.0))


def _collect_entities_per_text(pii_texts: DataFrame) -> DataFrame:
    """Collect each ``entity`` and its document frequency (``with_entity``) into a ``held`` array per ``text_key``.

    Entities that occur in exactly the same texts have the same score for every term, so they are merged. A long list
    of addresses then produces no more entity-term pairs than a single address.
    """
    mentions = pii_texts.select(
        "text_key", "copies", explode("entity_keys").alias("entity_key")
    )
    counts = mentions.groupBy("entity_key").agg(
        bit_xor(xxhash64("text_key")).alias("entity"),
        F.sum("copies").alias("with_entity"),
    )
    mentions_with_counts = Lookup(
        materialize(counts, "entity-counts"), ("entity_key",)
    ).attach(mentions, "inner")
    return mentions_with_counts.groupBy("text_key").agg(
        collect_set(struct("entity", "with_entity")).alias("held")
    )


def _find_disclosing_terms(
    texts: DataFrame, pii_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``text_key`` and ``term`` for each term or stem that discloses an entity in the same text.

    ``pii_texts`` has ``text_key``, ``copies``, ``entity_keys`` and ``terms`` for each distinct text with entities.
    All counts are document frequencies over ``texts``. A pair is pruned only if its term is too frequent to reach the
    threshold even if it appeared in every document containing the entity:
    ``with_term > with_entity ** threshold * N ** (1 - threshold)``.
    """
    num_docs = texts.count()
    term_count = col("with_term")

    def meets_threshold(pair_count: Column, entity_count: Column) -> Column:
        smoothed = when(pair_count == 1, policy.single_sighting).otherwise(pair_count)
        return (
            _disclosure_score(smoothed, term_count, entity_count, num_docs)
            >= policy.threshold
        )

    def can_meet_threshold(entity: Column) -> Column:
        return meets_threshold(
            least(term_count, entity["with_entity"]), entity["with_entity"]
        )

    text_entities = materialize(_collect_entities_per_text(pii_texts), "held-entities")
    max_entity_count = (
        text_entities.agg(F.max(array_max("held.with_entity"))).first()[0] or 0
    )
    max_term_count = math.ceil(
        max_entity_count**policy.threshold * max(num_docs, 1) ** (1 - policy.threshold)
    )

    text_terms = pii_texts.select(
        "text_key", "copies", explode(_with_stems(col("terms"), policy)).alias("term")
    )
    doc_freqs = texts.select(
        explode(_with_stems(_extract_terms(col("text")), policy)).alias("term")
    )
    doc_freqs = (
        doc_freqs.groupBy("term")
        .agg(count("*").alias("with_term"))
        .filter(term_count <= max_term_count)
    )
    doc_freqs = materialize(
        doc_freqs.join(text_terms.select("term").distinct(), "term"), "term-counts"
    )
    rare_terms = materialize(
        Lookup(doc_freqs, ("term",)).attach(text_terms, "inner"), "rare-terms"
    )

    pairs = Lookup(text_entities, ("text_key",)).attach(rare_terms, "inner")
    pairs = materialize(
        pairs.select(*rare_terms.columns, inline(F.filter("held", can_meet_threshold))),
        "co-occurrences",
    )
    pair_counts = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.sum("copies").alias("together")
    )
    risky_pairs = pair_counts.filter(
        meets_threshold(col("together"), col("with_entity"))
    ).select("entity", "term")
    disclosing_terms = Lookup(
        materialize(risky_pairs, "risky-terms"), ("entity", "term")
    ).attach(pairs, "left_semi")
    return disclosing_terms.select("text_key", "term")


def _build_term_edits(
    texts: DataFrame, pii_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Build ``edits`` per ``text_key``: sorted, space-separated ``term=replacement`` entries for disclosing terms."""
    disclosing_terms = _find_disclosing_terms(texts, pii_texts, policy).withColumn(
        "stem", policy.generalise(col("term"))
    )
    # Stemming is idempotent, so a disclosing stem is grouped with the terms it generalises.
    per_stem = disclosing_terms.groupBy("text_key", "stem").agg(
        collect_set("term").alias("terms")
    )
    replacement = when(~array_contains("terms", col("stem")), col("stem")).otherwise(
        REDACTION_PLACEHOLDER
    )
    per_term = per_stem.withColumn("replacement", replacement).withColumn(
        "term", explode("terms")
    )
    edits = array_join(
        sort_array(collect_list(concat_ws("=", "term", "replacement"))), " "
    )
    return (
        per_term.filter(~col("term").endswith("*"))
        .groupBy("text_key")
        .agg(edits.alias("edits"))
    )


def _lookup_replacement(edits: Column, steps: Column, term: Column) -> Column:
    """Binary-search the sorted ``edits`` for ``term`` and return its replacement, or null if absent.

    ``steps`` holds the step sizes, as descending powers of two.
    """

    def binary_search(prefix: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(edits, index + step - 1) < prefix, index + step).otherwise(
                index
            )

        candidate = get(edits, aggregate(steps, lit(0), advance))
        return bind(
            candidate,
            lambda edit: when(edit.startswith(prefix), substring_index(edit, "=", -1)),
        )

    return bind(concat(term, lit("=")), binary_search)


def _find_term_spans(text: Column, edits: Column) -> Column:
    """Return a span for every occurrence of the terms in ``edits``.

    Uses binary search because Spark map lookups are linear scans, which are too slow for long texts.
    """

    def find_spans(edit_list: Column, steps: Column) -> Column:
        def to_span(match: Column) -> Column:
            return _span_struct(
                match,
                TERM_KIND,
                _lookup_replacement(edit_list, steps, lower(match["value"])),
            )

        return F.filter(
            transform(match_spans(text, TERM_PATTERN), to_span),
            lambda span: span["replacement"].isNotNull(),
        )

    def search_edits(edit_list: Column) -> Column:
        exponents = sequence(log2(size(edit_list)).cast("int") + 1, lit(0))
        return bind(
            transform(exponents, lambda n: F.pow(2, n).cast("int")),
            lambda steps: find_spans(edit_list, steps),
        )

    return when(edits.isNotNull(), bind(split(edits, " "), search_edits)).otherwise(
        array()
    )


def sanitize(
    docs: DataFrame,
    kinds: Sequence[EntityKind] = ENTITY_KINDS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add ``pii_spans`` and ``sanitized_text`` columns computed from each row's full ``text``.

    ``pii_spans`` holds the spans from :func:`find_entity_spans`, then any ``RUN_ON_NUMBER`` matches they miss, then
    spans of kind ``term``: every occurrence of a term that discloses one of the document's entities, regardless of
    distance. Terms are compared in lower case. In ``sanitized_text``, entities are replaced with a placeholder such
    as ``[EMAIL]``, and terms with their stem or ``[REDACTED]``.

    Documents without entities have no spans and keep their text, and null text stays null. Duplicate texts get
    identical results and count as separate documents. An entity present in every document has zero information
    content, so no term can disclose it. Only ``text`` is read, existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    text = col("text")
    text_key = sha2("text", 256)
    texts = docs.select("text")
    run_on_spans = find_entity_spans(text, [RUN_ON_NUMBER])
    entity_spans = bind(
        find_entity_spans(text, kinds),
        lambda base_spans: _append_uncovered_spans(
            base_spans, run_on_spans, RUN_ON_NUMBER.name
        ),
    )
    pii_texts = with_column_no_pushdown(texts, "spans", entity_spans).filter(
        size("spans") > 0
    )
    pii_texts = pii_texts.select(
        text_key.alias("text_key"),
        to_json("spans").alias("entities"),
        _entity_keys(text, col("spans")).alias("entity_keys"),
        _extract_terms(text).alias("terms"),
    )
    pii_texts = materialize(
        pii_texts.groupBy(*pii_texts.columns).agg(count("*").alias("copies")),
        "entities",
    )

    edits = _build_term_edits(texts, pii_texts, policy)
    findings = pii_texts.select("text_key", "entities").join(edits, "text_key", "left")
    findings = materialize(
        findings.toDF("_pii_key", "_pii_entities", "_pii_edits"), "findings"
    )

    entities = from_json(
        "_pii_entities",
        "array<struct<kind: string, start: int, end: int, replacement: string>>",
    )
    spans = bind(
        entities,
        lambda base_spans: _append_uncovered_spans(
            base_spans, _find_term_spans(text, col("_pii_edits")), TERM_KIND
        ),
    )
    return (
        Lookup(findings, ("_pii_key",))
        .attach_to_few(docs.drop(*findings.columns).withColumn("_pii_key", text_key))
        .withColumn(
            "pii_spans",
            when(col("_pii_entities").isNotNull(), spans).otherwise(array()),
        )
        .withColumn(
            "sanitized_text",
            bind(col("pii_spans"), lambda pii_spans: replace_spans(text, pii_spans)),
        )
        .drop(*findings.columns)
    )
