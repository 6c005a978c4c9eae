"""Tests for redacting PII and identifying terms. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

from pyspark.sql.functions import col, concat_ws, transform

from loglantern.llm.pii import find_entity_spans, sanitize
from loglantern.llm.spans import replace_spans
from loglantern.session import create_small_df
from tests.comparison import assert_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def format_spans(spans):
    return transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [*"@@..++-- _a🙂\n()1", "a@b.c", "10.0.0", "256", "0000000000255"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100", "0000"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(4000)]
    texts += [" ".join(texts), "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    df = create_small_df(spark, enumerate(texts), "doc_id long, text string")
    assert_rows(
        df.select("doc_id", format_spans(find_entity_spans(col("text")))),
        enumerate(map(plain_spans, texts)),
    )


def test_redaction_handles_long_inputs_overlapping_spans_and_many_entities(spark):
    unchanged = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "+1" + "(" * 100_000,
    ]
    cases = dict(zip(unchanged, unchanged)) | {
        "a@b" + ".c" * 50_000: "[EMAIL]",
        "é 10.0.0.1," * 20_000: "é [IP]," * 20_000,
        "x 10.0.0.1@a.example y": "x [EMAIL] y",
        "x +1 555 0100 12@a.example y": "x [PHONE][EMAIL] y",
    }
    df = create_small_df(spark, enumerate(cases), "doc_id long, text string")
    df = df.withColumn("spans", find_entity_spans(col("text")))
    assert_rows(
        df.select("doc_id", replace_spans(col("text"), col("spans"))),
        enumerate(cases.values()),
    )


def test_identifying_terms_are_generalized_or_redacted(spark):
    filler = " and so on" * 8
    pii_cases = {
        "Ask Marlowe Quixby at mq@a.example today": "Ask mar* [REDACTED] at [EMAIL] today",
        f"MQ@a.example is marlowe QUIXBY's{filler}, Quixby": f"[EMAIL] is mar* [REDACTED]'s{filler}, [REDACTED]",
        "Ask Onceonly at 10.0.0.1 today": "Ask Onceonly at [IP] today",
        "Ask Common on +1 555 010 0100": "Ask Common on [PHONE]",
        "Common has +1 (555) 010-0100 today": "Common has [PHONE] today",
        "+1 (555) 010-0199 4111111111111111 4012888888881881": "[NUMBER] [NUMBER] [NUMBER]",
    }
    clean = [None, "", "Order 4111111111111112, +3 each"]
    clean += [f"Ask at the common market today, stall {n}" for n in range(30)] * 2
    docs_df = create_small_df(
        spark,
        [(text, 1, 2) for text in [*pii_cases, *clean]],
        "text string, pii_spans int, term int",
    )
    result_df = sanitize(docs_df)
    assert result_df.columns == ["text", "pii_spans", "term", "sanitized_text"]
    assert_rows(
        result_df.select("text", "sanitized_text"),
        [*pii_cases.items(), *zip(clean, clean)],
    )
    spans_df = result_df.filter(col("text").startswith("Ask Marlowe")).select(
        format_spans(col("pii_spans"))
    )
    assert_rows(spans_df, [(["email:22:34", "term:4:11", "term:12:18"],)])


def reference_sanitize(texts: list[str]) -> list[str]:
    """Sanitize by scoring every email against every word and stem. Assumes lowercase texts with only email entities."""
    entities = [{word for word in text.split() if "@" in word} for text in texts]
    terms = [set(re.findall(r"\w+", text)) for text in texts]
    terms = [
        doc_terms | {f"{term[:3]}*" for term in doc_terms if len(term) > 3}
        for doc_terms in terms
    ]
    doc_frequency = Counter(
        item for doc_items in entities + terms for item in doc_items
    )
    cooccurrences = Counter(
        (entity, term)
        for doc_entities, doc_terms in zip(entities, terms)
        for entity in doc_entities
        for term in doc_terms
    )

    def score_disclosure(entity: str, term: str) -> float:
        count = cooccurrences[entity, term]
        return 1 + math.log(
            (count if count > 1 else 0.5) / doc_frequency[term]
        ) / math.log(len(texts) / doc_frequency[entity])

    def sanitize_word(word: str, doc_entities: set[str]) -> str:
        forms = [word, f"{word[:3]}*"] if len(word) > 3 else [word]
        safe_forms = (
            form
            for form in forms
            if all(score_disclosure(entity, form) < 0.9 for entity in doc_entities)
        )
        return "[EMAIL]" if word in doc_entities else next(safe_forms, "[REDACTED]")

    return [
        " ".join(sanitize_word(word, doc_entities) for word in text.split())
        for text, doc_entities in zip(texts, entities)
    ]


def assert_sanitized(spark, texts: list[str], expected: list[str]) -> None:
    docs_df = create_small_df(spark, enumerate(texts), "doc_id long, text string")
    assert_rows(
        sanitize(docs_df).select("doc_id", "sanitized_text"), enumerate(expected)
    )


def test_redacts_name_regardless_of_distance_from_email(spark):
    bodies = [" and so on" * length for length in (0, 1, *range(20, 28))]
    texts = [f"Dear Quixby,{body} mq@a.example" for body in bodies]
    expected = [f"Dear [REDACTED],{body} [EMAIL]" for body in bodies]
    clean = ["Dear all, and so on"] * 9990
    assert_sanitized(spark, texts + clean, expected + clean)


def test_sanitize_matches_brute_force(spark, many_partitions):
    rng = random.Random(1)

    def generate_document() -> str:
        person_ids = [int(300 * rng.random() ** 3) for _ in range(rng.randint(1, 3))]
        names = [
            f"{person_id}{rng.choice(['x', 'son', 'sen'])}" for person_id in person_ids
        ]
        emails = [
            f"p{person_id}@a.example" for person_id in person_ids if rng.random() < 0.6
        ]
        return " ".join(
            [*names, *(f"w{int(rng.paretovariate(0.7))}" for _ in range(30)), *emails]
        )

    texts = [generate_document() for _ in range(1200)]
    texts += texts[:40]
    expected = reference_sanitize(texts)
    assert any("*" in text for text in expected) and any(
        "[REDACTED]" in text for text in expected
    )
    assert_sanitized(spark, texts, expected)


def test_generalizes_every_name_in_long_contact_list(spark):
    contact_list = " ".join(f"name{n} p{n}@a.example" for n in range(20_000))
    clean = ["no names"] * 50
    expected = " ".join(["nam* [EMAIL]"] * 20_000)
    assert_sanitized(spark, [contact_list] * 2 + clean, [expected] * 2 + clean)


def test_redacts_unique_name_cooccurring_with_unique_email(spark):
    clean = ["Ask at the desk"] * 2000 + ["Ask Twice"]
    texts = ["Ask Quixby at mq@a.example", "Ask Twice at 10.0.0.1"]
    assert_sanitized(
        spark, texts + clean, ["Ask [REDACTED] at [EMAIL]", "Ask Twice at [IP]", *clean]
    )
