"""Tokenization, stop word removal and n-grams for log messages.

*Tokens* are the purely alphabetic terms of a message. *Words* are the tokens that are not stop words, and
*bigrams* are pairs of adjacent words. All three preserve order, case and duplicates, and are empty rather than null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    collect_set,
    count,
    explode,
    from_json,
    inline,
    lower,
    md5,
    to_json,
)

from loglantern.functions.arrays import bind, value_counts
from loglantern.functions.text import (
    NON_WORD_PATTERN,
    alpha_tokens,
    regex_tokens,
    tag_tokens,
)
from loglantern.operators.attributes import extract_key_values, filter_has_pairs
from loglantern.operators.lookup import Lookup
from loglantern.operators.parsing import parse_timestamp
from loglantern.scratch import materialize

# A list of stop words, or a lookup table with a ``word`` column if there are too many to serialize with every task.
StopWords = Sequence[str] | Lookup

# The noise words to remove when the caller provides none.
DEFAULT_NOISE_WORDS = (
    "a",
    "an",
    "and",
    "but",
    "for",
    "if",
    "in",
    "of",
    "on",
    "or",
    "the",
    "to",
    "with",
)


def load_english_stop_words() -> list[str]:
    """Return Spark's default English stop words. Note that they include ``not``, ``on`` and ``off``."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize_alpha(
    df: DataFrame, col: str = "content", output: str = "tokens"
) -> DataFrame:
    """Split ``col`` on whitespace and add the purely alphabetic tokens as ``output``."""
    return df.withColumn(output, alpha_tokens(F.col(col)))


def tokenize_regex(
    df: DataFrame,
    col: str = "content",
    output: str = "tokens",
    pattern: str = NON_WORD_PATTERN,
) -> DataFrame:
    """Split ``col`` on ``pattern`` and add the lowercase tokens, including numbers and identifiers, as ``output``."""
    return df.withColumn(output, regex_tokens(F.col(col), pattern))


def remove_stopwords(
    df: DataFrame,
    stop_words: StopWords | None = None,
    col: str = "tokens",
    output: str = "words",
) -> DataFrame:
    """Add the tokens that are not stop words (case-insensitive). ``None`` selects Spark's English list."""
    if isinstance(stop_words, Lookup):
        return _remove_stop_words_by_join(df, stop_words, col, output, lower)
    words = load_english_stop_words() if stop_words is None else list(stop_words)
    return StopWordsRemover(
        inputCol=col, outputCol=output, stopWords=words, locale="en"
    ).transform(df)


def remove_custom_stopwords(
    df: DataFrame,
    words: StopWords | None = None,
    col: str = "tokens",
    output: str = "words",
) -> DataFrame:
    """Add the tokens that are not in ``words`` (case-sensitive), using ``DEFAULT_NOISE_WORDS`` if none are given."""
    if isinstance(words, Lookup):
        return _remove_stop_words_by_join(df, words, col, output, F.col)
    remover = StopWordsRemover(
        inputCol=col,
        outputCol=output,
        stopWords=list(words or DEFAULT_NOISE_WORDS),
        caseSensitive=True,
    )
    return remover.transform(df)


def _remove_stop_words_by_join(
    df: DataFrame,
    words: Lookup,
    col: str,
    output: str,
    normalize: Callable[[str], Column],
) -> DataFrame:
    """Find the stop words in each distinct token array with a semi join and remove them. ``df`` is read twice."""
    keyed = df.withColumn("_tokens_key", md5(to_json(col)))
    tokens = keyed.select("_tokens_key", explode(col).alias("token")).withColumn(
        "word", normalize("token")
    )
    matched_tokens = replace(
        words, table=words.table.select(normalize("word").alias("word"))
    ).attach(tokens, "left_semi")
    stop_words_by_key = matched_tokens.groupBy("_tokens_key").agg(
        to_json(collect_set("token")).alias("_listed")
    )
    row_stop_words = coalesce(from_json("_listed", "array<string>"), array())
    filtered_tokens = bind(
        row_stop_words,
        lambda stop_words: F.filter(
            col, lambda token: ~array_contains(stop_words, token)
        ),
    )
    joined = Lookup(
        materialize(stop_words_by_key, "stop-words"), ("_tokens_key",)
    ).attach(keyed)
    return joined.withColumn(output, filtered_tokens).drop("_tokens_key", "_listed")


def with_ngrams(
    df: DataFrame, col: str = "words", output: str = "bigrams", n: int = 2
) -> DataFrame:
    """Add the n-grams of ``col`` as space-separated strings."""
    return NGram(n=n, inputCol=col, outputCol=output).transform(df)


def with_terms(df: DataFrame, stop_words: StopWords | None = None) -> DataFrame:
    """Add the ``tokens``, ``words`` and ``bigrams`` of ``content``. Spark prunes any that are unused."""
    return with_ngrams(remove_stopwords(tokenize_alpha(df), stop_words))


def tokenize_component(df: DataFrame, stop_words: StopWords | None = None) -> DataFrame:
    """Add the ``tokens``, ``words`` and ``bigrams`` of the ``component`` tag, split on case changes and "_"."""
    return with_ngrams(
        remove_stopwords(
            df.withColumn("tokens", tag_tokens(F.col("component"))), stop_words
        )
    )


def preprocess_logs(
    records: DataFrame, year: int, stop_words: StopWords | None = None
) -> DataFrame:
    """Keep records with a key-value pair and add ``datetime``, ``pairs``, ``tokens``, ``words`` and ``bigrams``."""
    return with_terms(
        parse_timestamp(filter_has_pairs(extract_key_values(records)), year), stop_words
    )


def explode_term_counts(
    df: DataFrame, col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each row's ``col`` into one row per distinct ``term``, with its count (``repeats``) and ``keep_cols``."""
    return df.select(
        *keep_cols, inline(value_counts(F.col(col))).alias("term", "repeats")
    )


def count_terms(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` in the array ``col`` and the rows containing it (``line_count``)."""
    return (
        explode_term_counts(df, col, by)
        .groupBy(*by, "term")
        .agg(F.sum("repeats").alias("occurrences"), count("*").alias("line_count"))
    )
