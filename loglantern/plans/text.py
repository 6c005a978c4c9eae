"""Queries that split messages into tokens, words and bigrams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, map_entries, size, transform

from loglantern.operators import text
from loglantern.operators.weighting import count_unseen_terms
from loglantern.plans import inputs
from loglantern.plans.definitions import (
    ENGLISH_STOP_WORDS_SQL,
    KEPT_TERMS_CTE,
    MODELLED_TERMS_CTE,
    RECORDS_CTE,
    TOKENS_SQL,
    build_bigrams_sql,
)
from loglantern.sources.tables import read_stop_words


def preprocess_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the level model's input: timestamp, tokens, words, bigrams and attributes."""
    enriched = text.preprocess_logs(
        inputs.kept(spark, data_dir), inputs.LOG_YEAR, read_stop_words(spark, data_dir)
    )
    key_values = transform(
        map_entries("pairs"), lambda pair: concat_ws("=", pair["key"], pair["value"])
    )
    return enriched.select(
        "line_id",
        "datetime",
        "component",
        "content",
        col("tokens").alias("content_tokens"),
        col("words").alias("content_cleaned"),
        col("bigrams").alias("content_ngrams"),
        key_values.alias("key_values"),
    )


PREPROCESS_LOGS_SQL = f"""WITH {MODELLED_TERMS_CTE},
lists AS (SELECT line_id, list(pair_key || '=' || pair_value ORDER BY pair_key) AS key_values FROM pairs GROUP BY 1)
SELECT line_id, datetime, component, content, tokens AS content_tokens, words AS content_cleaned,
    bigrams AS content_ngrams, key_values
FROM terms JOIN lists USING (line_id)"""


def tokenize_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into its purely alphabetic tokens."""
    return text.tokenize_alpha(inputs.kept(spark, data_dir)).select("line_id", "tokens")


TOKENIZE_ALPHA_SQL = (
    f"WITH {RECORDS_CTE} SELECT line_id, {TOKENS_SQL} AS tokens FROM kept"
)


def tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message on non-word characters into lowercase tokens, keeping numbers and identifiers."""
    return text.tokenize_regex(inputs.kept(spark, data_dir)).select("line_id", "tokens")


TOKENIZE_REGEX_SQL = rf"""WITH {RECORDS_CTE}
SELECT line_id, list_transform(regexp_extract_all(content, '[\p{{L}}\p{{N}}_]+'), lambda run: lower(run)) AS tokens
FROM kept"""


def tokenize_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each distinct component tag, remove stop words and generate bigrams."""
    components = inputs.kept(spark, data_dir).select("component").distinct()
    return text.tokenize_component(
        components, read_stop_words(spark, data_dir)
    ).withColumnRenamed("words", "cleaned")


TOKENIZE_COMPONENT_SQL = rf"""WITH {RECORDS_CTE},
tags AS (
    SELECT component, {ENGLISH_STOP_WORDS_SQL} AS english, regexp_extract_all(regexp_replace(regexp_replace(
        component, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g'), '[^_]+') AS tokens
    FROM (SELECT DISTINCT component FROM kept)),
worded AS (SELECT *, list_filter(tokens, lambda token: NOT list_contains(english, lower(token))) AS cleaned FROM tags)
SELECT component, tokens, cleaned, {build_bigrams_sql("cleaned")} AS bigrams FROM worded"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each message's tokens, and count the tokens removed."""
    terms = text.with_terms(
        inputs.kept(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return terms.select(
        "line_id", "words", (size("tokens") - size("words")).alias("removed")
    )


REMOVE_STOPWORDS_SQL = f"""WITH {KEPT_TERMS_CTE}
SELECT line_id, words, (len(tokens) - len(words))::INT AS removed FROM terms"""


def remove_custom_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tokens with the custom ``log_noise`` stop words and with the default list, in separate columns."""
    custom_stop_words = read_stop_words(spark, data_dir, "log_noise")
    tokens = text.tokenize_alpha(inputs.kept(spark, data_dir))
    cleaned = text.remove_custom_stopwords(
        tokens, custom_stop_words, output="custom_cleaned"
    )
    cleaned = text.remove_custom_stopwords(cleaned, output="default_cleaned")
    return cleaned.select("line_id", "custom_cleaned", "default_cleaned")


REMOVE_CUSTOM_STOPWORDS_SQL = f"""WITH {RECORDS_CTE},
listed AS (
    SELECT line_id, {TOKENS_SQL} AS tokens, {list(text.DEFAULT_NOISE_WORDS)} AS defaults,
        (SELECT list(word) FROM stop_words WHERE list_name = 'log_noise') AS noise
    FROM kept)
SELECT line_id, list_filter(tokens, lambda t: NOT list_contains(coalesce(noise, defaults), t)) AS custom_cleaned,
    list_filter(tokens, lambda t: NOT list_contains(defaults, t)) AS default_cleaned
FROM listed"""


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each bigram and the number of records containing it."""
    terms = text.with_terms(
        inputs.kept(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return text.count_terms(terms, "bigrams").withColumnRenamed("term", "bigram")


BIGRAM_COUNTS_SQL = f"""WITH {KEPT_TERMS_CTE}
SELECT bigram, count(*) AS occurrences, count(DISTINCT line_id) AS line_count
FROM (SELECT line_id, unnest(bigrams) AS bigram FROM terms) GROUP BY bigram"""


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure input drift before scoring by reporting each new message's component and words unseen in training."""
    stop_words = read_stop_words(spark, data_dir)
    scoring_terms = text.with_terms(
        inputs.read_unlabeled_messages(spark, data_dir), stop_words
    )
    return count_unseen_terms(
        scoring_terms,
        text.with_terms(inputs.modelled(spark, data_dir), stop_words),
        "record_id",
    )


SCORING_INPUT_DRIFT_SQL = f"""WITH {MODELLED_TERMS_CTE},
new_words AS (
    SELECT record_id, word, word NOT IN (SELECT unnest(words) FROM terms) AS unseen
    FROM (SELECT record_id, unnest({TOKENS_SQL}) AS word FROM unlabeled_logs)
    WHERE lower(word) NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'english'))
SELECT record_id, coalesce(component IN (SELECT component FROM modelled), false) AS component_seen,
    count(word)::INT AS word_count, (count(*) FILTER (unseen))::INT AS unseen_words
FROM unlabeled_logs LEFT JOIN new_words USING (record_id) GROUP BY record_id, component"""
