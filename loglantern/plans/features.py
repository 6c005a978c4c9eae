"""Feature engineering queries for the level model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from loglantern.functions.arrays import constant_array
from loglantern.functions.vectors import vector_entries
from loglantern.ml.level_features import LevelFeatures, MessageEncoder
from loglantern.ml.level_model import LEVEL_SEED
from loglantern.operators import indexing, sampling, weighting
from loglantern.operators.layout import with_column_no_pushdown
from loglantern.operators.parsing import LEVELS
from loglantern.operators.profiling import level_counts, sort_by_count
from loglantern.operators.text import with_terms
from loglantern.plans import inputs
from loglantern.plans.definitions import (
    MODELLED_TERMS_CTE,
    NUMERIC_KEY_RANKS_CTE,
    PAIRS_CTE,
    RECORDS_CTE,
)
from loglantern.scratch import materialize
from loglantern.sources.tables import read_stop_words, read_table

# ``hashed``: one row per occurrence of a word or bigram, with its bucket. The steps and constants
# implement MurmurHash3 (x86, 32 bits, seed 42) over the term's UTF-8 bytes.
_HASHED = f"""{MODELLED_TERMS_CTE},
appearances AS (
    SELECT line_id, 'word' AS kind, unnest(words) AS term FROM terms
    UNION ALL SELECT line_id, 'bigram', unnest(bigrams) FROM terms),
blocks AS (
    SELECT term, size, range(size // 4 + 1)
        .list_transform(lambda i: ('0x' || bytes[8 * i + 7 : 8 * i + 8] || bytes[8 * i + 5 : 8 * i + 6]
            || bytes[8 * i + 3 : 8 * i + 4] || bytes[8 * i + 1 : 8 * i + 2])::UBIGINT::HUGEINT)
        .list_transform(lambda k: k * 3432918353 % 4294967296)
        .list_transform(lambda k: ((k << 15) | (k >> 17)) * 461845907 % 4294967296) AS mixed
    FROM (SELECT DISTINCT term, strlen(term) AS size, hex(encode(term)) || '00000000' AS bytes FROM appearances)),
hashes AS (
    SELECT term, xor(xor(body, mixed[-1]), size) AS h1, xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
        xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3, xor(h3, h3 >> 16) AS h4,
        h4 - (h4 >> 31) * 4294967296 AS signed
    FROM (SELECT *, list_reduce(list_prepend(42::HUGEINT, mixed[1 : size // 4]),
        lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296) AS body FROM blocks)),
hashed AS (
    SELECT line_id, kind, term, ((signed % 1000 + 1000) % 1000)::INT AS bucket
    FROM appearances JOIN hashes USING (term))"""

_WEIGHTED = f"""{_HASHED},
weighted AS (
    SELECT line_id, kind, bucket,
        count(*) * ln(((SELECT count(*) FROM modelled) + 1) / (count(*) OVER (PARTITION BY kind, bucket) + 1))
            AS weight
    FROM hashed GROUP BY line_id, kind, bucket)"""


def _load_modelled_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_terms(
        inputs.modelled(spark, data_dir), read_stop_words(spark, data_dir)
    )


def _compute_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hashed = MessageEncoder(read_stop_words(spark, data_dir)).hash_terms(
        inputs.modelled(spark, data_dir)
    )
    return hashed.select("line_id", "word_counts", "bigram_counts")


def top_terms_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 words by total TF-IDF weight for each severity level."""
    top_terms = weighting.top_terms_by_level(
        _load_modelled_terms(spark, data_dir), "words"
    )
    return top_terms.select(
        "level", "position", col("term").alias("word"), "occurrences", "score"
    )


TOP_TERMS_BY_LEVEL_SQL = f"""WITH {MODELLED_TERMS_CTE},
used AS (SELECT line_id, level, unnest(words) AS word FROM terms),
rarities AS (
    SELECT word, ln(((SELECT count(*) FROM modelled) + 1) / (count(DISTINCT line_id) + 1)) AS rarity
    FROM used GROUP BY word)
SELECT level, row_number() OVER (PARTITION BY level ORDER BY count(*) * rarity DESC, word)::INT AS position,
    word, count(*) AS occurrences, count(*) * rarity AS score
FROM used JOIN rarities USING (word) GROUP BY level, word, rarity QUALIFY position <= 20"""


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each message's words and bigrams in 1000 hash buckets each."""
    vector_cols = {"word": "word_counts", "bigram": "bigram_counts"}
    entries = weighting.explode_buckets(
        _compute_term_counts(spark, data_dir), vector_cols, ["line_id"]
    )
    return entries.select(
        "line_id", "kind", "bucket", col("value").cast("int").alias("term_count")
    )


HASHING_TF_SQL = f"WITH {_HASHED} SELECT line_id, kind, bucket, count(*)::INT AS term_count FROM hashed GROUP BY ALL"


def hashing_tf_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fixed-length array of hashed word counts per log file, for tools that need dense input."""
    terms = with_terms(inputs.kept(spark, data_dir), read_stop_words(spark, data_dir))
    return weighting.hashing_tf_dense(terms, "words", ["file_id"]).withColumnRenamed(
        "term_total", "word_count"
    )


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each message's hashed word and bigram counts by their IDF across all messages."""
    counts = materialize(_compute_term_counts(spark, data_dir), "term-counts")
    word_weights, bigram_weights = weighting.fit_idf(
        counts, ["word_counts", "bigram_counts"]
    )
    weighted = weighting.apply_weights(counts, "word_counts", "word", word_weights)
    weighted = weighting.apply_weights(
        weighted, "bigram_counts", "bigram", bigram_weights
    )
    entries = weighting.explode_buckets(
        weighted, {"word": "word", "bigram": "bigram"}, ["line_id"]
    )
    return entries.withColumnRenamed("value", "weight")


TF_IDF_SQL = f"WITH {_WEIGHTED} SELECT * FROM weighted"


def tf_idf_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each message's words by smoothed IDF, so that even a word in every message has nonzero weight."""
    weighted = weighting.tf_idf_smooth(
        _load_modelled_terms(spark, data_dir), "words", ["line_id"]
    )
    return weighted.withColumnRenamed("term", "word")


TF_IDF_SMOOTH_SQL = f"""WITH {MODELLED_TERMS_CTE}
SELECT line_id, word,
    count(*) * (ln(((SELECT count(*) FROM modelled) + 1) / (count(*) OVER (PARTITION BY word) + 1)) + 1) AS weight
FROM (SELECT line_id, unnest(words) AS word FROM terms) GROUP BY line_id, word"""


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile term collisions per hash bucket, to help choose the number of features and interpret model weights."""
    return weighting.profile_hash_buckets(
        _load_modelled_terms(spark, data_dir), {"word": "words", "bigram": "bigrams"}
    )


HASH_BUCKET_COLLISIONS_SQL = f"""WITH {_HASHED}
SELECT kind, bucket, count(*) AS distinct_terms, sum(n)::BIGINT AS occurrences,
    first(term ORDER BY n DESC, term) AS top_term, max(n) AS top_term_occurrences
FROM (SELECT kind, bucket, term, count(*) AS n FROM hashed GROUP BY ALL) GROUP BY kind, bucket"""


def index_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode components and levels as integer indices, in descending order of frequency."""
    records = materialize(
        inputs.modelled(spark, data_dir).select("line_id", "component", "level"),
        "categories",
    )
    levels = [
        row.level
        for row in sort_by_count(level_counts(records)).limit(len(LEVELS)).collect()
    ]
    level_index = (
        array_position(constant_array(levels, "string"), col("level")) - 1
    ).cast("int")
    indexed = indexing.index_by_frequency(records, "component")
    return indexed.select(
        "line_id",
        "component",
        "component_index",
        "level",
        level_index.alias("level_index"),
    )


INDEX_BY_FREQUENCY_SQL = f"""WITH {PAIRS_CTE}
SELECT line_id, component, (dense_rank() OVER (ORDER BY per_component DESC, component) - 1)::INT AS component_index,
    level, (dense_rank() OVER (ORDER BY per_level DESC, level) - 1)::INT AS level_index
FROM (SELECT *, count(*) OVER (PARTITION BY component) AS per_component,
    count(*) OVER (PARTITION BY level) AS per_level FROM modelled)"""


def index_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabeled records with an alphabetical index of known components. Unseen components map to null."""
    unlabeled = read_table(spark, data_dir, "unlabeled_logs")
    indexed = indexing.index_alphabetically(
        unlabeled, "component", known=inputs.kept(spark, data_dir)
    )
    return indexed.select("record_id", "component", "component_index")


INDEX_DISTINCT_SQL = f"""WITH {RECORDS_CTE},
known AS (
    SELECT component, (row_number() OVER (ORDER BY component) - 1)::INT AS component_index FROM kept GROUP BY 1)
SELECT record_id, component, component_index FROM unlabeled_logs LEFT JOIN known USING (component)"""


def level_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each message's TF-IDF weights, numeric attributes and component rank into one sparse vector."""
    examples = MessageEncoder(read_stop_words(spark, data_dir)).examples(
        inputs.kept(spark, data_dir)
    )
    features = LevelFeatures.fit(examples)
    vectors = with_column_no_pushdown(
        features.transform(examples), "features", col("features")
    )
    nonzero_entries = F.filter(
        vector_entries(col("features")), lambda entry: entry["value"] != 0
    )
    return vectors.withColumn("entries", nonzero_entries).select(
        "line_id",
        "level",
        lit(features.size).alias("vector_size"),
        col("entries.position").alias("positions"),
        col("entries.value").alias("weights"),
    )


LEVEL_FEATURE_VECTORS_SQL = f"""WITH {_WEIGHTED}, {NUMERIC_KEY_RANKS_CTE},
entries AS (
    SELECT line_id, bucket + CASE kind WHEN 'word' THEN 0 ELSE 1000 END AS slot, weight FROM weighted
    UNION ALL SELECT line_id, 1999 + key_rank, numeric_value FROM pairs JOIN key_ranks USING (pair_key)
    UNION ALL SELECT line_id, 2000 + (SELECT count(*) FROM key_ranks),
        dense_rank() OVER (ORDER BY n DESC, component) - 1
    FROM (SELECT *, count(*) OVER (PARTITION BY component) AS n FROM modelled))
SELECT line_id, level, (2001 + (SELECT count(*) FROM key_ranks))::INT AS vector_size,
    coalesce(list(slot::INT ORDER BY slot) FILTER (weight <> 0), []) AS positions,
    coalesce(list(weight ORDER BY slot) FILTER (weight <> 0), []) AS weights
FROM modelled JOIN entries USING (line_id) GROUP BY line_id, level"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the level model's input records 80/20 into training and test sets."""
    return sampling.train_test_split(
        inputs.modelled(spark, data_dir).select("line_id", "level"), LEVEL_SEED
    )
