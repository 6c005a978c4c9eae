"""Shared DuckDB common table expressions (CTEs) for records, key-value pairs, terms and spikes."""

# DuckDB's \s and dot differ slightly from Java's, so the log pattern uses explicit character classes for both.
SPACE_PATTERN = r"[ \t\n\v\f\r]"
REST_OF_LINE_PATTERN = r"([^\n\r\x{85}\x{2028}\x{2029}]*)"
HEADER_PATTERN = rf"(\d\d-\d\d){SPACE_PATTERN}+(\d\d:\d\d:\d\d\.\d\d\d){SPACE_PATTERN}+(\d+){SPACE_PATTERN}+(\d+){SPACE_PATTERN}+(\w){SPACE_PATTERN}+"
LINE_PATTERN = rf"{HEADER_PATTERN}(\w+):{SPACE_PATTERN}+{REST_OF_LINE_PATTERN}"

_UNICODE_SPACE = r"\t-\r\x{85}\p{Z}"
_PAIR_PATTERN = rf"([\p{{L}}\p{{N}}_]+)[{_UNICODE_SPACE}]*[:=][{_UNICODE_SPACE}]*([^{_UNICODE_SPACE},]+)"


def parse_boolean_sql(text: str) -> str:
    """Return SQL that parses a string as a boolean, or yields null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[tT][rR][uU][eE]') THEN true
        WHEN regexp_full_match({text}, '[fF][aA][lL][sS][eE]') THEN false END"""


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a string as a finite number, or yields null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def build_bigrams_sql(words: str) -> str:
    """Return SQL that builds bigrams from a list of words."""
    return f"list_transform(range(1, len({words})), lambda i: {words}[i] || ' ' || {words}[i + 1])"


def build_records_cte(source: str) -> str:
    """Build the ``parsed``, ``kept`` and ``timed`` CTEs from any relation with a ``raw_line`` column."""
    return f"""
parsed AS (
    SELECT *, CASE WHEN time < '24' AND substr(time, 7, 2) < '60'
        THEN try_cast('2024-' || date || ' ' || time AS TIMESTAMP) END AS datetime
    FROM (SELECT *, unnest(regexp_extract(raw_line, '{LINE_PATTERN}',
        ['date', 'time', 'pid', 'tid', 'level', 'component', 'content'])) FROM {source})),
kept AS (SELECT * FROM parsed WHERE level IN ('D', 'E', 'I', 'V', 'W')),
timed AS (SELECT * FROM kept WHERE datetime IS NOT NULL)"""


def build_pairs_cte(records: str, key: str = "line_id") -> str:
    """Build the ``pairs`` CTE: one row per record and attribute key, with its last value in raw and typed form."""
    return f"""
matches AS (
    SELECT * EXCLUDE (keys, texts), unnest(keys) AS pair_key, unnest(texts) AS pair_value,
        generate_subscripts(keys, 1) AS pair_no
    FROM (SELECT *, regexp_extract_all(content, '{_PAIR_PATTERN}', 1) AS keys,
        regexp_extract_all(content, '{_PAIR_PATTERN}', 2) AS texts FROM {records})),
pairs AS (
    SELECT *, {parse_boolean_sql("pair_value")} AS boolean_value, {parse_number_sql("pair_value")} AS number_value,
        coalesce(number_value, boolean_value::DOUBLE) AS numeric_value
    FROM matches QUALIFY pair_no = max(pair_no) OVER (PARTITION BY {key}, pair_key))"""


def build_terms_cte(records: str) -> str:
    """Build the ``terms`` CTE, which adds ``tokens``, ``words`` and ``bigrams`` to each record."""
    return rf"""
terms AS (
    SELECT *, {build_bigrams_sql("words")} AS bigrams FROM (
        SELECT *, list_filter(tokens, lambda token: NOT list_contains(english, lower(token))) AS words FROM (
            SELECT *, {ENGLISH_STOP_WORDS_SQL} AS english, {TOKENS_SQL} AS tokens FROM {records})))"""


def build_flagged_cte(series: str, window: str, value: str = "line_count") -> str:
    """Build the ``flagged`` CTE, which adds lags, rolling statistics and an ``anomaly`` flag over ``window``."""
    return f"""
flagged AS (
    SELECT *, CASE WHEN n > 1 THEN (excess > 0 AND 4 * (n - 1) * excess * excess > n * spread)::INT END AS anomaly
    FROM (
        SELECT *, lag({value}, 1) OVER w AS prev_count, lag({value}, 5) OVER w AS prev_5_count,
            avg({value}) OVER w AS rolling_mean, stddev_samp({value}) OVER w AS rolling_stddev,
            count(*) OVER w AS n, count(*) OVER w * {value} - sum({value}) OVER w AS excess,
            count(*) OVER w * sum({value} * {value}) OVER w - sum({value}) OVER w * sum({value}) OVER w AS spread
        FROM {series} WINDOW w AS ({window} ROWS 5 PRECEDING)))"""


def build_counts_subquery(unit: str, key: str = "level", records: str = "timed") -> str:
    """Build a subquery that counts records per ``key`` and time ``unit``."""
    return f"""(SELECT date_trunc('{unit}', datetime) AS datetime, {key}, count(*) AS line_count
        FROM {records} GROUP BY 1, 2)"""


ENGLISH_STOP_WORDS_SQL = "(SELECT coalesce(list(lower(word)), []) FROM stop_words WHERE list_name = 'english')"
TOKENS_SQL = rf"""list_filter(regexp_split_to_array(coalesce(content, ''), '[{_UNICODE_SPACE}]+'),
    lambda piece: regexp_full_match(piece, '\p{{L}}+'))"""
STATUS_SQL = """CASE WHEN coalesce(raw_line, '') = '' THEN 'blank' WHEN level = '' THEN 'unparsed'
    WHEN level NOT IN ('D', 'E', 'I', 'V', 'W') THEN 'other_level'
    WHEN datetime IS NULL THEN 'bad_time' ELSE 'loaded' END"""

RECORDS_CTE = build_records_cte("log_lines")
LIVE_RECORDS_CTE = build_records_cte("(SELECT DISTINCT * FROM live_lines)")
PAIRS_CTE = f"""{RECORDS_CTE}, {build_pairs_cte("kept")},
modelled AS (SELECT * FROM kept WHERE line_id IN (SELECT line_id FROM pairs))"""
KEPT_TERMS_CTE = f"{RECORDS_CTE}, {build_terms_cte('kept')}"
MODELLED_TERMS_CTE = f"{PAIRS_CTE}, {build_terms_cte('modelled')}"

NUMERIC_KEY_RANKS_CTE = """
key_ranks AS (
    SELECT pair_key, row_number() OVER (ORDER BY count(*) DESC, pair_key) AS key_rank
    FROM pairs WHERE numeric_value IS NOT NULL GROUP BY pair_key QUALIFY key_rank <= 256)"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
CSV_ROWS_CTE = f"""
csv_rows AS (
    SELECT sheet_id, line_no, list_transform(regexp_extract_all(raw_line || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM csv_lines WHERE raw_line <> '' AND regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'))"""
