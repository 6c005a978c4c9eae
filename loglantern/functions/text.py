"""Unicode-aware tokenization and ``key=value`` extraction for log messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from loglantern.functions.arrays import bind

# With (?U), \s matches Unicode whitespace. A word character is a Unicode letter, a Unicode number or "_".
_WORD_CHARS = r"\p{L}\p{N}_"
NON_WORD_PATTERN = rf"[^{_WORD_CHARS}]+"

# A pair is a word, ":" or "=", and a value that ends at the next whitespace or comma:
#     (\w+)\s*[:=]\s*([^\s,]+)
# That naive regex takes quadratic time on a long word. The two patterns below match the same pairs.
_KEY_VALUE_PATTERN = rf"(?U)[{_WORD_CHARS}]\s*+[:=]\s*+[^\s,]"

# Consumes text through the next pair, or through a separator that is not part of one. Scanning to the separator
# and backtracking to the key is faster than trying every word as a key.
_KEY_VALUE_SCAN_PATTERN = rf"(?U)(?>[^:=]+)\z|(?:[^:=]*[^:={_WORD_CHARS}])?((?>[{_WORD_CHARS}]+))\s*+[:=]\s*+([^\s,]+)|[^:=]*[:=]"

_ALPHA_TOKEN_PATTERN = r"(?U)(?<!\S)\p{L}++(?!\S)"

# Matches underscores, camel-case boundaries ("net2|Hub") and acronym boundaries ("USB|Hub").
_TAG_BOUNDARY_PATTERN = r"_|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def _pieces(text: Column, separator: str) -> Column:
    return array_remove(split(_null_to_empty(text), separator), "")


def alpha_tokens(text: Column) -> Column:
    """Return the whitespace-delimited tokens that contain only letters; ``failed:`` is dropped entirely."""
    return regexp_extract_all(_null_to_empty(text), lit(_ALPHA_TOKEN_PATTERN), 0)


def regex_tokens(text: Column, separator: str = NON_WORD_PATTERN) -> Column:
    """Split on the ``separator`` regex, drop empty tokens and lowercase the rest."""
    return transform(_pieces(text, separator), lambda token: lower(token))


def tag_tokens(tag: Column) -> Column:
    """Split a camel-case or snake-case component tag into words."""
    return _pieces(tag, _TAG_BOUNDARY_PATTERN)


def has_key_value_pair(text: Column) -> Column:
    """Check whether :func:`extract_key_value_pairs` would find a pair; much cheaper than building the map."""
    return (text.contains("=") | text.contains(":")) & text.rlike(_KEY_VALUE_PATTERN)


def extract_key_value_pairs(text: Column) -> Column:
    """Extract ``key=value`` and ``key: value`` pairs into a map sorted by key; duplicate keys keep the last value."""
    # Rewrite the text to "key value,key value," in one pass. Keys and values cannot contain spaces or commas.
    pair_strings = array_remove(
        _pieces(regexp_replace(text, _KEY_VALUE_SCAN_PATTERN, "$1 $2,"), ","), " "
    )
    pairs = transform(
        pair_strings,
        lambda item: _key_value_struct(
            substring_index(item, " ", 1), substring_index(item, " ", -1)
        ),
    )

    def sort_and_deduplicate(entries: Column) -> Column:
        has_unique_keys = size(array_distinct(entries["key"])) == size(entries)
        return when(has_unique_keys, sort_array(entries)).otherwise(
            _keep_last_per_key(entries)
        )

    return map_from_entries(bind(pairs, sort_and_deduplicate))


def _key_value_struct(key: Column, value: Column) -> Column:
    return struct(key.alias("key"), value.alias("value"))


def _keep_last_per_key(pairs: Column) -> Column:
    """Keep the last pair per key. Sorting makes duplicate keys adjacent, so each is compared only with the next."""
    indexed = transform(
        pairs,
        lambda pair, i: struct(
            pair["key"].alias("key"), i.alias("i"), pair.alias("pair")
        ),
    )
    return bind(
        sort_array(indexed),
        lambda ordered: F.filter(
            ordered, lambda item, i: ~item["key"].eqNullSafe(get(ordered, i + 1)["key"])
        ),
    )["pair"]
