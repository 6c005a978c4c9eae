"""Test queries on small synthetic datasets against results calculated by hand from each query's specification.

These examples catch misinterpretations shared by a query and its reference SQL, which comparing the two would miss.
"""

import math
from datetime import datetime

import pytest

from loglantern.plans.catalog import QUERIES
from tests.builders import at, make_log_line_rows, log_line, write_tables
from tests.comparison import assert_rows

CUTOFF = datetime(2024, 3, 4)

# Lines 1-5 are standard records (only 1-3 have key-value pairs), 6 is fatal, and 7-8 cannot be parsed.
MESSAGES = [
    log_line("alpha alpha n=7 ok=TRUE", "I", "Net", at()),
    log_line("alpha alpha n=007 ok=no", "E", "Net", at(seconds=59.999)),
    log_line("the Beta n=1 n=1e999", "E", "net", at(minutes=1)),
    log_line("12 34", "W", "Net", CUTOFF),
    log_line("lost", "D", "Net").replace("02-28", "02-30"),
    log_line("z=1 a=2", "F", "Net"),
    "junk",
    None,
]
RARE, COMMON = math.log(4 / 2), math.log(4 / 3)

# Errors per hour are 1, 1, 1, 1, 1, 5 and 1. The sixth is 2.04 standard deviations above the mean of the first six.
BURST = [(hour, "Net") for hour in (0, 1, 2, 3, 4, 6)] + [
    (5, component) for component in ("b", "b", "a", "B", "c")
]
EXPECTED_BURST_RESULTS = {
    "spike_top_components": [
        ("E", at(hours=5), 1, "b", 2, 0.4),
        ("E", at(hours=5), 2, "B", 1, 0.2),
        ("E", at(hours=5), 3, "a", 1, 0.2),
    ],
    "spike_threshold_sweep": [
        (window_size, k, 6, int(k < 3))
        for window_size in (6, 12, 24)
        for k in (0.5, 1.0, 2.0, 3.0)
    ],
    "device_error_spikes": [(1, 11, 7, 5, 1, at(hours=5))],
}


@pytest.fixture(scope="module")
def messages_dir(spark, tmp_path_factory):
    csv_lines = [
        "a,b,c,d,e",
        "-1,1,1,TRUE,,extra",
        "2147483647,2147483648,1e3",
        'x,"open',
        None,
    ]
    holdout_results = [
        (1, 0, 0, 1.0),
        (1, 1, 0, 0.9),
        (2, 0, 0, None),
        (2, 1, 2, 1.5),
        (3, None, 1, 0.5),
        (9, 1, 1, 0.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        log_lines=make_log_line_rows(MESSAGES),
        stop_words=[("english", "the")],
        unlabeled_logs=[
            (1, "net", "The alpha beta lost lost"),
            (2, None, None),
            (3, "NET", "Beta"),
        ],
        csv_lines=[
            (line_number, 1, line_number, line)
            for line_number, line in enumerate(csv_lines, 1)
        ]
        + [(9, 2, 2, "no,header")],
        holdout_results=[
            (result_id, *result, at())
            for result_id, result in enumerate(holdout_results)
        ],
        model_runs=[
            (1, "level", "svm", 0.1),
            (2, "level", "forest", None),
            (3, "spike", "forest", None),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_BURST_RESULTS)
def test_query_on_single_error_burst(spark, tmp_path, name):
    lines = [
        log_line("failed", "E", component, at(hours=hour)) for hour, component in BURST
    ]
    assert_rows(
        QUERIES[name](
            spark, write_tables(tmp_path, log_lines=make_log_line_rows(lines))
        ),
        EXPECTED_BURST_RESULTS[name],
    )


def test_hashed_features_for_word_with_known_bucket(spark, tmp_path):
    lines = [
        log_line("alpha b=2 a=0", "I", "Net"),
        log_line("b=true", "E", "Disk"),
        log_line("alpha c=x", "I", "Net"),
    ]
    data_dir = write_tables(tmp_path, log_lines=make_log_line_rows(lines))
    assert_rows(
        QUERIES["hash_bucket_collisions"](spark, data_dir),
        [("word", 856, 1, 2, "alpha", 2)],
    )
    assert_rows(
        QUERIES["level_feature_vectors"](spark, data_dir),
        [
            (1, "I", 2003, [856, 2000], [COMMON, 2.0]),
            (2, "E", 2003, [2000, 2002], [1.0, 1.0]),
            (3, "I", 2003, [856], [COMMON]),
        ],
    )
