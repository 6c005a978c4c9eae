"""Training job reports: small tables that are logged and returned to the caller."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from loglantern.session import run_concurrently

Report = dict[str, list[dict]]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training job: predictions for every row, and the report."""

    predictions: DataFrame
    report: Report


def _as_dicts(section: DataFrame) -> list[dict]:
    json_col = to_json(struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"})
    return [json.loads(text) for (text,) in section.select(json_col).collect()]


def collect_sections(sections: Mapping[str, DataFrame]) -> Report:
    """Collect report sections to the driver concurrently. Each must be inherently small: a preview or a summary."""
    spark = next(iter(sections.values())).sparkSession
    return dict(
        zip(
            sections,
            run_concurrently(
                spark, [partial(_as_dicts, df) for df in sections.values()]
            ),
        )
    )


def build_volume_sections(line_count: int, level_counts: Mapping[str, int]) -> Report:
    """Build report sections for the raw line count and the non-zero level counts, in descending order."""
    sorted_counts = sorted(
        level_counts.items(), key=lambda entry: (-entry[1], entry[0])
    )
    return {
        "input": [{"line_count": line_count}],
        "level_counts": [
            {"level": level, "line_count": count}
            for level, count in sorted_counts
            if count
        ],
    }


def log_report(report: Report) -> None:
    """Write each section to the log, one row per line."""
    for title, rows in report.items():
        logger.info(
            "%s:\n%s",
            title,
            "\n".join(f"  {json.dumps(row, ensure_ascii=False)}" for row in rows),
        )
