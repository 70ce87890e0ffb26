"""Required fields and line parsing for the five CSV feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablearn.functions.sql import literal
from tablearn.operators.csv_checks import matches_file_pattern, parse_lines
from tablearn.sources.csv_files import file_pattern
from tablearn.sources.schemas import SCHEMAS

SALE_KEY = ("house_id", "sale_date")

# Fields that must be non-empty, by feed. Each feed is named after its target table.
REQUIRED_FIELDS = {
    "chapter_views": (),
    "course_views": (),
    "free_trials": ("trial_id",),
    "gym_results": ("competitor_id",),
    "house_sales": SALE_KEY,
}


def filter_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Return the lines from the feed's files, excluding headers."""
    feed_predicate = (
        f"folder = {literal(feed)} AND {matches_file_pattern(file_pattern(feed))}"
    )
    return lines.where(f"{feed_predicate} AND line_no > 1")


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse the feed's lines using the schema of its target table."""
    return parse_lines(
        filter_feed_lines(lines, feed), SCHEMAS[feed], REQUIRED_FIELDS[feed]
    )
