"""Test data builders and assertions for the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.plans.bounded import local_table
from tests.support import get_executed_plan

SYLLABLES = "an ba de el fi go hu ka le mi nu op qu ra se ti vo wa xe zu é ñ ß".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "key row doc variant spans count group slice size words token chunk lines place offset block "
    "fingerprint root _salt _key col a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and blank texts, duplicate rows and ids, and extreme ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, generate_text(9004, 40)),
        (None, generate_text(9005, 40)),
        (9005, generate_text(9005, 40)),
        (9005, generate_text(9005, 40)),
        (9005, generate_text(9006, 40)),
        (-(2**63), "\x00 zero \x00" * 9 + "\U0001f600 İSTANBUL ẞ x y"),
        (2**63 - 2, "\x00 zero \x00" * 9),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text``, extra fields and clashing columns."""
    df = local_table(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the ``CLASHING_NAMES`` columns are unchanged."""
    distinct_df = result_df.select(*(f"`{name}`" for name in CLASHING_NAMES)).distinct()
    assert [tuple(row) for row in distinct_df.collect()] == [tuple(CLASHING_NAMES)]


def assert_built_in_only(result_df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def null_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
