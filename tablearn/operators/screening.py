"""Row-level validation of model input, with reject reasons and counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablearn.functions.sql import case_when, exprs, literal, quoted
from tablearn.sources.schemas import MALFORMED


@dataclass(frozen=True)
class RowValidator:
    """Validates rows against named SQL conditions. A condition that evaluates to null fails."""

    conditions: Mapping[str, str]

    @classmethod
    def filled(cls, *columns: str) -> RowValidator:
        """Create a validator that requires each of the columns to be non-null."""
        return cls({column: f"{quoted(column)} IS NOT NULL" for column in columns})

    def __and__(self, other: RowValidator) -> RowValidator:
        return RowValidator({**self.conditions, **other.conditions})

    @property
    def passed(self) -> str:
        """SQL predicate for valid rows, kept as a plain conjunction to allow predicate pushdown."""
        return " AND ".join(f"({condition})" for condition in self.conditions.values())

    @property
    def reject_reason(self) -> str:
        """SQL expression for the name of the first failed condition, or null for a valid row."""
        named_conditions = self.conditions.items()
        return case_when(
            {
                f"({condition}) IS NOT TRUE": literal(name)
                for name, condition in named_conditions
            }
        )

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the rows that satisfy every condition."""
        return df.where(self.passed)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, with their ``reject_reason``."""
        invalid_df = df.where(f"({self.passed}) IS NOT TRUE")
        return invalid_df.selectExpr("*", f"{self.reject_reason} AS reject_reason")

    def counts(self, df: DataFrame) -> DataFrame:
        """Return ``n_rows`` per ``reject_reason``; valid rows have a null reason."""
        validator = WELL_FORMED_VALIDATOR & self if MALFORMED in df.columns else self
        reasons_df = df.selectExpr(f"{validator.reject_reason} AS reject_reason")
        return reasons_df.groupBy("reject_reason").agg(*exprs("count(1) AS n_rows"))


WELL_FORMED_VALIDATOR = RowValidator({MALFORMED: f"NOT {MALFORMED}"})
