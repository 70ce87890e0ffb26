"""Feature columns and row validators shared by the gym models."""

from __future__ import annotations

from tablearn.functions.sql import array_of
from tablearn.operators.screening import RowValidator

MEASURES = ("age", "height", "weight", "no_of_reps")
MEASURE_VECTOR = array_of(f"double({measure})" for measure in MEASURES)

HAS_MEASURES = RowValidator.filled(*MEASURES)
IS_COMPLETE = RowValidator.filled("competitor_id", "gender") & HAS_MEASURES
