"""Validation and residual-based outlier detection for delivered contest results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.sql import case_when, literal
from tablearn.jobs.deliveries.feeds import filter_feed_lines
from tablearn.jobs.gym.competitors import IS_COMPLETE
from tablearn.jobs.gym.reps_regression import DESIGN
from tablearn.operators.csv_checks import LINE_COLUMNS, parse_lines
from tablearn.operators.residuals import fit_fixed_effects, with_z_scores
from tablearn.plans.lineage import cached
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import SCHEMAS
from tablearn.sources.tables import DataLocation, read_table

FEED = "gym_results"
MAX_Z_SCORE = 3.0


def gym_delivery_screening(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    max_z: float = MAX_Z_SCORE,
) -> DataFrame:
    """Load delivered results, quarantining invalid lines and outliers under the repetitions model.

    The model is trained only on ``gym_results``, so delivered lines are scored independently. Each
    line's ``status`` is the first match among 'malformed', 'incomplete' (an empty field),
    'unscorable' (an unseen gender, or a model without a standard error), 'suspect' (more than
    ``max_z`` standard errors from its ``prediction``) and 'accepted'. Writes the ``model``, its
    training ``row_counts``, the typed ``accepted`` results, and all other lines as ``quarantine``.
    A rerun overwrites these tables, so it never duplicates a line.
    """
    results = read_table(spark, data, FEED, keep_malformed=True)
    lines = filter_feed_lines(read_table(spark, data, "csv_lines"), FEED)
    folder = JobFolder(spark, "gym_delivery_screening", output)
    model_tables = folder.publish(
        row_counts=IS_COMPLETE.counts(results),
        model=fit_fixed_effects(
            IS_COMPLETE.usable(results), DESIGN.numbers, "gender", DESIGN.label
        ),
    )
    score_columns = "status", "prediction", "z"
    with cached(score_lines(lines, model_tables["model"].read(), max_z)) as scored:
        valid = scored.where("status = 'accepted'")
        rejected = scored.where("status != 'accepted'")
        result_tables = folder.publish(
            accepted=valid.select("line_id", *SCHEMAS[FEED], *score_columns),
            quarantine=rejected.select(
                *LINE_COLUMNS, "competitor_id", "reason", *score_columns
            ),
        )
    accepted, quarantine = (
        table.read().select("line_id", "competitor_id", *score_columns)
        for table in result_tables.values()
    )
    return accepted.union(quarantine)


def score_lines(
    lines: DataFrame, model: DataFrame, max_z: float = MAX_Z_SCORE
) -> DataFrame:
    """Parse and score result lines, adding ``status``, ``prediction`` and ``z`` columns."""
    schema = SCHEMAS[FEED]
    parsed = parse_lines(lines, schema).selectExpr(
        *LINE_COLUMNS,
        "reason",
        *(f"IF(reason IS NULL, {c}, NULL) AS {c}" for c in schema),
    )
    status_rules = {
        "reason IS NOT NULL": "'malformed'",
        f"NOT ({IS_COMPLETE.passed})": "'incomplete'",
        "z IS NULL": "'unscorable'",
        f"abs(z) > {literal(max_z)}": "'suspect'",
    }
    status_expr = case_when(status_rules, otherwise="'accepted'")
    return (
        with_z_scores(parsed, model, DESIGN.numbers, "gender", DESIGN.label)
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "* EXCEPT (prediction, z)",
            *(
                f"IF(status = 'incomplete', NULL, {c}) AS {c}"
                for c in ("prediction", "z")
            ),
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. ``--csv-lines`` may be a directory with raw files in gym_results/."""
    run_job(gym_delivery_screening, [FEED, "csv_lines"], argv)


if __name__ == "__main__":
    main()
