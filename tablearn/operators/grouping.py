"""Map the values of a high-cardinality categorical column to a small set of groups."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.functions.sql import case_when, literal, is_in, quoted
from tablearn.operators.features import MAX_INLINE_VALUES, FeatureLayout
from tablearn.plans.bounded import TooLarge, collect_bounded

OTHER = "OTHER"


def register_grouping(name: str, mapping_df: DataFrame, default: str = OTHER) -> None:
    """Register the SQL function ``name(text)`` from a (value, group) mapping table.

    Nulls and unmapped values return ``default``. Catalyst inlines the function: a small mapping
    becomes a ``CASE`` expression in the calling query, and a large one becomes a join.
    """
    spark = mapping_df.sparkSession
    members_df = mapping_df.toDF("member", "member_group")
    try:
        members_table = collect_bounded(members_df, MAX_INLINE_VALUES, "group members")
    except TooLarge:
        view_name = quoted(f"{name}_members")
        members_df.createOrReplaceTempView(view_name)
        group_expr = f"(SELECT max(member_group) FROM {view_name} WHERE member = text)"
    else:
        members_by_group = defaultdict(list)
        for row in members_table.to_pylist():
            members_by_group[row["member_group"]].append(row["member"])
        group_expr = case_when(
            {
                is_in("text", values): literal(group)
                for group, values in members_by_group.items()
            }
        )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(text STRING) RETURNS STRING "
        f"RETURN coalesce({group_expr}, {literal(default)})"
    )


def group_rare_values(
    df: DataFrame, column: str, output_col: str, max_groups: int
) -> DataFrame:
    """Add ``output_col`` and its index, mapping all but the most frequent values to OTHER."""
    counts = (
        df.where(f"{quoted(column)} != {literal(OTHER)}")
        .groupBy(quoted(column))
        .count()
    )
    top_counts = dict(
        counts.orderBy(F.desc("count"), quoted(column)).limit(max_groups - 1).collect()
    )
    group_counts = top_counts | {OTHER: df.count() - sum(top_counts.values())}
    layout = FeatureLayout.from_counts(
        (), [output_col], ((output_col, *entry) for entry in group_counts.items())
    )
    group_expr = (
        f"IF({is_in(quoted(column), top_counts)}, {quoted(column)}, {literal(OTHER)})"
    )
    return layout.encode(df.withColumn(output_col, F.expr(group_expr)))
