"""Feature encoding: category indexing, one-hot encoding and vector assembly.

Categorical values are compared as exact strings and indexed from 0 by descending frequency, with
ties broken by code point. With n known values, nulls and unseen values get index n.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.functions.sql import (
    array_of,
    case_when,
    exprs,
    literal,
    quoted,
    stack,
    string_array,
)
from tablearn.plans.bounded import TooLarge, collect_bounded, local_table
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize
from tablearn.plans.ordering import with_row_number

# A model stores one weight per categorical value, so all values must fit in a single process.
MAX_VALUES = 200_000
# Up to this many values, scanning a frequency-ordered array is faster than a join.
MAX_INLINE_VALUES = 256

LAYOUT_SCHEMA = """
    numbers array<string>, categories array<struct<name: string, values: array<string>>>,
    drop_last boolean"""
_LABELS_SCHEMA = "column_name string, value string, category_index int"


class Term(NamedTuple):
    """A single feature: a numeric column or the indicator for one categorical value."""

    column: str
    value: str | None = None

    @property
    def name(self) -> str:
        """The column name, or a name like ``grade=7`` for an indicator."""
        return self.column if self.value is None else f"{self.column}={self.value}"


def index_of(column: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{column}_index"


@dataclass(frozen=True)
class FeatureLayout:
    """A model's features: numeric columns, then a one-hot block per categorical column.

    With ``drop_last``, each column's least frequent value is indexed but has no indicator.
    """

    numbers: tuple[str, ...]
    categories: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    drop_last: bool = False

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        drop_last: bool = False,
    ) -> FeatureLayout:
        """Fit a layout by collecting the values of all categorical columns in one pass."""
        if not categorical_cols:
            return cls(tuple(numeric_cols))
        counts = collect_bounded(
            count_values(df, categorical_cols), MAX_VALUES, "category values"
        )
        return cls.from_counts(
            numeric_cols, categorical_cols, zip(*counts.to_pydict().values()), drop_last
        )

    @classmethod
    def learn_and_count(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> tuple[FeatureLayout, int]:
        """Return the fitted layout and the row count, obtained by counting a constant column."""
        counts_df = count_values(
            df.selectExpr("*", "'' AS _all"), [*categorical_cols, "_all"]
        )
        counts_table = collect_bounded(counts_df, MAX_VALUES, "category values")
        counts = list(zip(*counts_table.to_pydict().values()))
        category_counts = (count for count in counts if count[0] != "_all")
        n_rows = sum(n for column, _, n in counts if column == "_all")
        return cls.from_counts(numeric_cols, categorical_cols, category_counts), n_rows

    @classmethod
    def from_counts(
        cls,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        counts: Iterable[tuple[str, str, int]],
        drop_last: bool = False,
    ) -> FeatureLayout:
        """Build a layout from (column, value, row count) tuples, most frequent values first."""
        values: dict[str, list[str]] = {column: [] for column in categorical_cols}
        for column, value, _ in sorted(counts, key=lambda count: (-count[2], count[1])):
            values[column].append(value)
        return cls(
            tuple(numeric_cols),
            {column: tuple(values[column]) for column in values},
            drop_last,
        )

    @property
    def block_sizes(self) -> dict[str, int]:
        """The number of one-hot indicators for each categorical column."""
        return {
            column: max(len(values) - self.drop_last, 0)
            for column, values in self.categories.items()
        }

    @property
    def terms(self) -> list[Term]:
        """The features in vector order."""
        indicators = [
            Term(column, value)
            for column, size in self.block_sizes.items()
            for value in self.categories[column][:size]
        ]
        return [*map(Term, self.numbers), *indicators]

    @property
    def unseen(self) -> str:
        """A SQL predicate that is true for encoded rows with a null or unseen categorical value."""
        conditions = (
            f"{quoted(index_of(c))} = {len(v)}" for c, v in self.categories.items()
        )
        return f"({' OR '.join(conditions) or 'false'})"

    def only(self, columns: Collection[str]) -> FeatureLayout:
        """Return a layout restricted to the given columns, preserving feature order."""
        numeric_cols = tuple(name for name in self.numbers if name in columns)
        categories = {
            name: values for name, values in self.categories.items() if name in columns
        }
        return FeatureLayout(numeric_cols, categories, self.drop_last)

    def without(self, column: str) -> FeatureLayout:
        """Return a layout without the given numeric or categorical column."""
        return self.only({*self.numbers, *self.categories} - {column})

    def to_record(self) -> dict:
        """Serialize the layout to a dict matching ``LAYOUT_SCHEMA``."""
        return {
            "numbers": list(self.numbers),
            "categories": [
                {"name": name, "values": list(values)}
                for name, values in self.categories.items()
            ],
            "drop_last": self.drop_last,
        }

    @classmethod
    def from_record(cls, record: Mapping) -> FeatureLayout:
        """Deserialize a layout from the output of ``to_record``."""
        categories = {
            entry["name"]: tuple(entry["values"]) for entry in record["categories"]
        }
        return cls(tuple(record["numbers"]), categories, record["drop_last"])

    def encode(self, df: DataFrame) -> DataFrame:
        """Add an index for each categorical column. Needs no shuffle and supports streaming."""
        inline_exprs = {}
        for column, values in self.categories.items():
            if len(values) > MAX_INLINE_VALUES:
                records = ((value, index) for index, value in enumerate(values))
                labels = local_table(
                    df.sparkSession, records, "_value string, _index int"
                )
                df = _join_index(df, column, labels, len(values))
                continue
            position = f"coalesce(array_position({string_array(values)}, string({quoted(column)})), 0)"
            inline_exprs[index_of(column)] = F.expr(
                f"int(pmod({position} - 1, {len(values) + 1}))"
            )
        return df.withColumns(inline_exprs)

    def labels(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table of ``column_name``, ``value`` and ``category_index``."""
        records = (
            (column, value, index)
            for column, values in self.categories.items()
            for index, value in enumerate(values)
        )
        return local_table(spark, records, _LABELS_SCHEMA)

    def vectorize(self, df: DataFrame, one_hot: bool = True) -> DataFrame:
        """Add an MLlib ``features`` vector.

        If ``one_hot`` is false, each categorical column becomes a single nominal feature.
        """
        sizes = {
            index_of(c): size
            for c, size in self.block_sizes.items()
            if size or not one_hot
        }
        nominal_cols = [
            F.expr(f"double(least({quoted(index_col)}, {size}))").alias(
                f"_{index_col}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for index_col, size in sizes.items()
        ]
        encoded_df = self.encode(df).select("*", *nominal_cols)
        input_cols = encoded_cols = [f"_{index_col}" for index_col in sizes]
        if one_hot and input_cols:
            encoded_cols = [f"{name}_block" for name in input_cols]
            encoder = OneHotEncoder(inputCols=input_cols, outputCols=encoded_cols)
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[*self.numbers, *encoded_cols], outputCol="features"
        )
        return assembler.transform(encoded_df).drop(*input_cols, *encoded_cols)


class IndexedRows(NamedTuple):
    """Indexed rows, the cardinality of each categorical column, and the label lookup table."""

    rows: DataFrame
    sizes: dict[str, int]
    labels: DataFrame

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``column`` by mapping its index back to a string; unseen values become null."""
        column_labels = self.labels.where(f"column_name = {literal(column)}")
        lookup = column_labels.select("category_index", "value").toDF(
            index_of(column), column
        )
        return lookup_join(df, lookup, [index_of(column)], "left")


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` for each ``column_name`` and non-null ``value`` in one pass."""
    pairs = [(literal(column), f"string({quoted(column)})") for column in columns]
    return (
        df.selectExpr(f"{stack(pairs)} AS (column_name, value)")
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(*exprs("count(1) AS n_rows"))
    )


def rank_values(counts: DataFrame, by: Sequence[str] = ("column_name",)) -> DataFrame:
    """Add ``category_index`` to the output of ``count_values``; supports any cardinality."""
    ranked_df = with_row_number(
        counts, "category_index", [F.desc("n_rows"), "value"], by
    )
    return ranked_df.withColumn("category_index", F.expr("int(category_index)"))


def index_categories(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> IndexedRows:
    """Index categorical columns of any cardinality in ``df``, using values from ``train_df``."""
    try:
        layout = FeatureLayout.learn(train_df, (), columns)
    except TooLarge:
        return _index_by_joins(df, train_df, columns)
    return IndexedRows(
        layout.encode(df), layout.block_sizes, layout.labels(df.sparkSession)
    )


def get_block_offsets(block_sizes: Mapping[str, int], first: int = 0) -> dict[str, int]:
    """Return the start offset of each categorical column's one-hot block."""
    return dict(zip(block_sizes, accumulate(block_sizes.values(), initial=first)))


def hot_slots(
    block_sizes: Mapping[str, int], first: int = 0, none: int = -1
) -> list[str]:
    """Return SQL for each indexed column's active one-hot slot, defaulting to ``none``."""
    index_cols = {column: quoted(index_of(column)) for column in block_sizes}
    return [
        f"IF({index_cols[column]} < {block_sizes[column]}, {index_cols[column]} + {offset}, {none})"
        for column, offset in get_block_offsets(block_sizes, first).items()
    ]


def dense_indicators(column: str, size: int) -> str:
    """Return SQL that one-hot encodes an indexed column as a dense array of doubles."""
    prefix = f"array_repeat(0D, {quoted(index_of(column))})"
    padding = f"array_repeat(0D, {size})"
    return f"slice(concat({prefix}, array(1D), {padding}), 1, {size})"


def sparse_vector(
    numeric_cols: Sequence[str], block_sizes: Mapping[str, int]
) -> tuple[int, str, str]:
    """Return the sparse vector size and SQL for an indexed row's non-zero slots and values."""
    indicator_slots = hot_slots(block_sizes, len(numeric_cols))
    numeric_slots = [
        f"IF({quoted(name)} != 0, {slot}, -1)" for slot, name in enumerate(numeric_cols)
    ]
    values = [f"double({quoted(name)})" for name in numeric_cols]
    values += [f"double({slot} >= 0)" for slot in indicator_slots]
    return (
        len(numeric_cols) + sum(block_sizes.values()),
        f"array_remove({array_of(numeric_slots + indicator_slots)}, -1)",
        f"array_remove({array_of(values)}, 0D)",
    )


def slot_names(
    numeric_cols: Sequence[str], block_sizes: Mapping[str, int], labels: DataFrame
) -> DataFrame:
    """Return the ``slot`` and ``name`` of every feature in ``sparse_vector``."""
    slot_cases = {}
    for column, offset in get_block_offsets(block_sizes, len(numeric_cols)).items():
        has_slot = f"column_name = {literal(column)} AND category_index < {block_sizes[column]}"
        slot_cases[has_slot] = f"category_index + {offset}"
    indicator_names = labels.selectExpr(
        f"{case_when(slot_cases)} AS slot", "concat(column_name, '=', value)"
    )
    numeric_names = local_table(
        labels.sparkSession, enumerate(numeric_cols), "slot int, name string"
    )
    return numeric_names.union(indicator_names.where("slot IS NOT NULL"))


def _index_by_joins(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> IndexedRows:
    labels = materialize(rank_values(count_values(train_df, columns)).drop("n_rows"))
    sizes = dict.fromkeys(columns, 0) | dict(
        labels.groupBy("column_name").count().collect()
    )

    def add_index(indexed_df: DataFrame, column: str) -> DataFrame:
        column_labels = labels.where(f"column_name = {literal(column)}")
        lookup = column_labels.selectExpr("value AS _value", "category_index AS _index")
        return _join_index(indexed_df, column, lookup, sizes[column])

    return IndexedRows(reduce(add_index, columns, df), sizes, labels)


def _join_index(
    df: DataFrame, column: str, labels: DataFrame, unseen_index: int
) -> DataFrame:
    keyed_df = df.withColumn("_value", F.expr(f"string({quoted(column)})"))
    return (
        lookup_join(keyed_df, labels, ["_value"], "left")
        .withColumn(index_of(column), F.expr(f"coalesce(_index, {unseen_index})"))
        .drop("_value", "_index")
    )
