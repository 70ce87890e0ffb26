"""Mix sources by target weight, interleaving them evenly throughout the training order.

Each source's documents are shuffled once per epoch and split into fixed-size blocks until its
target is reached. Slot ``i`` of the mix maps to the golden-ratio point ``i / phi mod 1`` and is
assigned to the source whose share of the unit interval contains that point. A source's n-th slot
holds its n-th block. Points are rounded to a lattice, so each source gets exactly one slot per block.

Only built-in Spark functions are used. Planning needs only document sizes, and all ranks and
running totals are computed per slice, so no source is ever sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablearn.llm.corpus import document_key, let, subarray
from tablearn.plans.joins import lookup_join, salted_join
from tablearn.plans.lineage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 100_000
MIN_SLICES = 256

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: document sizes, per-source targets, and the word ranges assigned to each slot."""

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def documents(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of words sampled from the document, including repeats.
        """
        sampled = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        stats = lookup_join(self.sizes, self.targets, ["group"]).join(
            sampled, "row", "left"
        )
        sampled = F.coalesce("taken", F.lit(0)).alias("taken")
        return stats.select(
            "key.doc_id", "size", "source_size", "target", sampled, "group.source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the mixed texts. Sort by ``slot`` and ``position`` to get the training order.

        Each row holds the ``text`` of ``n_words`` words of one ``doc_id``, starting at
        ``first_word``, for one ``epoch`` of its ``source``. ``docs`` must be the documents used to
        build the plan.
        """
        fields = ("slot", "position", "group.source", "epoch", "first_word", "n_words")
        per_row = self.pieces.groupBy("row", "key", "size")
        doc_pieces = materialize(
            per_row.agg(F.collect_list(F.struct(*fields)).alias("pieces"))
        )
        texts = docs.select(document_key().alias("key"), "text")

        def is_partial(piece: Column) -> Column:
            return piece["n_words"] < F.col("size")

        def with_text(piece: Column, words: Column) -> Column:
            start = piece["first_word"]
            excerpt = F.array_join(subarray(words, start, start + piece["n_words"]), "")
            return piece.withField(
                "text", F.when(is_partial(piece), excerpt).otherwise(F.col("text"))
            )

        words_with_whitespace = F.regexp_extract_all(
            "text", F.lit(rf"\s*+{WORD_PATTERN}\s*"), 0
        )
        pieces_with_text = let(
            F.when(F.exists("pieces", is_partial), words_with_whitespace),
            lambda words: F.transform("pieces", lambda piece: with_text(piece, words)),
        )
        joined = salted_join(
            doc_pieces, texts, ["key"], merge=[F.first("text").alias("text")]
        )
        return joined.select("key.doc_id", F.inline(pieces_with_text))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give each ``source`` a ``weight``, cycling ``pattern`` in code point order (nulls last)."""
    groups = (
        docs.select(_source_key().alias("group")).distinct().repartitionByRange("group")
    )
    sliced = materialize(groups.withColumn("slice", F.spark_partition_id()))
    pattern_idx = F.col("offset") % len(pattern)
    weight = F.lit([float(weight) for weight in pattern])[pattern_idx].alias("weight")
    return _with_offsets(sliced, F.lit(1), order=["group"]).select(
        "group.source", weight
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated to sources by weight.

    ``docs`` needs a ``source`` column; ``weights`` needs ``source`` and ``weight``. Each document is
    sampled at most ``max_epochs`` times, and a source's shortfall is redistributed to the others.
    Targets are rounded to whole words. The result is deterministic for a given input and seed.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Null texts have zero words. Every row is treated as a
    separate document.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    row_id = F.monotonically_increasing_id()
    columns = {
        "row": row_id,
        "key": document_key(),
        "group": _source_key(),
        "size": word_count,
    }
    sizes = materialize(
        docs.select(*(column.alias(name) for name, column in columns.items()))
    )
    targets = _targets(sizes, weights, total_share, max_epochs)

    quota = F.floor(F.col("target") + 0.5)
    active_sources = targets.where(quota > 0).withColumns(
        {"quota": quota, "n_blocks": _div(quota + block_words - 1, block_words)}
    )
    blocks = _build_blocks(sizes, active_sources, block_words, seed)
    return MixPlan(
        sizes, targets, blocks.join(_slots(active_sources, seed), ["group", "block"])
    )


def lattice_step(n_points: int) -> int:
    """Return a low-discrepancy step near ``n_points / phi`` that is coprime with ``n_points``."""

    def discrepancy_bound(step: int) -> float:
        """Sum the continued fraction terms of ``n_points / step``; infinite if not coprime."""
        total, dividend = 0, n_points
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total if dividend == 1 else math.inf

    ideal_step = round(n_points * _GOLDEN_SECTION)
    steps = range(max(ideal_step - 100, 1), min(ideal_step + 100, n_points) + 1)
    return min(
        steps,
        key=lambda step: (discrepancy_bound(step), abs(step - ideal_step)),
        default=1,
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that sorts null sources last."""
    return F.struct(
        F.isnull("source").alias("unnamed"), F.col("source").alias("source")
    )


def _targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute per-source word targets by water-filling.

    The rate (words per unit of weight) increases until uncapped sources fill the remaining budget.
    """
    source_weights = (
        weights.where("weight > 0").groupBy(_source_key().alias("group")).sum("weight")
    )
    sources = sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = materialize(
        sources.join(source_weights.toDF("group", "weight"), "group", "left")
    )
    weight = F.coalesce("weight", F.lit(0.0))
    capacity = F.col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = weight * rate > capacity
        remaining = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", F.least(weight * rate, capacity.cast("double"))
            )
        rate = next_rate


def _build_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document word ranges that make up each source's numbered blocks."""
    last_epoch = _div(F.col("quota") - 1, F.col("source_size")).cast("int")
    n_slices = _div(F.col("n_rows"), ROWS_PER_SLICE) + MIN_SLICES
    sort_key = F.xxhash64("key", "copy", "epoch", F.lit(seed))
    doc_epochs = (
        lookup_join(_with_copy_numbers(sizes.where("size > 0")), sources, ["group"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumns(
            {
                "draw": sort_key,
                "slice": F.col("epoch") * n_slices + F.pmod(sort_key, n_slices),
            }
        )
        .select("group", "slice", "draw", "row", "key", "size", "epoch", "quota")
    )
    doc_offsets = _with_offsets(
        doc_epochs, F.col("size"), by=["group"], order=["draw", "key", "row"]
    )

    offset = F.col("offset")
    end = F.least(offset + F.col("size"), F.col("quota"))
    block = F.explode(F.sequence(_div(offset, block_words), _div(end - 1, block_words)))
    start = F.greatest(offset, F.col("block") * block_words)
    return (
        doc_offsets.where(offset < end)
        .withColumn("block", block)
        .select(
            "group",
            "block",
            "row",
            "key",
            "size",
            "epoch",
            (start % block_words).alias("position"),
            (start - offset).alias("first_word"),
            (F.least(end, (F.col("block") + 1) * block_words) - start).alias("n_words"),
        )
    )


def _with_copy_numbers(sizes: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index so that duplicate rows are shuffled independently."""
    if sizes.groupBy("key", "group").count().where("count > 1").count() == 0:
        return sizes.withColumn("copy", F.lit(0).cast("long"))
    sliced = sizes.withColumn("slice", _div(F.col("row"), ROWS_PER_SLICE))
    numbered = _with_offsets(sliced, F.lit(1), by=["key", "group"], order=["row"])
    return numbered.withColumnRenamed("offset", "copy")


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """Assign each ``slot`` to a source ``group``, with its rank in that source as ``block``."""
    n_sources, n_slots = sources.agg(
        F.count("*"), F.coalesce(F.sum("n_blocks"), F.lit(0))
    ).first()
    source_slice = F.pmod(
        F.xxhash64("group", F.lit(seed)), F.lit(n_sources // ROWS_PER_SLICE + 1)
    )
    sliced = sources.select("group", "n_blocks", source_slice.alias("slice"))
    source_ranges = _with_offsets(sliced, F.col("n_blocks"), order=["group"])

    # Binned range join: with one cell per source, a point joins to two source ranges on average.
    cell_size = n_slots // max(n_sources, MIN_SLICES) + 1
    first = F.col("offset")
    last = F.col("offset") + F.col("n_blocks") - 1
    cell = F.explode(F.sequence(_div(first, cell_size), _div(last, cell_size)))
    point = F.col("slot").cast("decimal(18)") * lattice_step(n_slots) % max(n_slots, 1)
    points = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    slots = salted_join(
        points.withColumn("cell", _div(F.col("point"), cell_size)),
        source_ranges.withColumn("cell", cell),
        ["cell"],
    ).where(F.col("point").between(first, last))

    slot_slice = _div(F.col("slot"), min(n_slots // MIN_SLICES + 1, ROWS_PER_SLICE))
    slots = materialize(slots.select("group", "slot", slot_slice.alias("slice")))
    ranked = _with_offsets(slots, F.lit(1), by=["group"], order=["slot"])
    return ranked.select("group", "slot", F.col("offset").alias("block"))


def _with_offsets(
    df: DataFrame, amount: Column, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each ``by`` group.

    Rows are ordered by ``slice`` and then by ``order``.
    """

    def sum_preceding(values: Column, window: Window) -> Column:
        return (
            F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - values
        )

    keys = [*by, "slice"]
    slice_totals = df.groupBy(*keys).agg(F.sum(amount).alias("total"))
    slice_offset = sum_preceding(
        F.col("total"), Window.partitionBy(*by).orderBy("slice")
    )
    local_offset = sum_preceding(amount, Window.partitionBy(*keys).orderBy(*order))
    joined = df.join(slice_totals.select(*keys, slice_offset.alias("offset")), keys)
    return joined.withColumn("offset", F.col("offset") + local_offset)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
