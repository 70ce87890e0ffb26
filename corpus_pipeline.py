"""Build a training mix from raw documents: filter toxicity, deduplicate and decontaminate.

Each stage reads the previous stage's output. Intermediate results are written as Parquet to the
session's shared directory, so losing an executor never forces an earlier stage to be recomputed.

    python corpus_pipeline.py --data /data/corpus --output /results/mix
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.cli import run_job
from tablearn.llm.corpus import SCHEMAS, read_corpus_table, unpack_documents
from tablearn.llm.decontamination import remove_contaminated
from tablearn.llm.jobs import plan_standard_mix, toxicity_model
from tablearn.llm.line_dedup import remove_repeated_chunks
from tablearn.llm.simhash import remove_near_duplicates
from tablearn.llm.toxicity import remove_toxic
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: DataLocation) -> DataFrame:
    """Drop toxic documents using a model fit on the labelled tables; keep null and empty texts."""
    return remove_toxic(docs, toxicity_model(spark, sf_dir))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Remove duplicate chunks and drop any documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. All other rows pass through unchanged, including
    null and empty texts and duplicate rows.
    """
    deduped_df = remove_repeated_chunks(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_unchanged = F.col("n_removed_lines") == 0
    text = F.col("text")
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(text))
    return unpack_documents(
        deduped_df.where(is_unchanged | text.rlike(r"\S")), text=text, n_chars=n_chars
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Keep one row per near-duplicate group. Null texts and texts with no words form one group."""
    return remove_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Drop documents that contain a benchmark passage; keep null and empty texts."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Return the training text by ``slot`` and ``position``, excluding texts with no words."""
    return plan_standard_mix(docs).texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: DataLocation, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's result under ``output``."""
    folder = JobFolder(spark, "corpus_pipeline", output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.table(name).replace(stage(spark, docs, sf_dir)).read()
    return docs


def training_mix(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Filter, deduplicate, decontaminate and mix the documents."""
    return run(spark, data, output)


if __name__ == "__main__":
    run_job(training_mix, SCHEMAS)
