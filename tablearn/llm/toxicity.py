"""Score documents for toxicity (insults) with a string-kernel SVM.

Training uses a bounded sample of labelled sentences. Scoring covers every word of every text and
requires no shuffle. See ``string_kernel`` for the classifier and ``toxic_terms`` for training.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablearn.llm.arrays import iter_chunk_slices, release_memory
from tablearn.llm.toxic_terms import MODEL_SCHEMA, ToxicityModel, fit_sentence_model

THRESHOLD = 0.5
# Sigmoid slope that maps the training margins -1 and 1 to the scores 0.02 and 0.98.
SCORE_SLOPE = 4.0

_SENTENCE_END = r"[.!?]\s+|\n"
_TEXT_CHUNK_PATTERN = r"(?s).{1,499}(?:\s|\z)|.{1,500}"


def sample_labelled_sentences(
    docs: DataFrame, labels: DataFrame, documents_per_label: int = 4000
) -> DataFrame:
    """Return ``doc_id``, ``sentence`` and ``toxic`` for a deterministic sample of labelled docs.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Nulls and other values are ignored, and a
    document with conflicting labels is treated as toxic. Sentences inherit their document's label,
    and those over 500 characters are split into chunks.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic"))
    )
    doc_labels = doc_labels.toDF("doc_id", "toxic").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    clean, toxic = (
        doc_labels.where(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(documents_per_label)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    chunks = F.transform(
        F.split(F.make_valid_utf8("text"), _SENTENCE_END),
        lambda sentence: F.regexp_extract_all(sentence, F.lit(_TEXT_CHUNK_PATTERN), 0),
    )
    return sample.select(
        "doc_id", F.explode(F.flatten(chunks)).alias("sentence"), "toxic"
    )


def train_toxicity_model(
    sentences: DataFrame, max_sentences: int = 250_000, n_landmarks: int = 768
) -> ToxicityModel:
    """Train the model on at most ``max_sentences`` rows from ``sample_labelled_sentences``.

    A toxic label only needs to hold for one sentence per ``doc_id``, so give individually labelled
    sentences unique ids. Unless both classes are present, the model classifies everything as clean.
    """

    def fit(sample: pa.Table) -> pa.Table:
        groups = np.unique(sample["doc_id"].to_numpy(), return_inverse=True)[1].astype(
            np.int32
        )
        is_toxic = sample["toxic"].to_numpy() == 1
        model = fit_sentence_model(
            sample["sentence"].combine_chunks(), groups, is_toxic, n_landmarks
        )
        release_memory()
        return pa.Table.from_pylist([model.to_record()], MODEL_SCHEMA)

    # Train in the task that draws the sample, so only the model is collected to the driver.
    sample = sentences.orderBy(F.hash("doc_id"), "doc_id", "sentence").limit(
        max_sentences
    )
    model_rows = (
        sample.groupBy().applyInArrow(fit, from_arrow_schema(MODEL_SCHEMA)).collect()
    )
    return ToxicityModel.from_record(model_rows[0]) if model_rows else ToxicityModel()


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score text from 0 to 1, where ``THRESHOLD`` or above is toxic. Null or empty text is clean."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for rows in iter_chunk_slices(texts):
            margins[rows] = model.margins(texts[rows])
        return pa.array(1 / (1 + np.exp(-SCORE_SLOPE * margins)))

    return toxicity(F.make_valid_utf8(text))


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the documents that score below ``THRESHOLD``, unchanged."""
    return docs.where(toxicity_score("text", model) < THRESHOLD)
