"""Exact token counting without materializing the tokens.

Texts are split into fixed-size chunks, and the transducer processes all chunks in one vectorized
pass. Each chunk yields a map from its possible start states to its end state and token count. A
parallel prefix scan composes the maps of each text, so one very long text is counted as fast as
many short ones. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.llm.arrays import start_offsets, iter_chunk_slices
from tablearn.llm.transducer import END, SPACE_MARK, Transducer
from tablearn.sources.schemas import InvalidInput

CHUNK_SYMBOLS = 256
LOOK_BACK = 24

# Exercises a model's handling of case, width, spaces, digits, unknown characters and special tokens.
_PROBE_TEXT = "  The Ａﬁ tokenizer's  unbelievable\t2024 résumé <s> \U0001fae0\n  end "


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the full ``text``.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null
    or empty text has a count of 0. The model file only needs to be readable on the driver.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"ranks": read_merge_ranks(model_path)}
    )

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        # The broadcast value lives as long as the worker, so later tasks reuse compiled transitions.
        if "machine" not in broadcast.value:
            broadcast.value["machine"] = Transducer(broadcast.value["ranks"])
        counts = np.zeros(len(texts), dtype=np.int64)
        for rows in iter_chunk_slices(texts):
            decoded = [
                (text or b"").decode(errors="replace")
                for text in texts[rows].to_pylist()
            ]
            counts[rows] = count_tokens(broadcast.value["machine"], decoded)
        return pa.array(counts)

    return docs.withColumn("n_tokens", n_tokens(F.col("text").cast("binary")))


def read_merge_ranks(model_path: str) -> dict[str, float]:
    """Read the merge ranks of a BPE model with byte fallback and no input normalization.

    Raises ``InvalidInput`` for any other kind of model, since its counts would be wrong.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    ranks = {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    probes = [_PROBE_TEXT, *list(ranks)[:: len(ranks) // 500 + 1]]
    is_unchanged = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", SPACE_MARK
    )
    expected = [len(model.encode(probe)) for probe in probes]
    if not is_unchanged or count_tokens(Transducer(ranks), probes).tolist() != expected:
        raise InvalidInput(
            f"{model_path} is not a byte-pair model with byte fallback on raw text"
        )
    return ranks


def count_tokens(transducer: Transducer, texts: Sequence[str]) -> np.ndarray:
    """Count the tokens in each text, including the leading space that the model adds."""
    transducer.limit_memory()
    n_chunks = np.array([(len(text) + 1) // CHUNK_SYMBOLS + 1 for text in texts])
    first_chunks = start_offsets(n_chunks)
    # Prepend one chunk of padding so that every chunk has a look-back window.
    stream = np.full((n_chunks.sum() + 1) * CHUNK_SYMBOLS, END, dtype=np.uint16)
    for start, text in zip(((first_chunks + 1) * CHUNK_SYMBOLS).tolist(), texts):
        if text:
            stream[start : start + len(text) + 1] = transducer.symbols(" " + text)

    is_last = np.zeros(n_chunks.sum(), dtype=bool)
    is_last[first_chunks + n_chunks - 1] = True
    return _compose_state_maps(*_build_state_maps(transducer, stream, is_last))[
        first_chunks
    ]


def _build_state_maps(
    transducer: Transducer, stream: np.ndarray, is_last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the successor index (-1 if none) and token count of each (chunk, start state) entry.

    Entry ``i`` is chunk ``i`` with the start state predicted from its look-back window, which is
    exact if the window contains a break. Otherwise, as in a long run of one letter, the previous
    chunk may end in a different state. Every ambiguous chunk then gets an entry for the state with
    that many pending symbols, and this repeats until every successor has an entry.
    """
    chunks = np.lib.stride_tricks.sliding_window_view(stream, CHUNK_SYMBOLS + 1)
    chunks = chunks[CHUNK_SYMBOLS - 1 :: CHUNK_SYMBOLS]
    look_back = stream.reshape(-1, CHUNK_SYMBOLS)[:-1, -LOOK_BACK:]
    ambiguous_chunks = np.flatnonzero(~transducer.has_break(look_back)).tolist()

    def encode_entry(chunk_idx: int, n_pending: int) -> int:
        start = (chunk_idx + 1) * CHUNK_SYMBOLS
        return chunk_idx << 32 | transducer.state_holding(
            stream[max(start - n_pending, 0) : start]
        )

    entries = successors = counts = np.empty(0, dtype=np.int64)
    new_entries = np.arange(len(chunks)) << 32 | transducer.run(None, look_back)[0]
    while len(new_entries):
        chunk_idx = new_entries >> 32
        end_states, emitted = transducer.run(
            new_entries.astype(np.int32), chunks[chunk_idx]
        )
        next_entries = np.where(
            is_last[chunk_idx], -1, (chunk_idx + 1) << 32 | end_states
        )
        entries = np.append(entries, new_entries)
        counts = np.append(counts, emitted)
        successors = np.append(successors, next_entries)

        missing_states = np.setdiff1d(next_entries[next_entries >= 0], entries).astype(
            np.int32
        )
        lengths = set(map(transducer.n_undecided, missing_states.tolist()))
        candidates = [
            encode_entry(chunk_idx, length)
            for length in lengths
            for chunk_idx in ambiguous_chunks
        ]
        new_entries = np.setdiff1d(np.array(candidates, dtype=np.int64), entries)

    order = np.argsort(entries)
    successor_idx = order[np.searchsorted(entries, successors, sorter=order)]
    return np.where(successors < 0, -1, successor_idx), counts


def _compose_state_maps(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the token counts from each entry to the end of its text, using pointer doubling."""
    while len(active := np.flatnonzero(successors >= 0)):
        successor_idx = successors[active]
        counts[active] += counts[successor_idx]
        successors[active] = successors[successor_idx]
    return counts
