"""Helpers shared by the corpus operators: written stages, size-checked joins, word arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.session import run_dir

TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

#: A side with at most this many rows of a few fixed-width columns may be broadcast.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    This cuts lineage with files that outlive the executors that wrote them.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def small_or_shuffled(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a written narrow table when it has at most ``limit`` rows.

    A larger table is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= limit else df


def held_out(id_column: Column, folds: int) -> Column:
    """Whether a row belongs to the held-out fold: crc32 of the id as text, modulo ``folds``, is 0.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds == 0


def text_array(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with nulls as empty texts."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()), "")


def split_words(texts: pa.Array, lower: bool) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between runs of space, tab, newline, vertical tab, form feed and carriage return.

    Returns a code for each word, the offsets of each text's words (one more than there
    are texts), and the distinct words that the codes point to.  ``lower`` turns A-Z to a-z.
    Only ASCII bytes separate, so the bytes can be worked on as they are.
    """
    _, where, data = texts.buffers()
    bounds = np.frombuffer(where, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0]: bounds[-1]]
    bounds = bounds - bounds[0]
    inside = (raw != 32) & (raw - np.uint8(9) > 4)  # bytes below 9 wrap around
    fresh = np.ones(len(raw) + 1, bool)  # the byte before isn't in the same word
    np.logical_not(inside, out=fresh[1:])
    fresh[bounds] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    letters = raw[inside]
    if lower:
        letters |= (letters - np.uint8(65) < 26).view(np.uint8) << 5
    cuts = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(letters))
    encoded = words.dictionary_encode()
    return (encoded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, bounds),
            encoded.dictionary)
