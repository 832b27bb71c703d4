"""Words and shingles of whole texts as hash arrays, and bounded Arrow slices.

Most of this works on one Arrow batch inside a task. Words are the
lower-cased runs between ASCII white space; a shingle is a run of ``width`` words,
and a text of fewer words has one shingle made of all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
#: Rows of a batch on its way to Python, where texts are long.
BATCH_ROWS = 1000
#: Rows of a query set (benchmark items, templates) that go to every task in one pass.
AT_ONCE = 5000
#: Bytes between words, and bytes with A to Z in lower case.
SPACES = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def bound_batches(spark: SparkSession) -> None:
    """From now on the session sends at most ``BATCH_ROWS`` rows at a time to Python, since a batch of texts takes memory on both sides."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(setting))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text (or list items), so memory follows the longest one, not the batch."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        length = pc.list_value_length if pa.types.is_list(batch.schema.field(column).type) else pc.binary_length
        sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def blocks(queries: DataFrame, most: int = AT_ONCE) -> Iterator[list[Row]]:
    """The distinct rows of a query set in sorted lists of about ``most``, at least one list."""
    rows = queries.distinct()
    n = -(-rows.count() // most) or 1
    for i in range(n):
        yield sorted(rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(n)) == i).collect(), key=repr)


def small(table: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A stored table of a few numbers a row, sent to every task if it has at most ``most`` rows and joined by a shuffle if not."""
    return F.broadcast(table) if table.count() <= most else table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the offsets of each text's words (null: none).

    With ``marks``, case counts and runs of other signs than letters and digits are words of their own.
    """
    texts = pc.fill_null(texts, "")
    return run_hashes(pc.replace_substring_regex(texts, r"([^\p{L}\p{M}\p{N}\s]+)", r" \1 ") if marks else pc.utf8_lower(texts))


def run_hashes(texts: pa.Array, apart: np.ndarray = SPACES, fold: np.ndarray = np.arange(256)) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of bytes that are not ``apart``, read as ``fold`` maps them, and the offsets of each text's runs (null: none).

    A run's hash is a polynomial of its bytes, read off running sums over the
    bytes of all texts, so no word becomes a Python object.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = ~apart[data]
    cut = np.zeros(len(data) + 1, bool)  # a text or a space ends before this byte
    cut[ends] = True
    first = np.flatnonzero(inside & (cut[:-1] | np.concatenate(([True], ~inside[:-1]))))
    last = np.flatnonzero(inside & (cut[1:] | np.concatenate((~inside[1:], [True])))) + 1
    powers = np.cumprod(np.full(len(data), MULTIPLIER))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[fold][data] * powers)))
    unshift = np.cumprod(np.full(len(data), INVERSE))
    return mix((sums[last] - sums[first]) * unshift[first]), np.searchsorted(first, ends)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words in each text, and their offsets."""
    counts = np.diff(offsets)
    left = np.repeat(offsets[1:], counts) - np.arange(len(words))  # words from here to the text's end
    out = words.copy()
    for k in range(1, width):
        has = left > k
        out[has] = (out[has] + np.uint64(k)) * MULTIPLIER ^ words[np.flatnonzero(has) + k]
    keep = left >= width
    keep[offsets[:-1][counts > 0]] = True
    return mix(out[keep]), np.concatenate(([0], np.cumsum(np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))))
