"""Words and bytes of whole texts as flat numpy arrays, for functions that run on Arrow batches inside tasks.

A batch's text column is one buffer of UTF-8 bytes with an offset per row. The helpers here find all words of a
batch at once, hash them, and cut words out again, without a Python loop over rows. Slices keep the arrays small:
memory follows ``SLICE_BYTES``, or the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
# Stands for a NULL id, so that such rows come last.
LAST_ID = (1 << 63) - 1
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_INSIDE = np.ones(256, dtype=bool)
_INSIDE[list(WHITE_SPACE)] = False

# Rabin-Karp hashes modulo 2**64: an odd base has an inverse, so a prefix sum gives the hash of any span.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of a slice in reading order: row number, first byte, and the byte after the last."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_key(text: Column) -> list[Column]:
    """The pair (``text_key``, ``size``) that stands for a text in joins; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("text_key"), F.octet_length(text).alias("size")]


def with_text_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` (``LAST_ID`` for NULL), ``text`` (empty for NULL), and the pair that stands for the text in joins."""
    return docs.select(F.coalesce(F.col(id_col), F.lit(LAST_ID)).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), *text_key(F.col(text_col)))


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per different text: ``text_key``, ``size`` (bytes), ``first_id``, its smallest id, and ``text``.

    Copies are combined before the shuffle, so a group of copies of any size costs one row per task. Callers that use the
    result several times should use all of its columns each time: then the texts are shuffled once.
    """
    return (with_text_key(docs, id_col, text_col)
            .groupBy("text_key", "size")
            .agg(F.min("doc_id").alias("first_id"), F.first("text").alias("text")))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per different text: ``text_key``, ``size``, its smallest id ``first_id``, how many rows have that id
    (``first_rows``), and all its ``rows``. Only keys are shuffled."""
    return (with_text_key(docs, id_col, text_col).groupBy("text_key", "size", "doc_id").agg(F.count("*").alias("times"))
            .groupBy("text_key", "size").agg(F.min("doc_id").alias("first_id"), F.min_by("times", "doc_id").alias("first_rows"),
                                             F.sum("times").alias("rows")))


def later_copies(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Those ``rows`` (``doc_id``, ``text_key``, ``size`` and more) whose text a smaller id has, by their ``copy_groups``."""
    several = groups.where("rows > first_rows").select("text_key", "size", "first_id")
    return rows.join(several, ["text_key", "size"]).where("doc_id > first_id")


def with_rows(function: Callable) -> Callable:
    """A function for ``mapInArrow`` that sees only batches with rows."""
    return lambda batches: function(batch for batch in batches if batch.num_rows)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each slice holds up to ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins; the last offset is the end."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``text_bytes``."""
    offsets = offsets.astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of bytes other than ASCII white space; a word never crosses a row."""
    inside = _INSIDE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin, end = offsets[:-1], offsets[1:] - 1
    begin, end = begin[begin < len(data)], end[end >= 0]
    first[begin], last[end] = inside[begin], inside[end]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(np.repeat(np.arange(len(counts)), counts), starts, np.flatnonzero(last) + 1)


def _power_table(base: int, length: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < length:
        size = max(length, SLICE_BYTES)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:length]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for every span, from one prefix sum over ``values``."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums and sorts of hashes behave like random numbers."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash per word; ``fold_case`` treats A-Z as a-z."""
    return span_hashes((_FOLDED if fold_case else _LETTERS)[data], words.starts, words.ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A 64-bit value per byte, to hash spans of bytes with ``span_hashes``."""
    return _LETTERS[data]


def window_hashes(values: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive values, and whether the window stays inside one row."""
    count = max(0, len(values) - size + 1)
    starts = np.arange(count)
    return span_hashes(values, starts, starts + size), rows[:count] == rows[size - 1:size - 1 + count]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def join_words(data: np.ndarray, offsets: np.ndarray, words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts of the words marked in ``keep``, joined by one space within each row."""
    rows, starts, ends = words.rows[keep], words.starts[keep], words.ends[keep]
    followed = np.zeros(len(rows), dtype=bool)
    followed[:-1] = rows[1:] == rows[:-1]
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    spaces = ends[followed]
    kept[spaces] = True
    data = data.copy()
    data[spaces] = 0x20
    sizes = np.concatenate([[0], np.cumsum(kept)])
    return data[kept], sizes[offsets]
