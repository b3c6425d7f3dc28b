"""Find texts that may share a passage, with few comparisons and without missing any.

In every stretch as long as a shared passage must be, the gram with the smallest hash is its anchor. Equal stretches
have equal anchors, so a stretch whose anchor occurs nowhere else is not repeated. Anchors are few, and only they are
counted over the whole corpus; what remains is compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.texts import sliding_minimum, text_bytes, text_slices, window_hashes, with_rows

KEY = ["text_key", "size"]


def stretch_anchors(values: np.ndarray, rows: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every stretch of ``size`` values (0 if it crosses rows), and the hash of every gram."""
    if len(values) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    grams, _ = window_hashes(values, rows, gram)
    grams |= np.uint64(1)
    anchors = sliding_minimum(grams, size - gram + 1)
    return np.where(rows[:len(anchors)] == rows[size - 1:], anchors, np.uint64(0)), grams


def anchor_places(anchors: np.ndarray, grams: np.ndarray, size: int, gram: int) -> np.ndarray:
    """Positions of the grams that are the anchor of a stretch around them."""
    if not len(anchors):
        return np.zeros(0, dtype=np.int64)
    span = size - gram + 1
    padded = np.concatenate([np.zeros(span - 1, dtype=np.uint64), anchors, np.zeros(span - 1, dtype=np.uint64)])
    return np.flatnonzero(~sliding_minimum(~padded, span) == grams)


def with_shared_anchors(texts: DataFrame, values: Callable, size: int, gram: int) -> DataFrame:
    """Adds ``shared``: those anchors of each text that occur at another place too; texts without any are left out.

    ``texts`` is the result of ``distinct_texts``. ``values(data, offsets)`` gives the hashed units of a slice and the
    row of each. Counting combines inside each task first, and the join back can be split where an anchor is very common.
    """
    def find(batches):
        for part in text_slices(batches):
            data, offsets = text_bytes(part["text"])
            units, rows = values(data, offsets)
            anchors, grams = stretch_anchors(units, rows, size, gram)
            places = anchor_places(anchors, grams, size, gram)
            ends = np.searchsorted(rows[places], np.arange(len(offsets))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["text_key"], part["size"], pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[places].view(np.int64)))],
                names=["text_key", "size", "anchors"])

    places = (texts.mapInArrow(with_rows(find), "text_key bigint, size int, anchors array<bigint>")
              .select(*KEY, F.explode("anchors").alias("anchor")))
    repeated = places.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    shared = places.join(repeated, "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("shared"))
    return texts.join(shared, KEY)


def shared_stretches(part: pa.RecordBatch, values: Callable, size: int, gram: int):
    """For a slice with ``text`` and ``shared``: its units, the row of each, and the first unit of every stretch that may
    be repeated, with its anchor."""
    data, offsets = text_bytes(part["text"])
    units, rows = values(data, offsets)
    anchors, _ = stretch_anchors(units, rows, size, gram)
    known = np.unique(part["shared"].flatten().to_numpy().view(np.uint64))
    place = np.minimum(np.searchsorted(known, anchors), max(len(known) - 1, 0))
    return data, offsets, units, rows, np.flatnonzero(known[place] == anchors), anchors
