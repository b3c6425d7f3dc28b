"""Write a tokenised corpus in training order: shuffled sequences in files of fixed-size records.

Tokens are packed into sequences of equal length. A keyed Feistel permutation gives every sequence its slot in the
training order without sorting by random numbers, so the order can be worked out again from the key alone. A slot's
file and byte position follow from its number: a reader starts or resumes anywhere and reads on sequentially.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.bpe import encode_texts, vocabulary, vocabulary_path
from stockyard.llm.texts import with_rows
from stockyard.session import new_work_dir
from stockyard.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
ROUNDS = 6
TOKEN = np.dtype("<u2")
ORDER_KEY = 20240607
SHARES = "shard int, slots array<bigint>, tokens binary, doc_ids array<array<bigint>>"


def feistel_slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of 0 ... count-1, chosen by ``key``, applied to ``numbers``.

    The Feistel network permutes a domain of 4**k >= count numbers; a result outside the wanted range is put in again
    (cycle-walking) until it falls inside, which keeps the whole mapping one-to-one.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, ROUNDS, dtype=np.uint64)
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


def pack_sequences(encoded: DataFrame, end_token: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the tokens of all documents into sequences of ``length`` tokens, each document followed by ``end_token``.

    Returns ``part``, ``number`` (from 0 within the part), ``tokens`` (little-endian 16-bit) and ``doc_ids``. Every
    document keeps all its tokens; only the last sequence of a part is filled up with end tokens. Documents without
    tokens are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        tokens, docs, starts = np.zeros(0, dtype=TOKEN), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def sequences(count: int) -> pa.RecordBatch:
            cuts = np.arange(count + 1) * length
            first = np.searchsorted(starts, cuts[:-1], side="right") - 1
            last = np.searchsorted(starts, cuts[1:], side="left")
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, part), pa.int32()), pa.array(np.arange(number, number + count), pa.int64()),
                 pa.array([tokens[a:a + length].tobytes() for a in cuts[:-1]], pa.binary()),
                 pa.array([docs[a:b] for a, b in zip(first, last)], pa.list_(pa.int64()))],
                names=["part", "number", "tokens", "doc_ids"])

        for batch in batches:
            ids = batch["ids"]
            sizes = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) + 1
            ends = np.cumsum(sizes)
            new = np.full(ends[-1], end_token, dtype=TOKEN)
            inside = np.ones(len(new), dtype=bool)
            inside[ends - 1] = False
            own = ids.flatten().to_numpy()
            if own.max(initial=0) > np.iinfo(TOKEN).max:
                raise ValueError(f"token {own.max()} does not fit the {TOKEN.itemsize} bytes of a stored token")
            new[inside] = own
            starts = np.concatenate([starts, len(tokens) + ends - sizes])
            docs = np.concatenate([docs, batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)])
            tokens = np.concatenate([tokens, new])
            if count := len(tokens) // length:
                yield sequences(count)
                number += count
                tokens, starts = tokens[count * length:], starts - count * length
                kept = max(0, np.searchsorted(starts, 0, side="right") - 1) if len(tokens) else len(starts)
                starts, docs = starts[kept:], docs[kept:]
        if len(tokens):
            tokens = np.concatenate([tokens, np.full(length - len(tokens), end_token, dtype=TOKEN)])
            yield sequences(1)

    rows = encoded.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "ids").where(F.size("ids") > 0)
    return rows.mapInArrow(with_rows(pack), "part int, number bigint, tokens binary, doc_ids array<bigint>")


def shard_shares(slots: np.ndarray, tokens: pa.Array, doc_ids: pa.Array, shard_sequences: int) -> pa.RecordBatch:
    """One row per shard with the sequences that go into it, in the order of their slots.

    Their tokens are compressed together, as texts of one source repeat each other's phrases.
    """
    order = np.argsort(slots)
    slots, records = slots[order], tokens.take(pa.array(order)).to_pylist()
    shards = slots // shard_sequences
    cuts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]]))
    ends = pa.array(cuts.astype(np.int32))
    packed = [pa.compress(b"".join(records[a:b]), "zstd", asbytes=True) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(shards[cuts[:-1]].astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(slots)), pa.array(packed, pa.binary()),
         pa.ListArray.from_arrays(ends, doc_ids.take(pa.array(order)))], names=["shard", "slots", "tokens", "doc_ids"])


def write_training_order(spark: SparkSession, encoded: DataFrame, folder: str, end_token: int, key: int = ORDER_KEY,
                         length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write ``encoded`` (``doc_id``, ``ids``) to ``folder`` as files ``shard-000000.bin`` and so on.

    Returns one row per sequence: ``slot``, ``shard``, ``position`` (byte in the shard) and ``doc_ids`` of the documents
    in it (-1 for a NULL id). Without tokens there are no files and no rows. Sequences are first written as a table, so
    that a task which runs again finds the same sequence under the same number; shards appear under their final name
    only when complete. ``folder`` must be reachable by all tasks through pyarrow's file systems (file, hdfs, s3, gs).
    """
    packed = f"{folder}/sequences"
    pack_sequences(encoded, end_token, length).write.option("compression", "zstd").parquet(packed)
    sequences = spark.read.parquet(packed)
    parts = {x["part"]: x["count"] for x in sequences.groupBy("part").count().collect()}  # one small row per task
    count = sum(parts.values())
    if not count:
        return spark.createDataFrame([], "slot bigint, shard int, position bigint, doc_ids array<bigint>")
    order = sorted(parts)
    before = dict(zip(order, np.cumsum([0, *(parts[x] for x in order)]).tolist()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.array([before[x] for x in batch["part"].to_pylist()]) + batch["number"].to_numpy()
            yield shard_shares(feistel_slots(numbers, count, key), batch["tokens"], batch["doc_ids"], shard_sequences)

    stride = length * TOKEN.itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inner = pafs.FileSystem.from_uri(file_uri(folder))
        rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        for shard, shares in groupby(rows, key=lambda row: row["shard"][0].as_py()):
            shares = pa.Table.from_batches(shares).combine_chunks()
            slots = shares["slots"].combine_chunks().flatten().to_numpy()
            records = np.concatenate([
                np.frombuffer(pa.decompress(x, len(own) * stride, "zstd"), dtype=np.uint8).reshape(-1, stride)
                for x, own in zip(shares["tokens"].to_pylist(), shares["slots"])])
            order = np.argsort(slots)
            draft = f"{inner}/.{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as out:
                out.write(records[order].tobytes())
            files.move(draft, f"{inner}/shard-{shard:06d}.bin")
            slots = slots[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array(np.full(len(slots), shard, dtype=np.int32)), pa.array(slots % shard_sequences * stride),
                 shares["doc_ids"].combine_chunks().flatten().take(pa.array(order))], names=["slot", "shard", "position", "doc_ids"])

    index = f"{folder}/index"
    (sequences.mapInArrow(with_rows(number), SHARES)
     .repartitionById(-(-count // shard_sequences), F.col("shard")).sortWithinPartitions("shard")
     .mapInArrow(with_rows(write), "slot bigint, shard int, position bigint, doc_ids array<bigint>")
     .write.parquet(index))
    return spark.read.parquet(index)


def file_uri(path: str) -> str:
    """A path or Hadoop-style URI in the form that pyarrow reads."""
    if "://" in path:
        return path
    return f"file://{path.removeprefix('file:')}"


def read_slots(folder: str, first: int, count: int, length: int = SEQUENCE_TOKENS,
               shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The token ids of ``count`` sequences from slot ``first`` on, read sequentially; stops at the end of the order."""
    files, inner = pafs.FileSystem.from_uri(file_uri(folder))
    stride = length * TOKEN.itemsize
    for shard in range(first // shard_sequences, (first + count - 1) // shard_sequences + 1):
        path = f"{inner}/shard-{shard:06d}.bin"
        if files.get_file_info(path).type != pafs.FileType.File:
            return
        with files.open_input_file(path) as file:
            begin = max(first, shard * shard_sequences)
            file.seek(begin % shard_sequences * stride)
            for _ in range(min(first + count, (shard + 1) * shard_sequences) - begin):
                record = file.read(stride)
                if not record:
                    return
                yield np.frombuffer(record, dtype=TOKEN)


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise all documents and write them in training order below the session's checkpoint folder.

    Returns where every sequence lies and which documents it holds.
    """
    path = vocabulary_path()
    end_token = vocabulary(path).special["<|endoftext|>"]
    encoded = encode_texts(read_table(spark, root, "documents"), path)
    return write_training_order(spark, encoded, new_work_dir(spark, "training-order"), end_token)
