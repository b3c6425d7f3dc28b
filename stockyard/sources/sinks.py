"""Writing tables: full replacement, keyed merges into ``key=value`` partitions, and the quarantine store.

Partitioned writes use dynamic partition overwrite, so a job replaces exactly the partitions its rows touch and
a rerun of the same input rewrites the same partitions with the same content. A merge reads only the touched
partitions of the existing store (a semi join on the partition values, which becomes a partition filter), lets
the new rows win per key, and writes the partitions back.

Replacing partitions means deleting their old files, so a run that stops halfway could lose rows. Every write
therefore keeps its rows under ``_writes`` in the store first, and marks them ready. Only then are partitions
replaced; the next write to the store (``finish_writes``) repeats what is ready and not done. Readers never see
that folder, as its name begins with an underscore.

Where nothing has to be replaced, in a new store and in the quarantine, tasks write their files with Arrow. A store with
a folder per ticker and day has about as many files as rows, and Spark's own writer needs many times longer to open one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import and_

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockyard.operators.windows import latest_per_key
from stockyard.session import new_work_dir
from stockyard.sources.tables import arrow_store, read_small_files


WRITES, _SPREAD = "_writes", "__spread"
# A writing task makes files of about so many bytes, in about so many folders: replaced ones, or ones it only adds to.
FILE_BYTES, FOLDERS_PER_TASK, ADDED_PER_TASK = 128 << 20, 64, 1024
# Where folders are large, a task that adds files takes fewer of them, down to so many, for about so many bytes.
ADDED_BYTES, ADDED_AT_LEAST = 2 << 20, 16
# Characters that Spark writes as %XX in the name of a partition folder.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path``, and ``path`` as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in its file system (any Hadoop-compatible store)."""
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def replace_table(df: DataFrame, path: str) -> None:
    """Rebuild a table in full (a mart): the old content is replaced by ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path and return the table read back, which cuts the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


VERSION = "run="


def write_version(df: DataFrame, root: str, version: str) -> DataFrame:
    """Store a whole table as the version that a run leaves, and return it read back. Repeating a run replaces it.

    Meant for small tables, such as a history of companies. Earlier versions stay, so a run can be repeated from what
    it first saw.
    """
    path = f"{root.rstrip('/')}/{VERSION}{version}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_version(spark: SparkSession, root: str, schema: StructType, before: str | None = None) -> DataFrame | None:
    """The newest complete version of a table, or the newest one that sorts before ``before``; None if there is none."""
    if not path_exists(spark, root):
        return None
    fs, folder = file_system(spark, root)
    names = sorted((status.getPath().getName() for status in fs.listStatus(folder)), reverse=True)
    for name in names:
        if name.startswith(VERSION) and (before is None or name < f"{VERSION}{before}") \
                and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}")
    return None


def read_store(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """The rows of a partitioned store, or None when it does not exist yet (a first run)."""
    if not path_exists(spark, root):
        return None
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def in_partitions(existing: DataFrame, touched: DataFrame, partition_cols: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``existing`` in the partitions listed in ``touched``, or with ``left_anti`` all others; a NULL partition
    value matches itself."""
    named = touched.select(*[F.col(c).alias(f"__{c}") for c in partition_cols]).distinct()
    same = reduce(and_, [existing[c].eqNullSafe(named[f"__{c}"]) for c in partition_cols])
    return existing.join(named, same, how)


def write_partitions(df: DataFrame, root: str, partition_cols: Sequence[str], sort_cols: Sequence[str] = (),
                     touched: DataFrame | None = None) -> None:
    """Replace the partitions present in ``df`` and leave all others alone. Empty input writes nothing.

    ``touched`` lists partitions that lose their old rows as well. One that has none in ``df`` (its keys moved
    elsewhere) gets one row without values in place of its old content; ``stored_rows`` leaves such rows out.
    """
    spark = df.sparkSession
    new_store = not path_exists(spark, root)
    write = f"{root.rstrip('/')}/{WRITES}/{uuid.uuid4().hex}"
    stored = write_table(df, f"{write}/rows")
    if touched is not None:
        values = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in partition_cols else F.col(f.name)
                  for f in df.schema.fields]
        filled = stored.select(*[F.col(c).alias(f"__{c}") for c in partition_cols]).distinct()
        emptied = touched.select(*partition_cols).distinct()
        same = reduce(and_, [emptied[c].eqNullSafe(filled[f"__{c}"]) for c in partition_cols])
        emptied.join(filled, same, "left_anti").select(*values).write.parquet(f"{write}/emptied")
    fs, folder = file_system(spark, write)
    fs.createNewFile(file_system(spark, f"{write}/ready")[1])
    if new_store and touched is None:
        add_files(stored, fs.getContentSummary(folder).getLength(), root, partition_cols, sort_cols)
    else:
        _replace_partitions(spark, write, root, partition_cols, sort_cols)
    fs.delete(folder, True)  # this call has made it


def folder_name(column: str, value: str | None) -> str:
    """The folder of a partition value, as Spark names it."""
    return f"{column}=" + (_ESCAPED.sub(lambda x: f"%{ord(x[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__")


def add_files(rows: DataFrame, size: int, root: str, partition_cols: Sequence[str], sort_cols: Sequence[str] = ()) -> None:
    """Add stored ``rows`` of about ``size`` bytes to their partitions, in new files beside those that are there.

    A file gets its name once it is complete. The name follows from the task, so a task that is repeated leaves the files
    alone that it has finished before.
    """
    folders = rows.select(*partition_cols).distinct().count()
    if not folders:
        return
    name, values = uuid.uuid4().hex, [c for c in rows.columns if c not in partition_cols]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_store(root)
        task, open_folder, writer, files = TaskContext.get(), None, None, 0
        file, draft = f"part-{task.partitionId():05d}-{name}.parquet", f"_{name}-{task.taskAttemptId()}"

        def close() -> None:
            if writer:
                writer.close()
                if not fs.get_file_info(f"{open_folder}/{file}").is_file:
                    fs.move(f"{open_folder}/{draft}", f"{open_folder}/{file}")

        for batch in batches:
            keys, start = zip(*(batch[c].to_pylist() for c in partition_cols)), 0
            data = batch.select(values)
            for key, same in groupby(keys):
                count = sum(1 for _ in same)
                folder = "/".join([base.rstrip("/"), *map(folder_name, partition_cols, key)])
                if folder != open_folder:
                    close()
                    fs.create_dir(folder)
                    writer, open_folder, files = pq.ParquetWriter(f"{folder}/{draft}", data.schema, filesystem=fs,
                                                                  store_schema=False), folder, files + 1
                writer.write_batch(data.slice(start, count))
                start += count
        close()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    texts = [F.col(c).cast("string").alias(c) for c in partition_cols]
    tasks = max(size // FILE_BYTES + folders // ADDED_PER_TASK + 1, min(size // ADDED_BYTES, folders // ADDED_AT_LEAST))
    (_ranged(rows, tasks, partition_cols, sort_cols).select(*values, *texts)
     .mapInArrow(write, "files bigint").agg(F.sum("files")).collect())


def partition_folders(rows: DataFrame, root: str, partition_cols: Sequence[str]) -> DataFrame:
    """``path`` of each partition folder below ``root`` that ``rows`` belong to, whether it exists or not."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = arrow_store(root)[1].rstrip("/")
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in partition_cols))
            paths = ["/".join([base, *map(folder_name, partition_cols, key)]) for key in keys]
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return rows.select(*[F.col(c).cast("string").alias(c) for c in partition_cols]).distinct().mapInArrow(named, "path string")


def finish_writes(spark: SparkSession, root: str, partition_cols: Sequence[str], sort_cols: Sequence[str] = ()) -> int:
    """Repeat the writes to a store that stopped while they replaced partitions; returns how many.

    Call it before a load reads the store. A write that stopped earlier, before its rows were complete, has not
    touched the store and is left alone.
    """
    fs, folder = file_system(spark, f"{root.rstrip('/')}/{WRITES}")
    if not fs.exists(folder):
        return 0
    found = [status.getPath() for status in fs.listStatus(folder)]
    names = [path.toString() for path in sorted(found, key=lambda path: fs.getFileStatus(path).getModificationTime())]
    left = [name for name in names if path_exists(spark, f"{name}/ready") and not path_exists(spark, f"{name}/done")]
    for name in left:
        _replace_partitions(spark, name, root, partition_cols, sort_cols)
        fs.createNewFile(file_system(spark, f"{name}/done")[1])
    return len(left)


def _replace_partitions(spark: SparkSession, write: str, root: str, partition_cols: Sequence[str],
                        sort_cols: Sequence[str]) -> None:
    """Write the rows kept under ``write`` to their partitions; doing it again gives the same content."""
    rows = spark.read.parquet(f"{write}/rows")
    if path_exists(spark, f"{write}/emptied"):
        rows = rows.unionByName(spark.read.parquet(f"{write}/emptied"))
    folders = rows.select(*partition_cols).distinct().count()
    if not folders:
        return
    fs, kept = file_system(spark, f"{write}/rows")
    tasks = fs.getContentSummary(kept).getLength() // FILE_BYTES + folders // FOLDERS_PER_TASK + 1
    (_ranged(rows, tasks, partition_cols, sort_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(root))


def _ranged(rows: DataFrame, tasks: int, partition_cols: Sequence[str], sort_cols: Sequence[str]) -> DataFrame:
    """Rows in the order in which they are written, dealt out to ``tasks``.

    Rows are range-partitioned on the partition columns and then ``sort_cols``, so a large partition is spread over
    several tasks (several files, each sorted), while small ones share a task. The number of tasks follows the bytes
    and folders to write; it is stated, so that adaptive execution does not merge thousands of small folders into one
    task. A hash of the whole row ends the range key: even one partition that holds a large share of the rows is split,
    the same way on every retry.
    """
    order = [*partition_cols, *[c for c in sort_cols if c not in partition_cols]]
    spread = F.xxhash64(*[F.col(c) for c in rows.columns]).alias(_SPREAD)
    ranged = rows.select("*", spread).repartitionByRange(tasks, *order, _SPREAD)
    return ranged.sortWithinPartitions(*order, _SPREAD).drop(_SPREAD)


def stored_rows(store: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """A store's rows without those that stand for an emptied partition."""
    return store.dropna("all", subset=[c for c in store.columns if c not in partition_cols])


def merge_partitions(new: DataFrame, root: str, partition_cols: Sequence[str], key_cols: Sequence[str],
                     order: Sequence[Column], schema: StructType, keys_may_move: bool = False,
                     sort_cols: Sequence[str] = ()) -> None:
    """Merge ``new`` into the touched partitions of the store at ``root``.

    Existing rows of the touched partitions are combined with the new rows; per key the row that comes first in
    ``order`` survives (new and old compete on equal terms, so replaying a batch changes nothing). Only touched
    partitions are rewritten. With ``keys_may_move`` (the partition does not follow from the key) the
    partitions currently holding the new rows' keys are found from the key columns and rewritten too.
    """
    from stockyard.operators.incremental import key_semi_join

    spark = new.sparkSession
    finish_writes(spark, root, partition_cols, sort_cols)
    existing = read_store(spark, root, schema)
    columns = [f.name for f in schema.fields]
    if existing is None:
        write_partitions(latest_per_key(new.select(*columns), key_cols, order), root, partition_cols, sort_cols)
        return
    existing = stored_rows(existing, partition_cols)
    new = write_table(new.select(*columns), new_work_dir(spark, "delta"))
    touched = new.select(*partition_cols)
    if keys_may_move:
        homes = key_semi_join(existing.select(*key_cols, *partition_cols), new, key_cols)
        touched = touched.unionByName(homes.select(*partition_cols))
    merged = new.unionByName(in_partitions(existing, touched, partition_cols).select(*columns))
    write_partitions(latest_per_key(merged, key_cols, order), root, partition_cols, sort_cols, touched)


def date_partition_columns(date_col: str) -> list[Column]:
    """Zero-padded ``year``, ``month`` and ``date`` folder values of a date column, as the raw store names them."""
    d = F.col(date_col)
    return [F.date_format(d, "yyyy").alias("year"), F.date_format(d, "MM").alias("month"),
            F.date_format(d, "dd").alias("date")]


# Metadata columns every quarantined row carries, after its own columns.
QUARANTINE_COLUMNS = ("failed_expectation", "failed_column", "source", "quarantined_at")


def write_quarantine(bad: DataFrame, root: str, schema: StructType,
                     partition_cols: Sequence[str] = ("source", "ticker", "quarantine_date")) -> None:
    """Add rejected rows to the quarantine under source, ticker and date, keeping identical rows once.

    Files are only ever added. Rows that the touched partitions already hold, told by a hash of all their columns,
    are left out, so replaying the same rejects adds nothing, and repeating a write that stopped adds what was
    missing. Empty input writes nothing.
    """
    spark = bad.sparkSession
    columns = [f.name for f in schema.fields]
    work = new_work_dir(spark, "rejects")
    new = write_table(bad.select(*columns).dropDuplicates(), work)
    row = F.xxhash64(*columns).alias("__row")
    if path_exists(spark, root):
        known = read_small_files(spark, root, schema, partition_folders(new, root, partition_cols)).select(row)
        new = new.withColumn("__row", row).join(known, "__row", "left_anti").drop("__row")
    fs, folder = file_system(spark, work)
    add_files(new, fs.getContentSummary(folder).getLength(), root, partition_cols)
    fs.delete(folder, True)  # this call has made it


def read_quarantine(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rejected rows in the quarantine; none when nothing was ever rejected."""
    return read_small_files(spark, root, schema) if path_exists(spark, root) else spark.createDataFrame([], schema)


PART = "__part"


def upsert_partitions(delta: DataFrame, root: str, part: Column, keys: Sequence[str], schema: StructType,
                      keys_may_move: bool = False) -> None:
    """Upsert ``delta`` by key into a table partitioned by the derived column ``part`` (for example the month
    of a date): delta rows replace stored rows of the same key, other rows stay, and only partitions the
    delta touches are read and rewritten. ``schema`` is the table's schema without the partition column.

    A key can move between partitions when the partition comes from a non-key column (a re-dated article). With
    ``keys_may_move`` the partitions where the delta's keys live now are found from the key columns and rewritten
    too; without it, no other partition is read.
    """
    from stockyard.operators.incremental import key_semi_join, upsert_by_key

    spark = delta.sparkSession
    columns = [f.name for f in schema.fields]
    new = delta.select(*columns).withColumn(PART, part)
    full_schema = StructType(schema.fields + [StructField(PART, StringType(), True)])
    finish_writes(spark, root, [PART])
    existing = read_store(spark, root, full_schema)
    if existing is None:
        write_partitions(new, root, [PART])
        return
    existing = stored_rows(existing, [PART])
    new = write_table(new, new_work_dir(spark, "delta"))
    touched = new.select(PART)
    if keys_may_move:
        touched = touched.unionByName(key_semi_join(existing.select(*keys, PART), new.select(*keys), keys).select(PART))
    old = in_partitions(existing, touched, [PART]).select(*columns, PART)
    write_partitions(upsert_by_key(old, new, keys), root, [PART], touched=touched)


def read_partitioned_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """A table written by ``upsert_partitions``, without its partition column; None before the first write."""
    full_schema = StructType(schema.fields + [StructField(PART, StringType(), True)])
    store = read_store(spark, root, full_schema)
    return None if store is None else stored_rows(store, [PART]).select(*[f.name for f in schema.fields])
