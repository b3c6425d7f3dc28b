"""Reading landed tables and raw Parquet trees.

A raw tree stores one dataset under ``key=value`` folders (``ticker=QNT/year=2025/month=07/date=01``). Partition
values are read as text through an explicit schema, so a key such as ``0050`` is never turned into a number, and
the scan prunes folders when a query filters on them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The landed tables of the warehouse, each one Parquet dataset named after the table.
LANDED_TABLES = ("universe", "price_bars", "company_payloads", "statement_wide", "statement_lines",
                 "news_items", "news_feeds", "bronze_files")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One landed table under ``root``; column pruning and filters reach the Parquet scan."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_partitioned(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a ``key=value`` Parquet tree with a declared schema; partition folders become typed columns."""
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def scan_union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Align differently shaped reads by column name; absent columns become NULL and numeric types widen."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def arrow_store(path: str) -> tuple:
    """The pyarrow file system of ``path``, and ``path`` as it names it."""
    import pyarrow.fs as pafs

    path = re.sub("^file:/*", "/", path)
    return pafs.FileSystem.from_uri(quote(path, safe="/:@=%") if "://" in path else path)


def open_parquet(path: str):
    """A Parquet file of any store that pyarrow reaches; only the parts that are asked for are read."""
    import pyarrow.parquet as pq

    fs, inner = arrow_store(path)
    return pq.ParquetFile(fs.open_input_file(inner), coerce_int96_timestamp_unit="us")


def file_schema(file):
    """The Arrow schema of an open Parquet file; the old 96-bit timestamps are points in time."""
    import pyarrow as pa

    old = {c.path for c in map(file.schema.column, range(len(file.schema))) if c.physical_type == "INT96"}
    return pa.schema([pa.field(f.name, pa.timestamp("us", "UTC") if f.name in old else f.type) for f in file.schema_arrow])


def file_schemas(files: DataFrame) -> list:
    """The different Arrow schemas among Parquet files (``path``), read from their footers inside Spark tasks."""
    import pyarrow as pa

    def footers(batches):
        found = set()
        for batch in batches:
            found |= {file_schema(open_parquet(path)).serialize().to_pybytes() for path in batch["path"].to_pylist()}
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["schema"])

    schemas = sorted(bytes(r.schema) for r in files.mapInArrow(footers, "schema binary").distinct().collect())
    return [pa.ipc.read_schema(pa.py_buffer(schema)) for schema in schemas]


def read_drifting_tree(spark: SparkSession, root: str, partition_keys: Sequence[str] = (),
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Read a raw Parquet tree whose files drift in columns and numeric types, aligned by column name.

    Every task reads its files by their own schema, so neither paths nor conflicting footers meet anywhere; only the
    different schemas reach the driver. Columns that a file lacks are NULL and numeric types widen (BIGINT and DOUBLE become
    DOUBLE). ``key=value`` folders named in ``partition_keys`` become text columns, so a key such as ``0050`` keeps its
    leading zero. ``columns`` limits what is read.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import from_arrow_schema

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .where(F.col("path").endswith(".parquet")).select(F.regexp_replace("path", "^file:/*", "/").alias("path")))
    merged = pa.unify_schemas(file_schemas(files), promote_options="permissive")
    stored = [f for f in merged if f.name not in partition_keys and (columns is None or f.name in columns)]
    keys = [k for k in partition_keys if columns is None or k in columns]
    schema = pa.schema(stored + [pa.field(k, pa.string()) for k in keys])

    def rows(batches):
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            folders = dict(unquote(part).split("=", 1) for part in path.split("/")[:-1] if "=" in part)
            file = open_parquet(path)
            own = [f.name for f in stored if f.name in file.schema_arrow.names]
            for batch in file.iter_batches(columns=own):
                yield pa.RecordBatch.from_arrays(
                    [batch[f.name].cast(f.type) if f.name in own else pa.nulls(batch.num_rows, f.type) for f in stored]
                    + [pa.repeat(pa.scalar(folders.get(k), pa.string()), batch.num_rows) for k in keys], schema=schema)

    return files.mapInArrow(rows, from_arrow_schema(schema))


def read_small_files(spark: SparkSession, root: str, schema: StructType, folders: DataFrame | None = None) -> DataFrame:
    """All rows of a ``key=value`` tree of many small Parquet files, typed by ``schema``; missing columns are NULL.

    Tasks list the folders and read the files with Arrow. Spark's own reader keeps every file and partition on the driver and
    takes longer to open a file, but it leaves out folders that a filter excludes. This one reads the whole tree, or only
    ``folders`` (``path``, as pyarrow names it); those that do not exist have no rows.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs
    from pyspark.sql.pandas.types import to_arrow_schema

    wanted = to_arrow_schema(schema)
    hidden = lambda info: info.base_name.startswith(("_", "."))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store, base = arrow_store(root)
    if folders is None:
        tops = [info.path for info in store.get_file_info(pafs.FileSelector(base)) if "=" in info.base_name]
        # A few folders at the top may hold nearly everything; those below them are dealt out better.
        while 0 < len(tops) < tasks:
            inside = [info for top in tops for info in store.get_file_info(pafs.FileSelector(top)) if not hidden(info)]
            if not inside or any(info.is_file for info in inside):
                break
            tops = [info.path for info in inside]
        tasks = max(tasks, len(tops) // 64)
        folders = spark.createDataFrame([(top,) for top in tops], "path string").repartition(min(tasks, len(tops) or 1))

    def listed(batches):
        fs, _ = arrow_store(root)
        for top in (path for batch in batches for path in batch["path"].to_pylist()):
            files = [x.path for x in fs.get_file_info(pafs.FileSelector(top, allow_not_found=True, recursive=True))
                     if x.is_file and not hidden(x)]
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], names=["path"])

    def rows(batches):
        import pyarrow.parquet as pq

        fs, _ = arrow_store(root)
        for batch in batches:
            tables, count = [], 0
            for path in batch["path"].to_pylist():
                folders = dict(part.split("=", 1) for part in path[len(base):].split("/")[:-1] if "=" in part)
                with fs.open_input_file(path) as source:
                    file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
                    for part in file.iter_batches(columns=[f.name for f in wanted if f.name not in folders]):
                        value = {k: None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v) for k, v in folders.items()}
                        tables.append(pa.RecordBatch.from_arrays(
                            [pa.repeat(pa.scalar(value[f.name], pa.string()), part.num_rows).cast(f.type) if f.name in value
                             else part[f.name].cast(f.type) if f.name in part.schema.names
                             else pa.nulls(part.num_rows, f.type) for f in wanted], schema=wanted))
                        count += part.num_rows
                if count >= 10_000:
                    yield from pa.Table.from_batches(tables).combine_chunks().to_batches()
                    tables, count = [], 0
            if tables:
                yield from pa.Table.from_batches(tables).combine_chunks().to_batches()

    return folders.mapInArrow(listed, "path string").repartition(tasks).mapInArrow(rows, schema)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> list[str]:
    """Publish DataFrames as temporary SQL views, replacing views of the same name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return sorted(frames)


def register_landed_views(spark: SparkSession, root: str, names: Sequence[str] = LANDED_TABLES) -> list[str]:
    """Publish every landed table under ``root`` as a temporary view named after it."""
    return register_views(spark, {n: read_table(spark, root, n) for n in names})


def restrict_to_universe(df: DataFrame, universe: DataFrame, column: str = "ticker") -> DataFrame:
    """Rows whose ticker equals a configured ticker exactly; a ticker listed twice does not repeat rows."""
    configured = universe.select(F.col("ticker").alias(column)).where(F.col(column).isNotNull())
    return df.join(configured, on=column, how="left_semi")


def register_bronze_views(spark: SparkSession, bronze_root: str, schemas: dict[str, StructType]) -> list[str]:
    """Publish each raw dataset found under ``bronze_root`` (``stock_prices``, ``news``, ``company_info``,
    ``financials``, ...) as a temporary view of the same name, replacing older views; missing datasets are
    skipped. Partition folders are typed by the given schemas, so ticker text is never read as a number."""
    from stockyard.sources.sinks import read_store

    published = {}
    for name, schema in schemas.items():
        store = read_store(spark, f"{bronze_root.rstrip('/')}/{name}", schema)
        if store is not None:
            published[name] = store
    return register_views(spark, published)
