"""Whiten embeddings: centre them, turn them onto the principal components and scale each component to variance one.

Tasks add up sums and products of centred vectors, and only matrices of the vectors' width reach the driver. There the
eigenvectors are first found in single precision and then corrected in double precision by a few matrix products a round,
after Ogita and Aishima. Eigenvalues too close to be told apart in a round are solved on their own, as a small problem
inside the space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.texts import with_rows
from stockyard.sources.tables import read_table

# Entries are put on a grid of this many steps to 1, which makes their sums exact.
STEPS = 64
COMPONENTS = 32
# Corrections end after so many rounds without progress.
IDLE_ROUNDS = 3
_LARGEST = float(1 << 62)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and their unit vectors as columns, to double precision."""
    width, scale = len(matrix), np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    norm, best, idle = np.linalg.norm(matrix, 2) if width else 0.0, np.inf, 0
    while idle < IDLE_ROUNDS:  # until rounding is all that is left
        skew = np.eye(width) - vectors.T @ vectors
        turned = vectors.T @ (matrix @ vectors)
        turned = (turned + turned.T) / 2  # otherwise rounding between close values turns the vectors out of square
        values = turned.diagonal() / (1 - skew.diagonal())
        rest = turned - np.diag(values)
        unsure = 2 * (np.linalg.norm(rest, 2) + norm * np.linalg.norm(skew, 2)) if width else 0.0
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (turned + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ change
        # Neighbours among the sorted values that are not apart form a cluster.
        order = np.argsort(-values, kind="stable")
        for cluster in np.split(order, np.flatnonzero(-np.diff(values[order]) > unsure) + 1):
            if len(cluster) > 1:
                own = vectors[:, cluster]
                inside = own.T @ (matrix @ own - values[cluster].mean() * own)
                vectors[:, cluster] = own @ np.linalg.eigh((inside + inside.T) / 2)[1]
        idle = 0 if unsure < best / 2 else idle + 1
        best = min(best, unsure)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


def on_grid(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of one width as whole numbers of steps, one row each."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if np.abs(values).max(initial=0) >= 1 << 52:
        raise ValueError(f"entries must be smaller than {(1 << 52) // STEPS}")
    return values.astype(np.int64).reshape(-1, width)


def added_up(partial: DataFrame, kind: str) -> list:
    """The sum of ``n`` and ``sums`` for each ``row``, whose parts tasks have made."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list] = {}
        for batch in batches:
            for row, n, sums in zip(batch["row"].to_pylist(), batch["n"].to_pylist(), batch["sums"]):
                own = total.setdefault(row, [0, 0])
                own[0] += n
                own[1] = own[1] + sums.values.to_numpy()
        yield partial_sums({row: (n, sums) for row, (n, sums) in total.items()}, kind)

    return partial.repartition("row").mapInArrow(add, partial.schema).collect()


def partial_sums(total: dict[int, tuple[int, np.ndarray]], kind: str) -> pa.RecordBatch:
    kind = pa.int64() if kind == "bigint" else pa.float64()
    return pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([n for n, _ in total.values()], pa.int64()),
         pa.array([sums for _, sums in total.values()], pa.list_(kind))], names=["row", "n", "sums"])


def sums_by_width(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each width of vectors: how many there are, and the sum of every dimension."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            widths = pc.list_value_length(batch["vector"])
            for width in pc.unique(widths).to_pylist():
                own = on_grid(batch["vector"].filter(pc.equal(widths, width)), width)
                n, sums = total.get(width, (0, 0))
                total[width] = n + len(own), sums + own.sum(axis=0)
        yield partial_sums(total, "bigint")

    rows = added_up(vectors.mapInArrow(with_rows(count), "row int, n bigint, sums array<bigint>"), "bigint")
    return {r.row: (r.n, np.array(r.sums, dtype=np.int64)) for r in rows}


def products(vectors: DataFrame, values: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The mean of ``v v^T`` over all vectors, where ``values`` gives the rows ``v`` of a batch."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            own = values(batch["vector"])
            n, total = n + len(own), total + own.T @ own
        if n:
            yield partial_sums({i: (n, sums) for i, sums in enumerate(total)}, "double")

    rows = added_up(vectors.mapInArrow(with_rows(multiply), "row int, n bigint, sums array<double>"), "double")
    return np.array([np.array(r.sums) / r.n for r in sorted(rows, key=lambda r: r.row)])


def whiten(embeddings: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, largest variance first.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (vectors), ``deviation`` (squared distance from the mean on the grid,
    times ``n`` squared; NULL if a long cannot hold it), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the whitened vectors is from the identity, measured on all of them).

    Vectors that are NULL, or hold a NULL, NaN or infinite entry, are left out, and so are those of another width than most
    (of the widest, if two widths are as common). Rows that repeat an id or a vector all count and all return. A component
    without variance has ``whitened`` NULL. An empty table gives no rows.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    vectors = (embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
               .where((F.size("vector") > 0) & F.forall("vector", finite)))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    found = sums_by_width(vectors)
    if not found:
        return embeddings.sparkSession.createDataFrame([], schema)
    width = max(found, key=lambda x: (found[x][0], x))
    (n, sums), vectors = found[width], vectors.where(F.size("vector") == width)
    nearest = sums // n
    beyond = (sums - nearest * n) / n

    centred = lambda column: (on_grid(column, width) - nearest) - beyond
    covariance = products(vectors, centred)
    variances, axes = refined_eigenvectors(covariance)
    total, variances, axes = covariance.trace(), variances[:components], axes[:, :components]
    spread = variances > width * np.finfo(np.float64).eps * total
    turn = axes[:, spread] / np.sqrt(variances[spread])
    error = None
    if spread.any():
        error = float(np.abs(products(vectors, lambda column: centred(column) @ turn) - np.eye(turn.shape[1])).max())
    explained = np.maximum(variances, 0) / total if total else np.full(len(variances), np.nan)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid, count = on_grid(batch["vector"], width), len(variances)
            values = np.full((len(grid), count), np.nan)
            values[:, spread] = centred(batch["vector"]) @ turn
            far = (n * (grid - nearest).astype(np.float64) - n * beyond) ** 2
            fits = far.sum(axis=1) < _LARGEST
            exact = ((n * (grid - nearest) - (sums - nearest * n)) ** 2).sum(axis=1)
            size = len(grid) * count
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(np.repeat(np.arange(len(grid)), count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(grid))), pa.array(np.full(size, n)),
                 pa.array(np.repeat(exact, count), mask=np.repeat(~fits, count)),
                 pa.array(values.ravel(), from_pandas=True), pa.array(np.tile(explained, len(grid)), from_pandas=True),
                 pa.array([error] * size, pa.float64())], names=schema_names)

    schema_names = [field.split()[0] for field in schema.split(", ")]
    return vectors.mapInArrow(with_rows(transform), schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the leading components of all embeddings, each scaled to variance one."""
    return whiten(read_table(spark, root, "embeddings"))
