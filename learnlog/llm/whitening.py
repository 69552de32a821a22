"""Whitened embeddings: uncorrelated components of equal variance.

Two passes over the vectors add up their sums and, centred, their covariance; both
are as small as the dimension allows. The eigenvectors come from contour integrals: a
few solves with the covariance shifted to complex points around an interval keep just
the part of a random basis that belongs to the interval's eigenvalues, and a small
eigenproblem in that part gives the components. How many eigenvalues an interval holds
is known beforehand from the signs of the pivots of the shifted covariance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.vectors import usable

# Components x become floor(SCALE * x) + SHIFT, so that sums are exact.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
# Eigenvalues that one contour may enclose, unless they are too close to part.
PER_CONTOUR = 8
POINTS = 12
# An eigenvalue below this part of the largest is rounding error.
LEAST = 1e-12


def grid(batch, dims: int) -> np.ndarray:
    """The vectors of a batch (its last column) as whole numbers, a row for each."""
    values = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, dims) + SHIFT


def moments(rows: DataFrame, dims: int, n: int, sums: list[int], axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor `n`) of the vectors about sums / n, or of their projections on `axes`.

    Each task adds up its own products; the rows of its matrix are then added by number."""
    whole, rest = centre(n, sums)

    def multiply(batches):
        total = 0
        for batch in batches:
            centred = (grid(batch, dims) - whole) - rest
            part = centred if axes is None else centred @ axes
            total = total + part.T @ part
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": pa.array([r.tobytes() for r in total], pa.binary())})

    def add(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[i] = found.get(i, 0) + np.frombuffer(row)
        yield pa.RecordBatch.from_pydict({"i": pa.array(found, pa.int32()), "row": pa.array([r.tobytes() for r in found.values()], pa.binary())})

    kinds = "i int, row binary"
    # One row for each dimension.
    added = rows.select("vector").mapInArrow(multiply, kinds).repartition("i").mapInArrow(add, kinds).collect()
    return np.array([np.frombuffer(r.row) for r in sorted(added)]) / n


def centre(n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """sums / n in a whole and a fractional part, so that large values lose no digits."""
    return np.array([s // n for s in sums], np.int64), np.array([s % n / n for s in sums])


def below(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues are smaller than `bound`: the negative pivots of matrix - bound."""
    rest, found = matrix - bound * np.eye(len(matrix)), 0
    tiny = np.finfo(float).eps * max(abs(bound), np.abs(matrix).max(initial=0), np.finfo(float).tiny)
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else -tiny
        found += pivot < 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:] / pivot)
    return int(found)


def intervals(matrix: np.ndarray, wanted: int, most: int = PER_CONTOUR) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that together hold at least the `wanted`
    largest eigenvalues, cut in half until each holds `most` or they cannot be parted."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    out, held = [], 0
    todo = [(-0.01 * top, top, below(matrix, -0.01 * top), below(matrix, top))] if top else []
    while todo and held < wanted:
        low, high, under, upto = todo.pop()
        if upto - under > most and high - low > 1e-9 * top:
            middle = (low + high) / 2
            cut = below(matrix, middle)
            todo += [(low, middle, under, cut), (middle, high, cut, upto)]
        elif upto > under:
            out.append((low, high, upto - under))
            held += upto - under
    return out


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """An orthonormal basis of the eigenvectors whose eigenvalues lie between `low` and `high`."""
    size, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 + nodes))
    scale = np.abs(matrix).sum(axis=1).max()
    for _ in range(60):
        # The lower half of the circle gives the conjugate, so the real part is enough.
        part = sum(w * (radius * t * np.linalg.solve((middle + radius * t) * np.eye(size) - matrix, basis)).real for t, w in zip(turns, weights)) / 2
        kept, sizes, _ = np.linalg.svd(part, full_matrices=False)
        kept = kept[:, sizes > 1e-14 * sizes[0]]
        values, turned = np.linalg.eigh(kept.T @ matrix @ kept)
        basis = kept @ turned
        # The eigenvectors that the filter keeps best are those inside.
        chosen = np.argsort(np.abs(values - middle))[:count]
        error = np.linalg.norm(matrix @ basis[:, chosen] - basis[:, chosen] * values[chosen], axis=0).max()
        if len(chosen) == count and error < 1e-13 * scale * np.sqrt(size):
            return basis[:, chosen]
    raise ArithmeticError(f"found no {count} eigenvectors between {low} and {high}")


def largest(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    found = [inside(matrix, *interval) for interval in intervals(matrix, wanted)]
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # One more small eigenproblem makes neighbouring intervals' vectors orthogonal.
    basis, _ = np.linalg.qr(np.hstack(found))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = [i for i in np.argsort(-values)[:wanted] if values[i] > LEAST * values.max()]
    return values[order], basis @ turned[:, order]


@dataclass
class Whitening:
    """What turns vectors into whitened components, and how good it is."""
    dims: int
    n: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable_vectors(rows: DataFrame, vector: str, key: str) -> DataFrame:
    """vec_id and vector of the rows whose vector holds finite numbers only."""
    return rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(usable("vector"))


def fit(rows: DataFrame, components: int = COMPONENTS, vector: str = "embedding", key: str = "vec_id") -> Whitening | None:
    """Learn from every usable vector; all must have the same length. None without any."""
    found = usable_vectors(rows, vector, key)
    first = found.first()
    if first is None:
        return None
    dims = len(first.vector)

    def add(batches):
        n, sums = 0, np.zeros(dims, np.int64)
        for batch in batches:
            x = grid(batch, dims)
            n, sums = n + len(x), sums + x.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(dims + 1), pa.int32()), "s": pa.array([*sums.tolist(), n], pa.int64())})

    # One row for each dimension, and the number of vectors.
    *sums, n = [int(r.s) for r in found.select("vector").mapInArrow(add, "i int, s long").groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()]
    covariance = moments(found, dims, n, sums)
    values, axes = largest(covariance, components)
    error = np.abs(moments(found, dims, n, sums, axes / np.sqrt(values)) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(dims, n, sums, values, axes, values / np.trace(covariance), float(error))


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """vec_id, component (from 1, by falling variance), n, deviation, whitened, explained and
    identity_error for each usable vector and component.

    n is the number of vectors that the model was fitted on and explained the component's
    share of their variance. deviation is the squared distance from the mean, times n
    squared, or null where that exceeds a long. identity_error tells how far the whitened
    vectors' covariance is from the identity. Directions without variance have no component:
    vectors that are all equal give no rows, nor does an empty table. Rows that repeat an id
    are whitened one by one.
    """
    kinds = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], kinds)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = shared.value
        (whole, rest), size = centre(known.n, known.sums), len(known.values)
        over = np.array([s - known.n * int(w) for s, w in zip(known.sums, whole)], np.int64)
        axes = known.axes / np.sqrt(known.values)
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                x = grid(part, known.dims) - whole
                fits = ((x - rest) ** 2).sum(axis=1) * float(known.n) ** 2 < 9.2e18
                deviation = ((np.where(fits[:, None], x, 0) * known.n - over) ** 2).sum(axis=1)
                each = lambda values: np.repeat(values, size)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": each(part.column(0).to_numpy(zero_copy_only=False)), "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(x) * size, known.n), "deviation": pa.array(each(deviation), mask=each(~fits)),
                    "whitened": ((x - rest) @ axes).ravel(), "explained": np.tile(known.explained, len(x)),
                    "identity_error": np.full(len(x) * size, known.identity_error)})

    return usable_vectors(rows, vector, key).mapInArrow(run, kinds)
