"""Compressing vectors to one small code number per part.

Vectors are cut into equal parts, and each part position has a codebook of
typical parts, fitted by moving its entries to the mean of the parts nearest to
them. The nearest entry is found through a grid: all parts in one coarse cell
share a short list of entries, those that no other entry beats everywhere in the
cell. Lists are made once per cell and kept, and exact distances are computed
only to the entries on them.

All arithmetic is on whole numbers, so results don't depend on how the rows are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import keep, read_table
from marketlens.operators.joins import join_null_safe

# Components are counted in steps of 1 / SCALE.
SCALE = 4096
# Larger components are cut to this many steps, so that no sum overflows.
LARGEST = 1 << 25
# Edge of a grid cell in steps.
CELL = 256
# Cells that a task remembers per part position.
REMEMBERED_CELLS = 1 << 16


def whole_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id, label, steps``: components rounded down to whole steps.

    Rows go whose vector is NULL or holds NULL, infinite or NaN components.
    Vectors shorter than the longest, or than a multiple of ``parts``, read as
    if zeros followed.
    """
    # infinity and NaN are not below infinity
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(F.lit(-LARGEST / SCALE), F.least(F.lit(LARGEST / SCALE), x.cast("double"))) * SCALE)
        .cast("int"),
    )
    kept = keep(vectors.where(usable).select("vec_id", "label", steps.alias("steps")), "vector_steps")
    longest = kept.agg(F.max(F.size("steps"))).first()[0] or 0
    length = -(-longest // parts) * parts
    zeros = F.array_repeat(F.lit(0), F.lit(length) - F.size("steps"))
    return kept.withColumn("steps", F.concat("steps", zeros))


class CellLists:
    """The entries of one codebook that can be nearest to a part, by grid cell."""

    def __init__(self, codebook: np.ndarray, cell: int = CELL) -> None:
        self.codebook, self.cell = codebook, cell
        self.lists: dict[bytes, np.ndarray] = {}

    def _make(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries aren't beaten all over it."""
        low = cells[:, None, :] * self.cell
        to_low, to_high = self.codebook - low, self.codebook - (low + self.cell - 1)
        outside = np.maximum(0, np.maximum(-to_low, to_high))
        least = (outside**2).sum(axis=2)
        most = (np.maximum(np.abs(to_low), np.abs(to_high)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """A row of flags per point: the entries on its cell's list."""
        cells = np.ascontiguousarray(points // self.cell)
        names = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        _, first, which = np.unique(names, return_index=True, return_inverse=True)
        keys = [names[n].tobytes() for n in first]
        new = [n for n, key in enumerate(keys) if key not in self.lists]
        if len(self.lists) + len(new) > REMEMBERED_CELLS:
            self.lists.clear()
            new = list(range(len(keys)))
        if new:
            self.lists |= zip([keys[n] for n in new], self._make(cells[first[new]]))
        return np.stack([self.lists[key] for key in keys])[which]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (ties: the first) and the squared distance."""
        if not points.shape[1]:
            return np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        row, entry = np.nonzero(self.candidates(points))
        distance = ((points[row] - self.codebook[entry]) ** 2).sum(axis=1)
        begins = np.searchsorted(row, np.arange(len(points)))
        best = np.minimum.reduceat(distance, begins)
        return np.minimum.reduceat(np.where(distance == best[row], entry, len(self.codebook)), begins), best


def _steps(column: pa.Array, parts: int) -> np.ndarray:
    """(row, part, position) numbers of a batch's vectors."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), parts, -1)


def _each_batch(codebooks: np.ndarray, work: Callable) -> Callable:
    """A task that finds the nearest entries of all its vectors' parts, batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [CellLists(codebook) for codebook in codebooks]
        yield from work((
            (batch, points, [one.nearest(points[:, part]) for part, one in enumerate(lists)])
            for batch in batches if batch.num_rows
            for points in [_steps(batch.column("steps"), len(codebooks))]
        ))

    return run


def fit_codebooks(steps: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """(part, entry, position) codebooks of the vectors in ``steps``.

    They start as the parts of the vectors of least ``vec_id`` (ties: by
    components; NULL last), fewer where there are fewer rows. In every round each
    task adds up the parts nearest to each entry, and only these sums are
    shuffled; the driver gets one row per entry. An entry without parts stays.
    """
    first = steps.select("vec_id", "steps").orderBy(F.asc_nulls_last("vec_id"), "steps").limit(entries).collect()
    start = np.array([row.steps for row in first], np.int64)
    if not len(start):
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    width = codebooks.shape[2]

    def add_up(found: Iterator) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for _, points, nearest in found:
            for part, (entry, _) in enumerate(nearest):
                np.add.at(sums[part], entry, points[:, part])
                counts[part] += np.bincount(entry, minlength=len(counts[part]))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])},
            pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]),
        )

    for _ in range(rounds):
        sums = steps.select("steps").mapInArrow(
            _each_batch(codebooks, add_up), "part long, entry long, n long, sums array<long>"
        )
        totals = sums.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width)]).alias("sums")
        )
        moved = codebooks.copy()
        for row in totals.collect():
            moved[row.part, row.entry] = np.array(row.sums, np.int64) // row.n
        codebooks = moved
    return codebooks


def encode_vectors(steps: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every row of ``steps``.

    ``code`` has one byte per part, the number of its nearest entry; ``error`` is the
    sum of the squared distances in steps.
    """

    def encode(found: Iterator) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest in found:
            codes = np.stack([entry for entry, _ in nearest], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in nearest], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error, pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    types = {f.name: f.dataType.simpleString() for f in steps.schema.fields}
    return steps.mapInArrow(
        _each_batch(codebooks, encode),
        f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long",
    )


def decode_vectors(encoded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``decoded``, the vector that ``code`` stands for."""
    book = F.lit((codebooks / SCALE).tolist())
    parts = [
        F.get(F.get(book, F.lit(part)), F.conv(F.hex(F.substring("code", part + 1, 1)), 16, 10).cast("int"))
        for part in range(len(codebooks))
    ]
    return encoded.withColumn("decoded", F.concat(*parts))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the whole ``embeddings`` table and describe codes, errors and codebooks."""
    steps = whole_vectors(read_table(spark, data_dir, "embeddings"), parts=8)
    codebooks = fit_codebooks(steps)
    encoded = keep(encode_vectors(steps, codebooks), "vector_codes")
    per_label = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_null_safe(encoded, per_label, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256).alias("codebooks_sha256"),
    )
