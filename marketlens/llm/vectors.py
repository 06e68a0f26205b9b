"""Near-duplicate vectors by an epsilon grid order join.

Vectors of cosine 0.95 or more are, at unit length, at most epsilon apart, and
so are their coordinates along any direction. Vectors are sorted by the cells
of a grid of width epsilon over the leading principal directions, the sorted
sequence is cut into blocks, and intervals of the sequence are joined
recursively: a pair of intervals whose bounding boxes are provably more than
epsilon apart is dropped with everything below it. Blocks that remain are
compared exactly. Equal vectors are one member throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import keep, read_table

MIN_COSINE = 0.95
# room for rounding, so that no pair at the limit is skipped
EPSILON = float(np.sqrt(2 - 2 * MIN_COSINE)) + 1e-6
GRID_DIRECTIONS = 4
BOX_DIRECTIONS = 8
BLOCK_VECTORS = 4096
# children of an interval in the recursive join, as a power of two
FAN_OUT_BITS = 3


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of doubles, short ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's sum of outer products, one row per matrix row."""
    total = np.zeros((0, 0))
    for batch in batches:
        unit = _unit(_matrix(batch.column("vector")))
        size = max(len(total), unit.shape[1])
        total = np.pad(total, (0, size - len(total)))
        total[:unit.shape[1], :unit.shape[1]] += unit.T @ unit
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(np.arange(len(total)), len(total))),
            pa.array(np.tile(np.arange(len(total)), len(total))),
            pa.array(total.ravel()),
        ],
        ["i", "j", "value"],
    )


def _principal_directions(classes: DataFrame) -> np.ndarray:
    """Leading eigenvectors of the vectors' second moments (dimension x 8)."""
    sums = classes.select("vector").mapInArrow(_moments, "i long, j long, value double")
    cells = sums.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    size = int(cells["i"].max()) + 1 if len(cells) else 1
    moments = np.zeros((size, size))
    moments[cells["i"], cells["j"]] = cells["value"]
    return np.linalg.eigh(moments)[1][:, ::-1][:, :BOX_DIRECTIONS]


def _placed(classes: DataFrame, directions: np.ndarray) -> DataFrame:
    """Classes with their coordinates along the principal directions and grid cell."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(_matrix(batch.column("vector")))
            at = unit @ directions[:unit.shape[1]]
            cells = np.floor(at[:, :GRID_DIRECTIONS] / EPSILON).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(at)), pa.array(list(cells))], [*batch.schema.names, "at", "cell"]
            )

    return classes.mapInArrow(
        project, "class_id long, copies long, vector array<float>, at array<double>, cell array<int>"
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into blocks with their bounding boxes."""
    waiting, count, number = [], 0, 0

    def block(table: pa.Table) -> pa.RecordBatch:
        at = np.stack(table["at"].to_pylist())
        return pa.RecordBatch.from_pylist(
            [
                {
                    "part": part,
                    "number": number,
                    "low": at.min(axis=0),
                    "high": at.max(axis=0),
                    "ids": table["class_id"].to_pylist(),
                    "copies": table["copies"].to_pylist(),
                    "lengths": table["vector"].combine_chunks().value_lengths().to_pylist(),
                    "values": table["vector"].combine_chunks().flatten().to_numpy().tobytes(),
                }
            ],
            schema=schema,
        )

    schema = pa.schema(
        [
            ("part", pa.int32()), ("number", pa.int64()),
            ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
            ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int32())), ("values", pa.binary()),
        ]
    )
    part = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        part = batch.column("part")[0].as_py()
        waiting.append(batch)
        count += batch.num_rows
        while count >= BLOCK_VECTORS:
            table = pa.Table.from_batches(waiting)
            yield block(table.slice(0, BLOCK_VECTORS))
            number += 1
            waiting = table.slice(BLOCK_VECTORS).to_batches()
            count -= BLOCK_VECTORS
    if count:
        yield block(pa.Table.from_batches(waiting))


_BLOCKS = (
    "part int, number long, low array<double>, high array<double>, ids array<long>, copies array<long>, "
    "lengths array<int>, values binary"
)


def _near_blocks(blocks: DataFrame) -> DataFrame:
    """Pairs of blocks ``a <= b`` whose boxes come within epsilon of each other."""
    last = blocks.agg(F.max("block").alias("block")).first().block or 0
    levels = -(-max(1, int(last).bit_length()) // FAN_OUT_BITS)
    pairs = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in reversed(range(levels)):
        node = F.shiftright("block", level * FAN_OUT_BITS)
        bounds = [F.min(F.get("low", F.lit(k))).alias(f"low{k}") for k in range(BOX_DIRECTIONS)]
        bounds += [F.max(F.get("high", F.lit(k))).alias(f"high{k}") for k in range(BOX_DIRECTIONS)]
        boxes = blocks.groupBy(node.alias("node")).agg(*bounds)
        sides = []
        for side in "ab":
            renamed = [F.col(c).alias(f"{side}_{c}") for c in boxes.columns if c != "node"]
            parent = F.shiftright("node", FAN_OUT_BITS).alias(side)
            sides.append(boxes.select(parent, F.col("node").alias(f"{side}_node"), *renamed))
        gaps = [
            F.greatest(
                F.col(f"a_low{k}") - F.col(f"b_high{k}"), F.col(f"b_low{k}") - F.col(f"a_high{k}"), F.lit(0.0)
            )
            for k in range(BOX_DIRECTIONS)
        ]
        # a direction that the vectors don't have says nothing
        distance = sum((F.coalesce(g * g, F.lit(0.0)) for g in gaps), F.lit(0.0))
        pairs = (
            pairs.join(sides[0], "a").join(sides[1], "b")
            .where((F.col("a_node") <= F.col("b_node")) & (distance <= EPSILON**2))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
        )
    return pairs


def _by_rows(matrix: np.ndarray, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``work`` over a few rows at a time, as its numbers take more room than the flags."""
    return np.concatenate([work(matrix[low:low + 256]) for low in range(0, max(1, len(matrix)), 256)])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact cosines of a pair of blocks: per vector its links and a connected partner."""

    def load(row: dict, side: str) -> tuple[np.ndarray, ...]:
        lengths = np.array(row[f"{side}_lengths"], np.int32)
        values = np.frombuffer(row[f"{side}_values"], np.float32)
        column = pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), pa.array(values))
        return np.array(row[f"{side}_ids"]), np.array(row[f"{side}_copies"]), lengths, _matrix(column)

    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            a_ids, a_copies, a_lengths, a = load(row, "a")
            b_ids, b_copies, b_lengths, b = load(row, "b")
            size = max(a.shape[1], b.shape[1])
            a, b = np.pad(a, ((0, 0), (0, size - a.shape[1]))), np.pad(b, ((0, 0), (0, size - b.shape[1])))
            a_norm, b_norm = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
            linked = np.zeros((len(a), len(b)), bool)
            for low in range(0, len(a), 512):
                part = slice(low, low + 512)
                cosine = a[part] @ b.T / (a_norm[part, None] * b_norm)
                linked[part] = (cosine >= MIN_COSINE) & (a_lengths[part, None] == b_lengths)
            same = row["a"] == row["b"]
            if same:
                np.fill_diagonal(linked, False)
            rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            core = linked[np.ix_(rows, columns)]
            # labels spread along links until every connected part has one
            a_label, b_label = a_ids[rows], b_ids[columns]
            while core.size:
                top = np.iinfo(np.int64).max
                new_a = np.minimum(a_label, _by_rows(core, lambda part: np.where(part, b_label, top).min(axis=1)))
                new_b = np.minimum(b_label, _by_rows(core.T, lambda part: np.where(part, new_a, top).min(axis=1)))
                if same:
                    new_a = new_b = np.minimum(new_a, new_b)
                done = (new_a == a_label).all() and (new_b == b_label).all()
                a_label, b_label = new_a, new_b
                if done:
                    break
            found = [(a_ids[rows], _by_rows(core, lambda part: part @ b_copies[columns]), a_label)]
            if not same:
                found.append((b_ids[columns], _by_rows(core.T, lambda part: part @ a_copies[rows]), b_label))
            for ids, links, label in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.astype(np.int64)), pa.array(links.astype(np.int64)), pa.array(label.astype(np.int64))],
                    ["class_id", "links", "partner"],
                )


def vector_links(embeddings: DataFrame) -> DataFrame:
    """One row per row of ``embeddings``: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their cosine is at least 0.95. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest ``vec_id``
    reachable and ``kept`` marks the vector that has it.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite values,
    are linked with nothing, as are vectors of different lengths. A row with
    NULL ``vec_id`` is kept and counts as no one's link. Repeated rows are
    links of each other. Other columns don't matter.
    """
    vector = F.col("embedding").cast("array<float>")
    usable = F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
        & F.col("vec_id").isNotNull(),
        F.lit(False),
    )
    key = F.when(usable, F.struct(F.xxhash64(vector).alias("one"), F.xxhash64(F.lit(1), vector).alias("two")))
    rows = embeddings.select("vec_id", vector.alias("vector"), key.alias("key"))
    classes = keep(
        rows.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vectors_classes",
    )
    placed = _placed(classes.select("class_id", "copies", "vector"), _principal_directions(classes))
    order = [F.size("vector"), *(F.get("cell", F.lit(k)) for k in range(GRID_DIRECTIONS)), F.col("class_id")]
    packed = keep(
        placed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("class_id", "copies", "vector", "at", F.spark_partition_id().alias("part"))
        .mapInArrow(_pack, _BLOCKS),
        "vectors_blocks",
    )
    bits = int(packed.agg(F.max("number")).first()[0] or 0).bit_length()
    blocks = packed.withColumn("block", F.shiftleft(F.col("part").cast("long"), bits) + F.col("number"))
    pairs = _near_blocks(blocks.select("block", "low", "high"))
    loads = []
    for side in "ab":
        data = [F.col(c).alias(f"{side}_{c}") for c in ("ids", "copies", "lengths", "values")]
        loads.append(blocks.select(F.col("block").alias(side), *data))
    compared = keep(
        pairs.repartition("a", "b").join(loads[0], "a").join(loads[1], "b").mapInArrow(
            _compare, "class_id long, links long, partner long"
        ),
        "vectors_links",
    )
    links = compared.groupBy("class_id").agg(F.sum("links").alias("links"))
    found = connected_components(compared, "class_id", "partner").withColumnRenamed("node", "class_id")
    result = classes.join(links, "class_id", "left").join(found, "class_id", "left").select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(result, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of the whole ``embeddings`` table."""
    return vector_links(read_table(spark, data_dir, "embeddings"))
