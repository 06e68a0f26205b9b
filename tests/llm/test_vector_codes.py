"""Vector codes against a plain computation of all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int, error int"


def all_distances(rows, parts=8, entries=16, rounds=6):
    """Codebooks, and {vec_id: (code, error)}, by comparing every part with every entry."""
    rows = sorted(rows, key=lambda row: row[0])
    steps = np.array([[math.floor(4096 * x) for x in row[1]] for row in rows]).reshape(len(rows), parts, -1)
    books = steps[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((steps[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        if last:
            return books, {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(rows, nearest, distance.min(axis=2).sum(axis=1))}
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = steps[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize("size", [16, 24])
def test_codes_equal_all_distances(spark, size):
    rng = np.random.default_rng(size)
    values = np.r_[rng.normal(0, 0.1, (150, size)), np.tile(rng.normal(0, 0.1, size), (60, 1)), np.zeros((2, size))]
    good = [(n, np.float32(v).tolist()) for n, v in enumerate(values)]
    # invented rows that hold no usable vector
    bad = [(900, None), (901, [None] * size), (902, [math.nan] * size), (903, [math.inf] + [0.0] * (size - 1))]
    rows = [(n, v, n % 3 or None, 7, 7) for n, v in good + bad]
    steps = vector_codes.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=8)
    books = vector_codes.fit_codebooks(steps)
    expected_books, expected = all_distances(good)
    assert (books == expected_books).all()
    found = vector_codes.encode_vectors(steps, books).collect()
    assert {row.vec_id: (bytes(row.code), row.error) for row in found} == expected
    decoded = vector_codes.decode_vectors(vector_codes.encode_vectors(steps, books), books).where("vec_id = 0").first()
    error = ((np.floor(np.array(good[0][1]) * 4096) - np.array(decoded.decoded) * 4096) ** 2).sum()
    assert error == pytest.approx(decoded.error)


def test_short_long_and_no_vectors(spark):
    # invented vectors of unequal length; the last is beyond what is counted exactly
    rows = [(1, [0.5, 0.25], 1, 0, 0), (2, [], 1, 0, 0), (3, [1.0] * 9, None, 0, 0), (4, [3e38], 2, 0, 0)]
    steps = vector_codes.whole_vectors(spark.createDataFrame(rows, SCHEMA), parts=8)
    books = vector_codes.fit_codebooks(steps)
    assert books.shape == (8, 4, 2)
    assert {row.vec_id: row.error for row in vector_codes.encode_vectors(steps, books).collect()} == {1: 0, 2: 0, 3: 0, 4: 0}
    none = vector_codes.whole_vectors(spark.createDataFrame([], SCHEMA), parts=8)
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0
