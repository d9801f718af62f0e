"""Vector codes against a plain search over all entries, on rows made up for the tests."""

import math

import numpy as np
import pytest

from tradelens.llm import vector_codes
from tests.helpers import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error string"


def brute_force(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([[math.floor(4096 * float(np.float32(x))) for x in v] for _, v in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()

    def assign():
        far = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2)

    for _ in range(rounds):
        nearest, _ = assign()
        for part in range(parts):
            for entry in range(books.shape[1]):
                mine = points[nearest[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    nearest, far = assign()
    return {i: (tuple(c), int(e)) for (i, _), c, e in zip(kept, nearest.tolist(), far.sum(axis=1))}, books


def test_codes_equal_brute_force_with_odd_rows(spark):
    random = np.random.default_rng(5)
    vectors = [*random.normal(0, 0.2, (300, 32)).round(1).tolist(), *np.repeat(random.normal(0, 1, (2, 32)), 40, axis=0).tolist()]
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(-5, None), (-4, [None] * 32), (-3, [math.nan] * 32), (-2, [math.inf] + [0.0] * 31), (1000, [0.0] * 32)]
    frame = spark.createDataFrame([(i, v, None, "own", "own") for i, v in rows], SCHEMA).repartition(5)
    coded, books = vector_codes.learn_codes(frame)
    expected, expected_books = brute_force(rows)
    assert (books == expected_books).all()
    assert {r["vec_id"]: (tuple(r["codes"]), r["error"]) for r in coded.collect()} == expected


def test_few_repeated_and_absent_vectors(spark):
    rows = [(None, [1.0, 2.0], 1, "", ""), (1, [0.5, -0.5], None, "", ""), (1, [0.5, -0.5], None, "", "")]
    coded, books = vector_codes.learn_codes(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert books.tolist() == [[[2048], [2048], [4096]], [[-2048], [-2048], [8192]]]
    assert sorted((r["vec_id"] or 0, r["codes"], r["error"]) for r in coded.collect()) == [(0, [2, 2], 0), (1, [0, 0], 0), (1, [0, 0], 0)]
    coded, books = vector_codes.learn_codes(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and not books.size
    with pytest.raises(ValueError, match="multiple"):
        vector_codes.learn_codes(spark.createDataFrame([(1, [0.5], 1, "", "")], SCHEMA))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compressed_embeddings_sum_errors_by_label(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()
    expected, books = brute_force([(r["vec_id"], r["embedding"]) for r in rows])
    found = vector_codes.compressed_embeddings(spark, data_dir(folder)).collect()
    labels = {r["vec_id"]: r["label"] for r in rows}
    totals = {}
    for i, (_, error) in expected.items():
        totals[labels[i]] = totals.get(labels[i], 0) + error
    assert len(found) == len(expected)
    for r in found:
        codes, error = expected[r["vec_id"]]
        assert (r["code"], r["error"], r["label_error"]) == ("".join(f"{c:02x}" for c in codes), error, totals[labels[r["vec_id"]]])
        assert r["codebooks_sha256"] == vector_codes.codebook_digest(books)
