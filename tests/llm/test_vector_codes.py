"""Vector codes against a search that measures every entry."""

import hashlib

import numpy as np
import pytest

from stockpile.llm import vector_codes

FIELDS = "vec_id bigint, embedding array<float>, label int, code string"


def plainly(rows, entries=256, rounds=4):
    """Codes by measuring every entry for every part."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    parts = np.floor(1024 * np.array([r[1] for r in rows], float)).astype(int).reshape(len(rows), 4, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        far = np.square(parts[:, :, None] - books).sum(axis=3)
        nearest = far.argmin(axis=2)
        for p, e in set() if last == rounds else {(p, e) for row in nearest for p, e in enumerate(row)}:
            own = parts[nearest[:, p] == e, p]
            books[p, e] = own.sum(axis=0) // len(own)
    errors = far.min(axis=2).sum(axis=1)
    labels = [r[2] for r in rows]
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {
        (r[0], bytes(n.tolist()).hex(), int(e), int(errors[[x == r[2] for x in labels]].sum()), digest)
        for r, n, e in zip(rows, nearest, errors, strict=True)
    }


def test_codes_equal_a_full_search(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 8))
    vectors = (centres[rng.integers(0, 40, 700)] + rng.normal(size=(700, 8)) / 9).round(2)
    rows = [(i, v.tolist(), [None, 1, 2][i % 3], "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1], 1, "x") for i in range(300)]
    for i, wrong in enumerate((None, [None, *rows[1][1][1:]], [float("nan")] * 8, [float("-inf")] * 8, [], [1.0] * 4)):
        rows.append((-5 - i if wrong != [1.0] * 4 else 5000, wrong, 3, "x"))
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, FIELDS).repartition(5))
    assert {tuple(r) for r in found.collect()} == plainly(rows[:-1])


def test_few_vectors_ties_and_large_components(spark):
    rows = [(2, [1e30, 0.0, 0.0], None, "x"), (1, [1.0, 2.0, 3.0], None, "x"), (1, [1.0, 2.0, 3.0], None, "x"), (None, [0.5] * 3, 1, "x")]
    vectors = spark.createDataFrame(rows, FIELDS)
    found = vector_codes.compress_vectors(vectors).collect()
    assert sorted(r["code"] for r in found) == ["00000000", "00000000", "02020200", "03030300"]
    assert all(r["error"] == 0 for r in found)
    books = vector_codes.train_codebooks(vectors)
    assert books.decode("03030300") == [0.5, 0.5, 0.5]
    assert vector_codes.compress_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [1, 30, 5000])
def test_nearest_entries_by_masks(spread):
    rng = np.random.default_rng(spread)
    entries, parts = (rng.integers(-spread, spread + 1, (n, 5)) for n in (100, 3000))
    far = np.square(parts[:, None] - entries).sum(axis=2)
    index, distance = vector_codes.NearestEntry(entries).find(parts)
    assert (index == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()
