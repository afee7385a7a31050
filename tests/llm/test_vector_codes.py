from hashlib import sha256

import numpy as np
from strata.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def quantized_by_hand(rows, width):
    """Codes, errors and codebooks by comparing every part with every entry in plain Python."""
    parts = {}
    for vec_id, x, _ in rows:
        whole = [int(np.floor(np.float64(np.float32(v)) * 1024)) for v in x] + [0] * (4 * width - len(x))
        parts[vec_id] = [whole[n * width : (n + 1) * width] for n in range(4)]
    books = [[parts[i][n] for i in sorted(parts)[:256]] for n in range(4)]

    def assign(n, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[n]))

    for _ in range(4):
        members = [{} for _ in range(4)]
        for x in parts.values():
            for n in range(4):
                members[n].setdefault(assign(n, x[n])[1], []).append(x[n])
        for n in range(4):
            for k, found in members[n].items():
                books[n][k] = [sum(column) // len(found) for column in zip(*found)]
    out = {}
    for vec_id, x in parts.items():
        found = [assign(n, x[n]) for n in range(4)]
        out[vec_id] = ("".join(f"{k:02x}" for _, k in found), sum(error for error, _ in found))
    return out, sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()


def result_of(spark, tmp_path, rows):
    spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return vector_codes.vector_codes(spark, str(tmp_path)).collect()


def test_codes_equal_a_full_comparison(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 10))
    rows = [(int(n) * 3, [float(v) for v in centres[n % 12] + rng.normal(scale=0.1, size=10)], int(n % 3) or None) for n in rng.permutation(400)]
    rows += [(5_000 + n, rows[0][1], 7) for n in range(30)]
    expected, digest = quantized_by_hand(rows, 3)
    got = result_of(spark, tmp_path, rows)
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(rows)
    assert {r.codebooks_sha256 for r in got} == {digest}
    label_of = {vec_id: label for vec_id, _, label in rows}
    for r in got:
        assert r.label_error == sum(expected[i][1] for i, label in label_of.items() if label == label_of[r.vec_id])


def test_pivots_find_the_nearest_entry_and_the_first_of_equals():
    rng = np.random.default_rng(2)
    entries = rng.integers(-4, 4, (60, 3))
    points = rng.integers(-5, 5, (500, 3))
    pivots = vector_codes.far_apart(entries, 8)
    best, error = vector_codes.nearest_entries(points, vector_codes.distances(points, pivots), entries, pivots)
    all_errors = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (best == all_errors.argmin(axis=1)).all() and (error == all_errors.min(axis=1)).all()


def test_odd_vectors(spark, tmp_path):
    rows = [
        (1, None, 0),
        (2, [1.0, None, 0.0, 0.0], 0),
        (3, [1.0, float("nan"), 0.0, 0.0], 0),
        (4, [1.0, float("-inf"), 0.0, 0.0], 0),
        (5, [0.5, -0.0001, 0.25, 1.0], None),
        (5, [0.5, -0.0001, 0.25, 1.0], None),
        (6, [1.0], 2),
        (7, [], 2),
        (None, [3e38, -3e38, 0.0, 0.0], 2),
    ]
    got = result_of(spark, tmp_path, rows)
    assert sorted((r.vec_id is None, r.vec_id) for r in got) == [(False, 5), (False, 5), (False, 6), (False, 7), (True, None)]
    assert all(r.error == 0 and r.label_error == 0 for r in got)


def test_no_vectors(spark, tmp_path):
    assert result_of(spark, tmp_path, []) == []
    assert len(result_of(spark, tmp_path / "only-empty", [(1, [], 0), (2, None, 0)])) == 1
