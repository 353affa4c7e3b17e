"""Vector codes and whitening against plain numpy."""

import hashlib

import numpy as np
import pytest

from advancescore.llm import jobs, vector_codes, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector int, code string"
INF = float("inf")


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 0.2, (5, 16))
    return (centres[rng.integers(0, 5, 700)] + rng.normal(0, 0.05, (700, 16)) * np.linspace(1, 2, 16)).astype(np.float32)


@pytest.fixture(scope="module")
def odd_vectors(spark, clustered):
    """Vectors with repeated ones, ties, gaps, infinities, another length and missing ids and labels."""
    rows = [(3 * i + 1, v.tolist(), i % 4 if i % 9 else None) for i, v in enumerate(clustered)]
    rows += rows[5:9] + [(10_000 + i, rows[3][1], 3) for i in range(300)] + [(None, rows[4][1], None)]
    bad = [None, [], [0.1] * 5, [None] + [0.1] * 15, [INF] + [0.1] * 15, [float("nan")] * 16, [-INF] * 16]
    # the last three columns clash with names that operators use
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows + [(0, b, 1) for b in bad]], SCHEMA).repartition(3), rows


def write(table, folder):
    table.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def plain_codes(rows, scale=4096, parts=8, k=16, rounds=6):
    x = np.floor(scale * np.array([v for _, v, _ in rows], dtype=np.float64)).astype(int).reshape(len(rows), parts, -1)
    by_id = {i: n for n, (i, _, _) in reversed(list(enumerate(rows))) if i is not None}
    books = np.stack([x[by_id[i]] for i in sorted(by_id)[:k]], axis=1)
    for step in range(rounds + 1):
        far = ((x[:, :, None] - books) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for p in range(parts if step < rounds else 0):
            for e in set(codes[:, p]):
                books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return codes, far.min(axis=2).sum(axis=1), books


def test_codes_equal_a_full_search(spark, odd_vectors, tmp_path):
    table, rows = odd_vectors
    codes, errors, books = plain_codes(rows)
    by_label = {label: int(sum(e for e, r in zip(errors, rows, strict=True) if r[2] == label)) for label in {r[2] for r in rows}}
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
    expected = [(r[0], "".join(f"{c:02x}" for c in code), int(e), by_label[r[2]], digest) for r, code, e in zip(rows, codes, errors, strict=True)]
    got = [tuple(r) for r in jobs.vector_codes(spark, write(table, tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_cells_leave_out_no_nearest_entry():
    rng = np.random.default_rng(2)
    book = rng.integers(-40, 40, (16, 3))
    book[9] = book[4]
    parts = rng.integers(-60, 60, (5000, 3))
    far = ((parts[:, None] - book) ** 2).sum(axis=2)
    for cell in (1, 7, 50):
        memo = vector_codes.CellMemo(book, cell, most_cells=900)
        for some in np.split(np.arange(5000), 5):
            found, distance = memo.nearest(parts[some])
            assert (found == far[some].argmin(axis=1)).all() and (distance == far[some].min(axis=1)).all()
        assert len(memo.places) <= 1000  # those of one batch may be more than are kept
    assert memo.worth.mean() < 1


def test_few_vectors_and_none(spark, odd_vectors, tmp_path):
    table, _ = odd_vectors
    few = table.where("vec_id IN (1, 4)")
    rows = jobs.vector_codes(spark, write(few, tmp_path / "few")).collect()
    assert [r["error"] for r in rows] == [0, 0] and {r["code"] for r in rows} == {"00" * 8, "01" * 8}
    for i, nothing in enumerate((table.limit(0), table.where("vec_id = 0 AND (embedding IS NULL OR size(embedding) != 5)"))):
        folder = write(nothing, tmp_path / str(i))
        assert jobs.vector_codes(spark, folder).count() == jobs.whitened_embeddings(spark, folder).count() == 0
    without_ids = vector_codes.compress_vectors(table.where("vec_id IS NULL"))[0].collect()
    assert [r["error"] for r in without_ids] == [0]


def test_whitening_equals_a_full_decomposition(spark, odd_vectors, tmp_path):
    table, rows = odd_vectors
    x = np.floor(256 * np.array([v for _, v, _ in rows], dtype=np.float64)).astype(int)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    got = jobs.whitened_embeddings(spark, write(table, tmp_path)).toPandas()
    assert len(got) == 4 * len(rows) and set(got["n"]) == {len(fit)} and got["identity_error"].max() < 1e-9
    deviations = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(4):
        part = got[got["component"] == k + 1]
        assert sorted(part["deviation"]) == sorted(deviations)
        assert part["explained"].iloc[0] == pytest.approx(values[k] / values.sum(), rel=1e-10)
        plain = (x - fit.mean(axis=0)) @ directions[:, k] / np.sqrt(values[k])
        order = np.argsort([r[0] if r[0] is not None else -1 for r in rows], kind="stable")
        mine = part.assign(vec_id=part["vec_id"].fillna(-1)).sort_values(["vec_id"], kind="stable")["whitened"].to_numpy()
        plain = plain[order]
        assert np.abs(mine - plain * np.sign(mine @ plain)).max() < 1e-8


def test_components_of_equal_and_of_no_variance(spark):
    corners = [(float(i), [4.0 * s if j == k else 0.0 for j in range(6)]) for i, (k, s) in enumerate((k, s) for k in range(5) for s in (-1, 1))]
    table = spark.createDataFrame(corners, "vec_id double, embedding array<double>")
    white = np.array([r["white"] for r in whitening.whiten(table).collect()])
    assert white.shape == (10, 4) and np.allclose(white.T @ white / 10, np.eye(4))
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id int, embedding array<double>")
    assert {len(r["white"]) for r in whitening.whiten(line).collect()} == {1}
    assert whitening.whiten(line.where("vec_id = 3")).first()["white"] == []


def test_large_deviations_are_exact():
    vectors, sums = np.array([[1 << 25, -3], [5, 7]]), np.array([1 << 40, -(1 << 39)])
    n = 10**9
    assert whitening.squared_deviations(vectors, sums, n) == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True)) for v in vectors]
