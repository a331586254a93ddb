"""Vector codes against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from visitlens.llm.vector_codes import LEAF_ROWS, code_report, compress_vectors, nearest_entries, split_order


@pytest.mark.parametrize("points", [1, 31, 33, 3000])
@pytest.mark.parametrize("entries", [1, 3, 64])
@pytest.mark.parametrize("spread", [2, 50])
def test_tree_search_equals_brute_force(points, entries, spread):
    rng = np.random.default_rng(points + entries)
    parts, book = rng.integers(-spread, spread, (points, 4)), rng.integers(-spread, spread, (entries, 4))
    sums = np.zeros((entries, 5), np.int64)
    found = nearest_entries(parts, split_order(parts, LEAF_ROWS), book, sums=sums)
    want = ((parts[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (found == want).all()
    expected = np.zeros_like(sums)
    np.add.at(expected, want, np.column_stack([np.ones(points, int), parts]))
    assert (sums == expected).all()


def plain(vectors, parts, entries, rounds):
    cut = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()
    for k in range(rounds + 1):
        away = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes, error = away.argmin(axis=2), away.min(axis=2).sum(axis=0)
        for p, e in np.ndindex(parts, len(books[0])) if k < rounds else ():
            if (codes[p] == e).any():
                books[p, e] = cut[p][codes[p] == e].sum(axis=0) // (codes[p] == e).sum()
    return codes.T, error, books


def test_codes_equal_plain_rounds_of_integers(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 32)).round(3).tolist() + [[0.25] * 32] * 300
    rows = [(k, v, k % 3 or None, "x") for k, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [None] * 32, 1, "x"), (-3, [float("nan")] * 32, 1, "x"), (-4, [float("inf")] * 32, 1, "x"), (-5, [1.0], 1, "x"), (-6, [], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    found, books = compress_vectors(table)
    codes, error, expected = plain(vectors, 16, 64, 2)
    assert (books == expected).all()
    assert {r["vec_id"]: (list(r["code"]), r["error"]) for r in found.collect()} == {
        k: (codes[k].tolist(), error[k]) for k in range(len(rows))}
    report = {r["vec_id"]: r for r in code_report(table).collect()}
    assert report[3]["label_error"] == sum(error[::3]) and report[1]["code"] == bytes(codes[1].tolist()).hex()
    assert code_report(table.limit(0)).collect() == []


def test_huge_components_and_few_vectors(spark):
    table = spark.createDataFrame([(1, [1e30] * 16), (1, [-1e300] * 16)], "vec_id long, embedding array<double>")
    assert [r["error"] for r in code_report(table).collect()] == [0, 0]
    with pytest.raises(ValueError, match="equal parts"):
        code_report(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>"))
