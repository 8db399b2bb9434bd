"""Vector codes against k-means over all distances."""

import numpy as np
import pytest

from tillroll.llm.vector_codes import compress, grow, nearest, squares, sums

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks from the distances of all parts to all entries."""
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    codes, errors, books = [""] * len(whole), np.zeros(len(whole), int), []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            far = ((part[:, None] - book[None]) ** 2).sum(2)
            owner = far.argmin(1)
            for e in np.unique(owner) if step < rounds else []:
                book[e] = part[owner == e].sum(0) // (owner == e).sum()
        codes, errors = [c + f"{o:02x}" for c, o in zip(codes, owner)], errors + far.min(1)
        books.append(book)
    return codes, errors.tolist(), np.array(books)


@pytest.mark.parametrize("points", [
    np.random.default_rng(1).integers(-500, 500, (3000, 8)),
    np.random.default_rng(2).integers(-3, 3, (2000, 2)),                       # many ties
    np.repeat(np.random.default_rng(3).integers(-9, 9, (5, 4)), 500, axis=0),  # few different points
    np.zeros((300, 3)), np.ones((1, 1))], ids=["spread", "ties", "repeats", "equal", "one"])
def test_trees_find_the_nearest_entries(points):
    points = points.astype(float)
    tree, book = grow(points), points[::7][:200]
    far = squares(points, book)
    codes, errors = nearest(tree, book)
    assert (codes == far.argmin(1)).all() and (errors == far.min(1)).all()
    total, count = sums(tree, book)
    assert (count == np.bincount(codes, minlength=len(book))).all()
    assert all((total[e] == points[codes == e].sum(0)).all() for e in range(len(book)))


def test_whole_balls_are_owned_at_once():
    from tillroll.llm.vector_codes import owners
    centres = np.random.default_rng(4).integers(-10_000, 10_000, (10, 4))
    points = np.repeat(centres, 300, axis=0) + np.random.default_rng(5).integers(-5, 5, (3000, 4))
    assert len(owners(grow(points.astype(float)), centres.astype(float))[2]) == 0


def test_codes_equal_plain_kmeans(spark):
    draw = np.random.default_rng(6)
    vectors = (draw.normal(0, 0.3, (700, 8)) + draw.integers(-2, 3, (700, 1))).astype(np.float32)
    vectors[500:600] = vectors[0]
    rows = [(i, v.tolist(), i % 3 if i % 5 else None, "old") for i, v in enumerate(vectors)]
    odd = [(9000, None, 1, ""), (9001, [1.0] * 7 + [None], 1, ""), (9002, [float("nan")] * 8, 1, ""), (9003, [float("inf")] + [0.0] * 7, 1, "")]
    coded, books = compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), parts=4, entries=50, rounds=3)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    found = sorted(coded.collect())
    codes, errors, plain = plain_codes(vectors, 4, 50, 3)
    assert [r.code for r in found] == codes and [r.error for r in found] == errors and (books == plain).all()
    assert [r.label for r in found] == [r[2] for r in rows]


def test_few_short_and_repeated_vectors(spark):
    rows = [(1, [0.5, -0.5, 0.25], 0, ""), (1, [0.5, -0.5, 0.25], 0, ""), (2, [1.0], 0, ""), (3, [], 0, ""), (4, [1e30, 0.0, 0.0], 0, "")]
    coded, books = compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert books.shape == (2, 5, 2) and coded.count() == 5
    assert {r.error for r in coded.where("vec_id < 4").collect()} == {0}
    empty, books = compress(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and books.size == 0
