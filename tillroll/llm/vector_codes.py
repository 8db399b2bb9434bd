"""Vector codes: each part of a vector is replaced by the nearest entry of a codebook that is learned from all vectors.

The codebooks are those of k-means, learned with metric trees. Vectors are put into blocks once, and each part of a block
becomes a tree of balls that know the sum and count of their points. In every round a ball hands on to its children only the
entries that may still own one of its points, and a ball with one such entry is added to it as a whole.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import store

BLOCK = 8192    #: vectors of one tree, at most one batch more
LEAF = 40       #: points of a ball that is not divided further


@dataclass
class Tree:
    """Balls from the root down. Ball i holds the points ``start[i]`` to before ``end[i]``; leaves have the child -1."""
    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    radius: np.ndarray
    total: np.ndarray

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **asdict(self))
        return out.getvalue()

    @staticmethod
    def unpack(data: bytes) -> Tree:
        with np.load(io.BytesIO(data)) as arrays:
            return Tree(**arrays)


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact for whole numbers within :func:`bound`."""
    return (points ** 2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(1)


def bound(width: int) -> int:
    """Largest component for which distances over ``width`` components are exact in doubles."""
    return int((2.0 ** 52 / max(1, width)) ** 0.5 / 2)


def anchors(points: np.ndarray) -> np.ndarray:
    """Group of each point around some sqrt(n) anchors, each new one the point that is furthest from its own anchor.

    An anchor takes over the points that are nearer to it. By the triangle inequality none is that lies within half the way
    between both anchors, so only the others are measured.
    """
    centres = [0]
    owner = np.zeros(len(points), np.int64)
    far = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(centres) ** 2 < len(points) and far.max() > 0:
        new = int(far.argmax())
        ways = np.sqrt(((points[centres] - points[new]) ** 2).sum(1))
        open_to = np.flatnonzero(far * 2 > ways[owner])
        near = np.sqrt(((points[open_to] - points[new]) ** 2).sum(1))
        won = near < far[open_to]
        owner[open_to[won]], far[open_to[won]] = len(centres), near[won]
        centres.append(new)
    return np.unique(owner, return_inverse=True)[1]


def grow(points: np.ndarray) -> Tree:
    """Tree of balls, built from the middle: anchors first, then the balls within each and the balls around them."""
    balls: list[tuple] = []      # (total, count, radius, left, right, points of a leaf); children come before their parents

    def divide(chosen: np.ndarray) -> int:
        inside = points[chosen]
        groups = anchors(inside) if len(chosen) > LEAF else np.zeros(len(chosen), np.int64)
        if groups.any():
            return join([divide(chosen[groups == g]) for g in range(groups.max() + 1)])
        total = inside.sum(0)
        balls.append((total, len(chosen), np.sqrt(((inside - total / len(inside)) ** 2).sum(1).max()), -1, -1, chosen))
        return len(balls) - 1

    def join(parts: list[int]) -> int:
        """Put the two balls whose common ball is smallest into one, until one is left."""
        centres = np.array([balls[b][0] / balls[b][1] for b in parts])
        radii = np.array([balls[b][2] for b in parts])
        sizes = np.sqrt(np.maximum(squares(centres, centres), 0)) + radii[:, None] + radii
        np.fill_diagonal(sizes, np.inf)
        for _ in parts[1:]:
            a, b = divmod(int(sizes.argmin()), len(sizes))
            one, other = balls[parts[a]], balls[parts[b]]
            total, count = one[0] + other[0], one[1] + other[1]
            centres[a] = total / count
            radii[a] = max(np.sqrt(((centres[a] - x[0] / x[1]) ** 2).sum()) + x[2] for x in (one, other))
            balls.append((total, count, radii[a], parts[a], parts[b], None))
            parts[a] = len(balls) - 1
            sizes[b] = sizes[:, b] = np.inf
            sizes[a] = np.where(np.isinf(sizes[a]), np.inf, np.sqrt(((centres - centres[a]) ** 2).sum(1)) + radii + radii[a])
            sizes[:, a] = sizes[a]
        return len(balls) - 1

    divide(np.arange(len(points)))
    total, count, radius, left, right, inside = zip(*balls)
    start, order, placed, stack = np.zeros(len(balls), np.int64), [], 0, [len(balls) - 1]
    while stack:                 # from left to right, so that the points of every ball lie side by side
        b = stack.pop()
        start[b] = placed
        if left[b] < 0:
            order.append(inside[b])
            placed += count[b]
        else:
            stack += [right[b], left[b]]
    order = np.concatenate(order)
    return Tree(points[order].astype(np.int32), order, start, start + count, np.array(left), np.array(right), np.array(radius),
                np.array(total))


def owners(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls with one possible owner and that entry, then the places of all other points and their nearest entries.

    An entry can't own a point of a ball if the whole ball lies on the other side of the plane between it and the entry
    nearest to the centre. Equal distances go to the lower entry.
    """
    gaps = np.sqrt(np.maximum(squares(book, book), 0))
    level, listed = np.array([len(tree.start) - 1]), np.ones((1, len(book)), bool)
    balls, ball_owners, places, place_owners = [], [], [], []
    while len(level):
        centres = tree.total[level] / (tree.end - tree.start)[level, None]
        far = squares(centres, book)
        best = np.where(listed, far, np.inf).argmin(1)
        rounding = 1e-9 * (1 + (centres ** 2).sum(1).max() + (book ** 2).sum(1).max())
        listed &= far - np.take_along_axis(far, best[:, None], 1) <= 2 * tree.radius[level, None] * gaps[best] + rounding
        alone, leaf = listed.sum(1) == 1, tree.left[level] < 0
        balls.append(level[alone])
        ball_owners.append(best[alone])
        for row in np.flatnonzero(leaf & ~alone):
            inside, entries = slice(tree.start[level[row]], tree.end[level[row]]), np.flatnonzero(listed[row])
            places.append(np.arange(inside.start, inside.stop))
            place_owners.append(entries[squares(tree.points[inside].astype(float), book[entries]).argmin(1)])
        rest = ~leaf & ~alone
        level, listed = np.concatenate([tree.left[level[rest]], tree.right[level[rest]]]), np.vstack([listed[rest]] * 2)
    none = [np.empty(0, np.int64)]
    return tuple(np.concatenate(x + none) for x in (balls, ball_owners, places, place_owners))


def sums(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and count of the points that each entry owns."""
    balls, ball_owners, places, place_owners = owners(tree, book)
    total, count = np.zeros(book.shape), np.zeros(len(book), np.int64)
    np.add.at(total, ball_owners, tree.total[balls])
    np.add.at(total, place_owners, tree.points[places])
    np.add.at(count, ball_owners, (tree.end - tree.start)[balls])
    np.add.at(count, place_owners, 1)
    return total.astype(np.int64), count


def nearest(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every point and the squared distance to it, in the order in which the points were given."""
    balls, ball_owners, places, place_owners = owners(tree, book)
    found = np.empty(len(tree.order), np.int64)
    found[places] = place_owners
    for ball, entry in zip(balls, ball_owners):
        found[tree.start[ball]:tree.end[ball]] = entry
    codes, errors = np.empty_like(found), np.empty_like(found)
    codes[tree.order], errors[tree.order] = found, ((tree.points - book[found]) ** 2).sum(1)
    return codes, errors


def whole_parts(vectors: DataFrame, vector: str, parts: int) -> tuple[DataFrame, int]:
    """Usable vectors with ``_parts``, their components times 1024, rounded down, and the length of a part.

    Shorter vectors are filled with zeros up to the longest, and that up to a multiple of ``parts``.
    """
    usable = vectors.where(F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = usable.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]
    width = -(-longest // parts)
    most = float(bound(width))
    whole = F.transform(vector, lambda x: F.least(F.greatest(F.floor(x.cast("double") * 1024).cast("double"), F.lit(-most)), F.lit(most)))
    return usable.withColumn("_parts", F.concat(whole, F.array_repeat(F.lit(0.0), width * parts - F.size(vector)))), width


def plant(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors: the other columns of their rows, and one tree for each part of ``_parts``."""
    others = [c for c in vectors.columns if c != "_parts"]
    rows = vectors.select(F.struct(*others).alias("rows"), "_parts")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                yield pa.Table.from_batches(held)
                held = []
        if sum(b.num_rows for b in held):
            yield pa.Table.from_batches(held)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            points = block["_parts"].combine_chunks().flatten().to_numpy().reshape(len(block), parts, -1)
            packed = [grow(points[:, p]).pack() for p in range(parts)]
            inside = block["rows"].combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), inside),
                                              pa.array([packed], pa.list_(pa.binary()))], ["rows", "trees"])
    return rows.mapInArrow(trees, f"rows array<{rows.schema['rows'].dataType.simpleString()}>, trees array<binary>")


def next_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean over the parts that it owns, rounded down; entries without any stay. ``books``: part, entry, component."""
    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(trees):
                    more = sums(Tree.unpack(tree.as_py()), books[part])
                    total[part] += more[0]
                    count[part] += more[1]
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
                                          pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])
    found = blocks.select("trees").mapInArrow(owned, "part int, entry int, n long, total array<long>")
    each = [F.sum(F.get("total", F.lit(i))).alias(f"c{i}") for i in range(books.shape[2])]
    after = books.copy()
    for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n"), *each).collect():
        after[part, entry] = np.array(total, np.int64) // n
    return after


def compress(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Rows with ``code`` and ``error`` in place of their vector, and the codebooks (part, entry, component).

    ``code`` holds two hexadecimal digits for each part, ``error`` is the squared distance to the entries, in units of
    1/1024. The codebooks start as the vectors with the smallest keys; repeated keys follow in the order of their vectors.
    Rows without a vector, or with null or infinite components in it, are left out. A component counts as at most ``bound``
    (8192 for parts of 16), so that all distances are exact. Fewer vectors than ``entries`` give fewer entries, and an empty
    table none. Columns named ``code``, ``error`` or ``_parts`` are replaced.
    """
    spark = vectors.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 64 << 20)
    known, width = whole_parts(vectors.drop("code", "error", "_parts"), vector, parts)
    first = known.select(key, "_parts").orderBy(key, "_parts").limit(entries).collect()
    books = np.array([r["_parts"] for r in first], float).reshape(len(first), parts, width).transpose(1, 0, 2)
    blocks = store(plant(known.drop(vector), parts), "vector-trees")
    for _ in range(rounds if first else 0):
        books = next_codebooks(blocks, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column(0), batch.column(1)):
                found = [nearest(Tree.unpack(tree.as_py()), books[part]) for part, tree in enumerate(trees)]
                codes = np.stack([codes for codes, _ in found], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([rows.values, pa.array([c.tobytes().hex() for c in codes]),
                                                  pa.array(sum(errors for _, errors in found))], ["row", "code", "error"])
    row = blocks.schema["rows"].dataType.elementType.simpleString()
    return blocks.mapInArrow(coded, f"row {row}, code string, error long").select("row.*", "code", "error"), books.astype(np.int64)
