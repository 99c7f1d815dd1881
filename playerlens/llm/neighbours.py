"""Approximate nearest neighbours by largest inner product: a prefix forest.

Each tree gives every vector a long string of bits, the sides of random
hyperplanes on which it lies, and keeps the strings in a sorted array. A query
descends to the strings that share the longest prefix with its own and then
ascends, one bit at a time and together with all others, until enough vectors
share what is left. The arrays of all trees are one sorted table, dealt out by
ranges, so neither a tree nor a region of many similar vectors needs one task.

How many trees there must be, and how many vectors a query must look at, depends
on the vectors and grows with their number. So a sample of the queries is first
answered exactly, which shows how much of it any such forest would find. Where a
forest would have to look at everything, all vectors are searched instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlens.llm.tables import written

BITS = 48
#: Trees, and vectors that a query looks at in each of them, at least. More are
#: used where the sample needs them: first up to ``WIDER`` times the vectors, as
#: one task holds several times as many, then more trees.
TREES = 16
REACH = 4096
WIDER = 4
#: Vectors in one task, as a multiple of the reach.
PART = 8
SAMPLE = 100


def matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)


def strings(vectors: np.ndarray, longest: float, query: bool, seed: int) -> np.ndarray:
    """Bit strings of vectors in one tree. Vectors get one more coordinate that
    makes them all equally long, queries a zero: then the largest inner product
    is the smallest angle, which hyperplanes preserve."""
    rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    planes = np.random.default_rng([seed, 7]).normal(size=(vectors.shape[1] + 1, BITS))
    return (np.column_stack([vectors, rest]) @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])


def prefix_ranges(ordered: np.ndarray, queries: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the range of the sorted strings that share its longest
    prefix with at least ``reach`` of them, or all strings."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(ordered))
    open_ = np.arange(len(queries))
    for dropped in range(BITS + 1):
        start = queries[open_] >> dropped << dropped
        a, b = np.searchsorted(ordered, start), np.searchsorted(ordered, start + (1 << dropped))
        enough = b - a >= reach
        low[open_[enough]], high[open_[enough]] = a[enough], b[enough]
        open_ = open_[~enough]
        if not len(open_):
            break
    return low, high


def measured_recall(groups: DataFrame, sample: list, longest: float, k: int, trees: int, reaches: list[int]) -> np.ndarray:
    """Share of the k true neighbours of the sampled queries that a forest finds
    with each reach. Ranges of much more than ``reach`` vectors don't count, as
    tasks would cut them: queries unlike the vectors have such ranges."""
    ids, asked = np.array([q["id"] for q in sample]), np.array([q["vector"] for q in sample])
    own = np.stack([strings(asked, longest, True, t) for t in range(trees)], axis=1)
    width = np.int64(1) << np.arange(BITS + 1, dtype=np.int64)
    start = own[:, :, None] // width * width

    def best(scores: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = np.argpartition(-scores, min(k, len(scores) - 1))[:k]
        return scores[top], near[top]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(start.shape, np.int64)
        found = [(np.zeros(0), np.zeros((0, trees), np.int64))] * len(ids)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch["vector"], asked.shape[1])
            near = np.stack([strings(vectors, longest, False, t) for t in range(trees)], axis=1)
            for t in range(trees):
                ordered = np.sort(near[:, t])
                sizes[:, t] += np.searchsorted(ordered, start[:, t] + width) - np.searchsorted(ordered, start[:, t])
            scores = asked @ vectors.T
            scores[ids[:, None] == batch["id"].to_numpy()] = -np.inf
            found = [best(*map(np.concatenate, zip(f, best(s, near)))) for f, s in zip(found, scores)]
        yield pa.record_batch(
            [pa.array(range(len(ids)), pa.int32()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in (sizes, *zip(*found)))],
            names=["at", "sizes", "scores", "strings"],
        )

    def merge(table: pa.Table) -> pa.Table:
        at = table["at"][0].as_py()
        sizes = sum(np.frombuffer(x, np.int64) for x in table["sizes"].to_pylist()).reshape(trees, -1)
        scores, near = (np.frombuffer(b"".join(table[c].to_pylist()), d) for c, d in (("scores", float), ("strings", np.int64)))
        scores, near = best(scores, near.reshape(-1, trees))
        # Bits that differ, counted from the first one that does.
        apart = np.frexp((near ^ own[at]).astype(float))[1][scores > -np.inf]
        found, tree = [], np.arange(trees)
        for reach in reaches:
            level = np.minimum((sizes < reach).sum(axis=1), BITS)
            found.append(((apart <= level) & (sizes[tree, level] <= PART // 2 * reach)).any(axis=1).mean())
        return pa.table({"found": pa.array([found], pa.list_(pa.float64()))})

    measured = groups.select("id", "vector").mapInArrow(measure, "at int, sizes binary, scores binary, strings binary")
    return np.mean([r["found"] for r in measured.groupBy("at").applyInArrow(merge, "found array<double>").collect()], axis=0)


def forest_size(groups: DataFrame, n: int, longest: float, k: int, recall: float, trees: int, reach: int) -> tuple[int, int] | None:
    """Trees and reach, not below those given, that find the wanted share of
    the true neighbours of the sampled queries; None if such a forest would look
    at as many vectors for each query as the ``n`` there are."""
    sample = groups.where("query").orderBy(F.xxhash64("id")).select("id", "vector").limit(SAMPLE).collect()
    if n <= reach or not sample:
        return trees, reach
    least = trees * reach
    while trees * reach <= max(n, least):
        reaches = [r for r in (reach << i for i in range(WIDER.bit_length())) if trees * r <= max(n, least)]
        for wider, found in zip(reaches, measured_recall(groups, sample, longest, k, trees, reaches)):
            if found >= recall:
                return trees, wider
        trees *= 2
    return None


def search_sorted(table: pa.Table, dimension: int, k: int, reach: int) -> Iterator[pa.RecordBatch]:
    """Answer the queries of one range of the forest from the vectors in it."""
    trees = table["tree"].to_numpy()
    for tree in np.unique(trees):
        part = table.filter(pa.array(trees == tree)).combine_chunks()
        is_query = part["query"].to_numpy()
        if is_query.all() or not is_query.any():
            continue
        string, ids = part["string"].to_numpy(), part["id"].to_numpy()
        vectors = matrix(part["vector"], dimension)
        order = np.argsort(string[~is_query], kind="stable")
        known, known_ids, known_strings = vectors[~is_query][order], ids[~is_query][order], string[~is_query][order]
        asked, asked_ids = vectors[is_query], ids[is_query]
        low, high = prefix_ranges(known_strings, string[is_query], reach)
        for a, b in np.unique(np.column_stack([low, high]), axis=0):
            same = np.flatnonzero((low == a) & (high == b))
            for at in np.array_split(same, max(1, len(same) * (b - a) // 4_000_000)):
                row, found, scores = best_of(known[a:b], known_ids[a:b], asked[at], k)
                yield pa.record_batch([pa.array(asked_ids[at][row]), pa.array(known_ids[a + found]), pa.array(scores)], names=["query", "id", "score"])


def best_of(known: np.ndarray, ids: np.ndarray, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k vectors with the largest product for each row of ``asked``, ties to
    the smaller id: row, place in ``known`` and score."""
    near = asked @ known.T
    if len(known) > k:
        # Products of matrices are rounded in another order than single ones.
        least = np.partition(near, -k, axis=1)[:, -k]
        row, found = np.nonzero(near >= (least - 1e-9 * np.abs(near).max(axis=1))[:, None])
    else:
        row, found = np.indices(near.shape).reshape(2, -1)
    parts = range(0, len(row), 100_000)
    scores = np.concatenate([np.zeros(0), *((known[found[i : i + 100_000]] * asked[row[i : i + 100_000]]).sum(1) for i in parts)])
    order = np.lexsort((ids[found], -scores, row))
    row, found, scores = row[order], found[order], scores[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], found[first], scores[first]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, trees: int = TREES, reach: int = REACH) -> DataFrame:
    """The k vectors with the largest inner product found for each query row.

    The forest has at least ``trees`` trees, in each of which a query looks at
    ``reach`` vectors or more, and grows until a sample of the queries would find
    ``recall`` of its true neighbours. The search itself finds slightly less, as
    tasks cut some prefix ranges.

    ``vectors`` has vec_id and embedding; ``is_query`` selects its queries,
    which aren't their own neighbours. Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller vec_id. Null or zero vectors, and those
    with null or non-finite components or of another length than most, take no
    part. Equal vectors are searched once, so any number of them is cheap."""
    x = F.col("embedding")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(x, lambda v: v != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select("vec_id", x.cast("array<double>").alias("vector"), is_query.alias("query"))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, b: a + b * b)
    usual = valid.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("norm")).orderBy(F.desc("rows"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension, longest = usual["n"], float(usual["norm"]) ** 0.5
    valid = valid.where(F.size("vector") == dimension)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's first k.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    equal = valid.withColumn("_place", place).where(F.col("_place") <= k + 1).groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = valid.where("query").groupBy("vector").agg(F.lit(True).alias("query"))
    groups = written(equal.join(asked, "vector", "left").withColumn("query", F.coalesce("query", F.lit(False))), "vectors")

    n = groups.count()
    size = forest_size(groups, n, longest, k, recall, trees, reach)
    # Without a forest each "tree" is a share of the vectors with a block of the
    # queries, searched whole.
    shares = -(-n // (PART * reach))
    blocks = 1 if size else -(-groups.where("query").count() // (PART * reach)) or 1
    trees, reach = size or (shares * blocks, n)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch["vector"], dimension)
            for query in (False, True):
                rows = np.flatnonzero(batch["query"].to_numpy(zero_copy_only=False)) if query else np.arange(len(values))
                kept = batch.select(["id", "vector"]).take(pa.array(rows))
                for tree in range(trees):
                    string = strings(values[rows], longest, query, tree) if size else np.zeros(len(rows), np.int64)
                    parts, part = (1, 0) if size else (blocks, tree % blocks) if query else (shares, tree // blocks)
                    here = pa.array(np.flatnonzero(rows % parts == part))
                    yield pa.record_batch(
                        [pa.array(np.full(len(here), tree, np.int32)), pa.array(string).take(here), pa.array(np.full(len(here), query)), *kept.take(here).columns],
                        names=["tree", "string", "query", "id", "vector"],
                    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            yield from search_sorted(pa.Table.from_batches(rows), dimension, k + 1, reach)

    forest = groups.select("id", "vector", "query").mapInArrow(plant, "tree int, string long, query boolean, id long, vector array<double>")
    parts = max(trees, n * trees // (PART * reach))
    found = forest.repartitionByRange(parts, "tree", "string").mapInArrow(search, "query long, id long, score double")
    best = (
        found.groupBy("query", "id").agg(F.max("score").alias("score"))
        .join(groups.select("id", F.explode("ids").alias("vec_id")), "id")
        .groupBy("query")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1).alias("best"))
    )
    queries = valid.where("query").select(F.col("vec_id").alias("query_id"), "vector").join(groups.select("vector", F.col("id").alias("query")), "vector")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.join(best, "query")
        .select("query_id", F.posexplode(others).alias("_at", "_b"))
        .select("query_id", (F.col("_at") + 1).alias("rank"), "_b.vec_id", (-F.col("_b.far")).alias("score"))
    )
