"""Near-duplicate documents: a self-join on the Jaccard similarity of n-grams.

1. Documents with the same set of n-grams are one from here on.
2. Sets that may be linked are brought together: they agree on all of a few
   minimum hashes in at least one of many draws. The number of draws follows
   from the similarity, so that a linked pair misses with a chance of 1e-12.
3. Each such cluster is compared by a signature tree in one task. Unlike sets
   may be chained into a large cluster by a draw here and there: where that
   costs less, the sets of each draw are compared instead, and a pair counts in
   the first draw that it shares. What is still too large for one task is cut
   into blocks, and every pair of blocks is compared.
4. Each document's links are counted, and their connected components are the
   classes of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.components import components
from playerlens.llm.signatures import SignatureTree
from playerlens.llm.tables import written
from playerlens.llm.words import mix, slices, words

AGREE = 5
MISSED = 1e-12
#: n-grams in one task, each text counting as LEAST_WEIGHT of them at least.
TASK_WEIGHT = 3_000_000
LEAST_WEIGHT = 1000
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, draws array<long>"


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Distinct n-gram hashes of each text, sorted; A-Z read as a-z. A text of
    fewer words has all of them as its only gram, one without words none."""
    w = words(texts, fold_case=True)
    size = np.diff(w.first)
    found, first = w.grams(n)
    sets = [np.unique(found[a:b]) for a, b in zip(first, first[1:])]
    for k in range(1, n):
        if (short := np.flatnonzero(size == k)).size:
            found, first = w.grams(k)
            for i in short:
                sets[i] = found[first[i] : first[i] + 1]
    return sets


def draws_needed(percent: int) -> int:
    """Draws after which a pair at this similarity has missed all with MISSED."""
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** AGREE)))) if percent < 100 else 1


def sketches(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size, 128-bit identity and draws of minimum hashes of each document's set."""
    draws = draws_needed(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(11).integers(1, 2**63, (draws, AGREE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for part in slices(batch):
                sets = gram_sets(part["text"], n)
                size = np.array([len(s) for s in sets])
                filled = np.flatnonzero(size)
                grams = np.concatenate([*sets, np.empty(0, np.uint64)])
                at = np.concatenate([[0], np.cumsum(size[filled])[:-1]]).astype(int) if filled.size else filled
                identity = np.zeros((2, len(sets)), np.uint64)
                found = np.zeros((len(filled), draws), np.uint64)
                if filled.size:
                    for k in range(2):
                        identity[k, filled] = np.add.reduceat(mix(grams * np.uint64(2 * k + 3)), at)
                    for d in range(draws):
                        key = np.full(len(filled), d, np.uint64)
                        for f in factors[d]:
                            key = mix(key ^ np.minimum.reduceat(grams * f, at))
                        found[:, d] = key
                offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, draws, 0))])
                yield pa.record_batch(
                    [
                        part["doc_id"],
                        pa.array(size.astype(np.int64)),
                        *(pa.array(x.view(np.int64)) for x in identity),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ravel().view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "draws"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, SKETCH_SCHEMA)


def linked_sets(units: DataFrame, n: int, percent: int) -> DataFrame:
    """Compare the sets of each unit. ``units`` has unit, blocks, block, bin,
    doc_id, set_a, copies, draws and text. Gives for each linked set how many
    documents it is linked with there (``n_links``), and the smallest doc_id of
    those that the unit's links connect it with (``b``)."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("unit", "ascending"), ("doc_id", "ascending"), ("set_a", "ascending")])
        sets = [s for part in table.select(["text"]).to_batches() for x in slices(part) for s in gram_sets(x["text"], n)]
        unit, ids, set_a, copies, block = (table[c].to_numpy() for c in ("unit", "doc_id", "set_a", "copies", "block"))
        # Rows may repeat, and a repeated doc_id may bring another text along.
        key = np.array([mix(s * np.uint64(3)).sum() for s in sets], np.uint64).view(np.int64)
        again = (np.diff(unit, prepend=unit[0] - 1) == 0) & (np.diff(ids, prepend=ids[0] - 1) == 0) & (set_a == np.roll(set_a, 1))
        same = key == set_a
        seen = np.zeros(len(ids), bool)
        for i in np.flatnonzero(again):
            seen[i] = same[i - 1] | seen[i - 1]
        rows = np.flatnonzero(same & ~seen)
        low, high, blocks = (table[c][0].as_py() for c in ("_i", "_j", "blocks"))
        n_links, least = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in np.split(rows, np.flatnonzero(np.diff(unit[rows])) + 1):
            if len(at) < 2:
                continue
            draws = None
            if table["draws"][int(at[0])].is_valid:
                draws = np.array(table["draws"].take(pa.array(at)).to_pylist(), np.int64)
            # Pairs within a block count in one of the block's tasks alone.
            here = (low == high) | (block[at] == low) & (high == low + 1) | (block[at] == high) & (low == 0) & (high == blocks - 1)

            def wanted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
                ok = (block[at[x]] != block[at[y]]) | here[x]
                if draws is not None:
                    shared = (draws[x] == draws[y]).argmax(1)
                    ok &= draws[x, shared] == unit[at[0]]
                return ok

            items = np.unique(np.concatenate([sets[i] for i in at]), return_inverse=True)[1]
            tree = SignatureTree(items, np.cumsum([0, *(len(sets[i]) for i in at)]), percent)
            label = np.arange(len(at))
            for a, others in tree.links(wanted, 0 if draws is None else draws.shape[1]):
                n_links[at[a]] += copies[at[others]].sum()
                n_links[at[others]] += copies[at[a]]
                if (met := np.unique(label[[a, *others]])).size > 1:
                    label[np.isin(label, met)] = met[0]
            least[at] = at[label]
        found = np.flatnonzero(n_links)
        return pa.table({"a": ids[found], "set_a": set_a[found], "b": ids[least[found]], "n_links": n_links[found]})

    # Small units share tasks; pairs of blocks of a large one have their own.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.col("block"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("block"))
    ))
    tasks = units.withColumn("_other", other).withColumns({
        "_i": F.least("block", "_other"), "_j": F.greatest("block", "_other"),
        "_own": F.when(F.col("blocks") > 1, F.col("unit")),
    }).drop("_other")
    # A small unit's only block is 0, so all units of a shared task have the same pair.
    return tasks.groupBy("_own", "bin", "_i", "_j").applyInArrow(run, "a long, set_a long, b long, n_links long")


def _blocks(weight: Column) -> Column:
    return F.when(weight <= TASK_WEIGHT, 1).otherwise(F.ceil(2 * weight / TASK_WEIGHT)).cast("long")


def _units(sets: DataFrame) -> DataFrame:
    """What to compare: sets in clusters, or in draws where a cluster is too large
    for a task and its draws have fewer texts to deal out."""
    draws = sets.select("doc_id", "weight", F.explode("draws").alias("unit"))
    met = draws.groupBy("unit").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("_last"), F.sum("weight").alias("_weight"))
    met = written(met.where("b < _last").select("unit", "b", _blocks(F.col("_weight")).alias("blocks"), "_weight"), "draws")
    clusters = components(draws.join(met, "unit").select(F.col("doc_id").alias("a"), "b"))
    heads = clusters.select("component").distinct().select(F.col("component").alias("node"), "component")
    members = clusters.unionByName(heads).withColumnsRenamed({"node": "doc_id", "component": "cluster"})
    members = written(members.join(sets.drop("draws"), "doc_id"), "clusters")

    def dealt(weight: str) -> Column:
        """Weight of the texts that the tasks of a unit read."""
        return F.col(weight) * F.greatest(F.lit(1), F.col("blocks") - 1)

    sizes = members.groupBy("cluster").agg(F.sum("weight").alias("_weight")).withColumn("blocks", _blocks(F.col("_weight")))
    by_draw = (
        met.join(members.select(F.col("doc_id").alias("b"), "cluster").distinct(), "b")
        .groupBy("cluster").agg(F.sum(dealt("_weight")).alias("_by_draw"))
    )
    loose = written(
        sizes.where("blocks > 1").withColumn("_dealt", dealt("_weight")).join(by_draw, "cluster").where("_by_draw < _dealt").select("cluster"),
        "loose",
    )
    columns = ["doc_id", "set_a", "copies", "weight", "unit", "blocks", "draws"]
    tight = members.join(loose, "cluster", "left_anti").join(sizes.select("cluster", "blocks"), "cluster")
    tight = tight.withColumn("unit", F.col("cluster")).withColumn("draws", F.lit(None).cast("array<long>"))
    spread = members.join(loose, "cluster").join(sets.select("doc_id", "set_a", "draws"), ["doc_id", "set_a"])
    spread = spread.withColumn("unit", F.explode("draws")).join(met.select("unit", "blocks"), "unit")
    return tight.select(*columns).unionByName(spread.select(*columns))


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct n-grams), component_id,
    the smallest doc_id reachable over links, and n_links, the number of other
    documents linked with it. Two documents are linked when
    100 * intersection >= percent * union of their n-grams.

    Null, empty and blank texts have no n-grams and no links. Repeated rows
    come back repeated and count as linked copies; rows without a doc_id are
    linked with their exact copies alone and never name a class. Further columns
    are ignored."""
    docs = docs.select("doc_id", "text")
    found = written(sketches(docs, n, percent), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    # From here on one document stands for all with the same set.
    first = found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("copies"))
    known = found.select("doc_id", *same).join(first, same, "left")
    sets = found.distinct().join(first, same).where(F.col("doc_id") == F.col("_first"))
    sets = sets.select("doc_id", "set_a", "copies", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight"), "draws")
    units = _units(sets)
    total = units.agg(F.sum("weight")).first()[0] or 0
    shared = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("unit"), F.lit(4 * total // TASK_WEIGHT + 12)))
    units = written(
        units.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).withColumn("bin", shared).drop("weight"), "units"
    )
    # Units grow with the documents: texts are always dealt out, never held whole.
    links = written(linked_sets(docs.join(units.hint("merge"), "doc_id"), n, percent), "links")
    classes = components(links.select("a", "b")).withColumnRenamed("node", "_first")
    counts = links.groupBy(F.col("a").alias("_first"), "set_a").agg(F.sum("n_links").alias("_links"))
    return known.join(classes, "_first", "left").join(counts, ["_first", "set_a"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "_first", "doc_id").alias("component_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"),
    )
