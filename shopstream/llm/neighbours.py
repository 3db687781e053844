"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is stored in a leaf. A
query visits leaves best bin first: a priority queue holds the open branches,
ordered by the inner product of the query and the branch's centre. How many
leaves a query visits is calibrated: some queries are answered by brute force,
and the visits widen until the leaves hold the wanted share of true neighbours.
A query whose leaves hold too few vectors for a whole answer visits more.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

BRANCHES = 8
LEAF_ROWS = 256  # stored vectors per leaf, about, as long as LEAF_SAMPLE sampled ones are in it
LEAF_SAMPLE = 8
GROUPS = 16  # groups of neighbouring leaves that are searched together, at least
CHUNK = 1 << 16  # vectors, and queries, of one group in one task
ASKED = 1 << 12  # queries that a task answers at once
HELD = 1 << 20  # scores that a task holds at once, about


@dataclass
class Tree:
    """Centres of all nodes and their children; a node without children is a leaf."""

    centres: np.ndarray
    children: list[list[int]]

    def leaves(self, query: np.ndarray) -> list[int]:
        """All leaves in the order in which a query visits them."""
        gains = self.centres @ query
        queue, order = [(0.0, 0)], []
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                order.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (-gains[child], child))
        return order

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, following the nearest centre down the tree."""
        found = np.zeros(len(vectors), np.int32)
        for node, children in enumerate(self.children):  # parents come before their children
            here = np.flatnonzero(found == node)
            if children and len(here):
                found[here] = np.array(children)[_nearest(vectors[here], self.centres[children])]
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit(sample: np.ndarray, leaf_sample: int, seed: int = 5) -> Tree:
    """Split the largest leaf by k-means until none holds more than ``leaf_sample`` vectors of the sample."""
    rng = np.random.default_rng(seed)
    tree, members = Tree(np.zeros((1, sample.shape[1])), [[]]), {0: np.arange(len(sample))}
    while True:
        node = max(members, key=lambda n: len(members[n]))
        rows = sample[members[node]]
        distinct = np.unique(rows, axis=0)
        if len(rows) <= leaf_sample or len(distinct) < 2:
            break
        centres = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(12):
            near = _nearest(rows, centres)
            centres = np.stack([rows[near == i].mean(axis=0) if (near == i).any() else c
                                for i, c in enumerate(centres)])
        near, at = _nearest(rows, centres), members.pop(node)
        tree.children[node] = list(range(len(tree.children), len(tree.children) + len(centres)))
        tree.centres = np.concatenate([tree.centres, centres])
        for i, child in enumerate(tree.children[node]):
            tree.children.append([])
            members[child] = at[near == i]
    return tree


def _matrix(column) -> np.ndarray:
    values = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.frombuffer(b"".join(values), "<f8").reshape(len(values), -1)


def _scores(queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of pairs, each summed in one fixed order, so that equal vectors score equally."""
    step = max(1, HELD // vectors.shape[1])
    return np.concatenate([(vectors[row[at:at + step]] * queries[query[at:at + step]]).sum(axis=1)
                           for at in range(0, len(row), step)] or [np.empty(0)])


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
          leaves: np.ndarray | None = None, visits: list[np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """``(query, row, score)`` of each query's ``k`` largest inner products, ties to smaller ids.

    With ``visits`` a query is compared with the rows of those ``leaves`` only.
    Queries are answered some at a time, which bounds the memory.
    """
    if visits is None:
        leaves, visits = np.zeros(len(ids), np.int32), [np.zeros(1, np.int32)] * len(queries)
    order = np.argsort(leaves, kind="stable")
    found = []
    for at in range(0, len(queries), ASKED):
        query, row, score = _best_of_some(queries[at:at + ASKED], vectors, ids, k, order, leaves[order],
                                          visits[at:at + ASKED])
        found.append((query + at, row, score))
    return tuple(np.concatenate([f[i] for f in found] or [np.empty(0, t)])
                 for i, t in enumerate((np.int64, np.int64, float)))


def _best_of_some(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, order: np.ndarray,
                  leaves: np.ndarray, visits: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """:func:`_best` for a few queries; ``order`` sorts the rows by leaf, and ``leaves`` are sorted.

    Leaf after leaf, a matrix product finds what reaches the ``k`` best scores
    known so far. Whenever many such pairs have gathered, and at the end, their
    exact scores decide which ``k`` of each query stay.
    """
    asked = np.repeat(np.arange(len(queries)), [len(v) for v in visits])
    wanted = np.concatenate(visits)
    by_leaf = np.argsort(wanted, kind="stable")
    wanted = wanted[by_leaf]
    least, near, held = np.full(len(queries), -np.inf), [], 0
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def bound(of: np.ndarray) -> np.ndarray:
        return least[of] - 1e-9 * np.maximum(1, np.abs(least[of]))

    def settled() -> tuple[np.ndarray, ...]:
        query, row, rough = (np.concatenate([n[i] for n in near]) for i in range(3))
        keep = rough >= bound(query)
        query, row = query[keep], row[keep]
        score = np.concatenate([best[2], _scores(queries, vectors, query, row)])
        query, row = np.concatenate([best[0], query]), np.concatenate([best[1], row])
        order_ = np.lexsort((ids[row], -score, query))
        query, row, score = query[order_], row[order_], score[order_]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == k - 1
        least[query[last]] = np.maximum(least[query[last]], score[last])
        return query[place < k], row[place < k], score[place < k]

    for leaf in np.unique(wanted):
        rows = order[slice(*np.searchsorted(leaves, [leaf, leaf + 1]))]
        who = asked[by_leaf[slice(*np.searchsorted(wanted, [leaf, leaf + 1]))]]
        step = max(1, HELD // max(len(rows), 1))
        for at in range(0, len(who) if len(rows) else 0, step):
            some = who[at:at + step]
            scores = queries[some] @ vectors[rows].T
            if len(rows) > k:
                least[some] = np.maximum(least[some], np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k])
            q, r = np.nonzero(scores >= bound(some)[:, None])
            near.append((some[q], rows[r], scores[q, r]))
            held += len(q)
            if held > HELD:
                best, near, held = settled(), [], 0
    return settled() if near else best


def _binary(docs: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` of the usable vectors, as bytes of 64-bit floats; other lengths than the usual one take no part."""
    x = F.col(vector_col)
    fine = F.forall(x, lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(e))
    usable = docs.where(x.isNotNull() & fine & F.exists(x, lambda e: e != 0)).where(F.col(id_col).isNotNull())
    usual = usable.groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").first()

    def run(batches):
        for batch in batches:
            flat = np.array(batch.column(1).flatten(), "<f8").reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in flat], pa.binary())], ["id", "v"])

    rows = usable.where(F.size(x) == (usual["n"] if usual else 0))
    return rows.select(F.col(id_col).cast("bigint").alias("id"), x.cast("array<double>")).mapInArrow(
        run, "id bigint, v binary")


def _sample(rows: DataFrame, n: int, total: int, salt: str) -> np.ndarray:
    """About ``n`` of ``total`` vectors, chosen by a hash of their id."""
    chance = F.pmod(F.xxhash64(F.lit(salt), F.col("id")), F.lit(1 << 30)) / float(1 << 30)
    return _matrix([r[0] for r in rows.where(chance < n / max(total, 1)).select("v").collect()])


def _visits(rows: DataFrame, tree: Tree, queries: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that they hold the share ``recall`` of the queries' true neighbours among ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def run(batches):
        for batch in batches:
            ids, leaves = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            q, row, score = _best(shared.value, _matrix(batch.column(1)), ids, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(q.astype(np.int32)), pa.array(score), pa.array(ids[row]), pa.array(leaves[row])],
                ["q", "score", "id", "leaf"])

    best = rows.select("id", "v", "leaf").mapInArrow(run, "q int, score double, id bigint, leaf int")
    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    best = best.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).select("q", "leaf").collect()
    place = [{leaf: i for i, leaf in enumerate(tree.leaves(q))} for q in queries]
    needed = sorted(place[r["q"]][r["leaf"]] + 1 for r in best)
    return needed[min(math.ceil(recall * len(needed)), len(needed) - 1)] if needed else 1


def _groups(sizes: dict[int, int], rows: int) -> dict[int, int]:
    """Put neighbouring leaves into groups of about ``rows`` vectors; larger leaves are alone."""
    groups, held, group = {}, 0, 0
    for leaf in sorted(sizes):
        if held and held + sizes[leaf] > rows:
            group, held = group + 1, 0
        groups[leaf] = group
        held += sizes[leaf]
    return groups


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, sample_size: int = 20_000,
            calibration_queries: int = 128, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other vectors found for each query.

    ``is_query`` selects the queries by ``id``. Vectors that are NULL, zero or
    hold NULL or non-finite parts take no part, nor do rows without an id.
    ``score`` is the inner product in double precision; ties go to the
    smaller id. ``sample_size`` bounds the vectors that the tree is fitted on.

    Equal vectors are searched for once, and of equal stored vectors only the
    ``k + 1`` smallest ids can be among the nearest, so groups of copies stay
    cheap and lose nothing.
    """
    spark = vectors.sparkSession
    rows = stored(_binary(vectors, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = _sample(rows, sample_size, total, "fit") if total > 1 else _matrix(rows.first()[1:])
    tree = fit(sample, max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // total))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches):
        for batch in batches:
            leaf = shared.value.leaf_of(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "v", "leaf"])

    copies = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    members = stored(rows.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")
                     .mapInArrow(place, "id bigint, v binary, leaf int"), "leaf-members")
    asked = rows.where(is_query)
    first = stored(asked.groupBy("v").agg(F.min("id").alias("query")), "queries")
    test = _sample(first.withColumnRenamed("query", "id"), calibration_queries, max(first.count(), 1), "calibrate")
    visits = _visits(members, tree, test, k, recall) if len(test) else len(tree.children)

    sizes = {r["leaf"]: r["count"] for r in members.groupBy("leaf").count().collect()}  # one per leaf of the tree
    groups = _groups(sizes, min(CHUNK, -(-total // GROUPS)))
    chunks = {g: -(-sum(sizes[leaf] for leaf, at in groups.items() if at == g) // CHUNK) for g in set(groups.values())}

    def visit(batches):
        kinds = (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int32()))

        def packed(out):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, kinds)],
                                              ["query", "v", "g", "m", "leaves"])

        for batch in batches:
            out = []
            for query, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held, wanted = 0, {}
                for n, leaf in enumerate(shared.value.leaves(np.frombuffer(v, "<f8"))):
                    if n >= visits and held > k:  # one of them may be the query itself
                        break
                    if leaf in sizes:
                        held += sizes[leaf]
                        wanted.setdefault(groups[leaf], []).append(leaf)
                out += [(query, v, g, m, leaves) for g, leaves in wanted.items() for m in range(chunks[g])]
                if len(out) >= ASKED:
                    yield packed(out)
                    out = []
            yield packed(out)

    def search(rows_: pa.Table, asked_: pa.Table) -> pa.Table:
        if not rows_.num_rows or not asked_.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ids = rows_.column("id").to_numpy()
        visits_ = [np.array(leaves, np.int32) for leaves in asked_.column("leaves").to_pylist()]
        query, row, score = _best(_matrix(asked_.column("v").to_pylist()), _matrix(rows_.column("v").to_pylist()), ids,
                                  k + 1, rows_.column("leaf").to_numpy(), visits_)
        return pa.table({"query": asked_.column("query").to_numpy()[query], "id": ids[row], "score": score})

    visiting = stored(first.select("query", "v").mapInArrow(
        visit, "query bigint, v binary, g int, m int, leaves array<int>"), "visits")
    # Only as many copies of a group's vectors are made as its visitors fill tasks.
    parts = visiting.where("m = 0").groupBy("g").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts"))
    parts = stored(parts, "visitors")
    in_group = F.create_map(*[F.lit(x) for leaf, g in groups.items() for x in (leaf, g)])
    in_chunk = F.create_map(*[F.lit(x) for g, n in chunks.items() for x in (g, n)])
    spread = (members.withColumn("g", in_group[F.col("leaf")]).join(parts, "g")
              .withColumn("m", F.pmod(F.xxhash64("id"), in_chunk[F.col("g")]).cast("int"))
              .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    visiting = visiting.join(parts, "g").withColumn("q", F.pmod(F.xxhash64("query"), F.col("parts")).cast("int"))
    found = (spread.groupBy("g", "m", "q").cogroup(visiting.groupBy("g", "m", "q"))
             .applyInArrow(search, "query bigint, id bigint, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).drop("r")
    answers = (asked.select(F.col("id").alias("query_id"), "v").join(first, "v").select("query_id", "query")
               .join(found, "query").where("id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
