"""Near-duplicate vectors by search in a robust-pruned flat graph.

Vectors of one label are dealt to the shards of their nearest centres, a few shards each.
Every shard gets a graph in which a vector keeps near neighbours in different directions;
the neighbour lists of a vector from all its shards are united. Each vector then walks
greedily through the graphs of its shards from their medoids and, once it meets vectors in
range, expands to all that are reachable within range. Links are confirmed in double
precision. A sample of queries is compared with all rows; if too many of its links are
missing, the shards are made to overlap more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm.components import components
from fraudframe.session import Scratch
from fraudframe.sources.ingest import table_path

COSINE = 0.98
# Vectors of one graph; a larger shard is a set of graphs.
GRAPH_ROWS = 1000
# Vectors that centres are fitted on, and the most centres.
FIT_ROWS = 8192
MAX_CENTRES = 512
OVERLAP = 3
# Neighbours kept per vector and graph, near vectors they are chosen from, and paths held in a search.
NEIGHBOURS = 16
NEAREST = 48
BEAM = 24
# How much farther a neighbour's neighbour may be before it is pruned.
SPREAD = 1.2
AUDIT_ROWS = 256
LEAST_RECALL = 0.99


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Directions that divide a sample of unit vectors into clusters."""
    centres = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """Neighbour lists: the nearest vector, then each next one that no kept one is much closer to."""
    n = len(x)
    near = x @ x.T
    np.fill_diagonal(near, -2.0)
    width = min(NEAREST, n - 1)
    if width < 1:
        return [np.zeros(0, int)] * n
    candidates = np.argpartition(-near, width - 1, axis=1)[:, :width]
    candidates = np.take_along_axis(candidates, np.argsort(-np.take_along_axis(near, candidates, 1), axis=1), 1)
    away = 1 - np.take_along_axis(near, candidates, 1)
    open_ = np.ones(candidates.shape, bool)
    links = []
    rows = np.arange(n)
    for _ in range(NEIGHBOURS):
        column = np.argmax(open_, axis=1)
        some = open_[rows, column]
        picked = candidates[rows, column]
        links.append(np.stack([rows[some], picked[some]]))
        open_ &= SPREAD * (1 - near[picked[:, None], candidates]) > away
        open_[rows, column] = False
    a, b = np.concatenate(links, axis=1)
    # A ring through all vectors keeps every one of them reachable.
    a, b = np.concatenate([a, b, rows, rows]), np.concatenate([b, a, np.roll(rows, 1), np.roll(rows, -1)])
    pairs = np.unique(a * n + b)
    return np.split(pairs % n, np.searchsorted(pairs // n, rows[1:]))


def search(queries: np.ndarray, x: np.ndarray, lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(query, row of ``x``) of all pairs in range that the walks through the graph meet."""
    width = max(1, max(map(len, lists)))
    table = np.stack([np.resize(row, width) if len(row) else np.full(width, i) for i, row in enumerate(lists)])
    q, n = len(queries), len(x)
    medoid = int(np.argmax(x @ x.sum(axis=0)))
    seen = np.zeros((q, n), bool)
    seen[:, medoid] = True
    beam = np.full((q, BEAM), -1)
    score = np.full((q, BEAM), -np.inf, np.float32)
    spent = np.ones((q, BEAM), bool)
    beam[:, 0], score[:, 0], spent[:, 0] = medoid, queries @ x[medoid], False
    small, small_queries = x.astype(np.float32), queries.astype(np.float32)
    hits = [np.stack([np.arange(q), np.full(q, medoid)])]
    active = np.arange(q)
    while len(active):
        column = np.argmax(np.where(spent[active], -np.inf, score[active]), axis=1)
        spent[active, column] = True
        new = table[beam[active, column]]
        fresh = ~seen[active[:, None], new]
        seen[active[:, None], new] = True
        value = np.einsum("qwd,qd->qw", small[new], small_queries[active])
        close = fresh & (value > COSINE - 1e-3)
        hits.append(np.stack([np.broadcast_to(active[:, None], new.shape)[close], new[close]]))
        value = np.where(fresh, value, -np.inf)
        value[:, 1:][new[:, 1:] == new[:, :-1]] = -np.inf
        nodes = np.concatenate([beam[active], new], 1)
        values = np.concatenate([score[active], value], 1)
        done = np.concatenate([spent[active], value == -np.inf], 1)
        best = np.argpartition(-values, BEAM - 1, axis=1)[:, :BEAM]
        beam[active], score[active] = np.take_along_axis(nodes, best, 1), np.take_along_axis(values, best, 1)
        spent[active] = np.take_along_axis(done, best, 1)
        active = active[~spent[active].all(axis=1)]
    # Expand from what lies in range to everything in range that neighbour lists lead to.
    found, tried = np.zeros((q, n), bool), np.zeros((q, n), bool)
    front = np.unique(np.concatenate([h[0] * n + h[1] for h in hits]))
    while len(front):
        a, b = front // n, front % n
        tried[a, b] = True
        cosine = np.concatenate([np.einsum("pd,pd->p", queries[a[k:k + 50_000]], x[b[k:k + 50_000]])
                                 for k in range(0, len(a), 50_000)])
        a, b = a[cosine >= COSINE], b[cosine >= COSINE]
        found[a, b] = True
        reached = np.zeros((q, n), bool)
        for k in range(width):
            reached[a, table[b, k]] = True
        front = np.flatnonzero(reached & ~tried)
    return np.nonzero(found)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["id"].to_numpy()
    lists = pruned_neighbours(_unit(rows["vector"]))
    return pd.DataFrame({"id": ids, "neighbours": [ids[near] for near in lists]})


def _find(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the queries and the graph of one group, each counted in one shard only."""
    base, asked = rows[rows["is_base"]], rows[rows["is_query"]]
    if not len(base) or not len(asked):
        return pd.DataFrame({"id": [], "links": [], "root": []})
    base = base.sort_values("id")
    ids, queries = base["id"].to_numpy(), asked["id"].to_numpy()
    lists = []
    for near in base["neighbours"]:
        at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        lists.append(at[ids[at] == near])
    a, b = search(_unit(asked["vector"]), _unit(base["vector"]), lists)
    a, b = a[queries[a] != ids[b]], b[queries[a] != ids[b]]
    own, other = np.stack(asked["shards"].to_numpy()), np.stack(base["shards"].to_numpy())
    first = np.full(len(a), np.iinfo(np.int32).max)
    for i in range(own.shape[1]):
        for j in range(other.shape[1]):
            first = np.where(own[a, i] == other[b, j], np.minimum(first, own[a, i]), first)
    counted = first == rows["shard"].iloc[0]
    links = np.bincount(a[counted], minlength=len(queries))
    everyone = np.unique(np.concatenate([queries[a], ids[b]]))
    x, y = np.searchsorted(everyone, queries[a]), np.searchsorted(everyone, ids[b])
    root = np.arange(len(everyone))
    while True:
        new = root.copy()
        np.minimum.at(new, x, root[y])
        np.minimum.at(new, y, root[x])
        new = new[new]
        if (new == root).all():
            break
        root = new
    return pd.concat([pd.DataFrame({"id": queries, "links": links, "root": queries}),
                      pd.DataFrame({"id": everyone, "links": 0, "root": everyone[root]})])


def _search_all(good: DataFrame, centres: dict[int, np.ndarray], overlap: int, scratch: Scratch, name: str) -> DataFrame:
    """(id, links, root) rows: links add up per id, and (id, root) pairs join the components."""
    def assign(batches):
        for rows in batches:
            shards = []
            for vector in rows["vector"]:
                fitted = centres.get(len(vector))
                if fitted is None:
                    shards.append([0])
                else:
                    vector = vector / np.abs(vector).max()
                    shards.append(np.sort(np.argsort(-(fitted @ vector), kind="stable")[:overlap]))
            yield rows.assign(shards=shards)

    dealt = (good.mapInPandas(assign, "id long, label string, dim int, vector array<double>, shards array<int>")
             .withColumn("shard", F.explode("shards")))
    group = ["label", "dim", "shard"]
    slices = dealt.groupBy(*group).agg(F.ceil(F.count("*") / GRAPH_ROWS).cast("int").alias("slices"))
    dealt = scratch.save(dealt.join(slices, group).withColumn("slice", F.pmod(F.hash("id"), "slices")), f"{name}-dealt")
    lists = (dealt.select(*group, "slice", "id", "vector").groupBy(*group, "slice")
             .applyInPandas(_build, "id long, neighbours array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    pairs = dealt.join(lists, "id").select("*", other)
    same = F.col("slice") == F.col("other")
    base = pairs.withColumns({"at": F.col("slice"), "by": F.col("other"), "is_base": F.lit(True), "is_query": same})
    asked = pairs.where(~same).withColumns({"at": F.col("other"), "by": F.col("slice"), "is_base": F.lit(False),
                                            "is_query": F.lit(True)})
    return (base.union(asked).select(*group, "at", "by", "id", "vector", "shards", "neighbours", "is_base", "is_query")
            .groupBy(*group, "at", "by").applyInPandas(_find, "id long, links long, root long"))


def audit(good: DataFrame, found: DataFrame) -> float:
    """Share of all links of ``AUDIT_ROWS`` vectors, compared with every row, that ``found(id, n_links)`` counts."""
    sample = good.orderBy(F.xxhash64("id"), "id").limit(AUDIT_ROWS).toPandas()
    kinds = {kind: (rows["id"].to_numpy(), _unit(rows["vector"])) for kind, rows in sample.groupby(["label", "dim"])}

    def compare(batches):
        for rows in batches:
            for kind, own in rows.groupby(["label", "dim"]):
                if kind in kinds:
                    ids, x = kinds[kind]
                    near = (x @ _unit(own["vector"]).T >= COSINE) & (ids[:, None] != own["id"].to_numpy())
                    yield pd.DataFrame({"id": ids, "links": near.sum(axis=1)})

    true = good.mapInPandas(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")).where("links > 0")
    row = true.join(found, "id", "left").agg(F.sum("links"), F.sum(F.least("links", F.coalesce("n_links", F.lit(0))))).first()
    return row[1] / row[0] if row[0] else 1.0


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors link if their labels are equal and their cosine is 0.98 or more.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest id
    reachable over links. A vector links with nothing if it or its label is null, if it is
    empty or zero, or if it holds null or non-finite numbers. Vectors of different lengths
    do not link. Rows that repeat an id count as one vector and are all returned; a row
    without an id is returned as kept. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    with Scratch(spark, "vector-links") as scratch:
        good = scratch.save(
            rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
            .withColumn("dim", F.size("vector")).select("id", "label", "dim", "vector").dropDuplicates(["id"]), "good")
        largest = good.groupBy("label", "dim").count().agg(F.max("count")).first()[0] or 0
        sample = good.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(FIT_ROWS).select("dim", "vector").toPandas()
        count = max(1, min(MAX_CENTRES, -(-largest // GRAPH_ROWS)))
        centres = {int(dim): fit_centres(_unit(own["vector"]), min(count, len(own))) for dim, own in sample.groupby("dim")}
        overlap, tries = min(OVERLAP, count), 0
        while True:
            found = scratch.save(_search_all(good, centres, overlap, scratch, f"try{tries}"), f"found{tries}")
            counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
            if overlap >= count or audit(good, counts) >= LEAST_RECALL:
                break
            overlap, tries = min(2 * overlap, count), tries + 1
        parts = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).where("a <> b"), scratch)
        results = scratch.save(counts.where("n_links > 0").join(parts, "id"), "results")
        return (rows.select("id").join(results, "id", "left")
                .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id"))
                .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))).checkpoint())


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links of the whole ``embeddings`` table, one row per vector."""
    return link_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
