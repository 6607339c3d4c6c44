"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of a
random projection.  Vectors close to a cut go to both sides, so near neighbours
seldom part, and several trees find what one misses.  Cosines are computed
within leaves only, in double precision; links are then merged to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.storage import stored, table

#: Rows compared at once, and rows a leaf should have at most.
LEAF_ROWS = 800
#: Cuts of one subtree: it has up to 2 ** DEPTH leaves and is fitted on up to SAMPLE rows of its node.
DEPTH, SAMPLE = 5, 4_000
#: A split that leaves more than this share on one side isn't made.
LARGEST_SIDE = 0.8


def _usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors that can have links, with a hash of label and components."""
    for batch in batches:
        rows = []
        for vec_id, label, vector in zip(batch["vec_id"], batch["label"], batch["embedding"], strict=True):
            if vector is None or label is None or label != label or not len(vector):
                continue
            vector = np.array(vector, dtype=np.float64)
            if np.isfinite(vector).all() and vector.any():
                key = hashlib.blake2b(f"{label}:".encode() + vector.tobytes(), digest_size=16).digest()
                rows.append((vec_id, key, f"{label}/{len(vector)}", vector.tobytes()))
        yield pd.DataFrame(rows, columns=["vec_id", "key", "label", "vector"])


def _directions(tree: int, step: int, size: int) -> np.ndarray:
    """The random unit directions of a tree's cuts at one step, the same in every task and node."""
    drawn = np.random.default_rng([tree, step, size]).normal(size=(2**DEPTH - 1, size))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1; scaling by the largest component first avoids overflow."""
    rows = np.stack([np.frombuffer(v) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fit(step: int, spill: float):
    """A function that finds the cuts of one node from a sample of its rows."""

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        node, rows = int(sample["node"].iloc[0]), _unit_rows(sample["vector"])
        along = rows @ _directions(int(sample["tree"].iloc[0]), step, rows.shape[1]).T
        share = sample["rows"].iloc[0] / len(rows)
        cuts = np.full(2**DEPTH - 1, np.nan)
        inside = {0: np.arange(len(rows))}
        for cut in range(len(cuts)):
            here = inside.pop(cut, None)
            if here is None or len(here) * share <= LEAF_ROWS or len(here) < 8:
                continue
            at = along[here, cut]
            middle = np.median(at)
            left, right = here[at <= middle + spill], here[at > middle - spill]
            if max(len(left), len(right)) <= LARGEST_SIDE * len(here):
                cuts[cut] = middle
                inside[2 * cut + 1], inside[2 * cut + 2] = left, right
        return pd.DataFrame({"node": [node], "cuts": [cuts]})

    return fit


def _route(step: int, spill: float):
    """A function that sends rows down the cuts of their node, to both sides near a cut.

    The nodes of a tree share their directions, so all rows of a batch go down
    together, however many nodes they are in.
    """

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for (tree, _), rows in batch.groupby(["tree", batch["vector"].map(len)]):
                cuts, unit = np.stack(rows["cuts"]).astype(float), _unit_rows(rows["vector"])
                along = unit @ _directions(int(tree), step, unit.shape[1]).T
                inside = {0: np.arange(len(rows))}
                for cut in range(2**DEPTH - 1):
                    here = inside.pop(cut)
                    at, middle = along[here, cut], cuts[here, cut]
                    inside[2 * cut + 1], inside[2 * cut + 2] = here[at <= middle + spill], here[at > middle - spill]
                    inside[-1 - cut] = here[np.isnan(middle)]
                at = np.concatenate([*inside.values()])
                leaf = np.repeat([*inside], [len(here) for here in inside.values()])
                part = rows.iloc[at][["tree", "node", "key", "copies", "vector"]]
                parts.append(part.assign(leaf=leaf, final=np.isnan(cuts[at, 0])))
            if parts:
                yield pd.concat(parts)

    return route


def _forest(vectors: DataFrame, trees: int, spill: float) -> DataFrame:
    """``vectors(key, label, copies, vector)`` with the leaves (node) that each falls into."""
    schema = "tree int, node long, key binary, copies long, vector binary, leaf long, final boolean"
    growing = vectors.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees)))).select(
        "tree", F.abs(F.xxhash64("tree", "label")).alias("node"), "key", "copies", "vector", F.lit(False).alias("final")
    )
    leaves, step = None, 0
    while True:
        growing = stored(growing, "forest-nodes")
        sizes = growing.groupBy("node").agg(F.count(F.lit(1)).alias("rows"))
        large = stored(sizes.filter(F.col("rows") > LEAF_ROWS), "large-nodes")
        open_rows = growing.filter("NOT final").join(large, "node")
        done = growing.join(open_rows.select("node").distinct(), "node", "left_anti").drop("tree", "final")
        leaves = done if leaves is None else leaves.union(done)
        if open_rows.isEmpty():
            return leaves
        # Thinned out to about twice the sample first, so that no task ranks all rows of a large node.
        draw = F.xxhash64("node", "key")
        likely = open_rows.withColumn("draw", draw).filter(F.col("draw") / 2.0**64 + 0.5 < 2 * SAMPLE / F.col("rows"))
        drawn = Window.partitionBy("node").orderBy("draw", "key")
        sample = likely.withColumn("place", F.row_number().over(drawn)).filter(F.col("place") <= SAMPLE)
        cuts = (
            sample.select("tree", "node", "rows", "vector")
            .groupBy("node")
            .applyInPandas(_fit(step, spill), "node long, cuts array<double>")
        )
        routed = open_rows.join(stored(cuts, "cuts"), "node").mapInPandas(_route(step, spill), schema)
        growing = routed.withColumn("node", F.abs(F.xxhash64("node", "leaf"))).drop("leaf")
        step += 1


def _compare(threshold: float):
    """A function that links the vectors of one leaf, or of two blocks of a large leaf."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        node, first, second = (int(rows[c].iloc[0]) for c in ("node", "first", "second"))
        unit, block = _unit_rows(rows["vector"]), rows["block"].to_numpy()
        near = np.triu(unit @ unit.T >= threshold, 1)
        if first != second:
            near &= block[:, None] != block
        near |= near.T
        linked = np.flatnonzero(near.any(axis=1))
        rows, near = rows.iloc[linked], near[np.ix_(linked, linked)]
        if rows.empty:
            return pd.DataFrame({"key": [], "links": [], "near": []})
        # A pair that shares several leaves counts in the smallest only.
        nodes, owner = np.concatenate(rows["nodes"].tolist()), np.repeat(np.arange(len(rows)), rows["nodes"].map(len))
        earlier, codes = np.unique(nodes[nodes < node], return_inverse=True)
        held = np.zeros((len(rows), len(earlier)), np.float32)
        held[owner[nodes < node], codes] = 1
        links = (near & (held @ held.T == 0)) @ rows["copies"].to_numpy(float)
        group, before = np.arange(len(rows)), None
        while before is None or (group != before).any():
            before = group
            group = np.minimum(group, np.where(near, group, len(rows)).min(axis=1))
            group = group[group]
        keys = rows["key"].to_numpy()
        return pd.DataFrame({"key": keys, "links": links.astype(np.int64), "near": keys[group]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, trees: int = 6, spill: float = 0.0125) -> DataFrame:
    """Links and groups among ``vectors(vec_id, embedding, label)`` of equal label.

    Vectors are linked if a tree brings them together and their cosine is at
    least ``threshold``.  Returns one row per input row: vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable, its own
    without links) and kept (whether vec_id is that smallest one).

    Rows with a null label, and vectors that are null, empty, zero or hold null
    or non-finite components, have no links.  Equal vectors are compared as one
    and counted as many.  Vectors of different lengths are never linked.
    ``spill`` is the distance from a cut, for vectors of length 1, within which
    a vector goes to both sides.
    """
    usable = stored(
        vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>"))
        .mapInPandas(_usable, "vec_id long, key binary, label string, vector binary"),
        "vectors",
    )
    distinct = stored(
        usable.groupBy("key").agg(
            F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
        ),
        "distinct-vectors",
    )
    leaves = stored(_forest(distinct.drop("first_id"), trees, spill), "leaves")
    found = stored(_leaf_links(leaves, threshold), "vector-links")

    ids = distinct.select("key", "first_id")
    ends = found.join(ids, "key").join(ids.select(F.col("key").alias("near"), F.col("first_id").alias("near_id")), "near")
    groups = connected_components(ends.select(F.col("first_id").alias("a"), F.col("near_id").alias("b")))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    results = (
        distinct.select("key", "first_id", "copies")
        .join(counts, "key", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    of_row = usable.select("vec_id", "key").join(results, "key").drop("key")
    without = vectors.select("vec_id").join(usable.select("vec_id").distinct(), "vec_id", "left_anti")
    alone = without.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return of_row.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _leaf_links(leaves: DataFrame, threshold: float) -> DataFrame:
    """Links found in the leaves: key, links (vectors linked there first) and near (a key of the same group).

    A leaf that no cut could divide is compared block by block, each pair of
    blocks in a group of its own.
    """
    nodes = leaves.groupBy("key").agg(F.collect_set("node").alias("nodes"))
    blocks = leaves.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / LEAF_ROWS).alias("blocks"))
    placed = leaves.join(nodes, "key").join(blocks, "node").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = meets.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    return (
        pairs.select("node", "first", "second", "block", "key", "copies", "vector", "nodes")
        .groupBy("node", "first", "second")
        .applyInPandas(_compare(threshold), "key binary, links long, near binary")
    )


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings of equal label with a cosine of at least 0.98."""
    return near_duplicate_vectors(table(spark, root, "embeddings"))
