"""Near-duplicate vectors, found in a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of a random
projection. Both halves keep the vectors close to the cut, so that neighbours seldom
part, and every tree cuts elsewhere. Within a leaf all vectors are compared.

Large groups of near copies never reach the trees. Vectors that lie on the same side
of many random planes show where such groups are; a pivot is taken from each. All
vectors within half the permitted angle of a pivot are similar to one another, which
needs no comparison, and bounds on the angle between such a ball and another vector
settle most of the rest. Only where they don't are the ball's members compared, in
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.graph import components
from ledgerline.session import Workspace

SIMILARITY = 0.93
TREES = 6
DIRECTIONS = 16        # of a tree, taken in turn
LEAF = 1000            # vectors compared at once
OVERLAP = 0.05         # share of a node on either side of the cut that both halves keep
PLANES = 32
PIVOTS = 1024          # of the densest places
SLACK = 1e-7           # of an angle; what is closer to a bound is compared exactly


@lru_cache(64)
def directions(size: int, count: int, seed: int) -> np.ndarray:
    """Random directions for vectors of ``size`` components, as columns."""
    return np.random.default_rng([size, seed]).standard_normal((size, count)) / np.sqrt(size)


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and directions of the vectors of each length."""
    lengths = pc.list_value_length(column).to_numpy()
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        x = column.take(pa.array(rows)).flatten().to_numpy().astype(float).reshape(len(rows), size)
        x /= np.abs(x).max(1, keepdims=True)   # else squares of extreme values leave the range of doubles
        yield rows, x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, node, room and embedding of the vectors that can be linked.

    ``node`` is the same for equal vectors of one label (a 64-bit hash), ``room`` for
    all vectors that may be compared: those of one label and length.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.xxhash64("label", "embedding").alias("node"), F.xxhash64("label", F.size("embedding")).alias("room"), "embedding")


def dense_pivots(items: DataFrame, angle: float) -> list[tuple[int, int, np.ndarray]]:
    """node, room and direction of vectors from the densest places, none within ``angle`` of another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(len(batch), np.int64)
            for rows, x in unit_vectors(batch["embedding"]):
                cells[rows] = (x @ directions(x.shape[1], PLANES, 0) > 0) @ (1 << np.arange(PLANES))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["room"], pa.array(cells)], ["node", "room", "cell"])

    cells = items.select("node", "room", "embedding").mapInArrow(run, "node long, room long, cell long")
    densest = (cells.groupBy("room", "cell").agg(F.count("*").alias("n"), F.min("node").alias("node"))
               .where(F.col("n") > LEAF // 32).orderBy(F.desc("n"), "node").limit(PIVOTS))
    found = items.join(F.broadcast(densest.select("node", "n")), "node").toArrow().sort_by([("n", "descending"), ("node", "ascending")])
    column, chosen = found["embedding"].combine_chunks(), []
    units = {row: x for rows, matrix in (unit_vectors(column) if len(found) else ()) for row, x in zip(rows.tolist(), matrix)}
    for row, (node, room) in enumerate(zip(found["node"].to_pylist(), found["room"].to_pylist())):
        if all(room != other or units[row] @ x < np.cos(angle) for _, other, x in chosen):
            chosen.append((node, room, units[row]))
    return chosen


def pivot_angles(batch: pa.RecordBatch, pivots: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """Angle of every vector (row) to every pivot (column); infinite if they may not be compared."""
    out, rooms = np.full((len(batch), len(pivots)), np.inf), batch["room"].to_numpy()
    for rows, x in unit_vectors(batch["embedding"]):
        same = [k for k, (_, _, p) in enumerate(pivots) if len(p) == x.shape[1]]
        if same:
            out[np.ix_(rows, same)] = np.arccos(np.clip(x @ np.stack([pivots[k][2] for k in same]).T, -1, 1))
    out[rooms[:, None] != np.array([room for _, room, _ in pivots])] = np.inf
    return out


def with_ball(items: DataFrame, pivots: list, angle: float) -> DataFrame:
    """``items`` with the number of the nearest pivot within ``angle``, or null, and its angle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivot_angles(batch, pivots)
            nearest = found.argmin(1) if len(batch) else np.empty(0, int)
            far = found[np.arange(len(batch)), nearest]
            yield (batch.append_column("ball", pa.array(nearest, pa.int32(), mask=far > angle - SLACK))
                   .append_column("angle", pa.array(far)))

    kind = items.schema["embedding"].dataType.simpleString()
    return items.mapInArrow(run, f"node long, room long, copies long, embedding {kind}, ball int, angle double")


def ball_relations(items: DataFrame, pivots: list, radii: dict[int, float], angle: float) -> DataFrame:
    """node, ball and whether all members of the ball are similar (else some may be), for balls near an item."""
    numbers = np.array(sorted(radii))
    reach = np.array([radii[k] for k in numbers.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivot_angles(batch, [pivots[k] for k in numbers])
            own = batch["ball"].fill_null(-1).to_numpy()
            row, ball = np.nonzero((found - reach <= angle + SLACK) & (own[:, None] != numbers))
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(row)), pa.array(numbers[ball], pa.int32()), pa.array((found + reach <= angle - SLACK)[row, ball])],
                ["node", "ball", "whole"])

    return items.select("node", "room", "embedding", "ball").mapInArrow(run, "node long, ball int, whole boolean")


def similar(x: pd.Series, y: pd.Series, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the similar pairs between two columns of vectors of one length."""
    (_, a), = unit_vectors(pa.array(x))
    (_, b), = unit_vectors(pa.array(y))
    return np.nonzero(a @ b.T >= similarity)


def compare_members(items: DataFrame, unclear: DataFrame, similarity: float) -> DataFrame:
    """node, ball and n, the similar vectors found, where the bounds leave open which members of a ball are similar.

    Members count only the vectors outside all balls, which do not look for them otherwise.
    ``ball`` is null in their rows.
    """
    members = items.join(F.broadcast(unclear.select("ball").distinct()), "ball", "left_semi")
    asking = unclear.join(items.withColumnRenamed("ball", "own"), "node").withColumn("single", F.col("own").isNull())
    parts = lambda df, name: df.groupBy("ball").agg(F.ceil(F.count("*") / LEAF).alias(name))
    sizes = F.broadcast(parts(members, "members").join(parts(asking, "askers"), "ball"))
    part = lambda count: F.pmod(F.xxhash64("node"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    fields = ["ball", "node", "copies", "embedding"]
    meeting = (members.join(sizes, "ball").select(*fields, F.lit(None).cast("boolean").alias("single"), part("members").alias("m"), every("askers").alias("a"))
               .union(asking.join(sizes, "ball").select(*fields, "single", every("members").alias("m"), part("askers").alias("a"))))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        member, asker = (rows[x].reset_index(drop=True) for x in (rows["single"].isna(), rows["single"].notna()))
        if not len(member) or not len(asker):
            return pd.DataFrame({"node": [], "ball": [], "n": []})
        a, b = similar(asker["embedding"], member["embedding"], similarity)
        single = asker["single"].to_numpy(bool)[a]
        found = np.bincount(a, member["copies"].to_numpy()[b], len(asker)), np.bincount(b[single], asker["copies"].to_numpy()[a[single]], len(member))
        out = pd.concat([asker[["node", "ball"]].assign(n=found[0]), member[["node"]].assign(ball=None, n=found[1])])
        return out[out["n"] > 0]

    return meeting.groupBy("ball", "m", "a").applyInPandas(run, "node long, ball int, n long")


def forest_leaves(items: DataFrame, space: Workspace, leaf: int) -> list[DataFrame]:
    """room, tree, path and node: the leaves of every tree that each vector lies in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in unit_vectors(batch["embedding"]):
                for tree in range(TREES):
                    along = (x @ directions(x.shape[1], DIRECTIONS, 1 + tree)).astype(np.float32)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch[c].take(pa.array(rows)) for c in ("room", "node")), pa.array(np.full(len(rows), tree, np.int32)),
                         pa.FixedSizeListArray.from_arrays(pa.array(along.ravel()), DIRECTIONS).cast(pa.list_(pa.float32()))],
                        ["room", "node", "tree", "along"])

    rows = items.select("room", "node", "embedding").mapInArrow(run, "room long, node long, tree int, along array<float>")
    rows, leaves, at = space.keep(rows.withColumn("path", F.lit(1).cast("long"))), [], ["room", "tree", "path"]
    for level in range(62):
        # A little noise parts vectors whose projections are equal.
        along = F.col("along")[level % DIRECTIONS] + (F.pmod(F.xxhash64("node", F.lit(level)), F.lit(1000)) - 500) * 1e-9
        large = space.keep(rows.groupBy(at).agg(
            F.count("*").alias("n"), F.percentile_approx(along, [0.5 - OVERLAP, 0.5 + OVERLAP], 1000).alias("cut")).where(F.col("n") > leaf))
        if large.isEmpty():
            break
        leaves.append(rows.join(large, at, "left_anti"))
        halves = F.array_compact(F.array(F.when(along <= F.col("cut")[1], 0), F.when(along >= F.col("cut")[0], 1)))
        rows = space.keep(rows.join(large, at).select(
            "room", "node", "tree", "along", F.explode(halves).alias("half"), "path").withColumn(
            "path", F.col("path") * 2 + F.col("half")).drop("half"))
    return [df.select(*at, "node") for df in (*leaves, rows)]


def forest_links(items: DataFrame, space: Workspace, similarity: float, leaf: int) -> DataFrame:
    """a, b and their numbers of copies for the similar pairs that meet in a leaf of any tree."""
    placed = reduce(DataFrame.union, forest_leaves(items, space, leaf)).join(items.select("node", "copies", "embedding"), "node")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = similar(rows["embedding"], rows["embedding"], similarity)
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        a, b = (x[node[a] < node[b]] for x in (a, b))
        return pd.DataFrame({"a": node[a], "b": node[b], "copies_a": copies[a], "copies_b": copies[b]})

    return placed.groupBy("room", "tree", "path").applyInPandas(run, "a long, b long, copies_a long, copies_b long").distinct()


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, leaf: int = LEAF) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors``.

    Vectors of one label are linked if their cosine is at least ``similarity``. A
    component's id is its smallest vec_id, whose row is kept. Vectors that are null,
    zero or hold a null or non-finite component, and those without a label, are linked
    with nothing. Rows that repeat an id are vectors of their own; rows without an id
    are linked like others, and kept only where their component has no id at all.

    Every link reported is one, but the trees may miss some: pairs at the limit that
    are parted in every tree, and pairs within groups of near copies that are larger
    than a leaf and yet not among the ``PIVOTS`` largest.
    """
    space, angle = Workspace(vectors.sparkSession, "near_duplicate_vectors"), float(np.arccos(similarity))
    rows = usable(vectors)
    items = space.keep(rows.groupBy("node").agg(F.first("room").alias("room"), F.count("*").alias("copies"),
                                                F.first("embedding").alias("embedding")))
    pivots = dense_pivots(items, angle / 2)
    items = space.keep(with_ball(items, pivots, angle / 2) if pivots else items.withColumns(
        {"ball": F.lit(None).cast("int"), "angle": F.lit(None).cast("double")}))
    # At most as many balls as pivots; small groups are left to the trees.
    balls = [r for r in items.where("ball IS NOT NULL").groupBy("ball").agg(
        F.count("*").alias("n"), F.sum("copies").alias("copies"), F.max("angle").alias("radius")).collect() if r["n"] > leaf // 4]
    radii = {r["ball"]: r["radius"] for r in balls}
    items = items.withColumn("ball", F.when(F.col("ball").isin(list(radii)), F.col("ball"))).drop("angle")
    singles = items.where("ball IS NULL")

    pairs = space.keep(forest_links(singles, space, similarity, leaf))
    counts = [items.select("node", (F.col("copies") - 1).alias("n")), pairs.select("a", "copies_b"), pairs.select("b", "copies_a")]
    edges = [pairs.select("a", "b")]
    if balls:
        known = F.broadcast(vectors.sparkSession.createDataFrame(
            [(r["ball"], pivots[r["ball"]][0], r["copies"]) for r in balls], "ball int, pivot long, all long"))
        related = space.keep(ball_relations(items, pivots, radii, angle))
        whole = related.where("whole").join(known, "ball")
        compared = space.keep(compare_members(items, related.where("NOT whole").select("node", "ball"), similarity))
        members = items.where("ball IS NOT NULL").join(known, "ball")
        outside = whole.join(singles.select("node", "copies"), "node").groupBy("ball").agg(F.sum("copies").alias("n"))
        counts += [members.select("node", F.col("all") - F.col("copies")), whole.select("node", "all"), compared.select("node", "n"),
                   members.join(F.broadcast(outside), "ball").select("node", "n")]
        edges += [members.select("node", "pivot"), whole.select("node", "pivot"), compared.join(known, "ball").select("node", "pivot")]
    counted = reduce(DataFrame.union, counts).groupBy("node").agg(F.sum("n").alias("n_links"))
    groups = components(reduce(DataFrame.union, edges).toDF("a", "b"))
    placed = space.keep(counted.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    space.drop_all_but(placed)
    named = rows.select("vec_id", "node").join(placed, "node")
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    others = vectors.select("vec_id", "label", "embedding", F.xxhash64("label", "embedding").alias("node"))
    found = placed.join(smallest, "component").select("node", "n_links", "component_id")
    out = others.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
