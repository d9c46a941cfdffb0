"""Groups of near-duplicate documents by an exact Jaccard similarity join.

A document is its set of three-word shingles; the Jaccard distance between such
sets is a metric. Two sets within the radius differ in few shingles, so among more
parts of the hash range than that, several are the same in both. Each set leaves out
its most common ones, which passages quoted in many documents bring in, and one shared
part at least remains: documents that share a part form a region around its smallest
document. Each region then has a pivot. Documents within the radius of the pivot are linked to it, and by
the triangle inequality they can only be linked to others up to twice the radius
away. Only those boundary documents, and what lies beyond, are joined further, with
pivots of their own, until none is left: a small region in one task, a large one in
rounds, in each of which several pivots meet all its parts at once. Equal sets count
as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.graph import components
from ledgerline.llm.text import SPACED, blocks, mix, window_hashes, words
from ledgerline.session import Workspace

SHINGLE_WORDS = 3
PERCENT = 90                   # least similarity of linked documents
BROADCAST_ROWS = 1_000_000     # of two numbers each
REGION_SETS = 500              # a region of more sets is shared among tasks
PIVOTS = 32                    # of a large region in each round, about
SPARE = 0.5                    # of the parts that may differ
MOST_COMMON = 15               # parts left out as common, at most; must fit the last four bits of a key
NO_ID = (1 << 63) - 1          # a document without an id comes last


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; texts of fewer words are one shingle."""
    for _, data, offsets in blocks(texts):
        w = words(data, offsets, SPACED)
        hashes = window_hashes(w.hashes, width)
        for a, b in zip(w.offsets[:-1].tolist(), w.offsets[1:].tolist()):
            if b - a >= width:
                yield np.unique(hashes[a:b - width + 1])
            else:
                yield window_hashes(w.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def part_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of parts such that two sets within the radius share one that is not among the most common of either.

    If the smaller of two linked sets has ``a`` shingles, they differ in at most
    ``a * (100 - percent) / percent``. Sizes fall into classes whose bounds grow by
    ``100 / percent``, so the larger set is in the same class or the next; each set
    is therefore cut by its own class and by the one below.

    Small parts would make unrelated sets meet, by a single common shingle or none. So
    there are parts to spare, and each set may leave out that many: here the smallest
    ones, and in ``rare_parts`` the most common of the others. Two linked sets share one
    part more than that, and the last of those in both orders is left out by neither.
    The last four bits of a key tell how many are still to be left out, the bit before
    them tells the parts of a set's two classes apart.
    """
    ratio = 100 / percent
    size_class = int(math.log(len(shingles)) / math.log(ratio))
    out = []
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ np.uint64(percent)), out=sums[1:])
    for k in (size_class, size_class - 1):
        if k >= 0:
            differing = int(ratio ** (k + 1) * (ratio - 1) + 1e-9)
            spare = int(differing * SPARE) + 2 if differing else 0
            common = min(spare // 2, MOST_COMMON)
            parts = differing + 1 + spare
            # Parts are ranges of hashes, so each is a run of the sorted set.
            edges = np.searchsorted(((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1))
            names = mix(np.arange(parts, dtype=np.uint64) + np.uint64((k + 1) << 40))
            keys = mix(sums[edges[1:]] - sums[edges[:-1]] + names) << np.uint64(5) | np.uint64(k % 2 * 16 + common)
            out.append(keys[np.lexsort((keys, np.diff(edges)))[spare - common:]])
    return np.concatenate(out)


def document_sets(documents: DataFrame, width: int) -> DataFrame:
    """id, version, n_shingles and set (its id; null if empty) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["version"], pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.int64())],
                ["id", "version", "n_shingles", "set"])

    return documents.select("id", "version", "text").mapInArrow(run, "id long, version long, n_shingles long, set long")


def set_parts(documents: DataFrame, percent: int, width: int) -> DataFrame:
    """key and set of every part; sets that a task has met before are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met, keys, sets = set(), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for shingles in shingle_sets(batch["text"], width):
                if len(shingles) and (one := set_id(shingles)) not in met:
                    met.add(one)
                    keys.append(part_keys(shingles, percent))
                    sets.append(np.full(len(keys[-1]), one))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sets))],
                                             ["key", "set"])

    return documents.select("text").mapInArrow(run, "key long, set long")


def rare_parts(parts: DataFrame) -> DataFrame:
    """key and set of the parts that several sets hold, without the most common ones of each set."""
    holders = Window.partitionBy("key")
    shared = parts.select("key", "set", F.count("*").over(holders).alias("held"),
                          (F.min("set").over(holders) < F.max("set").over(holders)).alias("shared")).where("shared")
    # Copies of a set have equal ranks.
    rank = F.dense_rank().over(Window.partitionBy("set", F.expr("key & 31")).orderBy(F.desc("held"), "key"))
    return shared.select("key", "set", rank.alias("rank")).where("rank > (key & 15)").select("key", "set")


def shared_parts(parts: DataFrame) -> DataFrame:
    """b, a and n: sets that have parts in common, and how many, such that all holders of a part are connected.

    Equal keys come one after the other, so a task only remembers the last one and its
    first holder, however many sets hold it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, holder = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys, sets = np.r_[key, batch["key"].to_numpy()], np.r_[holder, batch["set"].to_numpy()]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            key, holder = keys[first[-1:]], sets[first[-1:]]
            held = np.diff(np.r_[first, len(keys)])
            of = np.repeat(sets[first], held)
            pairs, n = np.unique(np.stack([sets, of])[:, (np.repeat(held, held) > 1) & (sets != of)], axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(n)], ["b", "a", "n"])

    found = parts.repartition("key").sortWithinPartitions("key", "set").mapInArrow(run, "b long, a long, n long")
    return found.groupBy("b", "a").agg(F.sum("n").alias("n"))


def _stars(near: DataFrame) -> DataFrame:
    """As few edges as connect what ``near`` connects: one for each set, and those between the first holders.

    A set has at most as many first holders as parts, and near copies have the same few.
    """
    firsts = near.groupBy("b").agg(F.array_sort(F.collect_set("a")).alias("firsts"))
    least = F.col("firsts")[0].alias("a")
    return firsts.select("b", least).union(firsts.select(F.explode("firsts").alias("b"), least).where("a != b").distinct())


def linked(common: np.ndarray, a: np.ndarray, b: int, percent: int) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` elements with ``common`` shared ones are similar enough."""
    return 100 * common >= percent * (a + b - common)


def join_region(sets: list[np.ndarray], percent: int = PERCENT, todo: np.ndarray | None = None,
                boundary: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets of a region that are linked, directly or not.

    Pivots are taken one by one, the most typical set first. Sets within the radius
    of a pivot need no search of their own, unless an earlier pivot found them at its
    boundary: between one and two radii away. If there were pivots before, ``todo``
    and ``boundary`` tell which sets they left to search and found at their boundary.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    typical = np.add.reduceat(np.bincount(ids)[ids], starts) / sizes
    # Which sets hold each shingle, so a pivot only meets sets that share one with it.
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(ids, kind="stable")]
    held = np.bincount(ids)
    first = np.cumsum(held) - held
    out = []
    todo = np.ones(len(sets), bool) if todo is None else todo.copy()
    boundary = np.zeros(len(sets), bool) if boundary is None else boundary.copy()
    for pivot in np.argsort(-typical, kind="stable").tolist():
        if not todo[pivot]:
            continue
        own = ids[starts[pivot]:starts[pivot] + sizes[pivot]]
        n = held[own]
        at = np.arange(n.sum()) + np.repeat(first[own] - np.cumsum(n) + n, n)
        met, common = np.unique(holders[at], return_counts=True)
        near = linked(common, sizes[met], sizes[pivot], percent)
        out += [(pivot, k) for k in met[near].tolist() if k != pivot]
        boundary[met[~near & linked(common, sizes[met], sizes[pivot], 2 * percent - 100)]] = True
        inside = met[near]
        todo[inside] &= boundary[inside]
        todo[pivot] = False
    return out


def meet_pivots(sets: list[np.ndarray], pivots: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets (rows) lie within the radius of which pivots (columns), and which at their boundary."""
    sizes = np.array([len(s) for s in sets])
    names, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    near, edge = np.zeros((2, len(sets), len(pivots)), bool)
    for k, pivot in enumerate(pivots):
        common = np.add.reduceat(np.isin(names, pivot, assume_unique=True).astype(np.int64)[ids], starts)
        near[:, k] = linked(common, sizes, len(pivot), percent)
        edge[:, k] = ~near[:, k] & linked(common, sizes, len(pivot), 2 * percent - 100)
    return near, edge


def join_large_regions(sets: DataFrame, space: Workspace, percent: int, width: int, region_sets: int = REGION_SETS,
                       pivots: int = PIVOTS) -> DataFrame:
    """Links (a, b) that connect all linked sets of regions too large for one task.

    ``sets`` has region, node, text, and todo and boundary as in ``join_region``. Each
    region is dealt into parts of about ``region_sets``. In a round every part meets the
    same few pivots, in the same order, so a set is done under the same condition as in
    a small region. Rounds go on while each halves what is left to search; the rest,
    which no pivot can bring together, is compared part by part.
    """
    parts = sets.groupBy("region").agg(F.ceil(F.count("*") / region_sets).alias("parts"))
    sets = space.keep(sets.join(F.broadcast(parts), "region").withColumn("part", F.pmod(F.xxhash64("node"), "parts")))
    texts, state = sets.select("region", "part", "parts", "node", "text"), sets.select("region", "node", "todo", "boundary")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = rows[rows["pivot"]].sort_values("node")
        rows = rows[~rows["pivot"]]
        shingles = lambda x: list(shingle_sets(pa.array(x["text"], pa.string()), width))
        names, nodes = chosen["node"].to_numpy(), rows["node"].to_numpy()
        if not len(names) or not len(nodes):
            return rows[["region", "node", "todo", "boundary"]].assign(link=nodes)
        near, edge = meet_pivots(shingles(rows), shingles(chosen), percent)
        # Boundaries of the pivots before each one.
        before = np.logical_or.accumulate(np.c_[rows["boundary"].to_numpy(bool), edge], axis=1)
        done = (near & ~before[:, :-1]).any(1) | np.isin(nodes, names)
        first = near.argmax(1)
        state = pd.DataFrame({"region": rows["region"].to_numpy(), "node": nodes, "todo": rows["todo"].to_numpy(bool) & ~done,
                              "boundary": before[:, -1], "link": np.where(near.any(1), names[first], nodes)})
        # Pivots near the same set are connected through it.
        at, other = np.nonzero(near)
        pairs = np.unique(np.stack([first[at], other]), axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        return pd.concat([state, pd.DataFrame({"region": None, "node": names[pairs[1]], "todo": None, "boundary": None,
                                               "link": names[pairs[0]]})]) if pairs.size else state

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
        nodes = rows["node"].to_numpy()
        links = join_region(list(shingle_sets(pa.array(rows["text"], pa.string()), width)), percent,
                            rows["todo"].to_numpy(bool), rows["boundary"].to_numpy(bool))
        links = np.array(links, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    links, number, before = [], 0, None
    while True:
        left = space.keep(state.where("todo").groupBy("region").agg(F.count("*").alias("left")))
        now = left.agg(F.sum("left")).first()[0] or 0
        if not now or (before is not None and 2 * now > before):
            break
        chosen = state.where("todo").join(F.broadcast(left), "region").where(
            F.pmod(F.xxhash64("node", F.lit(number)), "left") < pivots).select("node")
        meeting = texts.join(state.drop("region"), "node").select(
            "region", "part", "node", "text", "todo", "boundary", F.lit(False).alias("pivot")).union(
            texts.join(chosen, "node").select("region", every_part, "node", "text", F.lit(True), F.lit(True), F.lit(True)))
        found = space.keep(meeting.groupBy("region", "part").applyInPandas(
            meet, "region long, node long, todo boolean, boundary boolean, link long"))
        links.append(found.where("link != node").select(F.col("link").alias("a"), F.col("node").alias("b")))
        state = found.where("todo IS NOT NULL").select("region", "node", "todo", "boundary")
        number, before = number + 1, now
    if now:
        # Every block of the sets left to search meets every part of its region.
        rows = texts.join(state.drop("region"), "node").join(
            F.broadcast(left.select("region", F.ceil(F.col("left") / region_sets).alias("blocks"))), "region")
        every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
        meeting = rows.select("region", "part", every_block, "node", "text", "todo", "boundary").union(
            rows.where("todo").select("region", every_part, F.pmod(F.xxhash64("node", F.lit("block")), "blocks"),
                                      "node", "text", "todo", "boundary"))
        links.append(meeting.groupBy("region", "part", "block").applyInPandas(compare, "a long, b long"))
    return reduce(DataFrame.union, links)


def _identified(documents: DataFrame) -> DataFrame:
    """Every row of ``documents``, whole, beside its text and id and version.

    Those two tell texts apart that share an id or have none.
    """
    return documents.select(F.struct("*").alias("document"), "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                            F.xxhash64("text").alias("version"))


def _grouped(documents: DataFrame, percent: int, width: int, region_sets: int = REGION_SETS) -> DataFrame:
    """id, version, n_shingles and smallest, the first id and version of its group, of every document.

    ``smallest`` is null for documents without shingles.
    """
    space = Workspace(documents.sparkSession, "near_duplicates")
    documents = documents.select("id", "version", "text")
    found = space.keep(document_sets(documents, width))
    firsts = found.where("set IS NOT NULL").groupBy("set").agg(F.min(F.struct("id", "version")).alias("first"))
    near = space.keep(shared_parts(rare_parts(set_parts(documents, percent, width))))
    regions = components(_stars(near))
    # The pivot of a region shares the most parts with others.
    degree = near.select("b", "n").union(near.select("a", "n")).toDF("node", "n").groupBy("node").agg(F.sum("n").alias("degree"))
    placed = space.keep(regions.join(degree, "node").join(firsts.withColumnRenamed("set", "node"), "node"))
    pivots = placed.groupBy("component").agg(F.max_by("node", F.struct("degree", "node")).alias("pivot"))
    small = placed.count() <= BROADCAST_ROWS
    members = placed.join(pivots, "component").select(
        "first.id", "first.version", F.col("component").alias("region"), "node", "pivot")
    members = space.keep(documents.join(F.broadcast(members) if small else members, ["id", "version"])
                         .dropDuplicates(["node"]).select("region", "node", "pivot", "text"))
    measured = space.keep(_measure(members, percent, width))
    beyond = measured.where("distance > 0").groupBy("region").agg(F.min("distance").alias("beyond"))
    # A document near the pivot stays only if one beyond the radius may be near it.
    radius = 1 - percent / 100
    rest = space.keep(
        measured.join(beyond, "region").where((F.col("distance") > 0) | (F.col("within") + radius + 1e-9 >= F.col("beyond")))
        .select("region", "node", (F.col("distance") > 0).alias("todo"),
                ((F.col("distance") > 0) & (F.col("within") <= 2 * radius + 1e-9)).alias("boundary")))
    large = space.keep(rest.groupBy("region").count().where(F.col("count") > region_sets).select("region"))
    texts = members.select("node", "text")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        nodes = rows["node"].to_numpy()
        links = np.array(join_region(list(shingle_sets(pa.array(rows["text"]), width)), percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    links = (measured.where("distance = 0").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
             .union(rest.join(large, "region", "left_anti").join(texts, "node")
                    .groupBy("region").applyInPandas(run, "a long, b long")))
    if not large.isEmpty():
        links = links.union(join_large_regions(rest.join(F.broadcast(large), "region").join(texts, "node").select(
            "region", "node", "text", "todo", "boundary"), space, percent, width, region_sets))
    links = space.keep(links)
    space.drop_all_but(found, links)
    groups = components(links).join(firsts, F.col("node") == F.col("set"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    of_set = firsts.join(groups.join(smallest, "component").select("set", "smallest"), "set", "left").select(
        "set", F.coalesce("smallest", "first").alias("smallest"))
    return found.join(of_set, "set", "left").select("id", "version", "n_shingles", "smallest")


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS,
                          region_sets: int = REGION_SETS) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked if their shingle sets are at least ``percent`` percent
    similar; a component's id is its smallest doc_id. Null texts and texts without
    words have no shingles and are linked with nothing. Rows that share an id or have
    none and rows with equal texts are grouped like any others.
    """
    given = lambda c: F.nullif(c, F.lit(NO_ID))
    return _grouped(_identified(documents), percent, width, region_sets).select(
        given(F.col("id")).alias("doc_id"), "n_shingles", given(F.coalesce("smallest.id", "id")).alias("component_id"))


def without_near_duplicates(documents: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``documents``, that of the smallest id, for each group of near-duplicates.

    Documents without shingles are in no group and all stay.
    """
    documents = _identified(documents)
    found = _grouped(documents, percent, width).where("smallest IS NOT NULL")
    rows = Workspace(documents.sparkSession, "near_duplicates").keep(found.groupBy("id", "version").agg(
        F.count("*").alias("n"), F.first(F.struct("id", "version") == F.col("smallest")).alias("kept")).where("n > 1 OR NOT kept"))
    # Only the few rows that repeat an id and its text are compared as a whole.
    again = documents.join(rows.where("kept"), ["id", "version"], "left_semi").dropDuplicates(["id", "version"])
    return documents.join(rows, ["id", "version"], "left_anti").union(again).select("document.*")


def _measure(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Distance of every member from its region's pivot.

    ``distance`` is 0 within the radius, where ``within`` has the true one.
    """
    pivots = members.where("node = pivot").select("region", F.col("text").alias("pivot_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, np.empty(0, np.uint64)
        for batch in batches:
            out = []
            for k, (shingles, region) in enumerate(zip(shingle_sets(batch["text"], width), batch["region"].to_pylist())):
                if region != last:
                    last, own = region, next(shingle_sets(batch["pivot_text"].slice(k, 1), width))
                common = len(np.intersect1d(shingles, own, assume_unique=True))
                apart = 1 - common / (len(shingles) + len(own) - common)
                out.append((0.0 if linked(common, len(shingles), len(own), percent) else apart, apart))
            yield pa.RecordBatch.from_arrays(
                [batch["region"], batch["node"], batch["pivot"], pa.array([x for x, _ in out], pa.float64()),
                 pa.array([x for _, x in out], pa.float64())], ["region", "node", "pivot", "distance", "within"])

    return members.join(pivots, "region").mapInArrow(
        run, "region long, node long, pivot long, distance double, within double")
