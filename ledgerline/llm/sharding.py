"""Deal documents into shards of nearly equal bytes, equal texts together.

Karmarkar-Karp differencing: every group of equal texts starts as a partition with
all its bytes in one part; the two partial partitions with the largest spread are
combined again and again, the heavy parts of one with the light parts of the other.
Tasks difference tens of thousands of groups each; what they leave, one partial
partition of a few numbers per task, is differenced once more in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

SHARDS = 8
GROUPS_PER_TASK = 50_000
ROWS_PER_BLOCK = 100_000


def difference(partials: Sequence[Sequence[int]], shards: int) -> np.ndarray:
    """Combine partial partitions into one: row ``i`` says which shard takes each part of ``partials[i]``."""
    nodes, heap = [], []

    def push(sums: list[int], children: tuple) -> None:
        order = sorted(range(shards), key=lambda k: -sums[k])
        sums = [sums[k] for k in order]
        heapq.heappush(heap, (sums[-1] - sums[0], len(nodes), sums))
        nodes.append((order, children))

    for sums in partials:
        push(list(sums), ())
    while len(heap) > 1:
        _, a, heavy = heapq.heappop(heap)
        _, b, light = heapq.heappop(heap)
        push([x + y for x, y in zip(heavy, reversed(light))], (a, b))
    out = np.empty((len(partials), shards), np.int32)
    # From the last node down: to[k] is the shard of a node's k-th largest part.
    todo = [(heap[0][1], list(range(shards)))] if heap else []
    while todo:
        node, to = todo.pop()
        order, children = nodes[node]
        part = [0] * shards
        for k, at in enumerate(order):
            part[at] = to[k]
        if children:
            todo += [(children[0], part), (children[1], part[::-1])]
        else:
            out[node] = part
    return out


def assign_shards(documents: DataFrame, shards: int = SHARDS, groups_per_task: int = GROUPS_PER_TASK,
                  rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    A document's size is its UTF-8 bytes plus one; a null text counts as empty.
    Slots number a shard's documents from 0 without gaps. Texts stay where they are:
    only digests and sizes are shuffled, and the copies of a text are counted before
    that, so a text that fills a third of the table is one row per task.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("digest"))
    sized = materialize(sized)
    groups = sized.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    found = groups.agg(F.count("*"), F.sum("n")).first()
    tasks, blocks = (max(1, -(-(total or 0) // most)) for total, most in zip(found, (groups_per_task, rows_per_block)))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "digest"], ignore_index=True)
        parts = difference([[size] + [0] * (shards - 1) for size in rows["bytes"].tolist()], shards)
        return rows[["digest", "bytes", "task"]].assign(part=parts[:, 0])

    dealt = materialize(groups.withColumn("task", F.pmod(F.xxhash64("digest"), F.lit(tasks)))
                        .groupBy("task").applyInPandas(run, "digest string, bytes long, task long, part int"))
    # One row of a few sums per task.
    sums = dealt.groupBy("task").pivot("part", list(range(shards))).sum("bytes").fillna(0).orderBy("task").collect()
    final = difference([list(row)[1:] for row in sums], shards)
    where = documents.sparkSession.createDataFrame(
        [(row["task"], part, int(final[i, part])) for i, row in enumerate(sums) for part in range(shards)],
        "task long, part int, shard int")
    placed = (sized.join(dealt.join(where, ["task", "part"]).select("digest", "shard"), "digest")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))))
    return number_rows(materialize(placed.drop("digest")), "shard", "block", ["doc_id", "text_crc32"], "slot").drop("block")


def number_rows(rows: DataFrame, group: str, block: str, order: list[str], name: str) -> DataFrame:
    """Number each group's rows from 0 without gaps, a block at a time."""
    from pyspark.sql import Window

    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, block).count().select(
        group, block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, block).orderBy(*order)) - 1
    return (rows.withColumn("place", place).join(starts, [group, block])
            .withColumn(name, F.col("start") + F.col("place")).drop("start", "place"))
