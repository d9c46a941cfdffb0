"""Find benchmark passages in training documents.

Words are lower-cased runs of letters and digits. A benchmark item's windows are
its runs of ten consecutive words; an item of fewer words is one window. The hashed
windows are broadcast and looked up at every word of every document; each hit is
verified word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch
from ledgerline.llm.text import ALNUM, blocks, window_hashes, words
from ledgerline.session import materialize

WINDOW_WORDS = 10
WINDOWS_PER_BROADCAST = 200_000
FILTER_BITS = 22

HITS = "n_words long, spans array<array<long>>, items array<string>"


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """item_id (as text), width, hash and words of every window; items without words have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, offsets in blocks(batch["text"]):
                w = words(data, offsets, ALNUM)
                for k, (a, b) in enumerate(zip(w.offsets[:-1].tolist(), w.offsets[1:].tolist())):
                    size = min(width, b - a)
                    if size:
                        hashes = window_hashes(w.hashes[a:b], size).view(np.int64).tolist()
                        rows += [(batch["item_id"][first + k].as_py(), size, h, w.text(a + i, a + i + size))
                                 for i, h in enumerate(hashes)]
            yield record_batch(rows, {"item_id": pa.string(), "width": pa.int32(), "hash": pa.int64(),
                                      "words": pa.binary()})

    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
            .mapInArrow(run, "item_id string, width int, hash long, words binary").distinct())


def _scanner(spark, windows: list) -> Callable[[Column], Column]:
    """A column function that finds the given windows in a text column."""
    found = defaultdict(lambda: defaultdict(list))
    for row in windows:
        found[row["width"]][row["hash"] & (1 << 64) - 1].append((bytes(row["words"]), row["item_id"]))
    shared = spark.sparkContext.broadcast({width: dict(table) for width, table in found.items()})

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = []
        for width, table in shared.value.items():
            present = np.zeros(1 << FILTER_BITS, bool)
            present[np.fromiter(table, np.uint64, len(table)) >> np.uint64(64 - FILTER_BITS)] = True
            tables.append((width, table, present))
        for texts in batches:
            out = []
            for _, data, offsets in blocks(texts):
                w = words(data, offsets, ALNUM)
                starts, hits = w.offsets.tolist(), defaultdict(lambda: (set(), set()))
                for width, table, present in tables:
                    hashes = window_hashes(w.hashes, width)
                    at = np.flatnonzero(present[hashes >> np.uint64(64 - FILTER_BITS)])
                    row = np.searchsorted(w.offsets, at, "right") - 1
                    whole = at + width <= w.offsets[row + 1]
                    for i, k, h in zip(at[whole].tolist(), row[whole].tolist(), hashes[at[whole]].tolist()):
                        for text, item in table.get(h, ()):
                            if w.text(i, i + width) == text:
                                hits[k][0].update(range(i - starts[k], i - starts[k] + width))
                                hits[k][1].add(item)
                for k in range(len(offsets) - 1):
                    covered, items = hits.get(k, ((), ()))
                    out.append({"n_words": starts[k + 1] - starts[k], "spans": spans(covered),
                                "items": sorted(x for x in items if x is not None)})
            yield pa.array(out, SCANNED)

    return scan


SCANNED = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                     ("items", pa.list_(pa.string()))])


def spans(positions: set[int]) -> list[list[int]]:
    """Runs of consecutive positions as [start, end) pairs."""
    at = np.sort(np.fromiter(positions, np.int64, len(positions)))
    cuts = np.flatnonzero(np.diff(at) > 1)
    if not len(at):
        return []
    return [[int(a), int(b) + 1] for a, b in zip(at[np.r_[0, cuts + 1]], at[np.r_[cuts, len(at) - 1]])]


def find_benchmark(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                   windows_per_broadcast: int = WINDOWS_PER_BROADCAST) -> DataFrame:
    """``documents`` with the columns ``scans``: for each broadcast set of windows, what was found.

    Each entry holds n_words, the spans of word positions that hits cover, and the
    ids of the items found, sorted. A null text has no words. A benchmark with more
    windows than one broadcast may hold is searched in several sets, all of them in
    one pass over the documents.
    """
    windows = materialize(benchmark_windows(benchmark, width))
    sets = max(1, -(-windows.count() // windows_per_broadcast))
    numbered = windows.withColumn("set", F.pmod(F.xxhash64("hash", "item_id"), F.lit(sets)))
    scans = [_scanner(documents.sparkSession, numbered.where(F.col("set") == k).collect())("text") for k in range(sets)]
    return documents.withColumn("scans", F.array(*scans))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items and spans of every document."""
    found = find_benchmark(documents.select("doc_id", "text"), benchmark, **options)
    merged = F.array_sort(F.array_distinct(F.flatten("scans.items")))
    covered = F.array_distinct(F.flatten(F.transform(
        F.flatten("scans.spans"), lambda s: F.sequence(s[0], s[1] - 1))))
    return found.select("doc_id", F.col("scans")[0]["n_words"].alias("n_words"),
                        F.size(covered).cast("long").alias("n_hit"), F.size(merged).cast("long").alias("n_items"),
                        merged.alias("items"), F.flatten("scans.spans").alias("spans"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """The documents in which no benchmark window occurs, unchanged."""
    found = find_benchmark(documents.withColumnRenamed("scans", "_scans"), benchmark, **options)
    return found.where(F.size(F.flatten("scans.spans")) == 0).select(
        [F.col(c) for c in found.columns[:-1]]).toDF(*documents.columns)
