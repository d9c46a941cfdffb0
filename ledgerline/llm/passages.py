"""Remove passages that repeat earlier text, found with compressed full-text indexes.

A passage is any run of 20 words. Its anchor is the run of ten words in it with the
smallest hash, so equal passages have equal anchors wherever they stand: words
around an anchor go to the shard of its hash, and no document has to be searched in
every shard. Anchors that occur once cannot be in a repeated passage and go nowhere.
Each shard indexes the distinct contexts of its anchors and searches every passage in
it backwards; the interval found holds all occurrences, and those after the earliest
are repeats. An anchor with very many contexts, as at the edge of a common footer,
would fill a shard by itself: its passages are dealt one by one, by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.fm_index import FMIndex
from ledgerline.llm.frames import record_batch
from ledgerline.llm.text import SPACED, blocks, span_hashes, window_hashes, words
from ledgerline.session import Workspace

PASSAGE_WORDS = 20
ANCHOR_WORDS = 10
CONTEXTS_PER_SHARD = 50_000
CONTEXTS_PER_ANCHOR = 1_000    # with more, its passages are dealt one by one
BROADCAST_SPANS = 1_000_000
NO_ID = -(1 << 63)


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor of a text, and the first and last start of the passages it stands for."""
    grams = window_hashes(hashes, ANCHOR_WORDS)
    choices = PASSAGE_WORDS - ANCHOR_WORDS + 1
    if len(grams) < choices:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.lib.stride_tricks.sliding_window_view(grams, choices).argmin(1) + np.arange(len(grams) - choices + 1)
    first = np.flatnonzero(np.r_[True, np.diff(at) != 0])
    return grams[at[first]].view(np.int64), first, np.r_[first[1:], len(at)] - 1


def _anchor_rows(documents: DataFrame) -> DataFrame:
    """Every anchor with its context: the words of all passages it stands for, as a hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            for row, data, offsets in blocks(batch["text"]):
                w = words(data, offsets, SPACED, lower=False)
                found = []
                for a, b in zip(w.offsets[:-1], w.offsets[1:]):
                    anchor, first, last = anchors(w.hashes[a:b])
                    found.append((anchor, first, last, span_hashes(w.hashes[a:b], first, last + PASSAGE_WORDS).view(np.int64)))
                counts = [len(x[0]) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.repeat(c[row:row + len(found)], counts)) for c in (ids, versions)),
                     *(pa.array(np.concatenate(c)) for c in zip(*found))], ["id", "version", "anchor", "first", "last", "context"])

    return documents.mapInArrow(run, "id long, version long, anchor long, first long, last long, context long")


def _with_rows(documents: DataFrame, rows: DataFrame, size: str, how: str) -> DataFrame:
    """Join rows of arrays to the documents, in place if all arrays together are small."""
    small = (rows.agg(F.sum(F.size(size))).first()[0] or 0) <= BROADCAST_SPANS
    return documents.join(F.broadcast(rows) if small else rows, ["id", "version"], how)


def _context_words(documents: DataFrame) -> DataFrame:
    """The words of each context listed in ``found``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, found = batch["id"].to_pylist(), batch["version"].to_pylist(), batch["found"]
            for row, data, offsets in blocks(batch["text"]):
                w = words(data, offsets, SPACED, lower=False)
                out = []
                for k, a in enumerate(w.offsets[:-1].tolist()):
                    out += [(ids[row + k], versions[row + k], x["anchor"], x["first"],
                             w.text(a + x["first"], a + x["last"] + PASSAGE_WORDS)) for x in found[row + k].as_py()]
                yield record_batch(out, {"id": pa.int64(), "version": pa.int64(), "anchor": pa.int64(), "first": pa.int64(),
                                         "words": pa.binary()})

    return documents.select("id", "version", "text", "found").mapInArrow(
        run, "id long, version long, anchor long, first long, words binary")


def _single_passages(documents: DataFrame) -> DataFrame:
    """Start and hash of every passage in the contexts listed in ``found``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, found = batch["id"].to_pylist(), batch["version"].to_pylist(), batch["found"]
            for row, data, offsets in blocks(batch["text"]):
                w, out = words(data, offsets, SPACED, lower=False), []
                for k, (a, b) in enumerate(zip(w.offsets[:-1].tolist(), w.offsets[1:].tolist())):
                    starts = np.concatenate([np.arange(x["first"], x["last"] + 1) for x in found[row + k].as_py()])
                    hashes = span_hashes(w.hashes[a:b], starts, starts + PASSAGE_WORDS).view(np.int64)
                    out += [(ids[row + k], versions[row + k], s, h) for s, h in zip(starts.tolist(), hashes.tolist())]
                yield record_batch(out, {"id": pa.int64(), "version": pa.int64(), "first": pa.int64(), "passage": pa.int64()})

    return documents.select("id", "version", "text", "found").mapInArrow(
        run, "id long, version long, first long, passage long")


def _repeats(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated passages, by their first and last start, in the contexts of a shard."""
    rows = rows.drop_duplicates(["id", "version", "first", "anchor"]).sort_values(["id", "version", "first"], ignore_index=True)
    texts = pa.array(rows["words"], pa.binary()).cast(pa.string())
    parts = [words(data, offsets, SPACED, lower=False) for _, data, offsets in blocks(texts)]
    lengths = np.concatenate([np.diff(w.offsets) for w in parts])
    _, symbols = np.unique(np.concatenate([w.hashes for w in parts]), return_inverse=True)
    # Zeros part the contexts; no pattern holds one.
    ends = np.cumsum(lengths)
    joined = np.insert(symbols + 1, ends, 0)
    starts = ends - lengths + np.arange(len(lengths))
    count = lengths - PASSAGE_WORDS + 1
    context = np.repeat(np.arange(len(lengths)), count)
    offset = np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
    at = starts[context] + offset
    index = FMIndex(joined, PASSAGE_WORDS + 1)
    matched, low, high = index.match(np.lib.stride_tricks.sliding_window_view(joined, PASSAGE_WORDS)[at])
    # Passages in the order of their documents, by their place in the index.
    ids, versions = rows["id"].to_numpy()[context], rows["version"].to_numpy()[context]
    firsts = rows["first"].to_numpy()[context] + offset
    order = np.empty(len(at), np.int64)
    order[np.lexsort((firsts, versions, ids))] = np.arange(len(at))
    by_place = np.full(len(joined), len(at))
    by_place[at] = order
    by_suffix = np.append(by_place[index.suffixes], len(at))
    whole = np.flatnonzero(matched == PASSAGE_WORDS)
    if not len(whole):
        return pd.DataFrame({"id": [], "version": [], "first": [], "last": []})
    intervals, back = np.unique(np.stack([low[whole], high[whole]]), axis=1, return_inverse=True)
    earliest = np.minimum.reduceat(by_suffix, intervals.T.ravel())[::2]
    again = whole[earliest[back.ravel()] < order[whole]]
    ids, versions, starts = ids[again], versions[again], firsts[again]
    new = np.ones(len(ids), bool)
    new[1:] = (np.diff(ids) != 0) | (np.diff(versions) != 0) | (np.diff(starts) != 1)
    return pd.DataFrame({"id": ids[new], "version": versions[new], "first": starts[new], "last": starts[np.roll(new, -1)]})


def _repeated_contexts(found: DataFrame) -> DataFrame:
    """The rows of anchors that occur more than once, and whether an equal context comes earlier.

    Equal anchors come one after the other, and so do their equal contexts, the earliest
    first; a task remembers no more than the last row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, written = None, True    # the row before, and whether it is written already
        for batch in batches:
            if not len(batch):
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            anchor, context = batch["anchor"].to_numpy(), batch["context"].to_numpy()
            same = anchor[1:] == anchor[:-1]
            repeated = np.r_[False, same] | np.r_[same, False]
            copy = np.r_[False, same & (context[1:] == context[:-1])]
            begin, here = int(last is not None and written), bool(repeated[-1])
            chosen = np.flatnonzero(repeated[begin:]) + begin
            yield batch.take(pa.array(chosen)).append_column("copy", pa.array(copy[chosen]))
            last, written = batch.slice(len(batch) - 1), here

    place = ["id", "version", "first"]
    return found.repartition("anchor").sortWithinPartitions("anchor", "context", *place).mapInArrow(
        run, "id long, version long, anchor long, first long, last long, context long, copy boolean")


def repeated_passages(documents: DataFrame, contexts_per_anchor: int = CONTEXTS_PER_ANCHOR) -> DataFrame:
    """id, version and spans of the passages of each document that occur earlier.

    A span is the first and last of consecutive starts (word numbers from 0).
    """
    space = Workspace(documents.sparkSession, "repeated_passages")
    contexts = space.keep(_repeated_contexts(_anchor_rows(documents)))
    # Of equal contexts only the earliest is indexed; in the others every passage is a repeat.
    distinct, copies = contexts.where("NOT copy"), contexts.where("copy").select("id", "version", "first", "last")
    shards = max(1, -(-distinct.count() // CONTEXTS_PER_SHARD))
    numbers = distinct.groupBy("anchor").count()
    common = space.keep(numbers.where(F.col("count") > contexts_per_anchor).select("anchor"))
    # An anchor with a single context has only copies of it, which are known already.
    single_context = numbers.where("count = 1").select("anchor")
    by_document = lambda rows: space.keep(rows.groupBy("id", "version").agg(
        F.collect_list(F.struct("anchor", "first", "last")).alias("found")))
    listed = by_document(distinct.join(common.union(single_context), "anchor", "left_anti"))
    within = (_context_words(_with_rows(documents, listed, "found", "inner"))
              .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
              .applyInPandas(_repeats, "id long, version long, first long, last long"))
    if not common.isEmpty():
        place = F.struct("id", "version", "first")
        single = space.keep(_single_passages(_with_rows(documents, by_document(distinct.join(common, "anchor")), "found", "inner")))
        earliest = single.groupBy("passage").agg(F.min(place).alias("at"), F.count("*").alias("n")).where("n > 1")
        copies = copies.union(single.join(earliest, "passage").where(place > F.col("at")).select(
            "id", "version", "first", F.col("first").alias("last")))
    spans = space.keep(within.union(copies).groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    space.drop_all_but(spans)
    return spans


def without_repeats(documents: DataFrame, contexts_per_anchor: int = CONTEXTS_PER_ANCHOR) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text of every document.

    A word goes if any passage over it occurs earlier: in a document of smaller id,
    or further up. Words are what stands between white space, unchanged; kept ones
    are joined by one space. A null text has no words. Documents without an id come
    first; different texts of one id are documents of their own, in the order of their
    hashes, and rows that repeat an id and its text are the same document.
    """
    documents = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("version"), "text")
    spans = repeated_passages(documents, contexts_per_anchor)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, gone = batch["id"].to_pylist(), batch["spans"]
            for row, data, offsets in blocks(batch["text"]):
                w, out = words(data, offsets, SPACED, lower=False), []
                for k, (a, b) in enumerate(zip(w.offsets[:-1].tolist(), w.offsets[1:].tolist())):
                    edge, found = np.zeros(b - a + 1, np.int64), gone[row + k].as_py()
                    for span in found or ():
                        edge[min(span["first"], b - a)] += 1
                        edge[min(span["last"] + PASSAGE_WORDS, b - a)] -= 1
                    kept = a + np.flatnonzero(np.cumsum(edge)[:-1] == 0)
                    text = w.text(a, b) if len(kept) == b - a else b" ".join(
                        w.data[w.starts[i]:w.ends[i]].tobytes() for i in kept.tolist())
                    out.append((ids[row + k] if ids[row + k] != NO_ID else None, b - a, b - a - len(kept), text.decode()))
                yield record_batch(out, {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()})

    return _with_rows(documents, spans, "spans", "left").select("id", "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string")
