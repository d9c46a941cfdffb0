"""Language-model scores of documents from a subword lattice.

A word's spelling probability sums over every way to cut it into pieces of an
existing subword vocabulary, by a forward recursion in log space. How often each
piece occurs in the corpus's distinct words weights it. A word seen in training
mixes its relative frequency, discounted, with its spelling; an unseen word has its
spelling alone. Training documents may name a topic, such as their language: words
then also count by topic, and a text's probability is the mean over all topics, so
scoring needs no topic. A text ends with an end token, which is counted like a word.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch
from ledgerline.llm.packing import SPLIT
from ledgerline.llm.text import SPACED, blocks, words
from ledgerline.session import materialize

VOCABULARY = "byte_bpe_50k.tiktoken"
COMMON_WORDS = 200_000   # words whose scores go to every task
TOPIC_SHARE = 0.9        # of a word's probability within a topic, the rest being its overall one
END = 0                  # hash of the end token
NOT_IN_WORDS = re.compile(rb"[\x09-\x0D\x20A-Z]")


@lru_cache(1)
def _pieces(folder: str):
    """Ids of the vocabulary's pieces, and its own greedy way to cut a word."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return ranks, tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def word_counts(documents: DataFrame, topics: int) -> DataFrame:
    """Every distinct word of ``documents`` (text, topic) with its training counts.

    ``topic`` is -1 for documents not learned from, else below ``topics``; the counts
    ``n`` are one per topic. The end token has an empty word. Each task adds up a
    batch before anything is shuffled, so a word in every document is a few rows per task.
    """
    width = topics + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = np.array(batch["topic"].to_pylist(), np.int64) + 1
            hashes, spelled = [np.zeros(1, np.uint64)], [b""]
            counts = [np.bincount(topic, minlength=width)[None, :]]
            for first, data, offsets in blocks(batch["text"]):
                w = words(data, offsets, SPACED)
                of = np.repeat(topic[first:first + len(offsets) - 1], np.diff(w.offsets))
                found, at, back = np.unique(w.hashes, return_index=True, return_inverse=True)
                hashes.append(found)
                counts.append(np.bincount(back * width + of, minlength=len(found) * width).reshape(-1, width))
                spelled += [w.data[a:b].tobytes() for a, b in zip(w.starts[at].tolist(), w.ends[at].tolist())]
            order = np.argsort(joined := np.concatenate(hashes), kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(joined[order]) > 0])
            sums = np.add.reduceat(np.concatenate(counts)[order], starts)[:, 1:]
            at = order[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(joined[at].view(np.int64)), pa.array([spelled[k] for k in at.tolist()], pa.binary()),
                 *(pa.array(np.ascontiguousarray(c)) for c in sums.T)], ["hash", "word", *columns])

    columns = [f"n{k}" for k in range(topics)]
    return (documents.select("text", "topic")
            .mapInArrow(run, "hash long, word binary, " + ", ".join(f"{c} long" for c in columns))
            .groupBy("hash", "word").agg(*(F.sum(c).alias(c) for c in columns))
            .select("hash", "word", F.array(*columns).alias("by_topic"), sum((F.col(c) for c in columns), F.lit(0)).alias("n")))


def piece_counts(vocabulary: DataFrame, folder: str) -> dict[int, int]:
    """How often each piece occurs in the distinct words of training, cut greedily."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, counts = _pieces(folder)[1], Counter()
        for batch in batches:
            for word in batch["word"].to_pylist():
                counts.update(encode(word.decode()))
        yield record_batch(list(counts.items()), {"piece": pa.int32(), "n": pa.int64()})

    return dict(map(tuple, vocabulary.where("n > 0 AND word != X''").select("word")
                    .mapInArrow(run, "piece int, n long").groupBy("piece").agg(F.sum("n")).collect()))


def spelling_scorer(pieces: dict[bytes, float], stop: float) -> Callable[[bytes], float]:
    """Log probability of a word over all its segmentations.

    ``pieces`` has log probabilities; after each piece a word ends with probability ``stop``.
    """
    more, end, longest = math.log1p(-stop), math.log(stop), max(map(len, pieces))

    def score(word: bytes) -> float:
        forward = [0.0]
        for i in range(1, len(word) + 1):
            ways = [forward[j] + pieces[word[j:i]] for j in range(max(0, i - longest), i) if word[j:i] in pieces]
            top = max(ways)
            forward.append(more + top + (math.log(sum(math.exp(x - top) for x in ways)) if len(ways) > 1 else 0.0))
        return forward[-1] - more + end

    return score


def score_words(vocabulary: DataFrame, topics: int, folder: str) -> tuple[DataFrame, int, list[float]]:
    """Log10 probabilities of every word, the number of training tokens, and each topic's weight.

    Columns: hash, n, base, and s0, s1, ... for each topic.
    """
    tokens, types, once, twice, *sizes = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(F.expr(x)) for x in ("n > 0", "n = 1", "n = 2")),
        *(F.coalesce(F.sum(F.col("by_topic")[k]), F.lit(0)) for k in range(topics))).first()
    counts = piece_counts(vocabulary, folder)
    # Absolute discounting: what seen words give up is what unseen ones get.
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    unseen = discount * types / tokens if tokens else 1.0
    ranks, _ = _pieces(folder)
    # Words hold no white space, and no capitals of ASCII once they are in lower case.
    usable = {piece: counts.get(rank, 0) + 0.1 for piece, rank in ranks.items() if not NOT_IN_WORDS.search(piece)}
    total = sum(usable.values())
    logs = {piece: math.log(n / total) for piece, n in usable.items()}
    stop = min(0.9, (types + 1) / (sum(counts.values()) + 2))
    shared = vocabulary.sparkSession.sparkContext.broadcast(logs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = spelling_scorer(shared.value, stop)
        for batch in batches:
            n = batch["n"].to_numpy()
            by_topic = batch["by_topic"].flatten().to_numpy().reshape(-1, topics)
            # Without training tokens every end token has the same, tiny probability.
            spelled = np.array([spell(word) if word else -99.0 for word in batch["word"].to_pylist()], np.float64)
            overall = np.logaddexp(np.log(np.maximum(np.maximum(n - discount, 0) / max(tokens, 1), 1e-300)),
                                   math.log(unseen) + spelled)
            scores = [np.logaddexp(np.log(np.maximum(TOPIC_SHARE * by_topic[:, k] / max(sizes[k], 1), 1e-300)),
                                   math.log(1 - TOPIC_SHARE if sizes[k] else 1) + overall) / math.log(10)
                      for k in range(topics)]
            yield pa.RecordBatch.from_arrays(
                [batch["hash"], batch["n"], pa.array(np.log10((n + 1) / (tokens + types + 1))), *map(pa.array, scores)],
                ["hash", "n", "base", *names])

    names = [f"s{k}" for k in range(topics)]
    scored = vocabulary.mapInArrow(run, "hash long, n long, base double, " + ", ".join(f"{c} double" for c in names))
    return scored, tokens, [(size + 1) / (tokens + topics) for size in sizes]


def score_documents(documents: DataFrame, training: Column, topic: str | None = None, tokenizer_dir: str | None = None,
                    common_words: int = COMMON_WORDS) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    The model learns from the rows where ``training`` holds, by the column ``topic``
    if named, which should have few values, like a language. Scores are sums of log10 probabilities; the base score is the unigram
    model with one added to each count. The most frequent words' scores go to every
    task, and documents add them up where they lie; only rarer words are joined, so
    no join key is hot. A null text counts as empty. Every row is scored by itself,
    also one that repeats another's id or has none.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spark = documents.sparkSession
    found = [row[0] for row in documents.where(training).where(F.col(topic).isNotNull()).groupBy(topic).count()
             .orderBy(F.desc("count"), topic).collect()] if topic else []
    place = F.lit(len(found))
    for k, value in enumerate(found):
        place = F.when(F.col(topic) == F.lit(value), k).otherwise(place)
    topics = len(found) + 1
    vocabulary = materialize(word_counts(documents.select(
        "text", F.when(training, place).otherwise(-1).alias("topic")), topics))
    scores, tokens, weights = score_words(vocabulary, topics, folder)
    scores = materialize(scores)
    sums = ["base", *(f"s{k}" for k in range(topics))]
    # How many words have each count says from which count on a word is common.
    least, met = 0, 0
    for n, size in scores.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        met += size
        if met > common_words:
            least = n + 1
            break
    common = scores.where(F.col("n") >= least).toPandas().sort_values("hash")
    shared = spark.sparkContext.broadcast((common["hash"].to_numpy(), common["n"].to_numpy() > 0,
                                           [common[c].to_numpy() for c in sums]))
    names = ["row", "doc_id", "hash", "times", "n_tokens", "n_known", *sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, values = shared.value
        for batch in batches:
            rows, ids = batch["row"].to_numpy(), batch["doc_id"]
            for first, data, offsets in blocks(batch["text"]):
                w = words(data, offsets, SPACED)
                size = len(offsets) - 1
                # Each document's words and its end token.
                docs = np.concatenate([np.repeat(np.arange(size), np.diff(w.offsets)), np.arange(size)])
                keys = np.concatenate([w.hashes.view(np.int64), np.full(size, END, np.int64)])
                at = np.minimum(np.searchsorted(hashes, keys), max(len(hashes) - 1, 0))
                common = hashes[at] == keys if len(hashes) else np.zeros(len(keys), bool)
                add = lambda x: np.bincount(docs[common], x[at[common]], size)
                own = rows[first:first + size]
                # A document's own sums: times is 0, and the key only spreads them.
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (
                    own, ids.slice(first, size), own, np.zeros(size, np.int64), np.diff(w.offsets) + 1, add(seen).astype(np.int64),
                    *map(add, values)))), names)
                order = np.lexsort((keys[~common], docs[~common]))
                docs, keys = docs[~common][order], keys[~common][order]
                starts = np.flatnonzero(np.r_[True, (np.diff(docs) > 0) | (np.diff(keys) != 0)][:len(docs)])
                none = np.zeros(len(starts), np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (
                    own[docs[starts]], pa.nulls(len(starts), pa.int64()), keys[starts], np.diff(np.r_[starts, len(docs)]), none, none,
                    *[none * 0.0] * len(sums)))), names)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        run, ", ".join(f"{c} {'long' if k < 6 else 'double'}" for k, c in enumerate(names)))
    looked_up = scores.toDF("hash", *(f"word_{c}" for c in scores.columns[1:]))
    times = F.col("times")
    add = lambda own, word: F.sum(F.col(own) + F.when(times > 0, times * word).otherwise(0)).alias(own)
    totals = rows.join(looked_up, "hash", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), add("n_known", (F.col("word_n") > 0).cast("long")),
        *(add(c, F.col(f"word_{c}")) for c in sums))
    # The mean over topics, in log space.
    by_topic = [F.col(f"s{k}") + math.log10(weight) for k, weight in enumerate(weights)]
    top = F.greatest(*by_topic) if topics > 1 else by_topic[0]
    mean = top + F.log10(sum((F.pow(F.lit(10.0), x - top) for x in by_topic), F.lit(0.0)))
    return totals.select("doc_id", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
                         mean.alias("score"))
