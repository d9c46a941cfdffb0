"""Toxicity scores from positive and unlabelled text.

Only some toxic documents are known; everything else is unlabelled, toxic texts
included. A logistic classifier over character five-grams minimises the
non-negative positive-unlabelled risk: with class prior p, the loss of positives as
positives counts p, and the loss of negatives is estimated from unlabelled text less
p times what positives would lose there, never below zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.frames import record_batch
from ledgerline.llm.languages import sample_rows
from ledgerline.llm.text import ALNUM, BYTE_VALUES, LOWER, SPACED, blocks, window_hashes, words
from ledgerline.session import materialize

TRAINING_DOCUMENTS = 6_000     # of each kind
FEATURES = 1_000
LEAST_POSITIVES = 3            # documents that a feature needs
TELLING = 4                    # times as common in toxic as in clean documents
EVIDENCE = 9.0                # log-likelihood ratio that rules out chance among a million five-grams
GRAM_BYTES = 5
BUCKET_BITS = 22
STEPS, RATE, DECAY = 300, 0.05, 3e-4


class ToxicityModel(NamedTuple):
    features: np.ndarray   # hash buckets of five-grams
    weights: np.ndarray
    bias: float

    def lookup(self) -> np.ndarray:
        """Feature number, from 1, of each bucket; 0 for the rest."""
        table = np.zeros(1 << BUCKET_BITS, np.int32)
        table[self.features] = np.arange(1, len(self.features) + 1)
        return table


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and five-gram buckets of each text, in order.

    Five-grams that reach into a second word are all in bucket 0, which is no feature.
    """
    for first, data, offsets in blocks(texts):
        buckets = (window_hashes(BYTE_VALUES[LOWER[data]], GRAM_BYTES) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        spaces = np.concatenate([[0], np.cumsum(~SPACED[data])])
        n = len(buckets)
        buckets[spaces[GRAM_BYTES:GRAM_BYTES + n] > spaces[1:n + 1]] = 0
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            yield first + k, buckets[a:max(a, b - GRAM_BYTES + 1)]


def _present(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct features of each text."""
    for row, buckets in _grams(texts):
        found = table[buckets]
        yield row, np.unique(found[found > 0]) - 1


@F.arrow_udf(LongType())
def signature(texts: pa.Array) -> pa.Array:
    """Smallest hash of a text's runs of five words: near copies mostly share it, other texts don't."""
    out = []
    for _, data, offsets in blocks(texts):
        w = words(data, offsets, ALNUM)
        for a, b in zip(w.offsets[:-1], w.offsets[1:]):
            hashes = window_hashes(w.hashes[a:b], int(min(5, b - a)) or 1)
            out.append(int(hashes.min().view(np.int64)) if len(hashes) else None)
    return pa.array(out, pa.int64())


def _document_frequencies(sample: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            kinds = batch["positive"].to_pylist()
            for row, buckets in _grams(batch["text"]):
                counts[int(kinds[row]), np.unique(buckets)] += 1
        seen = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (seen, counts[1, seen], counts[0, seen])],
                                         ["bucket", "positives", "others"])
        seen = np.flatnonzero((counts[1] == 0) & (counts[0] > 0))
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (seen, counts[1, seen], counts[0, seen])],
                                         ["bucket", "positives", "others"])

    return (sample.select("positive", "text").mapInArrow(run, "bucket long, positives long, others long")
            .groupBy("bucket").agg(F.sum("positives").alias("positives"), F.sum("others").alias("others")))


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative positive-unlabelled risk, by Adam."""
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    one = lambda x: np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    positive, unlabelled = one(positive), one(unlabelled)
    w = np.zeros(positive.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        p, u = sigmoid(positive @ w), sigmoid(unlabelled @ w)
        # Logistic losses, with gradients 1 - p for positives as positives and p for rows as negatives.
        negative_risk = prior * np.log(1 - p + 1e-6).mean() - np.log(1 - u + 1e-6).mean()
        rise = prior * ((1 - p) @ positive) / len(p)
        negative = u @ unlabelled / len(u) - prior * (p @ positive) / len(p)
        slope = negative - rise if negative_risk >= 0 else -rise
        slope[:-1] += DECAY * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w = w - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        np.maximum(w[:-1], 0, out=w[:-1])   # every feature was chosen as a sign of toxicity
    return w[:-1], float(w[-1])


def fit(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from confirmed toxic documents and from all others as unlabelled text.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (1, 0 or null).
    Each kind is a sample of at most about ``training_documents`` rows, chosen by the
    hash of their id; near copies count once. The class prior is the share of toxic ones among the labels.
    Without a toxic document every score is 0.
    """
    known = labels.where("toxic IS NOT NULL").join(documents.select("doc_id"), "doc_id", "left_semi")
    prior = min(max(known.agg(F.avg("toxic")).first()[0] or 0.0, 1e-3), 0.9)
    positive = sample_rows(known.where("toxic = 1").select("doc_id").distinct(), training_documents)
    others = sample_rows(documents.select("doc_id"), training_documents)
    # Both samples are bounded, so their ids can go to every task.
    chosen = positive.withColumn("positive", F.lit(True)).union(others.withColumn("positive", F.lit(False)))
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("positive", "text", signature("text").alias("signature"))
              .dropDuplicates(["positive", "signature"]).select("positive", "text"))
    sample = materialize(sample)
    n_positive, n_other = sample.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
    if not n_positive or not n_other:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0, np.float32), -30.0)
    # Unlabelled text holds toxic documents too; without them, how common is a five-gram?
    share = F.col("positives") / n_positive
    clean = (F.greatest(F.col("others") / n_other - prior * share, F.lit(0.0)) + 1 / n_other) / (1 - prior)
    telling = (_document_frequencies(sample).where("bucket > 0").where(F.col("positives") >= LEAST_POSITIVES).where(share > TELLING * clean)
               .withColumn("evidence", F.col("positives") * F.ln(share / clean)).where(F.col("evidence") > EVIDENCE)
               .orderBy(F.desc("evidence"), "bucket").limit(FEATURES).select("bucket"))
    features = np.array([row[0] for row in telling.collect()], np.int64)
    model = ToxicityModel(features, np.zeros(len(features), np.float32), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.lookup()
        for batch in batches:
            kinds = batch["positive"].to_pylist()
            yield record_batch([(kinds[row], found.tolist()) for row, found in _present(batch["text"], table)],
                               {"positive": pa.bool_(), "found": pa.list_(pa.int32())})

    rows = sample.mapInArrow(run, "positive boolean, found array<int>").collect()
    sides = []
    for kind in (True, False):
        found = [row["found"] for row in rows if row["positive"] == kind]
        side = np.zeros((len(found), len(features)), np.float32)
        for k, hits in enumerate(found):
            side[k, hits] = 1
        sides.append(side)
    weights, bias = minimise_risk(*sides, prior)
    return model._replace(weights=weights, bias=bias)


def toxicity_of(model: ToxicityModel, spark) -> Callable[[Column], Column]:
    """A column function giving a text's probability of being toxic; null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        table = model.lookup()
        for texts in batches:
            sums = [model.bias + float(model.weights[found].sum()) for _, found in _present(texts, table)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30))), pa.float64())

    return score
