"""Language identification by known words, backing off to character n-grams.

A word seen in training scores by its log frequency in each language. An unseen
word scores by the longest of its character n-grams that training knows, from five
characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch
from ledgerline.llm.text import ALNUM, blocks, words

TRAINING_DOCUMENTS = 4_000
KNOWN_WORDS = 300_000
LONGEST_GRAM = 5
SMOOTHING = 0.5
LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"


def word_counts(labelled: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, word, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for first, data, offsets in blocks(batch["text"]):
                w = words(data, offsets, ALNUM)
                for k, (a, b) in enumerate(zip(w.offsets[:-1], w.offsets[1:])):
                    lang = batch["lang"][first + k].as_py()
                    counts.update((lang, word) for word in w.text(a, b).decode().split(" ") if word)
            yield record_batch([(*key, n) for key, n in counts.items()],
                               {"lang": pa.string(), "word": pa.string(), "n": pa.int64()})

    return (labelled.select("lang", "text").mapInArrow(run, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def sample_rows(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, chosen by the hash of their id; all of them where there are fewer."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))


class LanguageModel:
    """Log frequencies of words and character n-grams in each language.

    ``logs`` has a row for each word and n-gram, the first for what is wholly unknown;
    ``rows`` finds a word's row at 0 and an n-gram's at its length.
    """

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: k for k, lang in enumerate(self.languages)}
        self.rows, logs = [], [np.zeros((1, len(self.languages)), np.float32)]
        for size in range(LONGEST_GRAM + 1):
            rows, cells, weights = {}, [], []
            for lang, word, n in counts:
                for part in self._grams(word, size) if size else (word,):
                    cells.append(rows.setdefault(part, len(rows)) * len(place) + place[lang])
                    weights.append(n)
            table = np.bincount(np.array(cells, np.int64), weights, len(rows) * len(place)).reshape(len(rows), len(place)) + SMOOTHING
            first = sum(map(len, logs))
            self.rows.append({part: first + k for part, k in rows.items()})
            logs.append(np.log(table / table.sum(0)).astype(np.float32))
        self.logs = np.concatenate(logs)

    @staticmethod
    def _grams(word: str, size: int) -> list[str]:
        return [word[k:k + size] for k in range(len(word) - size + 1)]

    def parts(self, word: str) -> list[int]:
        """Rows that stand for a word: its own, or those of its longest known n-grams."""
        if word in self.rows[0]:
            return [self.rows[0][word]]
        for size in range(min(LONGEST_GRAM, len(word)), 0, -1):
            table = self.rows[size]
            known = [table[g] for g in self._grams(word, size) if g in table]
            if known:
                return known
        return [0]

    def scores(self, words: list[str]) -> np.ndarray:
        """Scores of each word in each language: the mean over the rows that stand for it."""
        if not words:
            return np.empty((0, len(self.languages)), np.float32)
        parts = [self.parts(word) for word in words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        rows = np.fromiter(chain.from_iterable(parts), np.int64, sizes.sum())
        return np.add.reduceat(self.logs[rows], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None].astype(np.float32)

    def predict(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most probable language of each row of summed scores, and its probability."""
        odds = np.exp(totals - totals.max(1, keepdims=True))
        return odds.argmax(1), odds.max(1) / odds.sum(1)


def fit(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
        known_words: int = KNOWN_WORDS) -> LanguageModel:
    """Learn from about ``training_documents`` labelled rows (doc_id, text, lang).

    Rows without text or language teach nothing. The ``known_words`` most frequent
    pairs of word and language reach the driver.
    """
    sample = sample_rows(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), training_documents)
    rows = word_counts(sample).orderBy(F.desc("n"), "lang", "word").limit(known_words).collect()
    return LanguageModel([tuple(row) for row in rows])


def language_of(model: LanguageModel, spark) -> Callable[[Column], Column]:
    """A column function giving ``lang`` and ``score`` of a text.

    Texts that are null or have no letter are ``und`` with score 0, and so is every
    text if the model learned nothing.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = shared.value, {}
        table = model.scores([])

        for texts in batches:
            out = []
            for first, data, offsets in blocks(texts):
                if len(known) > KNOWN_WORDS:
                    known, table = {}, model.scores([])
                w = words(data, offsets, ALNUM)
                distinct, at, back = np.unique(w.hashes, return_index=True, return_inverse=True)
                new = [(h, k) for h, k in zip(distinct.tolist(), at.tolist()) if h not in known]
                known.update((h, len(table) + k) for k, (h, _) in enumerate(new))
                text = w.data.tobytes()
                table = np.concatenate([table, model.scores([text[w.starts[k]:w.ends[k]].decode() for _, k in new])])
                places = np.fromiter(map(known.__getitem__, distinct.tolist()), np.int64, len(distinct))
                sums = np.zeros((len(w.hashes) + 1, len(model.languages)))
                np.cumsum(table[places[back]], axis=0, dtype=np.float64, out=sums[1:])
                if not model.languages:
                    out += [(UNDETERMINED, 0.0)] * (len(offsets) - 1)
                    continue
                best, score = model.predict(sums[w.offsets[1:]] - sums[w.offsets[:-1]])
                for k in range(len(offsets) - 1):
                    letters = LETTER.search(texts[first + k].as_py() or "")
                    out.append((model.languages[best[k]], float(score[k])) if letters else (UNDETERMINED, 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64())],
                ["lang", "score"])

    return predict
