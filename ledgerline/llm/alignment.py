"""Align the tokens of two tokenizers over the same texts.

A byte-level vocabulary (A) and a piece vocabulary (B) read each text; where a token
of both ends at the same byte, the two are linked and the text is cut. The work in a
task stays in Arrow: token lists are flattened beside the index of their document,
cumulative sums over token lengths give the byte where each token ends, and a search
among the sorted ends finds the links. Each task counts its linked pairs, and
Spark adds the counts up.

Tokens that end together are suffixes of one another, so the vocabularies bound the
number of different pairs: at most one for each suffix of each token, whatever the
size of the corpus. Their counts can therefore be sent to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.packing import SPLIT
from ledgerline.llm.text import blocks

PAIR = 1 << 32
ROWS = 500    # whose links are looked up at once


class Tokenizer(NamedTuple):
    encode: object        # from texts to a list of ids each
    token_bytes: pa.Array  # of every id
    lengths: pa.Array


@lru_cache(1)
def tokenizers(folder: str) -> tuple[Tokenizer, Tokenizer]:
    """A reads a space and the text; B reads the text and adds the space itself."""
    import base64

    import sentencepiece
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_a(texts: list[str]) -> pa.Array:
        ids = [np.asarray(plain.encode_ordinary(" " + text), np.int32) for text in texts]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))

    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece_bytes(piece: int) -> bytes:
        text = pieces.id_to_piece(piece)
        return bytes([int(text[3:-1], 16)]) if pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def encode_b(texts: list[str]) -> pa.Array:
        return pa.array(pieces.encode(texts, num_threads=1), pa.list_(pa.int32()))

    def tokenizer(encode: object, known: list[bytes]) -> Tokenizer:
        token_bytes = pa.array(known, pa.binary())
        return Tokenizer(encode, token_bytes, pc.binary_length(token_bytes).cast(pa.int64()))

    return (tokenizer(encode_a, sorted(ranks, key=ranks.get)),
            tokenizer(encode_b, [piece_bytes(k) for k in range(pieces.get_piece_size())]))


def spelled(tokens: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """The joined bytes of each text's tokens."""
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, tokenizer.token_bytes.take(tokens.values)), b"")


def only(tokens: pa.Array, chosen: pa.Array) -> pa.Array:
    """``tokens`` with no tokens for the texts that are not chosen."""
    if pc.all(chosen).as_py():
        return tokens
    counts = pc.if_else(chosen, pc.list_value_length(tokens), 0)
    return pa.ListArray.from_arrays(np.cumsum(np.r_[0, counts.to_numpy()], dtype=np.int32),
                                    pc.list_flatten(tokens).filter(chosen.take(pc.list_parent_indices(tokens))))


def token_ends(tokens: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """The byte where every token ends, counted through all texts."""
    return np.cumsum(tokenizer.lengths.take(pc.list_flatten(tokens)).to_numpy())


def ending_together(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold; each ascends without repeats."""
    at = np.searchsorted(b, a)
    found = np.flatnonzero(np.r_[b, -1][at] == a)
    return found, at[found]


def joined_groups(tokens: pa.Array, cuts: np.ndarray) -> pa.Array:
    """The ids up to each cut, as decimals joined by commas."""
    return pc.binary_join(pa.ListArray.from_arrays(np.r_[0, cuts + 1].astype(np.int32), pc.cast(tokens.values, pa.string())), ",")


def align(texts: pa.Array, a: Tokenizer, b: Tokenizer) -> dict[str, pa.Array]:
    """Tokens, groups and links of each text, in their order; none where a tokenizer loses bytes."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    read = texts.to_pylist()
    tokens_a, tokens_b = a.encode(read), b.encode(read)
    spaced = pc.cast(pc.binary_join_element_wise("", texts, " "), pa.binary())
    same = pc.and_(pc.not_equal(texts, ""), pc.and_(pc.equal(spelled(tokens_a, a), spaced), pc.equal(spelled(tokens_b, b), spaced)))
    tokens_a, tokens_b = only(tokens_a, same), only(tokens_b, same)
    # Both spell the same bytes of every text, so equal ends lie in the same text.
    at_a, at_b = ending_together(token_ends(tokens_a, a), token_ends(tokens_b, b))
    of_text = np.searchsorted(at_a, tokens_a.offsets.to_numpy())
    by_text = lambda column: pa.ListArray.from_arrays(of_text.astype(np.int32), column)
    groups = pc.binary_join_element_wise(joined_groups(tokens_a, at_a), joined_groups(tokens_b, at_b), "|")
    return {"n_a": pc.list_value_length(tokens_a), "n_b": pc.list_value_length(tokens_b),
            "groups": pc.binary_join(by_text(groups), ";"),
            "a": by_text(tokens_a.values.take(pa.array(at_a))), "b": by_text(tokens_b.values.take(pa.array(at_b)))}


def alignments(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, groups, a and b of every document.

    ``groups`` lists the token ids between cuts (``a1,a2|b1;a3|b2,b3``); ``a`` and ``b``
    hold the linked ids in order. Texts that are null or empty, and those that a
    tokenizer does not give back byte for byte, have no tokens. Every row counts by
    itself, also one that repeats another or has no id.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    names = {"n_a": pa.int64(), "n_b": pa.int64(), "groups": pa.string(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizers(folder)
        for batch in batches:
            for row, _, offsets in blocks(batch["text"]):
                part = batch.slice(row, len(offsets) - 1)
                found = align(part["text"], a, b)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(found[k].cast(t) for k, t in names.items())], ["doc_id", *names])
            pa.default_memory_pool().release_unused()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, groups string, a array<int>, b array<int>")


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, whose links take little memory."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def pair_counts(links: DataFrame) -> DataFrame:
    """a, b and n, how often the two are linked, over the lists of linked ids ``a`` and ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        for batch in few_at_once(batches):
            pairs = pa.table({k: pc.list_flatten(batch[k]) for k in "ab"})
            counted = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["a", "b", "n"])
            total = (pa.concat_tables([total, counted]).group_by(["a", "b"], use_threads=False)
                     .aggregate([("n", "sum")]).rename_columns(["a", "b", "n"]))
        yield from total.to_batches()

    return links.select("a", "b").mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(links: DataFrame) -> DataFrame:
    """``links`` with n_best and count_sum instead of the linked ids ``a`` and ``b``.

    ``count_sum`` adds up how often each link's pair is linked in the whole corpus;
    ``n_best`` counts the links whose A token is the one most often linked to their B
    token, or as often as that.
    """
    counts = pair_counts(links)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    # Few rows by the bound above.
    known = counts.join(most, "b").select((F.col("a") * F.lit(PAIR) + F.col("b")).alias("pair"), "n", F.expr("n = most").alias("best"))
    known = known.toArrow().sort_by("pair")
    sent = links.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "n", "best")])
    others = [c for c in links.columns if c not in ("a", "b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = sent.value
        for batch in few_at_once(batches):
            a, b = (pc.list_flatten(batch[k]).to_numpy().astype(np.int64) for k in "ab")
            at = np.searchsorted(pairs, a * PAIR + b)
            ends = np.cumsum(pc.list_value_length(batch["a"]).to_numpy())
            sums = [np.diff(np.r_[0, np.cumsum(x[at], dtype=np.int64)][np.r_[0, ends]]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *map(pa.array, sums)], [*others, "n_best", "count_sum"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in links.select(others).schema)
    return links.mapInArrow(run, f"{kinds}, n_best long, count_sum long")
