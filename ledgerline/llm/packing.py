"""Pack documents into token sequences of a fixed length.

Documents are tokenised where they lie. A document longer than a sequence is cut
into full sequences, with the shorter rest as its first piece; all pieces are then
packed, tens of thousands at a time, by best-two-fit: fill a sequence greedily with
the longest pieces that fit, then swap its smallest piece for two unpacked ones
that fill the widened gap more tightly.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch
from ledgerline.session import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
PIECES_PER_GROUP = 50_000   # packed together by one task
CACHED_WORDS = 1 << 16      # words whose ids a Python worker remembers
SPECIAL = "<|endoftext|>"
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _IrregularSpace(Exception):
    """A text has white space beside a space, so its words can't be encoded apart."""


class _WordIds(dict):
    """Ids, as little-endian bytes, of a space and the word after it."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _IrregularSpace
        ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


@lru_cache(1)
def token_encoder(folder: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers.

    The ids are those of ``byte_bpe_50k.json``. The same vocabulary as plain ranks
    is several times faster; only texts that spell out the special token need the
    JSON file's own reading of it.
    """
    import base64

    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    special = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> bytes:
        return np.asarray(plain.encode_ordinary(text), "<u4").tobytes()

    known = _WordIds(encode)

    def encode_text(text: str) -> bytes:
        if SPECIAL in text:
            return np.asarray(special.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _IrregularSpace
            return encode(first) + b"".join(map(known.__getitem__, rest))
        except _IrregularSpace:
            return encode(text)

    return encode_text


def cut(tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than a sequence."""
    first = tokens % capacity or min(tokens, capacity)
    return [(0, first), *((at, capacity) for at in range(first, tokens, capacity))]


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document: its ids, then the separator, cut to the sequence length.

    Null texts count as empty and give a piece of one separator.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = token_encoder(folder), np.asarray([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for k, (at, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, k, at, length, zlib.crc32(ids[4 * at:4 * (at + length)])))
            yield record_batch(rows, {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(),
                                      "length": pa.int64(), "ids_crc32": pa.int64()})

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    top = np.cumsum(left)               # pieces of each length: order[top - left:top]
    sizes = np.arange(capacity + 1)
    fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))   # longest unpacked piece up to a length
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(size: int, n: int = -1) -> None:
        before = left[size]
        left[size] += n
        if not before or not left[size]:
            np.maximum.accumulate(np.where(left > 0, sizes, 0), out=fits)

    number, unpacked = 0, len(lengths)
    while unpacked:
        chosen, gap = [], capacity
        while size := int(fits[gap]):
            chosen.append(size)
            take(size)
            gap -= size
        if gap and fits[capacity]:
            room = gap + chosen[-1]
            a = np.flatnonzero(left[:room])
            b = fits[room - a]
            b = np.where((b == a) & (left[a] < 2), fits[a - 1], b)
            both = np.where(b > 0, a + b, 0)
            best = int(both.argmax()) if len(both) else 0
            if len(both) and both[best] > chosen[-1]:
                take(chosen.pop(), 1)
                chosen += [int(a[best]), int(b[best])]
                take(chosen[-2])
                take(chosen[-1])
        at = 0
        for size, n in Counter(chosen).items():
            for k in range(n):   # pieces of one length are interchangeable
                piece = order[top[size] - left[size] - 1 - k]
                sequence[piece], offset[piece] = number, at
                at += size
        number, unpacked = number + 1, unpacked - len(chosen)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
         pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Give every piece a sequence and its place there.

    Pieces are dealt by hash into groups of about ``pieces_per_group``, each packed
    by one task; only a group's last sequences can stay partly empty, so the groups
    cost next to nothing. Sequence ids are unique over all groups.
    """
    pieces = materialize(pieces)
    groups = max(1, round(pieces.count() / pieces_per_group))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="pack_group").assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(run, PIECES + ", sequence_id long, offset long"))
