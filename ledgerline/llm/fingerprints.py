"""Document fingerprints: Merkle trees over sections and paragraphs.

Leaves are pieces of a paragraph, cut where the last few characters say so: text put in
or taken out moves the leaves after it, but leaves them as they are. Paragraphs hash
their leaves, sections their paragraphs, and the root the sections. A section ends
after a paragraph whose own hash says so, so an edit does not move the sections after it.
The fingerprint writes the tree out: the root, then each section's hash and its
paragraphs' leaves. Equal roots mean equal texts; where roots differ, descending
into differing branches locates the edit, and the share of equal leaves measures
how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch

# Average leaf, in characters, of texts up to a length: short texts have several leaves too.
LEAF_CHARS = ((64, 4), (400, 16), (np.inf, 64))
LONGEST_LEAF = 4         # times the average
WINDOW = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)   # weights of four characters
LEAF_DIGITS = 6          # hexadecimal digits of a leaf's hash
SECTION_PARAGRAPHS = 4   # on average
DOCUMENTS_PER_BLOCK = 4_000


def _digest(data: bytes, level: str) -> bytes:
    return hashlib.blake2b(data, digest_size=16, person=level.encode()).digest()


def leaves_of(text: str) -> list[list[str]]:
    """The leaves of each paragraph."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    average = next(chars for length, chars in LEAF_CHARS if len(codes) <= length)
    lines = np.flatnonzero(codes == 10)
    cut = np.zeros(len(codes) + 1, bool)
    if len(codes) > 4:
        seen = sum(codes[k:len(codes) - 3 + k] * np.uint64(weight) for k, weight in enumerate(WINDOW))
        cut[4:] = (seen >> np.uint64(40)) % np.uint64(average) == 0
        for k in range(5):   # characters of the paragraph before have no say
            cut[np.minimum(lines + k, len(codes))] = False
    # Characters that repeat may never ask for a cut: long stretches are cut evenly.
    edges = np.unique(np.r_[0, np.flatnonzero(cut), lines + 1, len(codes)])
    extra = np.maximum(np.diff(edges) - 1, 0) // (LONGEST_LEAF * average)
    steps = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    cut[np.repeat(edges[:-1], extra) + steps * LONGEST_LEAF * average] = True
    ends, out = np.flatnonzero(cut), []
    places = np.searchsorted(ends, np.r_[lines, len(codes)]).tolist()
    ends, before, start = ends.tolist(), 0, 0
    for line, place in zip([*lines.tolist(), len(codes)], places):
        edges = [start, *ends[before:place], line]
        out.append([text[a:b] for a, b in zip(edges, edges[1:]) if a < b])
        before, start = place, line + 1
    return out


def fingerprint(text: str | None) -> str:
    """The written-out Merkle tree of a text: ``root:section=leaves,leaves;section=...``.

    Each hash covers the whole hashes below it; what is written of them is shorter.
    """
    sections, paragraphs, written, above = [], [], [], []

    def end_section() -> None:
        above.append(_digest(b"".join(paragraphs), "section"))
        sections.append(f"{above[-1][:4].hex()}={','.join(written)}")
        paragraphs.clear()
        written.clear()

    for leaves in leaves_of(text or ""):
        hashes = [_digest(leaf.encode(), "leaf") for leaf in leaves]
        paragraphs.append(_digest(b"".join(hashes), "paragraph"))
        written.append("".join([h[:LEAF_DIGITS // 2].hex() for h in hashes]))
        if paragraphs[-1][0] % SECTION_PARAGRAPHS == 0:
            end_section()
    if paragraphs:
        end_section()
    return _digest(b"".join(above), "root").hex() + ":" + ";".join(sections)


def _sections(tree: str) -> list[tuple[str, str]]:
    return [tuple(s.split("=")) for s in tree.partition(":")[2].split(";")]


def _leaves(sections: list[tuple[str, str]]) -> Counter:
    flat = "".join(leaves.replace(",", "") for _, leaves in sections)
    return Counter(flat[at:at + LEAF_DIGITS] for at in range(0, len(flat), LEAF_DIGITS))


def likeness(a: str, b: str) -> float:
    """Share of equal leaves of two fingerprints, 0 to 1; 1 only for equal roots.

    Equal sections are matched by their hash; only differing branches are compared
    leaf by leaf.
    """
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    ours, theirs = _sections(a), _sections(b)
    total = sum(len(leaves.replace(",", "")) for _, leaves in ours + theirs) // LEAF_DIGITS
    shared = Counter(ours) & Counter(theirs)
    common = sum(len(leaves.replace(",", "")) // LEAF_DIGITS * n for (_, leaves), n in shared.items())
    rest = [list((Counter(x) - shared).elements()) for x in (ours, theirs)]
    common += sum((_leaves(rest[0]) & _leaves(rest[1])).values())
    return min(2 * common / total, 1 - 1e-9) if total else 0.0


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers of the paragraphs of ``b`` that lie in sections ``a`` lacks and aren't in ``a``."""
    ours, out, at = dict.fromkeys(_sections(a)), [], 0
    known = {p for _, leaves in ours for p in leaves.split(",")}
    for section in _sections(b):
        paragraphs = section[1].split(",")
        if section not in ours:
            out += [at + k for k, p in enumerate(paragraphs) if p not in known]
        at += len(paragraphs)
    return out


def with_next(documents: DataFrame, documents_per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """Rows dealt into blocks of consecutive ids, each block followed by the next one's first document.

    Columns: block, tail (whether the row belongs to the next block), doc_id, text.
    The last block is followed by the first. Each text is shuffled once.
    """
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))   # a document without an id comes first
    ids = documents.select(order.alias("doc_id"))
    blocks = max(1, -(-ids.count() // documents_per_block))
    # One id per block.
    firsts = sorted(row[1] for row in ids.repartitionByRange(blocks, "doc_id")
                    .groupBy(F.spark_partition_id()).agg(F.min("doc_id")).collect())

    @F.pandas_udf("array<int>")
    def targets(doc_id: pd.Series) -> pd.Series:
        """The block of an id; also the block before, if the id is the first of its block."""
        at = pd.Series(firsts).searchsorted(doc_id, "right") - 1
        return pd.Series([[k, (k - 1) % len(firsts)] if firsts[k] == i else [k] for k, i in zip(at, doc_id)])

    return (documents.select("doc_id", "text", F.posexplode(targets(order)).alias("tail", "block"))
            .select("block", (F.col("tail") > 0).alias("tail"), "doc_id", "text")
            .repartitionById(len(firsts) or 1, F.col("block")).sortWithinPartitions("block", "tail", "doc_id", "text"))


FOLLOWED = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
            "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def compare_with_edit(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited version of it, and say how alike they are.

    The edit replaces the last quarter of a text (rounded down) by the start of the
    next document's, by ascending id; the last document is followed by the first. A
    null text counts as empty. Rows that share an id follow each other by their text,
    and rows without an id come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for block, tail, doc_id, text in zip(*(batch[k] for k in range(4))):
                block, tail, doc_id, text = block.as_py(), tail.as_py(), doc_id.as_py(), text.as_py() or ""
                tree = fingerprint(text)
                if held and held[0] == block:
                    _, one, before, old = held
                    n = len(before)
                    edited = before[:n - n // 4] + text[:n // 4]
                    new = old if edited == before else fingerprint(edited)
                    rows.append((one, n, hashlib.sha256(edited.encode()).hexdigest(), old, new,
                                 likeness(old, new), likeness(old, tree)))
                held = None if tail else (block, doc_id, text, tree)
            yield record_batch(rows, FOLLOWED)

    return with_next(documents.select("doc_id", "text")).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
