"""Near-duplicate vectors, exact clusters and aligned tokens against brute force, odd rows included."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import alignment, clustering, vectors

VECTORS = "vec_id long, embedding array<float>, label int, node int"
ODD = [(9001, None, 1, 0), (9002, [0.0] * 8, 1, 0), (9003, [1.0, None] * 4, 1, 0), (9004, [float("nan")] * 8, 1, 0),
       (9005, [float("inf")] * 8, 1, 0), (9006, [1.0] * 8, None, 0), (9007, [], 1, 0), (9008, [1.0, 2.0], 1, 0)]


def clouds(seed: int = 3) -> list[tuple]:
    """Vectors around centres, some so wide that their pairs lie on either side of the limit, with copies."""
    rng, rows = np.random.default_rng(seed), []
    for size, spread in ((400, 0.02), (150, 0.12), (100, 0.2), (60, 0.3), (200, 1.0)):
        centre = rng.standard_normal(8)
        rows += list(centre / np.linalg.norm(centre) + spread * rng.standard_normal((size, 8)))
    rows += [rows[0]] * 40 + [rows[-1] * 3]
    return [(k, [float(c) for c in x.astype(np.float32)], int(k % 7 == 0), 5) for k, x in enumerate(rows)]


def linked_by_brute_force(rows: list[tuple], similarity: float) -> tuple[dict, dict]:
    """Number of links and smallest linked id of every vector."""
    x = np.array([r[1] for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= similarity) & (label[:, None] == label)
    least = np.arange(len(rows))
    while True:
        new = np.where(near, least, len(rows)).min(1)
        if (new == least).all():
            break
        least = new
    return {r[0]: int(n) - 1 for r, n in zip(rows, near.sum(1))}, {r[0]: rows[k][0] for r, k in zip(rows, least)}


@pytest.mark.parametrize("leaf", [60, 1000])
def test_near_duplicate_vectors_are_found_and_no_others(spark, leaf):
    rows = clouds()
    df = spark.createDataFrame(rows + ODD, VECTORS).repartition(3)
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(df, leaf=leaf).collect()}
    links, smallest = linked_by_brute_force(rows, vectors.SIMILARITY)
    assert len(found) == len(rows) + len(ODD)
    assert all(found[k]["n_links"] <= n for k, n in links.items())
    assert sum(found[k]["n_links"] for k in links) >= 0.9 * sum(links.values())
    assert np.mean([found[k]["component_id"] == c for k, c in smallest.items()]) >= 0.9
    if leaf == 1000:    # nothing is cut, so nothing can be missed
        assert {k: found[k]["n_links"] for k in links} == links
        assert {k: found[k]["component_id"] for k in links} == smallest
    assert all(found[k]["kept"] == (found[k]["component_id"] == k) for k in found)
    for vec_id, *_ in ODD:
        assert (found[vec_id]["n_links"], found[vec_id]["component_id"], found[vec_id]["kept"]) == (0, vec_id, True)


def test_vectors_without_rows_or_ids(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    found = vectors.near_duplicate_vectors(spark.createDataFrame(
        [(None, [1.0, 0.0], 1, 0), (4, [2.0, 0.0], 1, 0), (4, [2.0, 0.0], 1, 0), (None, [0.0, 1.0], 1, 0)], VECTORS)).collect()
    assert Counter((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in found) == Counter(
        [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, True)])


def clusters_by_brute_force(x: np.ndarray, clusters: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centroids = x[:clusters].copy()
    for number in range(rounds + 1):
        far = ((x[:, None] - centroids) ** 2).sum(2)
        nearest = far.argmin(1)
        if number < rounds:
            for k in set(nearest.tolist()):
                centroids[k] = x[nearest == k].sum(0) // (nearest == k).sum()
    return nearest, far.min(1), centroids


def test_clusters_are_exact(spark):
    rng = np.random.default_rng(5)
    x = np.r_[rng.normal(0, 1, (300, 4)), rng.normal(5, 0.1, (200, 4)), np.zeros((30, 4))].astype(np.float32)
    df = spark.createDataFrame([(k, [float(c) for c in v], 1, 5) for k, v in enumerate(x)] + ODD, VECTORS).repartition(3)
    found = clustering.cluster(clustering.whole_vectors(df, dimensions=4), F.col("vec_id"), clusters=7, rounds=3)
    nearest, far, centroids = clusters_by_brute_force(np.floor(x.astype(float) * 256).astype(np.int64), 7, 3)
    assert (found.centroids == centroids).all()
    assert {tuple(r) for r in found.assigned.collect()} == {(k, *v) for k, v in enumerate(zip(nearest.tolist(), far.tolist()))}
    assert found.inertia == {k: int(far[nearest == k].sum()) for k in set(nearest.tolist())}


def test_clusters_of_few_or_no_vectors(spark):
    whole = lambda rows: clustering.whole_vectors(spark.createDataFrame(rows, VECTORS), dimensions=2)
    none = clustering.cluster(whole([(1, None, 1, 0)]), F.col("vec_id"))
    assert none.assigned.collect() == [] and none.inertia == {}
    few = clustering.cluster(whole([(2, [1.0, -1.0], None, 0), (None, [3.0, 3.0], 1, 0), (2, [1.0, -1.0], 1, 0), (5, [1e30, 0.0], 1, 0)]),
                             F.col("vec_id"))
    assert Counter(map(tuple, few.assigned.collect())) == Counter([(2, 0, 0), (2, 0, 0), (None, 2, 0)])


TEXTS = [None, "", " ", "one", "two  spaces and\ttabs\n\n", "Grüße, 東京 \U0001f600", "<|endoftext|> is plain text here </s>",
         "▁ is lost by one tokenizer", "word " * 4000, "the same text", "the same text", "x" * 3000]


def aligned_by_brute_force(text: str | None, a: alignment.Tokenizer, b: alignment.Tokenizer) -> tuple[int, int, str, list]:
    """Numbers of tokens, groups and links of one text, token by token."""
    if not text:
        return 0, 0, "", []
    ids = [x.encode([text]).to_pylist()[0] for x in (a, b)]
    read = [[x.token_bytes[k].as_py() for k in own] for x, own in zip((a, b), ids)]
    if any(b"".join(x) != (" " + text).encode() for x in read):
        return 0, 0, "", []
    ends = [np.cumsum([len(t) for t in x]).tolist() for x in read]
    groups, links, before = [], [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        here = [x.index(end) + 1 for x in ends]
        groups.append("|".join(",".join(map(str, x[p:q])) for x, p, q in zip(ids, before, here)))
        links.append(tuple(x[q - 1] for x, q in zip(ids, here)))
        before = here
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def test_tokens_are_aligned_and_their_pairs_counted(spark):
    rows = [(k, text, 7) for k, text in enumerate(TEXTS)]
    found = alignment.alignments(spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)).cache()
    a, b = alignment.tokenizers(os.environ["TOKENIZER_DIR"])
    want = {k: aligned_by_brute_force(text, a, b) for k, text, _ in rows}
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"], list(zip(r["a"], r["b"]))) for r in found.collect()}
    assert got == want
    assert want[7][0] == 0 and want[6][0] > 8
    counts = Counter(pair for *_, links in want.values() for pair in links)
    most = {}
    for (_, piece), n in counts.items():
        most[piece] = max(n, most.get(piece, 0))
    scores = {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in alignment.score_links(found.select("doc_id", "a", "b")).collect()}
    assert scores == {k: (sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
                      for k, (*_, links) in want.items()}
    found.unpersist()


def test_word_by_word_encoding_equals_that_of_the_whole_text():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    a, _ = alignment.tokenizers(os.environ["TOKENIZER_DIR"])
    texts = [t for t in TEXTS if t] + ["a b", " a", "a ", "a\nb c", "a \nb", "a  b", "it's 12 o'clock"]
    assert a.encode(texts).to_pylist() == [e.ids for e in plain.encode_batch([" " + t for t in texts], add_special_tokens=False)]


def test_tokens_that_end_together():
    at_a, at_b = alignment.ending_together(np.array([2, 5, 6, 9, 12]), np.array([1, 5, 9, 10]))
    assert (at_a.tolist(), at_b.tolist()) == ([1, 3], [1, 2])
    none = np.array([], np.int64)
    assert [x.tolist() for x in alignment.ending_together(none, none)] == [[], []]


def test_no_texts_give_no_alignments(spark):
    found = alignment.alignments(spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.score_links(found).collect() == []
