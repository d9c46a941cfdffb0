"""Corpus operators against brute force on small made-up corpora with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (decontamination, fingerprints, languages, likelihood, lines, packing, passages, sharding,
                            similarity, toxicity)

COLUMNS = "doc_id long, text string, lang string, shard int, n_words long"


def corpus(seed: int = 1, size: int = 60) -> list[tuple]:
    """Invented texts with copies, edits, shared passages, ties, nulls and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    texts = [None, "", " ", "\n\n", "one", "one two", "x " * 3000]
    shared = " ".join(word() for _ in range(30))
    while len(texts) < size:
        kind = rng.random()
        if kind < 0.5:
            texts.append("\n".join(" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 5))))
        elif kind < 0.7:
            texts.append(rng.choice(texts))
        elif kind < 0.85:
            parts = (rng.choice(texts) or "").split(" ")
            parts[rng.randrange(len(parts))] = word()
            texts.append(" ".join(parts))
        else:
            texts.append(f"{word()} {shared} {word()}")
    return [(i, text, "aa", 7, 7) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_packing_keeps_every_token_and_fills_sequences(documents, rows):
    found = packing.pack(packing.token_pieces(documents)).orderBy("sequence_id", "offset").collect()
    assert {r["doc_id"] for r in found} == {i for i, *_ in rows}
    ends = {}
    for r in found:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_word_cache_gives_the_tokenizers_own_ids(rows):
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.token_encoder(folder)
    for text in ["a  b", " a", "a ", "a\n b", "a \n\n b", "it's  <|endoftext|> x", " a  ", *(t or "" for _, t, *_ in rows)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids


def test_two_fit_never_overfills():
    lengths = np.array([random.Random(k).randint(1, 100) for k in range(500)])
    sequence, offset = packing.best_two_fit(lengths, 100)
    assert np.bincount(sequence, lengths).max() <= 100
    assert len(set(zip(sequence.tolist(), offset.tolist()))) == len(lengths)


def test_benchmark_passages_are_found_in_several_broadcasts(spark, documents, rows):
    items = [(1, rows[10][1]), (2, "one two"), (None, "x x x"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one = by_id(decontamination.benchmark_overlap(documents, benchmark))
    many = by_id(decontamination.benchmark_overlap(documents, benchmark, windows_per_broadcast=5))
    assert one[5]["n_hit"] == 2 and one[5]["items"] == ["2"] and one[0]["n_words"] == 0
    assert one[10]["n_hit"] == one[10]["n_words"] > 0
    assert {k: (r["n_hit"], r["items"]) for k, r in one.items()} == {k: (r["n_hit"], r["items"]) for k, r in many.items()}
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and {r["doc_id"] for r in clean.collect()} == {k for k, r in one.items() if not r["n_hit"]}


def test_languages_of_unseen_words(spark):
    # Invented words of two alphabets.
    rng = random.Random(3)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, text("abcd") if i % 2 else text("cdef"), "left" if i % 2 else "right") for i in range(80)]
    seen = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(seen)
    test = spark.createDataFrame([(1, text("abcd")), (2, text("cdef")), (3, None), (4, "12 !")], "doc_id long, text string")
    got = test.select("doc_id", languages.language_of(model, spark)("text").alias("r")).orderBy("doc_id").collect()
    assert [r["r"]["lang"] for r in got] == ["left", "right", "und", "und"]


def test_toxicity_of_held_out_rows(spark):
    # Made-up texts; "grubble" stands for an insult.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join([word() for _ in range(40)] + ["grubble"] * (i % 5 == 0))) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    model = toxicity.fit(documents.where("doc_id < 400"), labels)
    scores = by_id(documents.where("doc_id >= 400").select("doc_id", toxicity.toxicity_of(model, spark)("text").alias("s")))
    assert all((r["s"] >= 0.5) == (i % 5 == 0) for i, r in scores.items())


def test_shards_are_even_and_keep_copies_together(documents, rows):
    found = by_id(sharding.assign_shards(documents, shards=3, groups_per_task=9, rows_per_block=20))
    sizes, text = {}, dict((i, t or "") for i, t, *_ in rows)
    for i, r in found.items():
        sizes.setdefault(r["shard"], []).append((r["slot"], r["size"]))
        assert r["text_crc32"] == zlib.crc32(text[i].encode())
    assert all(sorted(s for s, _ in x) == list(range(len(x))) for x in sizes.values())
    assert len({(text[i], r["shard"]) for i, r in found.items()}) == len(set(text.values()))


def test_differencing_is_tight():
    sizes = [8, 7, 6, 5, 4, 9, 3, 12, 2, 4]
    parts = sharding.difference([[s, 0, 0] for s in sizes], 3)[:, 0]
    assert np.ptp(np.bincount(parts, sizes)) <= 1


def test_fingerprints_follow_edits(documents, rows):
    found, ids = by_id(fingerprints.compare_with_edit(documents)), [i for i, *_ in rows]
    for (i, text, *_), (_, other, *_) in zip(rows, rows[1:] + rows[:1]):
        text, other = text or "", other or ""
        edited = text[:len(text) - len(text) // 4] + other[:len(text) // 4]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i]["near_edited"] == 1) == (edited == text)
    assert len(found) == len(ids)
    assert fingerprints.changed_paragraphs(fingerprints.fingerprint("a\nb\nc"), fingerprints.fingerprint("a\nB\nc")) == [1]


def test_blocks_of_consecutive_documents_meet(documents):
    whole, cut = fingerprints.with_next(documents), fingerprints.with_next(documents, documents_per_block=7)
    assert whole.where("tail").count() == 1
    assert cut.where("tail").count() == cut.select("block").distinct().count() > 1


def test_likelihoods_count_like_the_unigram_model(documents, rows):
    found = by_id(likelihood.score_documents(documents, F.col("doc_id") % 3 != 0, topic="lang", common_words=20))
    tokens = {i: (text or "").lower().split() + [""] for i, text, *_ in rows}
    seen = [w for i, ws in tokens.items() if i % 3 for w in ws]
    known, total = {w: seen.count(w) for w in set(seen)}, len(seen)
    for i, ws in tokens.items():
        base = sum(np.log10((known.get(w, 0) + 1) / (total + len(known) + 1)) for w in ws)
        assert found[i]["n_tokens"] == len(ws) and found[i]["n_known"] == sum(w in known for w in ws)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["score"] < 0


def test_spelling_sums_over_segmentations():
    score = likelihood.spelling_scorer({b"a": np.log(0.5), b"b": np.log(0.25), b"ab": np.log(0.25)}, stop=0.5)
    assert np.exp(score(b"ab")) == pytest.approx(0.25 * 0.5 + 0.5 * 0.25 * 0.5 * 0.5)


@pytest.mark.parametrize("contexts_per_anchor", [passages.CONTEXTS_PER_ANCHOR, 2])
def test_passages_that_occur_earlier_go(documents, rows, contexts_per_anchor):
    found, seen = by_id(passages.without_repeats(documents, contexts_per_anchor)), set()
    for i, text, *_ in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert found[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_passages_of_texts_without_an_id_of_their_own(spark):
    # Made-up texts: each id has a text that repeats a passage and a clean one.
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    shared, rows = words("s", 25), []
    for i in (None, 5):
        rows += [(i, f"{words(f'a{i}', 10)} {shared}"), (i, words(f"b{i}", 60))]
    rows.append((9, f"{shared} end"))
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r["doc_id"], r["text"]) for r in found} == {rows[0], rows[1], (5, words("a5", 10)), rows[3], (9, "end")}


def near_groups(rows: list[tuple], percent: int) -> dict:
    """Smallest id of each document's group, by comparing all pairs."""
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicate_groups_are_exact(documents, rows):
    found = by_id(similarity.near_duplicate_groups(documents, percent=80))
    assert {i: r["component_id"] for i, r in found.items()} == near_groups(rows, 80)


@pytest.mark.parametrize("edits, pivots", [(4, 32), (12, 2)])
def test_large_regions_are_shared_among_tasks(spark, monkeypatch, edits, pivots):
    # Made-up fillings of one template, some within the radius of each other and some not.
    rng = random.Random(edits)
    template = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(150):
        words = list(rng.choice(rows)[1].split() if rows and rng.random() < 0.3 else template)
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
        rows.append((i, " ".join(words)))
    sizes, compare = spark.sparkContext.accumulator(0), similarity.join_region

    def counted(sets, *rest):
        sizes.add(len(sets) > 60)
        return compare(sets, *rest)

    monkeypatch.setattr(similarity, "join_region", counted)
    monkeypatch.setattr(similarity.join_large_regions, "__defaults__", (similarity.REGION_SETS, pivots))
    found = by_id(similarity.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=90, region_sets=20))
    assert {i: r["component_id"] for i, r in found.items()} == near_groups(rows, 90)
    assert sizes.value == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    # Made-up texts; the second and third are near copies of the first.
    words = [f"w{k}" for k in range(100)]
    text, near, nearer = " ".join(words), " ".join([*words, "x"]), " ".join([*words, "x", "y"])
    other, third = " ".join(reversed(words)), "a clean text of its own"
    rows = [(None, text), (5, near), (7, nearer), (7, other), (8, third), (8, third), (None, third + " too"), (None, None), (9, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in similarity.near_duplicate_groups(documents).collect()}
    assert found == {(None, 98, 5), (5, 99, 5), (7, 100, 5), (7, 98, 7), (8, 4, 8), (None, 5, None), (None, 0, None), (9, 0, 9)}
    kept = similarity.without_near_duplicates(documents)
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
        [(5, near), (7, other), (8, third), (None, third + " too"), (None, None), (9, "")], documents.schema).collect()))


def test_lines_with_one_edited_word_go(spark):
    texts = ["a b c d e f\n\nshort line", "a b c d e f", "a b X d e f", "a b c d e f g", "b c d e f", "a b X Y e f", "short lime",
             None, "a b c d e f\nnew words stand in this line", "a b c d e f\n\n\n"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = by_id(lines.repeated_lines(documents))
    assert [found[i]["text"] for i in range(9)] == [texts[0], "", "", "", "", "", "short lime", None, "new words stand in this line"]
    kept = lines.without_repeated_lines(documents)
    assert {r["doc_id"] for r in kept.collect()} == {0, 6, 7, 8}


def test_empty_tables_give_empty_results(empty, spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [packing.pack(packing.token_pieces(empty)), decontamination.benchmark_overlap(empty, benchmark),
               sharding.assign_shards(empty), fingerprints.compare_with_edit(empty), passages.without_repeats(empty),
               similarity.near_duplicate_groups(empty), lines.repeated_lines(empty),
               likelihood.score_documents(empty, F.lit(True))]
    assert [df.count() for df in results] == [0] * len(results)


def test_linked_sets_share_a_part_whatever_they_leave_out():
    rng = np.random.default_rng(1)
    for size in (1, 4, 9, 30, 101, 400):
        for _ in range(40):
            one = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
            gone = int(rng.integers(0, size * 0.2 + 1))
            added = int(rng.integers(0, (size - gone) / 0.8 - size + 1)) if (size - gone) / 0.8 >= size else 0
            other = np.unique(np.r_[one[gone:], rng.integers(0, 1 << 64, added, np.uint64)])
            if len(other) and similarity.linked(np.array([size - gone]), np.array([size]), len(other), 80)[0]:
                shared = set(similarity.part_keys(one, 80)) & set(similarity.part_keys(other, 80))
                assert shared
                # More than may still be left out, in one of the size classes.
                assert any(sum(key % 32 == kind for key in shared) > kind % 16 for kind in {key % 32 for key in shared})


def test_a_quoted_passage_does_not_join_documents(spark):
    # Made-up documents that all quote one passage; the last two are near each other.
    rng = random.Random(5)
    passage = [f"q{k}" for k in range(60)]
    texts = [" ".join([*(f"w{rng.randrange(10**9)}" for _ in range(140)), *passage]) for _ in range(200)]
    texts.append(texts[-1] + " end")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    parts = similarity.set_parts(documents, 80, 5)
    assert similarity.shared_parts(parts).count() > 100
    assert similarity.shared_parts(similarity.rare_parts(parts)).count() == 1
    found = by_id(similarity.near_duplicate_groups(documents, 80, 5))
    assert [i for i, r in found.items() if r["component_id"] != i] == [200]


def test_columns_named_like_the_keys_stay_as_they_are(spark):
    rows = [(1, "a b c d e f g", 900, "v1", 3), (2, "a b c d e f g", 901, "v2", 4), (3, "something else altogether", 902, "v3", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id int, version string, document int")
    kept = similarity.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_every_row_has_a_likelihood_in_any_number_of_languages(spark):
    rows = [(None, "aa bb", "l1"), (None, "cc", "l2"), (7, "aa", "l3"), (7, "aa", "l3"), (7, "bb bb", None)]
    rows += [(k, "aa bb cc dd", f"l{k}") for k in range(10, 20)]
    found = likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3),
                                       F.lit(True), topic="lang").collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"]) for r in found) == sorted(
        (i or 0, len(text.split()) + 1, len(text.split()) + 1) for i, text, _ in rows)
    assert len({r["score"] for r in found if r["n_tokens"] == 5}) == 1


def test_long_pieces_count():
    piece = b"abcdefghijklmnopqrstuvwxyz"
    score = likelihood.spelling_scorer({piece: np.log(0.5), **{bytes([c]): np.log(0.01) for c in piece}}, stop=0.5)
    assert score(piece) > np.log(0.2)


def test_fingerprints_survive_moved_text(rows):
    text = "\n".join(" ".join(f"w{(i * k) % 997}" for i in range(40)) for k in range(1, 60))
    tree = fingerprints.fingerprint(text)
    for edited in ("x" + text, text[:900] + text[905:], text + "more"):
        assert 0.9 < fingerprints.likeness(tree, fingerprints.fingerprint(edited)) < 1
    texts = sorted({t or "" for _, t, *_ in rows} | {"\n", "a\n", "\na", "ab", "a\nb"})
    assert len({fingerprints.fingerprint(t).partition(":")[0] for t in texts}) == len(texts)
    assert all("\n".join(map("".join, fingerprints.leaves_of(t))) == t for t in texts)
