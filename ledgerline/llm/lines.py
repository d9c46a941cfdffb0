"""Remove repeated lines across a corpus, also those with one word edited.

A line goes if an equal line, or one that differs by a single word replaced, added
or left out, comes earlier: in a document of smaller id, or further up. Lines of
fewer than five words go only for equal ones, so that four fifths at least of a
line's words are always the same; blank lines stay.

Near matches come from a deletion-neighbourhood join: lines emit their variants with
one word left out as hashed keys, and equal keys meet. A line can only have a near
match if half of it, the words before or after its middle, is in another line too;
only such lines emit variants. Keys keep their earliest line instead of pairs, so a
template with millions of fillings costs one row for each. Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

LEAST_WORDS = 5
BROADCAST_ROWS = 500_000   # of an id and the numbers of a document's lines
NO_ID = -(1 << 63)         # a document without an id comes first


def _half_keys(words: Column) -> Column:
    """Hashes of the words before and after the middle, as they are and for a line one word shorter."""
    n = F.size(words)
    keys = []
    for size in (n, n - 1):
        half = F.floor(size / 2).cast("int")
        keys += [F.xxhash64(size, F.lit("before"), F.slice(words, 1, half)),
                 F.xxhash64(size, F.lit("after"), F.slice(words, n - (size - half) + 1, size - half))]
    return F.array(*keys)


def _variants(words: Column, replaced: list[Column], whole: Column, shorter: list[Column]) -> Column:
    """Keys of a line, with the kind of match each stands for.

    Lines with equal ``replaced`` keys differ in one word, at the same place. A
    ``whole`` key equal to another line's ``shorter`` key means that the other line
    has one word more. The flags say which are needed, and on which side of the
    middle: ``replaced`` and ``shorter`` each for an edit after it and before it.

    A line's hash is the exclusive or of its words' hashes with their places, so
    taking a word out of it takes one step whatever the line's length.
    """
    n = F.size(words)
    key = lambda kind, *values: F.struct(F.lit(kind).alias("kind"), F.xxhash64(*values).alias("key"))
    xor = lambda x, y: x.bitwiseXOR(y)
    placed = F.transform(words, lambda w, i: F.xxhash64(w, i))
    moved = F.transform(words, lambda w, i: F.xxhash64(w, i - 1))   # as if a word before were gone
    total = F.aggregate(placed, F.lit(0).cast("long"), xor)
    side = lambda i, flags, size: (flags[0] & (i >= F.floor(size / 2))) | (flags[1] & (i < F.floor(size / 2)))
    one_replaced = F.filter(F.transform(placed, lambda x, i: F.when(side(i, replaced, n), key("replaced", n, i, xor(total, x)))),
                            lambda v: v.isNotNull())
    # Without the first word; each next one puts the word before back and takes its own out.
    first = F.aggregate(F.slice(moved, 2, n), F.lit(0).cast("long"), xor)
    steps = F.zip_with(F.slice(placed, 1, n - 1), F.slice(moved, 2, n), xor)
    without = F.aggregate(steps, F.array(first), lambda done, x: F.concat(done, F.array(xor(F.element_at(done, -1), x))))
    one_gone = F.filter(F.transform(without, lambda x, i: F.when(side(i, shorter, n - 1), key("shorter", n - 1, x))),
                        lambda v: v.isNotNull())
    none = F.filter(F.array(key("whole", n, total)), lambda v: F.lit(False))
    return F.concat(F.when(replaced[0] | replaced[1], one_replaced).otherwise(none),
                    F.when(whole, F.array(key("whole", n, total))).otherwise(none),
                    F.when(shorter[0] | shorter[1], one_gone).otherwise(none))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one word replaced, added or left out."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = lambda words, skipped: F.slice(words, differs + skipped, F.size(words) + 1)
    more = F.size(a) - F.size(b)
    return (differs == 0) | ((more == 0) & (rest(a, 1) == rest(b, 1))) | (
        (more == 1) & (rest(a, 1) == rest(b, 0))) | ((more == -1) & (rest(a, 0) == rest(b, 1)))


def _identified(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("version"), "text",
                            F.struct([c for c in documents.columns if c != "text"]).alias("row"))


def find_repeated_lines(documents: DataFrame) -> DataFrame:
    """id, version and the numbers, from 0, of the repeated lines of each document that has any."""
    split = F.split("text", "\n")
    lines = documents.select("id", "version", F.posexplode(split).alias("line", "content"))
    words = F.split(F.trim("content"), " ")
    lines = materialize(lines.where(F.trim("content") != "").withColumn("words", words).select(
        "id", "version", "line", F.xxhash64(F.trim("content")).alias("hash"),
        F.when(F.size("words") >= LEAST_WORDS, _half_keys(F.col("words"))).alias("halves")))
    firsts = materialize(lines.groupBy("hash").agg(F.min(F.struct("id", "line", "version")).alias("first")))

    # Places 0 and 1 are a line's own halves; 2 and 3 those it has if it is one word longer than its match.
    halves = lines.where("halves IS NOT NULL").select("hash", F.posexplode("halves").alias("place", "half"))
    own = F.when(F.col("place") < 2, F.col("hash"))
    shared = halves.groupBy("half").agg(F.min(own).alias("a"), F.max(own).alias("b"), F.max("place").alias("last")).where(
        "a < b OR (a IS NOT NULL AND last > 1)")
    flag = lambda *places, also: F.max(F.col("place").isin(*places) & F.expr(also))
    alike = halves.join(shared, "half").groupBy("hash").agg(F.struct(
        flag(0, also="a < b").alias("replaced_after"), flag(1, also="a < b").alias("replaced_before"),
        flag(0, 1, also="last > 1").alias("whole"), flag(2, also="true").alias("shorter_after"),
        flag(3, also="true").alias("shorter_before")).alias("flags"))
    # Where to find the text of lines that may have a near match.
    wanted = materialize(firsts.join(alike, "hash").groupBy("first.id", "first.version")
                         .agg(F.collect_list(F.struct("first.line", "hash", "flags")).alias("wanted")))
    small = wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0
    candidates = materialize(
        documents.join(F.broadcast(wanted) if small <= BROADCAST_ROWS else wanted, ["id", "version"])
        .select("id", F.explode("wanted").alias("w"), split.alias("lines"))
        .select("w.hash", "w.flags", F.struct("id", "w.line", "w.hash").alias("at"),
                F.split(F.trim(F.col("lines")[F.col("w.line")]), " ").alias("words")).dropDuplicates(["hash"]))

    flags = [F.col(f"flags.{name}") for name in ("replaced_after", "replaced_before", "whole", "shorter_after", "shorter_before")]
    keys = materialize(candidates.select("at", F.explode(
        _variants(F.col("words"), flags[:2], flags[2], flags[3:])).alias("v")).select("at", "v.kind", "v.key"))
    first_of = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("at"))).alias(f"first_{kind}")
    meetings = keys.groupBy("key").agg(first_of("whole"), first_of("shorter"), first_of("replaced"),
                                       F.min("at.hash").alias("a"), F.max("at.hash").alias("b")).where("a < b")
    earlier = F.when(F.col("kind") == "whole", F.col("first_shorter")).when(
        F.col("kind") == "shorter", F.col("first_whole")).otherwise(F.col("first_replaced"))
    matches = keys.join(meetings, "key").select("at", earlier.alias("earlier")).where("earlier < at").distinct()
    text = candidates.select("hash", "words")
    near = (matches.select("at.hash", F.col("earlier.hash").alias("other"))
            .join(text, "hash").join(text.toDF("other", "other_words"), "other")
            .where(within_one_edit(F.col("words"), F.col("other_words"))).select("hash").distinct()
            .withColumn("near", F.lit(True)))

    kept = lines.join(firsts.join(near, "hash", "left"), "hash").select(
        "id", "version", "line", (F.col("near").isNull() & (F.struct("id", "line", "version") == F.col("first"))).alias("kept"))
    return kept.where(~F.col("kept")).groupBy("id", "version").agg(F.array_sort(F.collect_set("line")).alias("gone"))


def _without_lines(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, with their text without repeated lines and how many lines there were and went."""
    documents = _identified(documents)
    documents = documents.join(find_repeated_lines(documents), ["id", "version"], "left")
    split = F.split("text", "\n")
    # Runs between removed lines, so that the work grows with the lines and not with their square.
    edges = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size(split)))
    runs = F.transform(F.sequence(F.lit(0), F.size("gone")), lambda k: F.slice(
        F.col("lines"), F.col("edges")[k] + 2, F.col("edges")[k + 1] - F.col("edges")[k] - 1))
    return documents.withColumns({"lines": split, "edges": edges}).select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n")).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_removed"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id, text without repeated lines, n_lines and n_removed of every document.

    A null text has no lines and stays null. Rows that repeat an id and its text are
    the same document: each of them loses the same lines.
    """
    return _without_lines(documents.select("doc_id", "text")).select("row.doc_id", "text", "n_lines", "n_removed")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with shorter texts; those that lost all they had are left out.

    Other columns stay as they are, but for ``n_chars``, which follows the text.
    """
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return _without_lines(documents).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(
        [changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in documents.columns])
