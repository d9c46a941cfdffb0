"""Repeatable random splits and exact-size class rebalancing.

Randomness comes from the data, not from task order: every draw is a seeded
64-bit hash turned into a uniform number in [0, 1). The same seed and the same
input multiset therefore give the same result however the data is partitioned.

Rows may carry a key of their own (``source_key``), as loan feature rows do: it is
hashed, and nothing else needs to be compared, sorted or counted. Without one,
identical rows are interchangeable. Copies are first pre-aggregated into (content, count) with partial aggregation, so a hot group
of copies costs one row per map task. :func:`occurrences` then gives each copy
an index 0..count-1, expanding hot groups in bounded chunks spread over many
tasks. A copy's random number is a hash of (seed, content, index).

Exact class sizes use hash buckets: counts per bucket of the uniform number (a
table whose size is fixed by the bucket count, not by the data) go to the
driver, which finds the bucket holding the cut; only that bucket is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.session import materialize

LABEL = "Defaulter"

# Copies of one row are materialised in chunks of at most this many rows.
EXPANSION_CHUNK = 50_000
# Aim for about this many rows per uniform-number bucket when ranking.
ROWS_PER_BUCKET = 20_000
MAX_BUCKETS = 1 << 20

_H1, _H2, _N, _OCC, _U, _KEY = "__h1", "__h2", "__n", "__occ", "__u", "__key"


def uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) determined by (seed, salt, cols)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def content_hashes(cols: list[str]) -> dict[str, Column]:
    """Two independent 64-bit hashes of a row's content (collisions ~2^-128)."""
    return {_H1: F.xxhash64(*cols), _H2: F.xxhash64(F.lit("second"), *cols)}


def expand_counts(df: DataFrame, count_col: str, index_col: str,
                  chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times with ``index_col`` = 0..count-1.

    Rows with at most ``chunk`` copies expand where they are. Larger counts are
    cut into chunks that are redistributed before expanding, so one row with a
    huge count is spread over many tasks.
    """
    n = F.col(count_col)
    small = df.where(n <= chunk).withColumn(
        index_col, F.explode(F.sequence(F.lit(0).cast("bigint"), n.cast("bigint") - 1)))
    chunked = df.where(n > chunk).withColumn("__chunk", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))))
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    start = F.col("__chunk") * chunk
    stop = F.least(n, start + chunk) - 1
    large = (spread.withColumn(index_col, F.explode(F.sequence(start, stop)))
             .drop("__chunk"))
    return small.unionByName(large)


def occurrences(rows: DataFrame, cols: list[str]) -> DataFrame:
    """The rows of ``rows`` (over ``cols``) with content hashes and a copy index.

    Output multiset equals the input's; copies of one content get indices
    0..count-1 in an order that does not depend on partitioning.
    """
    hashes = content_hashes(cols)
    counted = (rows.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(_N))
               .withColumns(hashes))
    return expand_counts(counted, _N, _OCC).drop(_N)


def identified(rows: DataFrame, cols: list[str], source_key: str | None) -> tuple[DataFrame, list[str]]:
    """The rows with columns that tell them apart, and the names of these."""
    if source_key:
        return rows.select(*cols, F.col(source_key).alias(_KEY)), [_KEY]
    return occurrences(rows, cols), [_H1, _H2, _OCC]


def _columns(rows: DataFrame, cols: list[str] | None, source_key: str | None) -> list[str]:
    return cols or [c for c in rows.columns if c != source_key]


def class_sizes(rows: DataFrame, label: str = LABEL) -> dict[float, int]:
    """Row count per label value (one number per class) on the driver."""
    return {r[0]: r[1] for r in rows.groupBy(label).agg(F.count(F.lit(1))).collect()}


def minority_majority(rows: DataFrame, label: str = LABEL):
    """(minority label, n_min, majority label, n_max); fails unless both classes exist."""
    sizes = {k: v for k, v in class_sizes(rows, label).items() if k is not None}
    if len(sizes) != 2:
        raise ValueError(f"expected two label classes, found {sorted(sizes)}")
    (lo, n_lo), (hi, n_hi) = sorted(sizes.items(), key=lambda kv: (kv[1], kv[0]))
    return lo, n_lo, hi, n_hi


def _bucket_count(n: int) -> int:
    return int(min(MAX_BUCKETS, max(1, n // ROWS_PER_BUCKET)))


def ranked(rows: DataFrame, u_col: str, tie_cols: list[str], n: int,
           rank_col: str = "__rank") -> DataFrame:
    """Number rows 0..n-1 by ascending ``u_col`` (ties by ``tie_cols``).

    Rows are bucketed by their uniform number; per-bucket counts (at most
    ``MAX_BUCKETS`` numbers) give each bucket its offset, and rows are numbered
    within their bucket only.
    """
    buckets = _bucket_count(n)
    b = F.least(F.floor(F.col(u_col) * buckets), F.lit(buckets - 1)).cast("int")
    tagged = rows.withColumn("__bucket", b)
    counts = sorted(tuple(r) for r in tagged.groupBy("__bucket").count().collect())
    offsets, total = [], 0
    for bucket, cnt in counts:
        offsets.append((bucket, total))
        total += cnt
    spark = rows.sparkSession
    offset_df = spark.createDataFrame(offsets, "__bucket int, __offset long")
    within = Window.partitionBy("__bucket").orderBy(u_col, *tie_cols)
    # offset_df has one row per non-empty bucket, at most MAX_BUCKETS rows.
    return (tagged.join(F.broadcast(offset_df), "__bucket")
            .withColumn(rank_col, F.col("__offset") + F.row_number().over(within) - 1)
            .drop("__bucket", "__offset"))


def smallest(rows: DataFrame, u_col: str, tie_cols: list[str], n_rows: int, keep: int,
             ) -> DataFrame:
    """The ``keep`` rows with the smallest ``u_col`` (exactly; ties by ``tie_cols``)."""
    buckets = _bucket_count(n_rows)
    b = F.least(F.floor(F.col(u_col) * buckets), F.lit(buckets - 1)).cast("int")
    tagged = rows.withColumn("__bucket", b)
    counts = sorted(tuple(r) for r in tagged.groupBy("__bucket").count().collect())
    below, cut_bucket, need = 0, None, 0
    for bucket, cnt in counts:
        if below + cnt >= keep:
            cut_bucket, need = bucket, keep - below
            break
        below += cnt
    if cut_bucket is None:
        return rows
    whole = tagged.where(F.col("__bucket") < cut_bucket)
    within = Window.partitionBy("__bucket").orderBy(u_col, *tie_cols)
    part = (tagged.where(F.col("__bucket") == cut_bucket)
            .withColumn("__r", F.row_number().over(within))
            .where(F.col("__r") <= need).drop("__r"))
    return whole.unionByName(part).drop("__bucket")


# --- splits ------------------------------------------------------------------------

def train_test_split(rows: DataFrame, seed: int = 1, test_fraction: float = 0.3,
                     cols: list[str] | None = None, split_col: str = "split",
                     key_col: str | None = None, source_key: str | None = None) -> DataFrame:
    """Every row once, with ``split`` 'train' or 'test'; each copy goes to test
    independently with probability ``test_fraction``. With ``key_col``, each row
    also gets a 64-bit key from its content and copy index, stable under any
    later transformation of the row."""
    cols = _columns(rows, cols, source_key)
    occ, ids = identified(rows, cols, source_key)
    u = uniform(seed, "split", *ids)
    extra = [F.xxhash64(*ids).alias(key_col)] if key_col else []
    return occ.select(*cols, F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train"))
                      .alias(split_col), *extra)


def split_by_key(rows: DataFrame, key: str, seed: int = 1, test_fraction: float = 0.3,
                 split_col: str = "split") -> DataFrame:
    """Side decided by the seed and the row's key alone, so a key never straddles."""
    u = uniform(seed, "group-split", F.col(key))
    return rows.withColumn(split_col, F.when(u < test_fraction, F.lit("test"))
                           .otherwise(F.lit("train")))


# --- rebalancing -------------------------------------------------------------------

def undersample(rows: DataFrame, seed: int = 42, label: str = LABEL,
                cols: list[str] | None = None, source_key: str | None = None) -> DataFrame:
    """Every minority row plus exactly n_min majority rows drawn without replacement."""
    cols = _columns(rows, cols, source_key)
    lo, n_lo, hi, n_hi = minority_majority(rows, label)
    if n_lo == n_hi:
        return rows.select(*cols)
    minority = rows.where(F.col(label) == lo).select(*cols)
    # Read twice (bucket counts, then the selection): computed once.
    majority, ids = identified(rows.where(F.col(label) == hi), cols, source_key)
    majority = materialize(majority.withColumn(_U, uniform(seed, "undersample", *ids)))
    kept = smallest(majority, _U, ids, n_hi, n_lo).select(*cols)
    return minority.unionByName(kept)


def _draw_counts(spark, draws: int, population: int, seed: int, salt: str) -> DataFrame:
    """How many of ``draws`` uniform draws with replacement hit each rank 0..population-1."""
    pick = F.floor(uniform(seed, salt, F.col("id")) * population).cast("bigint")
    return (spark.range(draws).select(pick.alias("__rank"))
            .groupBy("__rank").agg(F.count(F.lit(1)).alias("__copies")))


def oversample(rows: DataFrame, seed: int = 42, label: str = LABEL,
               cols: list[str] | None = None, added_col: str = "added", source_key: str | None = None) -> DataFrame:
    """Every row (``added`` false) plus n_max - n_min copies of minority rows drawn
    uniformly with replacement (``added`` true)."""
    cols = _columns(rows, cols, source_key)
    lo, n_lo, hi, n_hi = minority_majority(rows, label)
    original = rows.select(*cols, F.lit(False).alias(added_col))
    if n_lo == n_hi:
        return original
    minority, ids = identified(rows.where(F.col(label) == lo), cols, source_key)
    minority = materialize(minority.withColumn(_U, uniform(seed, "oversample-rank", *ids)))
    numbered = ranked(minority, _U, ids, n_lo)
    copies = _draw_counts(rows.sparkSession, n_hi - n_lo, n_lo, seed, "oversample-draw")
    picked = numbered.join(copies, "__rank", "inner")
    added = expand_counts(picked.select(*cols, "__copies"), "__copies", "__copy")
    return original.unionByName(added.select(*cols, F.lit(True).alias(added_col)))
