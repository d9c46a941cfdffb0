"""Column roles, one-hot vocabulary, one-hot encoding and feature vectors.

The vocabulary is fitted with one grouped count over the categorical columns,
stacked into (column, value) pairs; partial aggregation keeps a hot level cheap.
Only the vocabulary (one row per level, bounded by the number of distinct
category values, not by the number of rows) reaches the driver, where it
becomes the column list of a single ``select``: no per-level pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

LABEL = "Defaulter"
KEY = "account_id"

# Names dropped from the model columns besides those containing "date".
DROPPED_NAMES = ("loan_status",)



@dataclass(frozen=True)
class ColumnRoles:
    key: str
    dropped: list[str]
    categorical: list[str]
    numeric: list[str]
    label: str


def column_roles(schema: T.StructType, label: str = LABEL, key: str = KEY) -> ColumnRoles:
    """Roles by the naming rule: text, or a name with 'date' or 'id', is categorical;
    of those, ``loan_status`` and names with 'date' are dropped and the key is set aside."""
    dropped, categorical, numeric = [], [], []
    for field in schema.fields:
        name = field.name
        if name == label:
            continue
        is_categorical = (isinstance(field.dataType, T.StringType)
                          or "date" in name or "id" in name)
        if not is_categorical:
            numeric.append(name)
        elif name == key:
            continue
        elif name in DROPPED_NAMES or "date" in name:
            dropped.append(name)
        else:
            categorical.append(name)
    return ColumnRoles(key, dropped, categorical, numeric, label)


def column_roles_frame(spark, schema: T.StructType, label: str = LABEL,
                       key: str = KEY) -> DataFrame:
    """One row per column (plus the label) with its role and 1-based position."""
    roles = column_roles(schema, label, key)
    role_of = {key: "key", **{c: "dropped" for c in roles.dropped},
               **{c: "categorical" for c in roles.categorical},
               **{c: "numeric" for c in roles.numeric}}
    rows = [(f.name, role_of[f.name], i + 1) for i, f in enumerate(schema.fields)]
    rows.append((label, "label", len(schema.fields) + 1))
    return spark.createDataFrame(rows, "column_name string, role string, position int")


def dummy_name(column: str, value: str) -> str:
    """Dummy column name: column, '_' and value, with spaces and dots removed."""
    return f"{column}_{value}".replace(" ", "").replace(".", "")


def fit_vocabulary(rows: DataFrame, categorical: list[str]) -> DataFrame:
    """Every non-null level of each categorical column, with its dummy name,
    1-based position (columns in the given order, values in code-point order)
    and the number of rows holding it. Fails when two levels share a dummy name."""
    order = {c: i for i, c in enumerate(categorical)}
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(order[c]).alias("col_index"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("value"))
        for c in categorical])).alias("level")).select("level.*")
    counts = (stacked.where(F.col("value").isNotNull())
              .groupBy("col_index", "column_name", "value")
              .agg(F.count(F.lit(1)).alias("rows")))
    dummy = F.regexp_replace(F.concat(F.col("column_name"), F.lit("_"), F.col("value")),
                             "[ .]", "")
    # The vocabulary has one row per level, so ordering it in one window is cheap.
    numbered = counts.select(
        "column_name", "value", dummy.alias("dummy"),
        F.row_number().over(Window.orderBy("col_index", "value")).cast("int").alias("position"),
        "rows")
    clashes = F.count(F.lit(1)).over(Window.partitionBy("dummy"))
    return numbered.select(
        "column_name", "value",
        F.when(clashes > 1, F.raise_error(F.concat(F.lit("one-hot dummy name clash: "),
                                                    F.col("dummy"))))
        .otherwise(F.col("dummy")).alias("dummy"),
        "position", "rows")


@dataclass(frozen=True)
class Level:
    column: str
    value: str
    dummy: str


def collect_vocabulary(vocabulary: DataFrame) -> list[Level]:
    """Bring the fitted vocabulary (metadata, one row per level) to the driver.

    Column names are compared ignoring case, so of levels that differ only in their
    letters' case ('OWNER', 'owner') all but the first get their position appended.
    """
    levels, taken = [], set()
    for r in vocabulary.orderBy("position").collect():
        name = r.dummy if r.dummy.lower() not in taken else f"{r.dummy}_{r.position}"
        if name.lower() in taken:
            raise ValueError(f"one-hot column name clash: {name}")
        taken.add(name.lower())
        levels.append(Level(r.column_name, r.value, name))
    return levels


def labelled(features: DataFrame, label_expr, label: str = LABEL) -> DataFrame:
    """Feature rows with a known label only."""
    return features.withColumn(label, label_expr).where(F.col(label).isNotNull())


def _numeric_values(numeric: list[str]):
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric]


def _level_columns(levels: list[Level]) -> dict[str, list[str]]:
    """The values of each categorical column, in the order of their levels."""
    values: dict[str, list[str]] = {}
    for lv in levels:
        values.setdefault(lv.column, []).append(lv.value)
    return values


def _with_level_numbers(rows: DataFrame, levels: list[Level]) -> DataFrame:
    """``rows`` with the number of each categorical value among its column's levels.

    One hash lookup for each column, so no text is compared with every level.
    """
    values = _level_columns(levels)
    if not values:
        return rows
    texts = rows.withColumns({f"__text_{c}": F.col(c).cast("string") for c in values})
    return StringIndexerModel.from_arrays_of_labels(
        list(values.values()), inputCols=[f"__text_{c}" for c in values],
        outputCols=[f"__level_{c}" for c in values], handleInvalid="keep").transform(texts)


def _indicators(levels: list[Level]):
    """0/1 for each level, over the columns of ``_with_level_numbers``.

    The levels of a column stand together, as in the vocabulary.
    """
    return [F.when(F.col(f"__level_{column}") == number, F.lit(1.0)).otherwise(F.lit(0.0))
            for column, values in _level_columns(levels).items() for number in range(len(values))]


def one_hot_encode(rows: DataFrame, numeric: list[str], levels: list[Level],
                   label: str = LABEL, keep: list[str] | None = None) -> DataFrame:
    """Numeric columns (NULL as 0), the label, then one 0/1 column per level."""
    names = [name.lower() for name in (*numeric, label, *[lv.dummy for lv in levels])]
    if len(set(names)) != len(names):
        raise ValueError("encoded column names clash")
    dummies = [ind.cast("int").alias(lv.dummy) for ind, lv in zip(_indicators(levels), levels)]
    return _with_level_numbers(rows, levels).select(
        *(keep or []), *[v.alias(c) for v, c in zip(_numeric_values(numeric), numeric)],
        F.col(label).cast("double").alias(label), *dummies)


def assemble(rows: DataFrame, numeric: list[str], levels: list[Level], label: str = LABEL,
             output: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Pack numerics (NULL as 0.0) and level indicators into one ARRAY<DOUBLE>."""
    vector = F.array(*_numeric_values(numeric), *_indicators(levels))
    return _with_level_numbers(rows, levels).select(
        *(keep or []), vector.alias(output), F.col(label).cast("double").alias(label))


def assemble_columns(rows: DataFrame, columns: list[str], label: str = LABEL,
                     output: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Pack already-numeric columns, in the given order, into one ARRAY<DOUBLE>."""
    vector = F.array(*[F.col(c).cast("double") for c in columns])
    return rows.select(*(keep or []), vector.alias(output),
                       F.col(label).cast("double").alias(label))
