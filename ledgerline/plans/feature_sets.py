"""From loan features to model-ready datasets.

``prepare`` labels the loan feature rows, drops unlabelled ones, assigns column
roles and fits the one-hot vocabulary. ``assembled`` packs each row into an
ARRAY<DOUBLE> feature vector beside its label; ``encoded`` produces the wide
0/1 table the feature files hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.operators import encoding
from ledgerline.operators.encoding import LABEL, ColumnRoles, Level
from ledgerline.plans.loan_features import feature_schema, loan_features


@dataclass
class PreparedFeatures:
    rows: DataFrame              # labelled loan feature rows (Defaulter not NULL)
    roles: ColumnRoles
    vocabulary: DataFrame        # fitted levels, lazily
    _levels: list[Level] | None = None

    @property
    def levels(self) -> list[Level]:
        if self._levels is None:
            self._levels = encoding.collect_vocabulary(self.vocabulary)
        return self._levels

    def assembled(self, keep: list[str] | None = None) -> DataFrame:
        return encoding.assemble(self.rows, self.roles.numeric, self.levels, keep=keep)

    def encoded(self, keep: list[str] | None = None) -> DataFrame:
        return encoding.one_hot_encode(self.rows, self.roles.numeric, self.levels, keep=keep)

    @property
    def feature_names(self) -> list[str]:
        return [*self.roles.numeric, *[lv.dummy for lv in self.levels]]


def labelled_loan_features(tables: dict[str, DataFrame], trans_join: str = "amount",
                           keep_loan_id: bool = False, row_key: bool = False) -> DataFrame:
    features = loan_features(tables, trans_join=trans_join, keep_loan_id=keep_loan_id, row_key=row_key)
    return encoding.labelled(features, codes.default_label("loan_status"))


def prepare(tables: dict[str, DataFrame], trans_join: str = "amount",
            keep_loan_id: bool = False, rows: DataFrame | None = None, row_key: bool = False) -> PreparedFeatures:
    """Label, assign roles and fit the vocabulary (on ``rows`` if given)."""
    labelled_rows = rows if rows is not None else labelled_loan_features(
        tables, trans_join, keep_loan_id, row_key)
    schema = feature_schema(tables)
    roles = encoding.column_roles(schema)
    vocab = encoding.fit_vocabulary(labelled_rows, roles.categorical)
    return PreparedFeatures(labelled_rows, roles, vocab)


def with_fixed_vocabulary(prepared: PreparedFeatures, rows: DataFrame) -> PreparedFeatures:
    """The same roles and levels applied to other rows (levels unseen there give zeros)."""
    return PreparedFeatures(rows, prepared.roles, prepared.vocabulary, prepared.levels)
