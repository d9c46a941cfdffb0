"""The 44-column loan feature table.

Every loan is left-joined to its account and the account's district, then to
the account's transaction profile, standing orders, dispositions (each with its
client and card) and, depending on ``trans_join``, transactions:

* ``"amount"``  -- transactions whose amount equals the account id (the default;
  it matches an id against an amount, so most loans get no transaction rows);
* ``"account"`` -- every transaction of the account (the evident intent);
* ``"none"``    -- no transaction rows; ``amount`` and ``balance`` are 0.

A loan yields orders x (disposition, card) pairs x matched transactions rows,
an empty factor counting as one row of NULLs.

Plan shape, chosen for scale:

* all lookups that keep one row per loan (account, district, profile, match
  counts) come before the joins that multiply rows, and every child join uses
  the same key (the account id), so the growing side is hashed once;
* dispositions are joined to their clients and cards before they meet the loans;
* joins on the same key would share one partitioning, and adaptive execution then
  leaves a hot account whole; it is told to split it and shuffle again;
* the transaction join is split into an inner join for loans with at least one
  match and a pass-through for the rest. A left outer join cannot split a skewed
  right side, an inner join can, so AQE's skew-join handling spreads a hot
  amount (or a hot account) over many tasks instead of one. The per-loan rows
  both halves start from are checkpointed once, so ``trans`` is aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions import codes
from ledgerline.operators.joins import left_join_splittable
from ledgerline.operators.profile import (PROFILE_COLUMNS, account_transaction_profile,
                                          integral_amount_key, profile_aggregates)
from ledgerline.session import SPLIT_HOT_KEYS, materialize, scoped_conf
from ledgerline.sources.schemas import MONEY

TRANS_JOINS = ("amount", "account", "none")

# Optional column: tells apart all feature rows, even those with equal values.
ROW_KEY = "row_key"
# The source rows that make up a feature row; transactions also by their copy.
SOURCE_IDS = ["loan_id", "o_order_id", "r_disp_id", "k_card_id", "t_trans_id", "t_copy"]

DISTRICT_MEASURES = [
    "no_inhabitants", "no_municipalities_1", "no_municipalities_2", "no_municipalities_3",
    "no_municipalities_4", "no_cities", "ratio_urban_inhabitants", "avg_salary",
    "unemployment_rate_95", "unemployment_rate_96", "entrepreneurs_per_1000_inhabitants",
    "no_crimes_95", "no_crimes_96",
]

FEATURE_COLUMNS = [
    "account_id", "acc_create_date", "acc_statement_issue_frequency", "loan_date",
    "loan_amount", "loan_duration", "loan_payments", "loan_status", "district_name", "region",
    *DISTRICT_MEASURES, *PROFILE_COLUMNS, "amount", "balance", "order_bank_recipient",
    "order_acc_recipient", "order_amount", "order_k_symbol", "disp_type", "client_birthdate",
    "card_type",
]


def district_measures_clean(district: DataFrame) -> DataFrame:
    """The two measures held as text, as numbers ('?' gives 0.0, junk NULL)."""
    return district.select("district_id",
                           codes.clean_measure("unemployment_rate_95").alias("unemployment_rate_95"),
                           codes.clean_measure("no_crimes_95").alias("no_crimes_95"))


def statement_frequency_labels(account: DataFrame) -> DataFrame:
    return account.select("account_id", codes.statement_frequency_label("frequency")
                          .alias("acc_statement_issue_frequency"))


def order_purpose_labels(orderlist: DataFrame) -> DataFrame:
    return orderlist.select("order_id", codes.order_purpose_label("k_symbol")
                            .alias("order_k_symbol"))


def loan_default_label(loan: DataFrame) -> DataFrame:
    return loan.select("loan_id", "status", codes.default_label("status").alias("Defaulter"))


def _district_side(district: DataFrame) -> DataFrame:
    cleaned = {"unemployment_rate_95", "no_crimes_95"}
    return district.select(
        F.col("district_id").alias("d_district_id"), "district_name", "region",
        *[codes.clean_measure(c).alias(c) if c in cleaned else F.col(c)
          for c in DISTRICT_MEASURES])


def _matched_transactions(trans: DataFrame, trans_join: str, numbered: bool) -> DataFrame:
    """(key, amount, balance) rows that the transaction join attaches to an account.

    If ``numbered``, with their id and the number of each among its copies.
    """
    if trans_join == "amount":
        key = integral_amount_key("amount")
    elif trans_join == "account":
        key = F.col("account_id")
    else:
        raise ValueError(f"trans_join must be one of {TRANS_JOINS}, got {trans_join!r}")
    matched = trans.select(key.alias("t_key"), F.col("amount").alias("t_amount"), F.col("balance").alias("t_balance"),
                           F.col("trans_id").alias("t_trans_id")).where(F.col("t_key").isNotNull())
    if not numbered:
        return matched.drop("t_trans_id")
    # Repeated transactions are equal in every column, so their order does not matter.
    return matched.withColumn("t_copy", F.row_number().over(Window.partitionBy("t_trans_id").orderBy("t_key")))


PROFILE_WINDOWS = ("history", "before_grant")


def _loan_accounts(tables: dict[str, DataFrame], profile_window: str = "history") -> DataFrame:
    """One row per loan with its account, district and transaction profile."""
    loan = tables["loan"].select(
        "loan_id", F.col("account_id").alias("l_account_id"), F.col("date").alias("loan_date"),
        F.col("amount").alias("loan_amount"), F.col("duration").alias("loan_duration"),
        F.col("payments").alias("loan_payments"), F.col("status").alias("loan_status"))
    account = tables["account"].select(
        "account_id", F.col("date").alias("acc_create_date"),
        codes.statement_frequency_label("frequency").alias("acc_statement_issue_frequency"),
        F.col("district_id").alias("a_district_id"))
    located = (loan.join(account, loan.l_account_id == account.account_id, "left")
               .join(_district_side(tables["district"]),
                     F.col("a_district_id") == F.col("d_district_id"), "left"))
    if profile_window == "before_grant":
        earlier = _profile_before_grant(tables).withColumnRenamed("loan_id", "p_loan_id")
        return located.join(earlier, F.col("loan_id") == F.col("p_loan_id"), "left")
    if profile_window != "history":
        raise ValueError(f"profile_window must be one of {PROFILE_WINDOWS}")
    profile = account_transaction_profile(tables["trans"]).withColumnRenamed(
        "account_id", "p_account_id")
    return located.join(profile, F.col("account_id") == F.col("p_account_id"), "left")


def _dispositions(tables: dict[str, DataFrame]) -> DataFrame:
    """Each disposition with its client's birth number and its cards, keyed by account."""
    rel = tables["relationship"].select(F.col("account_id").alias("r_account_id"),
                                        F.col("disp_id").alias("r_disp_id"),
                                        F.col("client_id").alias("r_client_id"),
                                        F.col("type").alias("disp_type"))
    client = tables["client"].select(F.col("client_id").alias("c_client_id"),
                                     F.col("birth_number").alias("client_birthdate"))
    card = tables["card"].select(F.col("disp_id").alias("k_disp_id"), F.col("card_id").alias("k_card_id"),
                                 F.col("type").alias("k_type"))
    holders = rel.join(client, F.col("r_client_id") == F.col("c_client_id"), "left")
    return (left_join_splittable(holders, card, "r_disp_id", "k_disp_id", keys=rel)
            .select("r_account_id", "r_disp_id", "k_card_id", "disp_type", "client_birthdate", "k_type"))


def _orders(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["orderlist"].select(
        F.col("account_id").alias("o_account_id"), F.col("order_id").alias("o_order_id"),
        F.col("bank_to").alias("order_bank_recipient"),
        F.col("account_to").alias("order_acc_recipient"),
        F.col("amount").alias("order_amount"), F.col("k_symbol").alias("o_k_symbol"))


def _final_columns(df: DataFrame, amount, balance, keep_loan_id: bool, row_key: bool) -> DataFrame:
    cols = {
        "account_id": F.col("account_id"),
        "amount": amount.cast(MONEY),
        "balance": balance.cast(MONEY),
        "order_k_symbol": codes.order_purpose_label("o_k_symbol"),
        "card_type": codes.card_issued("k_type"),
    }
    selected = [cols.get(name, F.col(name)).alias(name) for name in FEATURE_COLUMNS]
    ids = [c for c in SOURCE_IDS if c in df.columns]
    # The lists of ids differ in length where no transaction is joined, and so do their hashes.
    key = F.xxhash64(F.lit(len(ids)), *[F.coalesce(c, F.lit(-1)) for c in ids]).alias(ROW_KEY)
    return df.select(*(["loan_id"] if keep_loan_id else []), *([key] if row_key else []), *selected)


def feature_schema(tables: dict[str, DataFrame]):
    """The loan feature table's schema (the same for every ``trans_join``), without
    running anything."""
    return loan_features(tables, trans_join="none", checkpoint=False).schema


def loan_features(tables: dict[str, DataFrame], trans_join: str = "amount",
                  keep_loan_id: bool = False, checkpoint: bool = True,
                  profile_window: str = "history", row_key: bool = False) -> DataFrame:
    """The loan feature table (44 columns, plus ``loan_id`` and ``row_key`` first if asked).

    ``row_key`` is a hash of the ids of the source rows: samplers can draw by it
    without comparing or sorting whole rows.

    ``profile_window="before_grant"`` takes the twelve profile columns only from
    transactions dated before the loan's grant date, so they cannot reveal the
    loan's outcome. Intermediate results that later steps read twice are
    checkpointed when this is called (``checkpoint=False`` keeps everything lazy).
    """
    if trans_join not in TRANS_JOINS:
        raise ValueError(f"trans_join must be one of {TRANS_JOINS}, got {trans_join!r}")
    keep = materialize if checkpoint else (lambda df: df)
    base = _loan_accounts(tables, profile_window)
    if trans_join != "none":
        matched = _matched_transactions(tables["trans"], trans_join, row_key)
        counts = matched.groupBy(F.col("t_key").alias("m_account_id")).agg(
            F.count(F.lit(1)).alias("n_matches"))
        base = base.join(counts, F.col("account_id") == F.col("m_account_id"), "left")
    # Every later join reads these per-loan rows twice (its matched and unmatched
    # halves), so they are computed once: one pass over trans for the profile.
    base = keep(base)
    # Orders and dispositions multiply rows; a hot account among them is split.
    with_orders = left_join_splittable(base, _orders(tables), "account_id", "o_account_id")
    chain = left_join_splittable(with_orders, _dispositions(tables), "account_id", "r_account_id",
                                 keys=base)
    with scoped_conf(chain.sparkSession, **SPLIT_HOT_KEYS):
        chain = keep(chain)
    if trans_join == "none":
        return _final_columns(chain, F.lit(0), F.lit(0), keep_loan_id, row_key)
    unmatched = _final_columns(chain.where(F.col("n_matches").isNull()), F.lit(0), F.lit(0),
                               keep_loan_id, row_key)
    with_rows = (chain.where(F.col("n_matches").isNotNull())
                 .join(matched, F.col("account_id") == F.col("t_key"), "inner"))
    matched_rows = _final_columns(with_rows, F.col("t_amount"), F.col("t_balance"), keep_loan_id, row_key)
    return unmatched.unionByName(matched_rows)


def loan_row_multiplicity(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loan, the three factors whose product is its number of feature rows.

    Computed from per-account counts, so it never materialises the product.
    """
    account = tables["account"].select("account_id").distinct()
    orders = tables["orderlist"].groupBy("account_id").agg(F.count(F.lit(1)).alias("orders"))
    cards_per_disp = tables["card"].groupBy("disp_id").agg(F.count(F.lit(1)).alias("n_cards"))
    disp_cards = (tables["relationship"].select("account_id", "disp_id")
                  .join(cards_per_disp, "disp_id", "left")
                  .groupBy("account_id")
                  .agg(F.sum(F.greatest(F.coalesce("n_cards", F.lit(0)), F.lit(1)))
                       .cast("bigint").alias("disp_cards")))
    matches = (tables["trans"].select(integral_amount_key("amount").alias("account_id"))
               .where(F.col("account_id").isNotNull())
               .groupBy("account_id").agg(F.count(F.lit(1)).alias("amount_matches")))
    per_account = (account.join(orders, "account_id", "left")
                   .join(disp_cards, "account_id", "left")
                   .join(matches, "account_id", "left")
                   .select("account_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                           for c in ("orders", "disp_cards", "amount_matches")]))
    out = (tables["loan"].select("loan_id", "account_id")
           .join(per_account, "account_id", "left")
           .select("loan_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("orders", "disp_cards", "amount_matches")]))
    one = F.lit(1).cast("bigint")
    return out.withColumn("rows", F.greatest("orders", one) * F.greatest("disp_cards", one)
                          * F.greatest("amount_matches", one))


def label_class_balance(tables: dict[str, DataFrame]) -> DataFrame:
    """Feature rows per default label, from the per-loan row counts (no product built)."""
    per_loan = loan_row_multiplicity(tables).join(
        tables["loan"].select("loan_id", codes.default_label("status").alias("Defaulter")),
        "loan_id", "inner")
    counts = per_loan.groupBy("Defaulter").agg(F.sum("rows").cast("bigint").alias("rows"))
    # ``counts`` holds one row per label value (at most three), so a window over
    # all of it is a tiny single-task step.
    labelled = F.sum(F.when(F.col("Defaulter").isNotNull(), F.col("rows"))).over(
        Window.partitionBy())
    return counts.select("Defaulter", "rows",
                         F.when(F.col("Defaulter").isNotNull(),
                                F.col("rows") / labelled).cast("double").alias("share"))


def _profile_before_grant(tables: dict[str, DataFrame]) -> DataFrame:
    """(loan_id, profile columns) of loans with transactions before their grant date."""
    loans = tables["loan"].select("loan_id", F.col("account_id").alias("l_account_id"),
                                  F.col("date").alias("grant_date"))
    known = tables["account"].select(F.col("account_id").alias("k_account_id")).distinct()
    trans = tables["trans"].select("account_id", "date", "type", "operation", "amount",
                                   "balance", "bank")
    return (loans.join(known, F.col("l_account_id") == F.col("k_account_id"), "inner")
            .join(trans, (F.col("l_account_id") == F.col("account_id"))
                  & (F.col("date") < F.col("grant_date")), "inner")
            .groupBy("loan_id").agg(*profile_aggregates()))


def loan_profile_before_grant(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loan, its account's transaction profile over transactions dated strictly
    before the loan's grant date, so the profile cannot reveal the loan's outcome.

    One row per loan row; a loan without earlier transactions (or without an
    account) has ``num_trans`` 0 and NULL for the other profile columns. Dates are
    packed YYMMDD numbers of one century, so they compare as numbers.

    Transactions meet loans on the account id in an inner join (AQE can split a
    hot account's side), then partial aggregation per loan reduces them.
    """
    earlier = _profile_before_grant(tables)
    out = tables["loan"].select("loan_id", "account_id").join(earlier, "loan_id", "left")
    return out.select("loan_id", "account_id",
                      F.coalesce("num_trans", F.lit(0)).cast("bigint").alias("num_trans"),
                      *[c for c in PROFILE_COLUMNS if c != "num_trans"])
