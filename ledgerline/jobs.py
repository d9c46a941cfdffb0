"""Runnable jobs: each takes a session and the folder holding the bank tables.

Every function reads the Parquet tables it needs from ``tables_dir`` and returns a
DataFrame. Reports and transformations stay lazy; jobs that fit models, write
files or checkpoint an intermediate result run those steps when called and
return a DataFrame over what they wrote. These are the entry points a scheduler
or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import codes
from ledgerline.operators import encoding, models, reports, sampling, scaling, smote, statements
from ledgerline.operators import profile as prof
from ledgerline.plans import experiment, loan_scoring, quarantine, refresh, tuning
from ledgerline.plans import feature_sets as fs
from ledgerline.plans import loan_features as lf
from ledgerline.session import materialize, run_dir, shared_dir
from ledgerline.sources import csv_io, jdbc, schemas, table_io
from ledgerline.sources.schemas import BANK_TABLES
from ledgerline.sources.tables import read_table, read_tables, table_path
from ledgerline.streaming import transactions as stream_tx

AS_OF_YEAR = reports.DEFAULT_AS_OF_YEAR


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, *(names or BANK_TABLES))


# --- reports -----------------------------------------------------------------------

def top_district_by_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district name with the most distinct clients living in it (ties: first name)."""
    t = _tables(spark, tables_dir, "client", "district")
    return reports.top_district_by_clients(t["client"], t["district"])


def approx_top_district_by_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As top_district_by_clients, counting clients with a HyperLogLog sketch."""
    t = _tables(spark, tables_dir, "client", "district")
    return reports.approx_top_district_by_clients(t["client"], t["district"])


def clients_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client rows per gender decoded from the birth number."""
    return reports.clients_by_gender(read_table(spark, tables_dir, "client"))


def client_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's birth year (text) and age in whole years at the as-of year."""
    return reports.client_age(read_table(spark, tables_dir, "client"), AS_OF_YEAR)


def client_birth_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's six-digit birth number, gender, birth year, age and age band."""
    return reports.client_birth_decode(read_table(spark, tables_dir, "client"), AS_OF_YEAR)


def card_holder_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card with its holder's gender, age band, home district and region."""
    t = _tables(spark, tables_dir, "card", "relationship", "client", "district")
    return reports.card_holder_profile(t["card"], t["relationship"], t["client"],
                                       t["district"], AS_OF_YEAR)


def cards_by_gender_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards per holder gender and card type, ordered by type then gender."""
    return reports.cards_by_gender_type(card_holder_profile(spark, tables_dir))


def cards_by_age_group_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards per holder age band and card type, ordered by both."""
    return reports.cards_by_age_group_type(card_holder_profile(spark, tables_dir))


def cards_by_region_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards per holder's home region and card type, by type then count descending."""
    return reports.cards_by_region_type(card_holder_profile(spark, tables_dir))


def card_issuance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards issued per holder's district name, issue year and card type."""
    return reports.card_issuance_trend(card_holder_profile(spark, tables_dir))


def card_issuance_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards issued per region and year, with each region's running total."""
    return reports.card_issuance_by_region_year(card_holder_profile(spark, tables_dir))


def account_balance_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, first and last balance in date order and days with a negative balance."""
    return prof.account_balance_extremes(read_table(spark, tables_dir, "trans"))


def reference_orphan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL references and dangling references of every foreign reference."""
    return reports.reference_orphan_counts(_tables(spark, tables_dir))


# --- codes and transaction profiles ---------------------------------------------------

def statement_frequency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's statement frequency code as its English label."""
    return lf.statement_frequency_labels(read_table(spark, tables_dir, "account"))


def order_purpose_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each standing order's purpose code as its English label ('others' otherwise)."""
    return lf.order_purpose_labels(read_table(spark, tables_dir, "orderlist"))


def district_measures_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two district measures held as text, as numbers ('?' gives 0.0)."""
    return lf.district_measures_clean(read_table(spark, tables_dir, "district"))


def loan_default_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's default label from its status code (case-sensitive)."""
    return lf.loan_default_label(read_table(spark, tables_dir, "loan"))


def transaction_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction's signed amount and 0/1 type and operation flags."""
    return prof.transaction_flags(read_table(spark, tables_dir, "trans"))


def account_transaction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the summary of its whole transaction history."""
    return prof.account_transaction_profile(read_table(spark, tables_dir, "trans"))


def amount_match_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the transactions whose amount equals the account id."""
    t = _tables(spark, tables_dir, "account", "trans")
    return prof.amount_match_transactions(t["account"], t["trans"])


# --- loan features -----------------------------------------------------------------

def loan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 44-column loan feature table, joining transactions whose amount equals the account id."""
    return lf.loan_features(_tables(spark, tables_dir), trans_join="amount")


def loan_features_account_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan feature table joining every transaction of the loan's account."""
    return lf.loan_features(_tables(spark, tables_dir), trans_join="account")


def loan_features_without_amount_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan feature table without transaction rows (amount and balance 0)."""
    return lf.loan_features(_tables(spark, tables_dir), trans_join="none")


def loan_features_before_grant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan feature table with its profile taken from transactions before the grant."""
    return lf.loan_features(_tables(spark, tables_dir), trans_join="amount",
                            profile_window="before_grant")


def loan_row_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan, the counts whose product is its number of feature rows."""
    return lf.loan_row_multiplicity(_tables(spark, tables_dir))


def label_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows per default label: the class sizes the resamplers balance."""
    return lf.label_class_balance(_tables(spark, tables_dir))


def loan_profile_before_grant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan, the transaction profile over transactions before its grant date."""
    return lf.loan_profile_before_grant(_tables(spark, tables_dir, "loan", "account", "trans"))


def loan_default_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and defaults per region and grant year, with subtotals."""
    t = _tables(spark, tables_dir, "loan", "account", "district")
    return reports.loan_default_report(t["loan"], t["account"], t["district"])


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's statements, with balances and turnover."""
    t = _tables(spark, tables_dir, "account", "trans")
    return statements.account_statements(t["account"], t["trans"])


# --- encoding, scaling and projection -------------------------------------------------

def _prepared(spark: SparkSession, tables_dir: str) -> fs.PreparedFeatures:
    """Labelled feature rows, computed once: the vocabulary fit and the encoding
    both read them."""
    tables = _tables(spark, tables_dir)
    return fs.prepare(tables, rows=materialize(fs.labelled_loan_features(tables)))


def model_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature column's modelling role (key, dropped, categorical, numeric, label)."""
    return encoding.column_roles_frame(spark, lf.feature_schema(_tables(spark, tables_dir)))


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every level of the eight categorical feature columns with its dummy column name."""
    return _prepared(spark, tables_dir).vocabulary


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded feature table: numerics (NULL as 0), the label, one 0/1 column per level."""
    return _prepared(spark, tables_dir).encoded()


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled feature row packed into one numeric vector beside its label."""
    return _prepared(spark, tables_dir).assembled()


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors divided by each position's sample standard deviation."""
    rows = assemble_features(spark, tables_dir)
    return scaling.standard_scale(rows, keep=[encoding.LABEL])[0].select("scaled", encoding.LABEL)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors rescaled to [0, 1] per position."""
    rows = assemble_features(spark, tables_dir)
    return scaling.minmax_scale(rows, keep=[encoding.LABEL])[0].select("scaled", encoding.LABEL)


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors projected onto their first two principal components."""
    rows = assemble_features(spark, tables_dir)
    return scaling.pca_projection(rows, k=2, keep=[encoding.LABEL])[0].select("pca", encoding.LABEL)


# --- splits and rebalancing -----------------------------------------------------------

SPLIT_SEED = 1
RESAMPLE_SEED = 42


def _keyed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``assemble_features`` with the key that the samplers draw by."""
    return fs.prepare(_tables(spark, tables_dir), row_key=True).assembled(keep=[lf.ROW_KEY])


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows split about 70/30 into train and test, repeatably (seed 1)."""
    return sampling.train_test_split(_keyed_features(spark, tables_dir), seed=SPLIT_SEED, source_key=lf.ROW_KEY)


def loan_grouped_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans split about 70/30, so no loan's rows fall on both sides."""
    per_loan = lf.loan_row_multiplicity(_tables(spark, tables_dir))
    return sampling.split_by_key(
        per_loan.select("loan_id", F.col("rows").alias("feature_rows")), "loan_id",
        seed=SPLIT_SEED)


def undersample_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minority row plus as many majority rows drawn without replacement."""
    rows = materialize(_keyed_features(spark, tables_dir))
    return sampling.undersample(rows, seed=RESAMPLE_SEED, source_key=lf.ROW_KEY)


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row plus random minority copies until both classes are equally large."""
    rows = materialize(_keyed_features(spark, tables_dir))
    return sampling.oversample(rows, seed=RESAMPLE_SEED, source_key=lf.ROW_KEY)


def smote_minority_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minority row, the exact distances to its five nearest other minority rows."""
    rows = materialize(assemble_features(spark, tables_dir))
    return smote.minority_neighbours(rows, exact=True)


def smote_neighbours_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As smote_minority_neighbours with approximate neighbours, for large classes."""
    rows = materialize(assemble_features(spark, tables_dir))
    return smote.minority_neighbours(rows, exact=False)


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row plus synthetic minority rows interpolated towards near neighbours."""
    rows = materialize(_keyed_features(spark, tables_dir))
    return smote.smote(rows, seed=RESAMPLE_SEED, source_key=lf.ROW_KEY)


# --- models and scores -------------------------------------------------------------------

def _model_predictions(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    split = materialize(sampling.train_test_split(
        _keyed_features(spark, tables_dir), seed=SPLIT_SEED, key_col=lf.ROW_KEY, source_key=lf.ROW_KEY))
    train = split.where("split = 'train'").drop("split")
    train = materialize(models.canonical_layout(train, lf.ROW_KEY).drop(lf.ROW_KEY))
    return models.fit_predict(model, train, split.where("split = 'test'").drop("split", lf.ROW_KEY))


def decision_tree_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of a depth-5 decision tree fitted on the training rows."""
    return _model_predictions(spark, tables_dir, "DecisionTreeClassifier")


def logistic_regression_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of an unregularised logistic regression."""
    return _model_predictions(spark, tables_dir, "LogisticRegression")


def random_forest_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of a 20-tree random forest."""
    return _model_predictions(spark, tables_dir, "RandomForestClassifier")


def gbt_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of 20 rounds of gradient-boosted trees."""
    return _model_predictions(spark, tables_dir, "GBTClassifier")


def _rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stand-in model: predict default when the account's lowest balance is negative.

    One row per labelled loan, with the number of feature rows it stands for.
    """
    tables = _tables(spark, tables_dir)
    lowest = tables["trans"].groupBy("account_id").agg(F.min("balance").alias("lowest"))
    known = tables["account"].select("account_id").join(lowest, "account_id")
    return (encoding.labelled(tables["loan"], codes.default_label("status")).select("loan_id", "account_id", encoding.LABEL)
            .join(lf.loan_row_multiplicity(tables), "loan_id").join(known, "account_id", "left")
            .select(encoding.LABEL, "rows", F.when(F.col("lowest") < 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows by actual label and the negative-balance rule's prediction, all four cells."""
    return models.confusion_matrix(_rule_predictions(spark, tables_dir), weight="rows")


def classification_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the negative-balance rule over feature rows, per positive class."""
    return models.classification_scores(_rule_predictions(spark, tables_dir), weight="rows")


def resampled_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of four classifiers on the PCA, plain and three rebalanced datasets."""
    main = materialize(_keyed_features(spark, tables_dir))
    return experiment.compare_as_published(main, experiment.RESAMPLED_DATASETS, start_index=0)


def scaled_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of four classifiers on standard- and min-max-scaled features."""
    main = materialize(_keyed_features(spark, tables_dir))
    return experiment.compare_as_published(main, experiment.SCALED_DATASETS, start_index=20)


def running_loan_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unfinished loan's probability of default, published as table ``running_loan_scores``."""
    model = run_dir(spark, "running_loan_scoring") + "/model"
    return table_io.publish_table(loan_scoring.score_running_loans(_tables(spark, tables_dir), model), "running_loan_scores")


def default_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well ten classifier settings tell defaulters apart; the best one is fitted and saved."""
    return tuning.tune(_tables(spark, tables_dir), run_dir(spark, "default_model_tuning"))


def leakage_free_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 scores with a loan-grouped split and preparation fitted on training rows,
    published as table ``leakage_free_model_result`` (replacing it)."""
    scores = experiment.compare_without_leakage(_tables(spark, tables_dir))
    location = run_dir(spark, "leakage_free_model_comparison") + "/leakage_free_model_result"
    return table_io.publish_table(scores, "leakage_free_model_result", location)


# --- files, tables and databases ---------------------------------------------------------

DEFAULT_JDBC_URL = "jdbc:derby:memory:ledgerline;create=true"


def comma_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing orders through a comma-separated file and back, value for value."""
    path = run_dir(spark, "comma_csv_roundtrip") + "/orderlist"
    csv_io.write_csv(read_table(spark, tables_dir, "orderlist"), path, sep=",")
    return csv_io.read_csv(spark, path, schemas.ORDERLIST, sep=",")


def semicolon_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions through a semicolon-separated file and back, value for value."""
    path = run_dir(spark, "semicolon_csv_roundtrip") + "/trans"
    csv_io.write_csv(read_table(spark, tables_dir, "trans"), path, sep=";")
    return csv_io.read_csv(spark, path, schemas.TRANS, sep=";")


def keyless_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts exported without their key column, then read back."""
    path = run_dir(spark, "keyless_csv_export") + "/account"
    csv_io.write_csv(read_table(spark, tables_dir, "account").drop("account_id"), path)
    rest = T.StructType([f for f in schemas.ACCOUNT.fields if f.name != "account_id"])
    return csv_io.read_csv(spark, path, rest)


def numbered_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts exported with a leading 0-based row number, in district order."""
    path = run_dir(spark, "numbered_csv_export") + "/district"
    districts = read_table(spark, tables_dir, "district").select(
        "district_id", "district_name", "region")
    csv_io.write_csv(csv_io.with_row_index(districts, ["district_id"]), path)
    schema = T.StructType([T.StructField("index", T.LongType()),
                           *[f for f in schemas.DISTRICT.fields
                             if f.name in ("district_id", "district_name", "region")]])
    return csv_io.read_csv(spark, path, schema)


def table_replace_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A named table written twice; the second write replaces the first entirely."""
    loan = read_table(spark, tables_dir, "loan")
    location = run_dir(spark, "table_replace_write") + "/loan_copy"
    table_io.publish_table(loan.where(F.col("loan_id") % 2 == 1), "loan_copy", location)
    return table_io.publish_table(loan, "loan_copy", location)


def jdbc_table_roundtrip(spark: SparkSession, tables_dir: str,
                         url: str = DEFAULT_JDBC_URL) -> DataFrame:
    """Clients written to a database table (replacing it) and read back."""
    return jdbc.roundtrip(read_table(spark, tables_dir, "client"), url, "client",
                          partition_column="client_id")


# --- ingest, feature files, report tables and model scores ---------------------------

def customer_card_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven reports written as catalog tables of their names, returned in one long form."""
    results = reports.customer_card_reports(_tables(spark, tables_dir), AS_OF_YEAR)
    return reports.reports_long_form({name: table_io.publish_table(df, name) for name, df in results.items()})


def loan_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded feature table and its three rebalanced versions, written as CSV."""
    return refresh.build_feature_sets(_tables(spark, tables_dir),
                                       run_dir(spark, "loan_feature_build"))


def default_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 scores of four classifiers on seven datasets read back from files."""
    out = run_dir(spark, "default_model_comparison")
    refresh.build_feature_sets(_tables(spark, tables_dir), out)
    return refresh.compare_models_from_files(spark, out)


def bank_quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables loaded without orphans and repeated transactions; lists the rows set aside."""
    return quarantine.quarantine_load(spark, _tables(spark, tables_dir), shared_dir(spark) + "/bank_quarantine_load")


# --- streaming ---------------------------------------------------------------------------

def streaming_account_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account profile kept by a streaming job over the transaction files."""
    work = run_dir(spark, "streaming_account_profile")
    query = stream_tx.start_account_profile(spark, table_path(tables_dir, "trans"),
                                            work + "/profile", work + "/checkpoint")
    stream_tx.run_to_end(query)
    return stream_tx.current_profile(spark, work + "/profile")


def streaming_trans_dedup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions loaded by a streaming job that keeps each id once."""
    work = run_dir(spark, "streaming_trans_dedup_load")
    query = stream_tx.start_dedup_load(spark, table_path(tables_dir, "trans"),
                                       work + "/trans", work + "/checkpoint")
    stream_tx.run_to_end(query)
    return stream_tx.loaded_transactions(spark, work + "/trans")
