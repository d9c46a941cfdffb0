"""Learn from finished loans which loans default, and score all others.

A loan is described only by what was known before its grant date, so the same
description can be made for a loan that has just been asked for.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes

REPAID, DEFAULTED = "A", "B"   # statuses of finished loans
PENALTY = 0.05                 # of squared weights: finished loans are few


def _history(loan: DataFrame, trans: DataFrame) -> DataFrame:
    """Per loan, what its account's transactions before the grant date say."""
    trans = trans.dropDuplicates(["trans_id"]).select(
        F.col("account_id"), F.col("trans_id"), F.col("date").alias("day"), F.col("balance").cast("double").alias("balance"),
        codes.signed_amount().cast("double").alias("signed"))
    known = loan.select("loan_id", "account_id", "date").join(trans, "account_id").where("day < date OR day IS NULL")
    return known.groupBy("loan_id").agg(
        F.count("*").cast("double").alias("num_trans"), F.min("balance").alias("lowest"),
        F.avg("balance").alias("usual"), F.stddev_pop("balance").alias("spread"),
        F.max_by("balance", F.struct("day", "trans_id")).alias("latest"), F.avg(F.greatest("signed", F.lit(0.0))).alias("income"),
        F.avg((F.col("balance") < 0).cast("double")).alias("overdrawn"))


def describe_loans(tables: dict[str, DataFrame]) -> DataFrame:
    """loan_id, status and one number per feature, 0 where nothing is known, of every loan."""
    loan = tables["loan"].select("loan_id", "account_id", "date", "amount", "duration", "payments", "status")
    account = tables["account"].select("account_id", "district_id", codes.statement_frequency_label().alias("frequency"))
    district = tables["district"].select("district_id", "avg_salary", codes.clean_measure("unemployment_rate_95").alias("unemployed"))
    orders = tables["orderlist"].groupBy("account_id").agg(F.count("*").alias("orders"), F.sum("amount").alias("ordered"))
    holders = tables["relationship"].groupBy("account_id").agg(F.count("*").alias("holders"))
    # Cards are stamped 'YYMMDD ...'; those without a stamp count as known.
    issued = F.substring("issued", 1, 6).try_cast("bigint")
    cards = (loan.select("loan_id", "account_id", "date").join(tables["relationship"].select("account_id", "disp_id"), "account_id")
             .join(tables["card"].select("disp_id", issued.alias("issued")), "disp_id")
             .where("issued < date OR issued IS NULL").groupBy("loan_id").agg(F.count("*").alias("cards")))
    rows = (loan.join(account, "account_id", "left").join(district, "district_id", "left")
            .join(orders, "account_id", "left").join(holders, "account_id", "left")
            .join(cards, "loan_id", "left").join(_history(loan, tables["trans"]), "loan_id", "left"))
    payment = F.col("payments").cast("double")
    share = lambda a, b: F.coalesce(F.try_divide(a, F.abs(b)), F.lit(0.0))
    features = {
        "amount": F.col("amount"), "duration": F.col("duration"), "payment": payment,
        "salary": F.col("avg_salary"), "unemployed": F.col("unemployed"),
        "weekly": (F.col("frequency") == "weekly issuance").cast("int"),
        "per_transaction": (F.col("frequency") == "issuance after transaction").cast("int"),
        "orders": F.col("orders"), "ordered": F.col("ordered"), "shared": (F.col("holders") > 1).cast("int"),
        "card": (F.col("cards") > 0).cast("int"), "num_trans": F.col("num_trans"), "lowest": F.col("lowest"),
        "usual": F.col("usual"), "spread": F.col("spread"), "latest": F.col("latest"), "income": F.col("income"),
        "overdrawn": F.col("overdrawn"), "payment_of_usual": share(payment, F.col("usual")),
        "payment_of_income": share(payment, F.col("income")),
    }
    return rows.select("loan_id", "status", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in features.items()])


def fit(loans: DataFrame) -> PipelineModel:
    """A model of default, learned from the finished ones of described loans."""
    finished = loans.where(F.col("status").isin(REPAID, DEFAULTED)).withColumn("label", (F.col("status") == DEFAULTED).cast("double"))
    classes = {row.label for row in finished.select("label").distinct().collect()}
    if len(classes) < 2:
        raise ValueError("finished loans must include both repaid and defaulted ones")
    names = [c for c in loans.columns if c not in ("loan_id", "status")]
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                            LogisticRegression(regParam=PENALTY)]).fit(finished)


def score(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """loan_id and default_probability of every described loan."""
    return model.transform(loans).select("loan_id", vector_to_array("probability")[1].alias("default_probability"))


def score_running_loans(tables: dict[str, DataFrame], model_path: str) -> DataFrame:
    """Fit and save the model, then score the loans that are not finished with it as loaded back."""
    loans = describe_loans(tables)
    fit(loans).write().overwrite().save(model_path)
    running = loans.where(~F.coalesce(F.col("status").isin(REPAID, DEFAULTED), F.lit(False)))
    return score(PipelineModel.load(model_path), running)
