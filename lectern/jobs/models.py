"""Model jobs: the cholesterol regression and the home-birth classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import kpi
from lectern.plans import models as M
from lectern.plans.comparison import compare_models
from lectern.plans.tree import PREDICTORS, fit_rules, predict_rules, tree_rules
from lectern.session import job_path, source_tag
from lectern.sources.sinks import write_report
from lectern.sources.tables import read_table

SPLIT_SEED = 100


def _chol(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cholesterol")


def _births(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.recode_births(read_table(spark, data_dir, "births"))


def simple_regression(spark, data_dir):
    return M.simple_regression(_chol(spark, data_dir), "chol", "leeftijd")


def cholesterol_trend_band(spark, data_dir):
    """The line of cholesterol on age with the 95% confidence limits of the mean at every age."""
    return M.trend_band(_chol(spark, data_dir), "chol", "leeftijd")


def multiple_regression(spark, data_dir):
    model, _ = M.fit_ols(_chol(spark, data_dir), "chol", M.CHOLESTEROL_DESIGN)
    return M.coefficient_table(spark, model, M.CHOLESTEROL_DESIGN)


def regression_summary(spark, data_dir):
    model, _ = M.fit_ols(_chol(spark, data_dir), "chol", M.CHOLESTEROL_DESIGN)
    return M.ols_summary(spark, model, M.CHOLESTEROL_DESIGN)


def regression_residuals(spark, data_dir):
    model, rows = M.fit_ols(_chol(spark, data_dir), "chol", M.CHOLESTEROL_DESIGN)
    return M.residuals(model, rows, "chol", "record_id")


def cholesterol_regression_report(spark, data_dir):
    """Fit the model, write residuals and their histogram, return the summary."""
    model, rows = M.fit_ols(_chol(spark, data_dir), "chol", M.CHOLESTEROL_DESIGN)
    res = M.residuals(model, rows, "chol", "record_id")
    out = job_path(spark, "cholesterol_regression", source_tag(data_dir))
    write_report(res, out + "/residuals")
    written = spark.read.parquet(out + "/residuals")
    write_report(kpi.equal_width_histogram(written, "residual", 30), out + "/residual_histogram")
    summary = M.ols_summary(spark, model, M.CHOLESTEROL_DESIGN)
    write_report(summary, out + "/summary")
    return summary.select("term", "estimate", "std_error", "t_value", "p_value", "r2", "n")


def recode_features(spark, data_dir):
    return _births(spark, data_dir).select("record_id", "home", "pari", "etni")


def split_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stratified_split(_births(spark, data_dir), "home", "record_id", seed=SPLIT_SEED)


def stratified_split(spark, data_dir):
    return split_births(spark, data_dir).select("record_id", "home", "is_train")


def logistic_regression(spark, data_dir):
    model = M.fit_logistic(_births(spark, data_dir))
    return M.logistic_table(spark, model)


def _held_out_predictions(spark, data_dir):
    split = split_births(spark, data_dir)
    model = M.fit_logistic(split.where(F.col("is_train")))
    return model, split, M.predict_logistic(model, split.where(~F.col("is_train")))


def predict_class(spark, data_dir):
    _, _, scored = _held_out_predictions(spark, data_dir)
    return scored.select("record_id", "home", "predicted")


def confusion_matrix(spark, data_dir):
    _, _, scored = _held_out_predictions(spark, data_dir)
    return M.confusion_matrix(scored)


def birth_place_logistic(spark, data_dir):
    """Recode, split, fit, score and evaluate; every step's output is written."""
    out = job_path(spark, "birth_place_logistic", source_tag(data_dir))
    split = split_births(spark, data_dir)
    write_report(split.select("record_id", "home", "is_train"), out + "/split")
    split = spark.read.parquet(out + "/split").join(
        _births(spark, data_dir).drop("home"), "record_id", "inner")
    model = M.fit_logistic(split.where(F.col("is_train")))
    model.write().overwrite().save(out + "/model")
    write_report(M.logistic_table(spark, model), out + "/coefficients")
    scored = M.predict_logistic(model, split.where(~F.col("is_train")))
    write_report(scored.select("record_id", "home", "predicted", "prediction"),
                 out + "/predictions")
    return M.confusion_matrix(spark.read.parquet(out + "/predictions"))


def bootstrap_validation(spark, data_dir):
    return M.bootstrap_validation(spark, _births(spark, data_dir))


def decision_tree(spark, data_dir):
    births = _births(spark, data_dir)
    model = M.fit_tree(births)
    return M.tree_leaves(model, births)


def birth_tree_rules(spark, data_dir):
    """Leaves of the pruned home-birth tree with the conditions that lead to each."""
    return tree_rules(_births(spark, data_dir))


def birth_place_tree(spark, data_dir):
    """Split, fit the tree on training rows, write its leaves and test predictions."""
    out = job_path(spark, "birth_place_tree", source_tag(data_dir))
    write_report(split_births(spark, data_dir), out + "/split")
    split = spark.read.parquet(out + "/split")
    train = split.where(F.col("is_train"))
    model = M.fit_tree(train)
    model.write().overwrite().save(out + "/model")
    write_report(M.tree_leaves(model, train), out + "/leaves")
    scored = M.predict_tree(model, split.where(~F.col("is_train")))
    write_report(scored.select("record_id", "home", "predicted"), out + "/predictions")
    return M.confusion_matrix(spark.read.parquet(out + "/predictions"))


def birth_tree_scoring(spark, data_dir):
    """Predicted place of every birth by the pruned tree; other features stand in for unknown parity."""
    births = _births(spark, data_dir)
    tree = fit_rules(births)
    if tree is None:  # nothing to learn from
        return births.select("record_id", "home", F.lit(None).cast("string").alias("predicted"), F.lit(False).alias("substituted"))
    return predict_rules(tree, births).select("record_id", "home", "predicted", "substituted")


def birth_model_comparison(spark, data_dir):
    """Score the held-out births with the logistic model and the pruned tree, write both predictions, compare."""
    split = split_births(spark, data_dir).dropna(subset=list(PREDICTORS))
    train, test = split.where("is_train"), split.where("NOT is_train")
    by_tree = predict_rules(fit_rules(train), test).withColumnRenamed("predicted", "tree")
    scored = M.predict_logistic(M.fit_logistic(train), by_tree).withColumnRenamed("predicted", "logistic")
    path = job_path(spark, "birth_model_comparison", source_tag(data_dir))
    write_report(scored.select("record_id", "home", "logistic", "tree"), path)
    return compare_models(spark.read.parquet(path), ["logistic", "tree"])
