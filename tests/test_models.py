"""Models against brute-force NumPy fits, split invariants and confusion formulas."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.plans import models as M


def _chol_rows(rng, n=400):
    rows = []
    for i in range(n):
        age = int(rng.integers(20, 80))
        bmi = float(np.round(rng.normal(26, 4), 1))
        sex = ["man", "vrouw"][i % 2]
        alc = ["matig", "nee", "veel"][i % 3]
        y = 1.5 + 0.03 * age + 0.05 * bmi + 0.2 * (sex == "vrouw") - 0.1 * (alc == "nee") \
            + 0.3 * (alc == "veel") + rng.normal(0, 0.3)
        rows.append((i, float(y), age, bmi, sex, alc))
    # odd rows: a missing bmi, an unknown category and a missing category
    rows += [(n, 5.0, 40, None, "man", "nee"), (n + 1, 5.0, 40, 25.0, "x", "nee"),
             (n + 2, 5.0, 40, 25.0, "man", None)]
    return rows


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = _chol_rows(rng)
    df = spark.createDataFrame(rows, "record_id bigint, chol double, leeftijd int, bmi double, "
                                     "sekse string, alcohol string")
    model, _ = M.fit_ols(df, "chol", M.CHOLESTEROL_DESIGN)
    table = {r.term: r for r in M.ols_summary(spark, model, M.CHOLESTEROL_DESIGN).collect()}
    good = rows[:-3]
    X = np.array([[1, r[2], r[3], r[4] == "vrouw", r[5] == "nee", r[5] == "veel"]
                  for r in good], dtype=float)
    y = np.array([r[1] for r in good])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dof = len(y) - 6
    sigma2 = resid @ resid / dof
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    terms = ["(Intercept)", "leeftijd", "bmi", "seksevrouw", "alcoholnee", "alcoholveel"]
    for i, t in enumerate(terms):
        assert abs(table[t].estimate - beta[i]) < 1e-8
        assert abs(table[t].std_error - se[i]) < 1e-8
    r2 = 1 - resid @ resid / np.sum((y - y.mean()) ** 2)
    assert abs(table["bmi"].r2 - r2) < 1e-10 and table["bmi"].n == len(y)
    assert abs(table["bmi"].sigma - np.sqrt(sigma2)) < 1e-10


def test_logistic_matches_numpy_irls(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        pari = ["multi", "primi"][int(rng.integers(0, 2))]
        age = ["25-34", "35+", "<25"][int(rng.integers(0, 3))]
        etni = ["Dutch", "Non_Dutch"][int(rng.integers(0, 2))]
        urban = ["rural", "urban"][int(rng.integers(0, 2))]
        z = -0.5 + 0.8 * (pari == "primi") + 0.3 * (age == "35+") - 0.4 * (age == "<25") \
            + 0.6 * (etni == "Non_Dutch") + 0.2 * (urban == "urban")
        home = "not_home" if rng.random() < 1 / (1 + np.exp(-z)) else "home"
        rows.append((i, home, pari, age, etni, urban))
    df = spark.createDataFrame(rows, "record_id bigint, home string, pari string, age_cat string, "
                                     "etni string, urban string")
    table = {r.term: r for r in M.logistic_table(spark, M.fit_logistic(df)).collect()}
    X = np.array([[1, r[2] == "primi", r[3] == "35+", r[3] == "<25", r[4] == "Non_Dutch",
                   r[5] == "urban"] for r in rows], dtype=float)
    y = np.array([r[1] == "not_home" for r in rows], dtype=float)
    beta = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        w = p * (1 - p)
        beta = beta + np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ beta))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))))
    deviance = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    terms = ["(Intercept)", "pariprimi", "age_cat35+", "age_cat<25", "etniNon_Dutch", "urbanurban"]
    for i, t in enumerate(terms):
        assert abs(table[t].estimate - beta[i]) < 1e-6
        assert abs(table[t].std_error - se[i]) < 1e-6
    assert abs(table["pariprimi"].deviance - deviance) < 1e-6
    assert abs(table["pariprimi"].aic - (deviance + 12)) < 1e-6


def test_stratified_split_counts_and_partitioning(spark):
    rows = [(i, "home" if i % 3 else "not_home") for i in range(1, 1004)]
    df = spark.createDataFrame(rows, "record_id bigint, home string")
    a = M.stratified_split(df.repartition(1), "home", "record_id")
    b = M.stratified_split(df.repartition(9), "home", "record_id")
    sa = {r.record_id: r.is_train for r in a.collect()}
    assert sa == {r.record_id: r.is_train for r in b.collect()}
    for label, m in (("home", sum(1 for r in rows if r[1] == "home")),
                     ("not_home", sum(1 for r in rows if r[1] == "not_home"))):
        n_train = sum(1 for r in rows if r[1] == label and sa[r[0]])
        assert n_train == -(-4 * m // 5)
    other = {r.record_id: r.is_train for r in
             M.stratified_split(df, "home", "record_id", seed=5).collect()}
    assert other != sa


def test_confusion_statistics(spark):
    rows = [("home", "home")] * 40 + [("home", "not_home")] * 10 + \
           [("not_home", "home")] * 5 + [("not_home", "not_home")] * 45
    r = M.confusion_matrix(spark.createDataFrame(rows, "home string, predicted string")).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (40, 10, 5, 45)
    assert abs(r.accuracy - 0.85) < 1e-12 and abs(r.sensitivity - 0.8) < 1e-12
    assert abs(r.specificity - 0.9) < 1e-12 and abs(r.ppv - 40 / 45) < 1e-12
    pe = (45 * 50 + 55 * 50) / 100 ** 2
    assert abs(r.kappa - (0.85 - pe) / (1 - pe)) < 1e-12
    never = M.confusion_matrix(spark.createDataFrame([("home", "home")] * 3,
                                                     "home string, predicted string")).first()
    assert never.specificity is None and never.npv is None and never.kappa is None


def test_poisson_weights_have_mean_one(spark):
    df = spark.range(0, 20000).select(
        M.poisson_weight(M.hash_uniform(F.lit(1), F.col("id"))).alias("w"))
    r = df.agg(F.avg("w").alias("m"), F.avg((F.col("w") == 0).cast("double")).alias("z")).first()
    assert abs(r.m - 1.0) < 0.03 and abs(r.z - np.exp(-1)) < 0.02


def test_tree_leaves_cover_training_rows(spark):
    rows = [(i, "home" if i % 4 else "not_home", ["multi", "primi"][i % 2],
             ["25-34", "35+", "<25"][i % 3], "Dutch", "rural") for i in range(300)]
    df = spark.createDataFrame(rows, "record_id bigint, home string, pari string, "
                                     "age_cat string, etni string, urban string")
    leaves = M.tree_leaves(M.fit_tree(df), df).collect()
    assert sum(r.n for r in leaves) == 300
    assert all(r.n >= 7 for r in leaves)


def test_weighted_confusion_equals_expanded_rows(spark):
    rows = [("home", "home", 3), ("home", "not_home", 1), ("not_home", "home", 2),
            ("not_home", "not_home", 4)]
    weighted = M.confusion_matrix(spark.createDataFrame(rows, "home string, predicted string, "
                                                              "w bigint"), weight="w").first()
    expanded = [(h, p) for h, p, w in rows for _ in range(w)]
    plain = M.confusion_matrix(spark.createDataFrame(expanded, "home string, predicted string")
                               ).first()
    assert tuple(weighted) == tuple(plain)


def test_held_out_births_are_confused_alike_however_they_are_stored(spark):
    births = M.recode_births(spark.range(600).selectExpr(
        "id AS record_id", f"IF(id * 7 % 11 < 4 + id % 3, '{M.HOME_BIRTH}', 'other') AS child_birth", "id % 3 AS parity",
        "IF(id % 5 = 0, 'Dutch', 'Other') AS etnicity", "element_at(array('25-34', '35+', '<25'), CAST(id % 7 % 3 + 1 AS int)) AS age_cat",
        "IF(id % 4 = 0, 'rural', 'urban') AS urban"))
    found = []
    for rows in (births.coalesce(1), births.repartition(7)):
        split = M.stratified_split(rows, "home", "record_id")
        model = M.fit_logistic(split.where("is_train"))
        stats = M.confusion_matrix(M.predict_logistic(model, split.where("NOT is_train"))).first()
        found.append((list(model.coefficients), stats))
    assert found[0] == found[1]
    assert found[0][1].tp + found[0][1].fn + found[0][1].fp + found[0][1].tn == split.where("NOT is_train").count()


def test_the_logistic_fit_does_not_depend_on_the_number_of_births(spark):
    births = M.recode_births(spark.range(3000).selectExpr(
        "id AS record_id", f"IF(id * 7 % 11 < 4 + id % 3, '{M.HOME_BIRTH}', 'other') AS child_birth", "id % 3 AS parity",
        "IF(id % 5 = 0, 'Dutch', 'Other') AS etnicity", "element_at(array('25-34', '35+', '<25'), CAST(id % 7 % 3 + 1 AS int)) AS age_cat",
        "IF(id % 4 = 0, 'rural', 'urban') AS urban"))
    found = [M.fit_logistic(births.withColumn("n", F.lit(n)), weight="n") for n in (1.0, 100_000.0)]
    assert list(found[0].coefficients) == pytest.approx(list(found[1].coefficients), abs=1e-6)
    # The most likely model expects as many births outside the home as there are, in every category.
    scored = found[1].transform(M.BIRTH_DESIGN.features(M.with_label(births)))
    for row in scored.groupBy("pari").agg(F.sum("label").alias("seen"), F.sum("prediction").alias("expected")).collect():
        assert row.expected == pytest.approx(row.seen, abs=1e-3)
