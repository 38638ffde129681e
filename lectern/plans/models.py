"""Regression and classification models on MLlib, with R-style coefficient tables.

Categorical predictors use treatment coding against a reference level (the
first level in binary order). Terms are named ``<column><level>`` and the
intercept ``(Intercept)``. Rows with a null or unknown category are left out
of a fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.distributions import student_t_quantile

INTERCEPT = "(Intercept)"

# Birth records: the label text of a home birth, and the label levels.
HOME_BIRTH = "first line child birth, at home"
HOME, NOT_HOME = "home", "not_home"


@dataclass(frozen=True)
class Design:
    """Numeric columns and categorical columns with their levels (reference first)."""

    numeric: tuple[str, ...]
    categorical: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def terms(self) -> list[str]:
        out = list(self.numeric)
        for col, levels in self.categorical:
            out += [f"{col}{lvl}" for lvl in levels[1:]]
        return out

    def complete(self, df: DataFrame) -> DataFrame:
        """Rows with every predictor present and every category known."""
        cond = F.lit(True)
        for c in self.numeric:
            cond = cond & F.col(c).isNotNull()
        for c, levels in self.categorical:
            cond = cond & F.col(c).isin(*levels)
        return df.where(cond)

    def features(self, df: DataFrame, out: str = "features") -> DataFrame:
        cols = {}
        for c in self.numeric:
            cols[f"_x_{c}"] = F.col(c).cast("double")
        for c, levels in self.categorical:
            for lvl in levels[1:]:
                cols[f"_x_{c}{lvl}"] = (F.col(c) == lvl).cast("double")
        with_x = df.withColumns(cols)
        assembler = VectorAssembler(inputCols=list(cols), outputCol=out)
        return assembler.transform(with_x).drop(*cols)


CHOLESTEROL_DESIGN = Design(numeric=("leeftijd", "bmi"),
                            categorical=(("sekse", ("man", "vrouw")),
                                         ("alcohol", ("matig", "nee", "veel"))))

BIRTH_DESIGN = Design(numeric=(),
                      categorical=(("pari", ("multi", "primi")),
                                   ("age_cat", ("25-34", "35+", "<25")),
                                   ("etni", ("Dutch", "Non_Dutch")),
                                   ("urban", ("rural", "urban"))))


# ---------------------------------------------------------------- least squares

def simple_regression(df: DataFrame, y: str, x: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x over rows with both present."""
    return df.agg(F.regr_count(F.col(y), F.col(x)).alias("n"),
                  F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                  F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                  F.regr_r2(F.col(y), F.col(x)).alias("r2"))


def trend_band(df: DataFrame, y: str, x: str, level: float = 0.95) -> DataFrame:
    """The least-squares line of ``y`` on ``x`` and the confidence limits of its mean.

    One row per distinct ``x``: its rows, the line's value and the limits. Rows without both
    values are left out. With under 3 rows there are no limits, with one ``x`` no line.
    """
    rows = df.dropna(subset=[y, x])
    sums = {"n": F.count(F.lit(1)), "mean": F.avg(x), "intercept": F.regr_intercept(y, x), "slope": F.regr_slope(y, x),
            "sxx": F.regr_sxx(y, x), "rest": F.regr_syy(y, x) - F.regr_sxy(y, x) ** 2 / F.nullif(F.regr_sxx(y, x), F.lit(0.0))}
    line = rows.agg(*[c.alias(name) for name, c in sums.items()]).first()
    fit = F.lit(line.intercept) + F.lit(line.slope) * F.col(x)
    width = F.lit(None).cast("double")
    if line.n > 2 and line.rest is not None:
        spread = student_t_quantile((1 + level) / 2, line.n - 2) * math.sqrt(max(line.rest, 0.0) / (line.n - 2))
        width = spread * F.sqrt(1 / F.lit(line.n) + (F.col(x) - line["mean"]) ** 2 / line.sxx)
    return rows.groupBy(x).agg(F.count(F.lit(1)).alias("n_records")).select(
        x, "n_records", fit.cast("double").alias("fit"), (fit - width).cast("double").alias("lower"), (fit + width).cast("double").alias("upper"))


def fit_ols(df: DataFrame, y: str, design: Design):
    """Ordinary least squares via the normal equations (one distributed pass)."""
    rows = design.features(design.complete(df.where(F.col(y).isNotNull())))
    lr = LinearRegression(featuresCol="features", labelCol=y, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    return lr.fit(rows), rows


def ols_summary(spark: SparkSession, model, design: Design) -> DataFrame:
    """Estimate, standard error, t and p per term, with fit statistics."""
    s = model.summary
    n = int(s.numInstances)
    k = len(design.terms)
    dof = n - k - 1
    estimates = [float(model.intercept)] + [float(v) for v in model.coefficients]
    se = list(s.coefficientStandardErrors)
    tv = list(s.tValues)
    pv = list(s.pValues)
    se, tv, pv = se[-1:] + se[:-1], tv[-1:] + tv[:-1], pv[-1:] + pv[:-1]
    r2 = float(s.r2)
    sse = float(s.meanSquaredError) * n
    sigma = (sse / dof) ** 0.5 if dof > 0 else None
    adj = 1 - (1 - r2) * (n - 1) / dof if dof > 0 else None
    f_stat = (r2 / k) / ((1 - r2) / dof) if dof > 0 and r2 < 1 else None
    rows = [(term, estimates[i], float(se[i]), float(tv[i]), float(pv[i]), r2, adj, f_stat,
             sigma, n) for i, term in enumerate([INTERCEPT] + design.terms)]
    schema = ("term string, estimate double, std_error double, t_value double, "
              "p_value double, r2 double, adj_r2 double, f_stat double, sigma double, n bigint")
    return spark.createDataFrame(rows, schema)


def coefficient_table(spark: SparkSession, model, design: Design) -> DataFrame:
    terms = [INTERCEPT] + design.terms
    values = [float(model.intercept)] + [float(v) for v in model.coefficients]
    return spark.createDataFrame(list(zip(terms, values)), "term string, estimate double")


def residuals(model, rows: DataFrame, y: str, key: str) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(key, F.col("prediction").alias("fitted"),
                         (F.col(y) - F.col("prediction")).alias("residual"))


# ---------------------------------------------------------------- births

def recode_births(births: DataFrame) -> DataFrame:
    """home / not_home label, parity class and Dutch / non-Dutch ethnicity."""
    home = F.when(F.col("child_birth") == HOME_BIRTH, F.lit(HOME)).otherwise(F.lit(NOT_HOME))
    pari = F.when(F.col("parity") > 1, F.lit("multi")).when(F.col("parity") <= 1, F.lit("primi"))
    etni = F.when(F.col("etnicity") == "Dutch", F.lit("Dutch")).otherwise(F.lit("Non_Dutch"))
    return births.withColumns({"home": home, "pari": pari, "etni": etni})


def hash_uniform(*cols: Column) -> Column:
    """Deterministic uniform number in [0, 1) from a hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.abs(h % F.lit(1 << 52)).cast("double")) / float(1 << 52)


def stratified_split(df: DataFrame, label: str, key: str, fraction_num: int = 4,
                     fraction_den: int = 5, seed: int = 100) -> DataFrame:
    """Seeded split that puts exactly ceil(fraction * m) rows of each class in training.

    Rows are ordered inside their class by a hash of (seed, key). Instead of
    one window per class (a class can hold most rows), rows fall into 65,536
    hash buckets per class; bucket sizes give each bucket's offset, and rows
    are numbered only within their (class, bucket).
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 48))
    buckets = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(label)
    offsets = buckets.select(
        label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        ((F.sum("_n").over(whole) * fraction_num + fraction_den - 1) / fraction_den)
        .cast("long").alias("_k"))
    inner = Window.partitionBy(label, "_b").orderBy("_h", key)
    numbered = keyed.withColumn("_pos", F.row_number().over(inner))
    joined = numbered.join(offsets, [label, "_b"], "inner")
    return joined.withColumn("is_train", (F.col("_off") + F.col("_pos")) <= F.col("_k")).drop(
        "_h", "_b", "_n", "_off", "_k", "_pos")


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", (F.col("home") == NOT_HOME).cast("double"))


def count_combinations(rows: DataFrame, counts: dict[str, Column], design: Design = BIRTH_DESIGN) -> DataFrame:
    """One row per label and combination of categories, with the aggregates ``counts``.

    The number of combinations is fixed by the design, so the result is kept in
    one partition and every iteration of a fit reads only that. The counted rows are
    brought there by a shuffle: without it one task would do all of the counting.
    """
    keys = ["home", *[c for c, _ in design.categorical]]
    counted = design.complete(rows).groupBy(*keys).agg(*[v.alias(k) for k, v in counts.items()])
    return counted.repartition(1).sortWithinPartitions(*keys).persist()


def fit_logistic(rows: DataFrame, design: Design = BIRTH_DESIGN, weight: str | None = None):
    """Unpenalised binomial GLM of P(not_home) by iteratively reweighted least squares.

    All predictors are categories, so the fit runs on row counts per combination,
    gathered in one pass; the estimates are those of a fit on single rows.
    """
    count = F.count(F.lit(1)).cast("double") if weight is None else F.sum(weight)
    counted = count_combinations(rows, {"_n": count}, design)
    model = _fit_weighted(counted, "_n", design)
    counted.unpersist()
    return model


def _fit_weighted(counted: DataFrame, weight: str, design: Design):
    """Fit on one row per combination: its share of not_home births, weighted by its births.

    The fit starts from these shares. From labels of 0 and 1 with large weights it would start
    at the limits of the scale and not converge.
    """
    outside = F.sum(F.when(F.col("home") == NOT_HOME, F.col(weight)).otherwise(0.0))
    shares = counted.where(F.col(weight) > 0).groupBy(*[c for c, _ in design.categorical]).agg(
        (outside / F.sum(weight)).alias("label"), F.sum(weight).alias("_weight"))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features", labelCol="label",
                                      regParam=0.0, maxIter=50, tol=1e-10, weightCol="_weight")
    return glm.fit(design.features(shares))


def _deviance(model) -> float:
    """Residual deviance of the single births, whose labels are 0 and 1."""
    def part(share: Column, fitted: Column) -> Column:
        return F.when(share > 0, share * F.log(fitted)).otherwise(0.0)

    share, fitted = F.col("label"), F.col("prediction")
    fit = part(share, fitted) + part(1 - share, 1 - fitted)
    return model.summary.predictions.agg(F.sum(F.col("_weight") * fit * -2)).first()[0]


def logistic_table(spark: SparkSession, model, design: Design = BIRTH_DESIGN) -> DataFrame:
    s = model.summary
    estimates = [float(model.intercept)] + [float(v) for v in model.coefficients]
    se = list(s.coefficientStandardErrors)
    se = se[-1:] + se[:-1]
    deviance = _deviance(model)
    aic = deviance + 2 * len(estimates)
    rows = [(term, estimates[i], float(se[i]), estimates[i] / float(se[i]), deviance, aic)
            for i, term in enumerate([INTERCEPT] + design.terms)]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z double, deviance double, "
              "aic double")


def predict_logistic(model, rows: DataFrame, design: Design = BIRTH_DESIGN,
                     cutoff: float = 0.5) -> DataFrame:
    scored = model.transform(design.features(design.complete(rows)))
    return scored.withColumn("predicted", F.when(F.col("prediction") > cutoff, F.lit(NOT_HOME))
                             .otherwise(F.lit(HOME)))


def fit_tree(rows: DataFrame, design: Design = BIRTH_DESIGN, min_leaf: int = 7,
             max_depth: int = 30, min_gain: float = 0.0, seed: int = 100):
    """Gini classification tree; leaves of at least ``min_leaf`` rows."""
    data = design.features(with_label(design.complete(rows)))
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini",
                                  maxDepth=max_depth, minInstancesPerNode=min_leaf,
                                  minInfoGain=min_gain, leafCol="leaf", seed=seed)
    return tree.fit(data)


def predict_tree(model, rows: DataFrame, design: Design = BIRTH_DESIGN) -> DataFrame:
    scored = model.transform(design.features(design.complete(rows)))
    return scored.withColumn("predicted", F.when(F.col("prediction") == 1.0, F.lit(NOT_HOME))
                             .otherwise(F.lit(HOME)))


def tree_leaves(model, rows: DataFrame, design: Design = BIRTH_DESIGN) -> DataFrame:
    """One row per leaf: its training support, class counts and predicted class."""
    scored = model.transform(design.features(with_label(design.complete(rows))))
    return (scored.groupBy(F.col("leaf").cast("int").alias("leaf"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("label") == 0.0).alias("n_home"),
                 F.count_if(F.col("label") == 1.0).alias("n_not_home"),
                 F.first(F.when(F.col("prediction") == 1.0, F.lit(NOT_HOME))
                         .otherwise(F.lit(HOME))).alias("predicted"))
            .withColumn("share_home", F.col("n_home") / F.col("n")))


# ---------------------------------------------------------------- evaluation

def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b)


def confusion_matrix(scored: DataFrame, reference: str = "home",
                     predicted: str = "predicted", positive: str = HOME,
                     weight: str | None = None) -> DataFrame:
    """Counts with positive class ``positive`` and the statistics derived from them.

    With ``weight`` each row stands for that many rows (pre-aggregated input).
    """
    ref_pos = F.col(reference) == positive
    pred_pos = F.col(predicted) == positive

    def n(cond: Column) -> Column:
        if weight is None:
            return F.count_if(cond)
        return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")

    counts = scored.agg(n(ref_pos & pred_pos).alias("tp"), n(ref_pos & ~pred_pos).alias("fn"),
                        n(~ref_pos & pred_pos).alias("fp"), n(~ref_pos & ~pred_pos).alias("tn"))
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    n = tp + fn + fp + tn
    acc = _ratio(tp + tn, n)
    pe = _ratio((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    sens, spec = _ratio(tp, tp + fn), _ratio(tn, tn + fp)
    return counts.select(
        "tp", "fn", "fp", "tn", acc.alias("accuracy"),
        F.when(pe != 1, (acc - pe) / (1 - pe)).alias("kappa"), sens.alias("sensitivity"),
        spec.alias("specificity"), _ratio(tp, tp + fp).alias("ppv"),
        _ratio(tn, tn + fn).alias("npv"), _ratio(tp + fn, n).alias("prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"))


# Poisson(1) cumulative probabilities P(K <= k) for k = 0..11; a uniform draw u
# becomes the smallest k with u < P(K <= k).
_POISSON1_CDF = list(accumulate(math.exp(-1.0) / math.factorial(k) for k in range(12)))


def poisson_weight(u: Column) -> Column:
    """Poisson(1) count from a uniform draw (inverse CDF)."""
    w = F.when(u < _POISSON1_CDF[0], F.lit(0))
    for k, p in enumerate(_POISSON1_CDF[1:], start=1):
        w = w.when(u < p, F.lit(k))
    return w.otherwise(F.lit(len(_POISSON1_CDF))).cast("double")


def bootstrap_validation(spark: SparkSession, rows: DataFrame, key: str = "record_id",
                         resamples: int = 25, seed: int = 100,
                         design: Design = BIRTH_DESIGN) -> DataFrame:
    """Accuracy and kappa of the logistic model on out-of-bag rows of bootstrap resamples.

    A resample gives every row a Poisson(1) weight from a hash of (seed,
    resample, key) - the distributed form of drawing n rows with replacement.
    One pass over the rows counts, for all resamples, the weight and the
    out-of-bag rows of every combination of categories; the fits and scores
    read only these counts.
    """
    counts = {}
    for r in range(1, resamples + 1):
        drawn = poisson_weight(hash_uniform(F.lit(seed), F.lit(r), F.col(key)))
        counts |= {f"_in{r}": F.sum(drawn), f"_out{r}": F.count_if(drawn == 0)}
    counted = count_combinations(rows, counts, design)
    results = []
    for r in range(1, resamples + 1):
        model = _fit_weighted(counted, f"_in{r}", design)
        scored = predict_logistic(model, counted.where(F.col(f"_out{r}") > 0), design)
        stats = confusion_matrix(scored, weight=f"_out{r}").first()
        results.append((r, stats.tp + stats.fn + stats.fp + stats.tn, stats.accuracy, stats.kappa))
    counted.unpersist()
    return spark.createDataFrame(
        results, "resample int, n_out_of_bag bigint, accuracy double, kappa double")
