"""Language profiles and importance resampling on small made-up corpora."""

import random

from pyspark.sql import functions as F

from lectern.llm import language, quality

SYLLABLES = {"north": "ka to mi re su na", "south": "zul gro vek dran plif brux"}


def _text(rng, lang, words=60):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def _labelled(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i in range(40) for lang in SYLLABLES]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_unseen_texts(spark):
    profiles = language.learn_profiles(_labelled(spark))
    rng = random.Random(2)
    odd = [("null", None, "und"), ("empty", "", "und"), ("digits", "12 34!", "und"),
           ("long", _text(rng, "south", 300_000), "south")]
    rows = [(f"{lang}{i}", _text(rng, lang, 12), lang) for i in range(20) for lang in SYLLABLES] + odd + odd
    found = language.identify(spark.createDataFrame(rows, "score string, text string, want string"), profiles)
    assert found.columns == ["score", "text", "want", "lang_pred"]
    got = found.select("want", "lang_pred", "score").collect()
    assert len(got) == len(rows)
    assert all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in got)
    assert all((r.score == 0) == (r.want == "und") for r in got)


def test_language_without_labels_or_rows(spark):
    none = _labelled(spark).filter("false")
    assert language.learn_profiles(none) == {}
    assert language.identify(none, language.learn_profiles(_labelled(spark))).count() == 0


def test_a_filter_on_the_language_does_not_predict_again(spark):
    docs = _labelled(spark)
    found = language.identify(docs, language.learn_profiles(docs)).filter("lang_pred = 'north' AND score > 0.1")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == 40


def test_profiles_do_not_depend_on_partitions(spark):
    docs = _labelled(spark)
    one, many = language.learn_profiles(docs.coalesce(1)), language.learn_profiles(docs.repartition(7))
    assert all((one[k] == many[k]).all() for k in SYLLABLES)


def test_resampling_keeps_good_texts(spark):
    rng = random.Random(3)
    good = [(i, _text(rng, "north"), 1) for i in range(150)]
    bad = [(1000 + i, " ".join(f"{w}###" for w in _text(rng, "north").split()), 0) for i in range(20)]
    stuck = [(2000 + i, " ".join(["kato"] * 60), 0) for i in range(20)]
    rows = spark.createDataFrame(good + bad + stuck + [(3000, None, 1), (3001, "", 1)],
                                 "doc_id long, text string, quality int")
    found = {r.doc_id: r for r in quality.select_documents(rows.drop("quality"), rows.drop("text")).collect()}
    assert len(found) == 192
    assert all(found[i].keep for i, _, _ in good)
    assert not any(found[i].keep for i, _, _ in bad + stuck)
    assert found[3000].log_weight == found[3001].log_weight == 0


def test_kth_largest_is_exact(spark):
    rng = random.Random(4)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 50 + [1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values, reverse=True)
    assert [quality.kth_largest(rows, "v", k) for k in (1, 7, 900, 3051)] == [ordered[k - 1] for k in (1, 7, 900, 3051)]
    assert quality.kth_largest(rows, "v", 0) == float("inf")
    assert quality.kth_largest(rows.filter(F.lit(False)), "v", 3) == float("inf")
