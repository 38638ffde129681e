"""Quality selection by importance resampling.

Two hashed n-gram models are counted: one over texts judged good (the target) and one
over the whole corpus (the raw text). A document's log weight is the log ratio of its
probability under the two. Gumbel noise on the log weights turns the largest ``k`` keys
into a sample without replacement in proportion to the weights.

The models generate each character from the two before it (ASCII case and digits
folded), and say for each word whether it repeats the word before it. As they are
conditional, a language or a few very long texts with a larger share of one corpus do
not change the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.language import is_held_out
from lectern.llm.store import keep
from lectern.llm.text import blocks, word_hashes

CONTEXTS, OUTCOMES = 1 << 12, 1 << 6  # hashed pairs of characters, hashed next characters
WORDS = CONTEXTS * OUTCOMES  # outcomes of a word: new, or the same as the one before
BUCKETS = WORDS + OUTCOMES
PSEUDO_COUNT = 300  # how often a context must be seen before it moves a score much
TARGET_SAMPLE = 20_000  # most good documents that the target model is fitted on
TEXT_EVENTS = 200  # every text weighs as much as one of this length
LEAST_LOG_WEIGHT = -20.0  # texts below are far more typical of the raw corpus than of good text


def _character_numbers() -> np.ndarray:
    numbers = np.random.default_rng(5).integers(0, 2**32, 0x110000, dtype=np.uint32)
    numbers[ord("A"):ord("Z") + 1] = numbers[ord("a"):ord("z") + 1]
    numbers[ord("0"):ord("9") + 1] = numbers[ord("0")]
    return numbers


_characters: list[np.ndarray] = []


def _ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text positions, buckets) of all n-grams, block by block."""
    if not _characters:
        _characters.append(_character_numbers())
    for owners, pieces in blocks([f" {t} " if t else "" for t in texts], overlap=2):
        codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        if len(codes) < 3:
            continue
        numbers = _characters[0][codes]
        context = (numbers[:-2] * np.uint32(0x9E3779B1) + numbers[1:-1]) >> np.uint32(20)
        bucket = (context << np.uint32(6)) | (numbers[2:] >> np.uint32(26))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        inside = np.ones(len(bucket), bool)
        for back in (1, 2):  # trigrams that reach into the next piece
            cut = np.cumsum(lengths) - back
            inside[cut[(cut >= 0) & (cut < len(bucket))]] = False
        yield np.repeat(owners, lengths)[:-2][inside], bucket[inside]
    words, first = word_hashes(texts)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[first[:-1][first[:-1] < len(words)]] = False
    yield np.repeat(np.arange(len(texts)), np.diff(first)), WORDS + same


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams per bucket in all texts of one partition and in its target texts."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch["good"].to_numpy(bool)
        for start in range(0, len(batch), 500):
            part = good[start:start + 500]
            for owner, bucket in _ngrams(list(batch["text"].iloc[start:start + 500])):
                raw += np.bincount(bucket, minlength=BUCKETS)
                if part.any():
                    target += np.bincount(bucket[part[owner]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": used, "raw": raw[used], "target": target[used]})


def learn_log_ratios(docs: DataFrame, good_ids: DataFrame, doc_id: str = "doc_id",
                     text: str = "text") -> np.ndarray:
    """Log ratio of target to raw probability per context and outcome, from all ``docs``.

    ``good_ids`` (one column ``doc_id``, at most ``TARGET_SAMPLE`` rows) names the target
    texts. Without any, all ratios are 0.
    """
    good = F.broadcast(good_ids.select(F.col("doc_id").alias("_id")).distinct())
    marked = (docs.join(good, docs[doc_id] == F.col("_id"), "left")
              .select(docs[text].alias("text"), F.col("_id").isNotNull().alias("good")))
    counts = (marked.mapInPandas(_count, "bucket bigint, raw bigint, target bigint")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
              .toPandas())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    raw, target = raw.reshape(-1, OUTCOMES), target.reshape(-1, OUTCOMES)
    expected = np.where(raw, raw, 1) / np.maximum(raw.sum(axis=1, keepdims=True), 1)
    seen = target.sum(axis=1, keepdims=True)
    return np.log((target / expected + PSEUDO_COUNT) / (seen + PSEUDO_COUNT)).ravel()


def score(docs: DataFrame, log_ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``log_weight`` to every row (replacing such a column); 0 for an empty or null text.

    It is the mean log ratio of the text's characters and words, times ``TEXT_EVENTS``.
    """

    @F.pandas_udf("double")
    def log_weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            weights = [np.zeros(0)]
            for start in range(0, len(batch), 500):
                part = list(batch.iloc[start:start + 500])
                total, events = np.zeros(len(part)), np.zeros(len(part))
                for owner, bucket in _ngrams(part):
                    total += np.bincount(owner, weights=log_ratios[bucket], minlength=len(part))
                    events += np.bincount(owner, minlength=len(part))
                weights.append(total / np.maximum(events, 1) * TEXT_EVENTS)
            yield pd.Series(np.concatenate(weights))

    return docs.withColumn("log_weight", log_weight(F.col(text)))


def kth_largest(rows: DataFrame, value: str, k: int, cells: int = 4096) -> float:
    """The ``k``-th largest ``value``, found by counting ever finer cells.

    Each pass sends at most ``cells`` counts to the driver. Returns infinity for ``k`` = 0.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    if k <= 0 or low is None:
        return float("inf")
    while low < high:
        width = (high - low) / cells
        if low + width == low:
            break
        inside = rows.filter(F.col(value).between(low, high))
        cell = F.least(F.floor((F.col(value) - low) / width), F.lit(cells - 1))
        counts = inside.groupBy(cell.alias("cell")).agg(
            F.count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for row in sorted(counts, reverse=True):
            if k <= row.n:
                break
            k -= row.n
        if k == row.n:
            return row.low
        if k == 1:
            return row.high
        low, high = row.low, row.high
    return low


def resample(scored: DataFrame, k: int, doc_id: str = "doc_id") -> DataFrame:
    """Add ``key`` (log weight plus Gumbel noise) and ``keep``: true for the ``k`` largest keys.

    The noise is a function of the id, so reruns agree. Rows with equal keys, such as
    repeated rows, are kept or left together.
    """
    uniform = (F.pmod(F.xxhash64(F.col(doc_id), F.lit("gumbel")), F.lit(2**52)) + 0.5) / 2.0**52
    keyed = keep(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "keys")
    return keyed.withColumn("keep", F.col("key") >= F.lit(kth_largest(keyed, "key", k)))


def _good_sample(labels: DataFrame) -> DataFrame:
    good = labels.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_SAMPLE)


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Weigh every document and sample as many as have at least ``LEAST_LOG_WEIGHT``.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good). Returns ``doc_id``, ``log_weight``,
    ``key`` and ``keep``.
    """
    ratios = learn_log_ratios(docs, _good_sample(labels))
    scored = keep(score(docs.select("doc_id", "text"), ratios).drop("text"), "weights")
    return resample(scored, scored.filter(F.col("log_weight") >= LEAST_LOG_WEIGHT).count())


def document_quality(spark, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether the sample keeps it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return select_documents(docs, labels).select("doc_id", "log_weight", "keep")
