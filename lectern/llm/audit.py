"""How much each filter removes, alone and behind others, for every order of the filters.

Every document passes or fails each filter, so a part of the corpus is described whole by
2 x 2 x ... x 2 counts. What a step of an order keeps or removes is that tensor contracted
with one selector per filter: passed, failed, or either. The corpus is read once,
whatever the number of orders, and only the counts are contracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.store import keep

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = r"[#$%&*|]"
FILTERS = "ABCDE"  # few words, repeated words, capitals, symbols, copy of an earlier document
PASS, FAIL, ANY = np.array([[1, 0], [0, 1], [1, 1]])  # weights of passed and failed documents

STEPS = """part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint,
    unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"""


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters on its words, capitals and symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [n_words < LEAST_WORDS, n_distinct * 100 < n_words * LEAST_DISTINCT_PERCENT,
            capitals.cast("bigint") * 100 > F.length(text) * MOST_CAPITALS_PERCENT, text.rlike(SYMBOLS)]


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` of every document: bit ``i`` is set if it fails filter ``i``.

    A document fails the last filter if any document with a smaller id has the same text.
    One without an id has no earlier copy. Null texts and sources are empty.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(text_failures(text))), F.lit(0))
    read = keep(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("failed"),
                            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "judged")
    # Only the first document of each text is looked up again, so a text that many share makes no hot key.
    first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return read.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << len(FILTERS) - 1).otherwise(0)).alias("failed"))


def contract(cells: np.ndarray, chosen: dict[int, np.ndarray]) -> np.ndarray:
    """Sum ``cells`` (parts x 2 x ... x 2 x measures), each filter's axis weighed by its selector."""
    axes = cells.ndim - 2
    operands = [x for i in range(axes) for x in (chosen.get(i, ANY), [i + 1])]
    return np.einsum(cells, [0, *range(1, axes + 2)], *operands, [0, axes + 1])


def order_steps(cells: np.ndarray) -> Iterator[tuple[str, int, dict[str, np.ndarray]]]:
    """Every order, step (from 1) and the counts per part, from ``cells`` of documents,
    good documents and toxic documents."""
    axes = range(cells.ndim - 2)
    removed = {(before, i): contract(cells, {**dict.fromkeys(before, PASS), i: FAIL})
               for i in axes for n in axes for before in map(frozenset, combinations(set(axes) - {i}, n))}
    behind = lambda order, i: removed[frozenset(order[:order.index(i)]), i]
    shapley = {i: sum(behind(order, i)[:, 0] for order in permutations(axes)) for i in axes}
    for order in permutations(axes):
        for step, i in enumerate(order):
            gone = behind(order, i)
            yield "".join(FILTERS[j] for j in order), step + 1, {
                "kept": contract(cells, dict.fromkeys(order[:step + 1], PASS))[:, 0],
                "removed": gone[:, 0], "redundant": removed[frozenset(), i][:, 0] - gone[:, 0],
                "unique_fails": removed[frozenset(axes) - {i}, i][:, 0],
                "good_lost": gone[:, 1], "toxic_lost": gone[:, 2], "shapley": shapley[i]}


def _audit_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 100):
            parts = batch.iloc[start:start + 100]
            cells = np.zeros((len(parts), 1 << len(FILTERS), 3), np.int64)
            for i, counts in enumerate(parts["counts"]):
                for c in counts:
                    cells[i, c["failed"]] = c["n"], c["good"], c["toxic"]
            # The first filter is the lowest bit, and so the last axis of the counts.
            cells = cells.reshape(len(parts), *[2] * len(FILTERS), 3).transpose(
                0, *range(len(FILTERS), 0, -1), len(FILTERS) + 1)
            for order, step, counts in order_steps(cells):
                yield pd.DataFrame({"part": parts["part"].to_numpy(), "filter_order": order, "step": step, **counts})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part of the corpus, order of the filters and step.

    ``docs`` has ``doc_id``, ``text`` and ``source``, whose values are the parts; ``labels``
    has ``doc_id``, ``quality`` and ``toxic``, where 1 marks good and toxic documents. If a
    document has several labels, one that marks it is enough. Repeated rows count each. An
    empty corpus has no parts and gives no rows.
    """
    marks = labels.filter("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)").groupBy("doc_id").agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0))).alias("good"),
        F.max(F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0))).alias("toxic"))
    counts = (failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    # At most 2^5 rows of counts per part.
    tensors = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    return tensors.mapInPandas(_audit_parts, STEPS)


def document_filter_audit(spark, data_dir: str) -> DataFrame:
    """What five filters remove from each source of the documents, in all their orders."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
