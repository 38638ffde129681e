"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. Whole epochs of a source come first; the
rest of its target is filled by Efraimidis-Spirakis sampling: each document draws an
exponential key divided by its quality weight, and documents are taken in key order
while their summed sizes fit the rest.

Only DataFrame functions are used. The order within a source is cut into key ranges, so
a source with most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.store import keep

SEPARATORS = " \t\n\x0b\f\r"
MOST_EPOCHS = 3
KEY_RANGES = 4096  # per source
MOST_ROUNDS = 6  # of filling what is left of a target


def word_count(text: str) -> Column:
    """Words between white space; 0 for null."""
    trimmed = F.btrim(F.col(text), F.lit(SEPARATORS))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))) \
        .otherwise(0).cast("bigint")


def prose_share(text: str) -> Column:
    """Share of letters and white space in a text, at least 0.05: a cheap quality weight."""
    others = F.length(F.regexp_replace(text, "[\\p{L}\\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(1 - others / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def source_targets(sizes: DataFrame, total_share: float = 1.0, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Target words per source, from one row per source with ``source``, ``weight`` and ``source_size``.

    The targets are in proportion to the weights and add up to ``total_share`` of all
    words. None exceeds ``most_epochs`` times its source; what a source can't take goes
    to the others by weight. Sources are filled in the order in which they reach that
    bound: the words per unit of weight that are left for the others rise with every
    source that the bound holds back, then fall, so their maximum is the final level.
    """
    cap = F.col("source_size") * most_epochs
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * total_share
    level = (budget - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    filled = sizes.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return (filled.withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("weight")))
            .drop("_level"))


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, 1, ... by code point order of the sources, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", (place - 1) % cycle + 1)


def take(docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    ``docs`` has ``source``, ``size`` and ``quality``; ``targets`` comes from
    ``source_targets``. Documents are taken in key order while they fit, then shorter ones;
    one more, the best fit, fills what is left. Keys depend only on the id, so reruns agree.
    Documents of size 0 take 0. Equal keys are taken in order of id and size.
    """
    uniform = (F.pmod(F.xxhash64(F.col(doc_id), F.lit("mix")), F.lit(2**52)) + 0.5) / 2.0**52
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    keyed = (docs.drop("source_size", "target", "taken")
             .withColumn("_key", -F.log(uniform) / F.col("quality"))
             .withColumn("_cell", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES)))
    ordered = keep(_by_source(keyed, targets.select("source", "source_size", "target"))
                   .withColumns({"_epochs": epochs, "_gap": F.col("target") - epochs * F.col("source_size"), "_row": F.monotonically_increasing_id()}), "order")

    # Take documents in key order while they fit. One that is too long ends a round; the next
    # goes on with those that fit into what is left, until hardly any of it is.
    left, chosen = ordered.filter("size > 0").select("source", "size", F.col(doc_id).alias("id"), "_key", "_cell", "_gap", "_row"), []
    for _ in range(MOST_ROUNDS):
        left = _running_sizes(left.filter(F.col("size") <= F.col("_gap")))
        left = keep(left.withColumn("_fits", F.col("_through") <= F.col("_gap")), "round")
        chosen.append(left.filter("_fits").select("_row"))
        filled = left.filter("_fits").groupBy("source").agg(F.max("_through").alias("_filled"))
        if filled.isEmpty():
            break
        left = (_by_source(left.filter("NOT _fits"), filled, how="left")
                .withColumn("_gap", F.col("_gap") - F.coalesce("_filled", F.lit(0))).drop("_filled", "_through", "_fits"))
    picked = keep(reduce(DataFrame.union, chosen).withColumn("_picked", F.lit(1)), "picked")

    marked = keep(ordered.join(picked, "_row", "left").fillna(0, "_picked"), "marked")
    gaps = marked.groupBy("source").agg((F.max("_gap") - F.sum(F.col("size") * F.col("_picked"))).alias("_open"))
    miss = F.abs(F.col("_open") - F.col("size"))
    last = (_by_source(marked.filter("_picked = 0"), gaps).filter(miss < F.col("_open"))
            .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "_key", "_row")).alias("_last")))
    times = F.col("_epochs") + F.col("_picked") + F.coalesce(F.col("_last._row") == F.col("_row"), F.lit(False)).cast("int")
    return (_by_source(marked, last, how="left").withColumn("taken", (F.col("size") * times).cast("bigint"))
            .drop("_key", "_cell", "_row", "_gap", "_epochs", "_picked", "_last"))


def _running_sizes(rows: DataFrame) -> DataFrame:
    """Add ``_through``: the sizes of a source's rows in key order up to each row, summed.

    Key ranges are summed first, so that no task orders a whole source.
    """
    earlier = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("source", "_cell").agg(F.sum("size").alias("_size"))
             .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size"))
    in_cell = (Window.partitionBy("source", "_cell").orderBy("_key", "id", "size", "_row")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_by_source(rows, cells, "_cell")
            .withColumn("_through", F.col("_before") + F.sum("size").over(in_cell)).drop("_before"))


def _by_source(rows: DataFrame, others: DataFrame, *more: str, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null, and on the columns ``more``."""
    renamed = others.withColumnsRenamed({c: f"_of_{c}" for c in ("source", *more)})
    same = F.col("source").eqNullSafe(F.col("_of_source"))
    for c in more:
        same &= F.col(c) == F.col(f"_of_{c}")
    return rows.join(renamed, same, how).drop("_of_source", *[f"_of_{c}" for c in more])


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Mix all sources of ``docs`` by cyclic weights, as many words as the corpus has.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
    """
    sized = keep(docs.select(doc_id, "source", word_count(text).alias("size"),
                             prose_share(text).alias("quality")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return take(sized, source_targets(cyclic_weights(sizes)), doc_id).drop("quality")


def document_mix(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
