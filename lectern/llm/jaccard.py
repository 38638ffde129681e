"""Exact similarity join of documents on their sets of word shingles.

All shingles have one global order, which is cut into fragments. A task gets one fragment of
every set and counts in how many sets each shingle occurs. Most occur in one only and can
never be shared, so they are dropped there; a set is from then on its size and its few
shared shingles, the rarest first. Two sets that are similar enough share one of their
first shingles in that order, which makes the candidates. Their partial overlaps are
counted fragment by fragment and summed per pair.

Equal sets are one node, and of the sets that meet at a shingle all are first compared with
the cleanest, which has the fewest shingles of its own. A large group of near copies hangs
together through it. Sets that it leaves out are only compared further if their shared
shingles are many enough to reach the similarity with a set of some size that is present.
So the pairs grow with the members of a group, not with their square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.llm.store import keep, small
from lectern.llm.text import mix, word_hashes

SHINGLE_WORDS = 4
SIMILARITY = (85, 100)  # intersection over union, as a fraction of whole numbers
TEXTS_PER_PACK = 1_000  # texts whose shingles are dealt out together
FRAGMENT_SHINGLES = 2_000_000  # shingles of one fragment, about: what a task holds in memory
MOST_FRAGMENTS = 8_192
COUNT_FRAGMENTS = 8  # fragments in which overlaps are counted
_HASH_BYTES = 6  # of a shingle's hash that are kept
_MOST_COUNTED = (1 << 15) - 1


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, first = word_hashes(texts)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i, factor in enumerate(factors):
        sums += hashes[i:i + len(sums)] * factor
    sums = mix(sums)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= words:
            yield np.unique(sums[start:end - words + 1])
        else:
            few = hashes[start:end]
            yield mix(np.sum(few * factors[:len(few)], dtype=np.uint64, keepdims=True) + np.uint64(len(few)))[:len(few)]


def _packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_PER_PACK):
            yield batch.iloc[start:start + TEXTS_PER_PACK]


def _set_id(elements: np.ndarray) -> np.uint64:
    """Equal for equal sets."""
    return np.sum(mix(elements), dtype=np.uint64)


def _describe(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every document."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _packs(batches):
            found = [(len(s), _set_id(s)) for s in shingle_sets(list(part["text"]), words)]
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_shingles": [n for n, _ in found],
                                "set_id": np.array([i for _, i in found], np.uint64).view(np.int64)})
    return texts.mapInPandas(rows, "doc_id bigint, n_shingles bigint, set_id bigint")


_PACKED = "part int, sets binary, counts binary, items binary"


def _pack(part: np.ndarray, owners: np.ndarray, items: np.ndarray, n_bytes: int) -> pd.DataFrame:
    """One row per ``part``: the ids of its sets, how many items each has, and the items, cut to ``n_bytes``.

    The items of a set in a part must stand together.
    """
    order = np.argsort(part, kind="stable")
    part, owners, items = part[order], owners[order], items[order]
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    rows = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        firsts = np.flatnonzero(np.diff(owners[start:end]) != 0) + 1
        firsts = np.concatenate([[0], firsts])
        rows.append((int(part[start]), owners[start:end][firsts].tobytes(), np.diff(firsts, append=end - start).astype(np.uint32).tobytes(),
                     np.ascontiguousarray(items[start:end]).view(np.uint8).reshape(-1, 8)[:, :n_bytes].tobytes()))
    return pd.DataFrame(rows, columns=["part", "sets", "counts", "items"])


def _unpack(rows: list[tuple[bytes, bytes, bytes]], n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Set ids and items of packed rows, one each per item."""
    counts = np.concatenate([np.frombuffer(c, np.uint32) for _, c, _ in rows])
    owners = np.repeat(np.concatenate([np.frombuffer(s, np.int64) for s, _, _ in rows]), counts)
    items = np.zeros((len(owners), 8), np.uint8)
    items[:, :n_bytes] = np.frombuffer(b"".join(i for _, _, i in rows), np.uint8).reshape(-1, n_bytes)
    return owners, items.view(np.int64).ravel()


def _each_part(batches: Iterator[pd.DataFrame], n_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What each part holds; its rows come one after another."""
    at, rows = None, []
    for batch in batches:
        for part, *row in zip(*(batch[c] for c in ("part", "sets", "counts", "items"))):
            if part != at and rows:
                yield _unpack(rows, n_bytes)
                rows = []
            at = part
            rows.append(row)
    if rows:
        yield _unpack(rows, n_bytes)


def _deal(batches: Iterator[pd.DataFrame], words: int, fragments: int) -> Iterator[pd.DataFrame]:
    """The shingles of some texts, packed by fragment of the global order."""
    for part in _packs(batches):
        sets = list(shingle_sets(list(part["text"]), words))
        elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
        owners = np.repeat(np.array([_set_id(s) for s in sets], np.uint64).view(np.int64), [len(s) for s in sets])
        fragment = ((elements >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        yield _pack(fragment.astype(np.int64), owners, elements, _HASH_BYTES)


def _count_fragments(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """The shingles that several sets have, preceded by how many have them, packed by groups of sets."""
    for owners, elements in _each_part(batches, _HASH_BYTES):
        order = np.lexsort((owners, elements))
        elements, owners = elements[order], owners[order]
        fresh = np.diff(elements, prepend=-1) != 0
        once = fresh | np.concatenate([[True], owners[1:] != owners[:-1]])  # copies have the same set id
        elements, owners, fresh = elements[once], owners[once], fresh[once]
        held = np.diff(np.flatnonzero(fresh), append=len(elements))
        held = np.repeat(held, held)
        entries = (np.minimum(held, _MOST_COUNTED) << (8 * _HASH_BYTES) | elements)[held > 1]
        owners = owners[held > 1]
        order = np.argsort(owners, kind="stable")
        yield _pack(owners[order] % parts, owners[order], entries[order], 8)


def _entries_of_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for owners, entries in _each_part(batches, 8):
        order = np.lexsort((entries, owners))
        owners, starts = np.unique(owners[order], return_index=True)
        yield pd.DataFrame({"set_id": owners, "entries": np.split(entries[order], starts[1:])})


def shared_shingles(texts: DataFrame, n_shingles: int, words: int) -> DataFrame:
    """``set_id`` and ``entries`` of every set that shares shingles with another one.

    An entry is a shingle, preceded by the number of sets that have it; so entries sort from
    the rarest on, alike for all sets. ``n_shingles`` is the number in all ``texts``.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(max(n_shingles // FRAGMENT_SHINGLES + 1, tasks), MOST_FRAGMENTS)
    together = lambda rows: (rows.repartitionById(min(tasks, parts), F.col("part") % min(tasks, parts))
                             .sortWithinPartitions("part"))
    dealt = texts.mapInPandas(lambda batches: _deal(batches, words, parts), _PACKED)
    counted = together(dealt).mapInPandas(lambda batches: _count_fragments(batches, parts), _PACKED)
    return together(counted).mapInPandas(_entries_of_sets, "set_id bigint, entries array<bigint>")


def _may_link(n: Column, m: Column, shared: Column, similarity: tuple[int, int]) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with at most ``shared`` in common can be linked."""
    part, whole = similarity
    return ((shared * (part + whole) >= (n + m) * part) & (n * whole >= m * part) & (m * whole >= n * part))


def _linked(pairs: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of set ids whose similarity reaches the threshold."""
    pairs = keep(pairs, "pairs")
    wanted = keep(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "wanted")
    fragment = lambda k: F.filter("entries", lambda e: F.shiftright(e, 8 * _HASH_BYTES - 3).bitwiseAND(COUNT_FRAGMENTS - 1) == k)
    cut = keep(sets.join(small(wanted), "set_id").select("set_id", "n", F.posexplode(F.array(*map(fragment, range(COUNT_FRAGMENTS))))
                                                         .alias("fragment", "hashes")), "fragments")
    one, other = (cut.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), "fragment", F.col("hashes").alias(f"of_{x}"))
                  for x in "ab")
    overlaps = (pairs.join(one, "a").join(other, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b")
                .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("common")))
    return keep(overlaps.filter(_may_link(F.col("n_a"), F.col("n_b"), F.col("common"), similarity)).select("a", "b"), "linked")


def linked_sets(sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Links (``a``, ``b``) that connect the same sets as all links do.

    ``sets`` has ``set_id``, ``n`` (its size) and ``entries`` (its shared shingles).
    """
    part, whole = similarity
    # A set is found by its first shingles, one more than it may lack of any set that it is linked
    # with. Those that no other set has come first and need no entry. Sets of very different sizes
    # are kept apart: linked ones are in the same class of sizes or in neighbouring ones.
    first = F.col("n") - F.ceil(F.col("n") * part / whole) + 1 - (F.col("n") - F.size("entries"))
    size_class = F.floor(F.log("n") * ((1 - 1e-9) / math.log(whole / part)))
    # At the first shingle that two sets share, they can only share those from there on.
    marks = keep(sets.select("set_id", "n", F.size("entries").alias("shared"), size_class.alias("class"),
                             F.posexplode(F.slice("entries", 1, F.greatest(first, F.lit(0)).cast("int"))).alias("place", "entry"))
                 .select("set_id", "n", (F.col("shared") - F.col("place")).alias("shared"), "entry",
                         F.explode(F.array("class", F.col("class") + 1)).alias("class")), "marks")
    key = ["entry", "class"]
    cleanest = F.struct((F.col("shared") - F.col("n")).alias("own"), "shared", "set_id")
    hubs = keep(marks.groupBy(key).agg(F.max(cleanest).alias("hub"), F.count(F.lit(1)).alias("sets"))
                .filter("sets > 1").select(*key, F.col("hub.set_id").alias("hub")), "hubs")
    met = keep(marks.join(small(hubs), key), "met")
    to_hub = _linked(met.filter("set_id != hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct(),
                     sets, similarity)

    groups = small(keep(connected_components(to_hub, "a", "b"), "groups"))
    of_hub = groups.select(F.col("node").alias("hub"), F.col("component").alias("of_hub"))
    placed = keep(met.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(of_hub, "hub", "left")
                  .select(*key, "set_id", "n", "shared", F.coalesce("component", "set_id").alias("component"),
                          F.coalesce("of_hub", "hub").alias("of_hub")), "placed")
    outside = placed.filter("component != of_hub")
    present = placed.groupBy(*key, F.col("n").alias("m")).agg(F.max("shared").alias("most"))
    left = keep(outside.join(present, key).filter(
        _may_link(F.col("n"), F.col("m"), F.least("shared", "most"), similarity)).drop("most", "of_hub"), "left")
    others = placed.select(*key, F.col("n").alias("m"), F.col("set_id").alias("other"), F.col("shared").alias("of_other"),
                           F.col("component").alias("elsewhere"))
    across = (left.join(others, [*key, "m"]).filter("component != elsewhere")
              .filter(_may_link(F.col("n"), F.col("m"), F.least("shared", "of_other"), similarity))
              .select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct())
    return to_hub.union(_linked(across, sets, similarity))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                   similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of shingles of ``words`` words have at least the
    ``similarity`` (intersection over union), a fraction of whole numbers above 0.
    ``component_id`` is the smallest id that links reach; ids are whole numbers. A null
    text, or one without words, has no shingles and is linked with nothing. Repeated rows
    are kept and change no link.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    described = keep(_describe(texts, words), "described")
    same = keep(described.filter("n_shingles > 0").groupBy("set_id")
                .agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("first_id")), "same")
    if similarity[0] < similarity[1]:
        total = described.agg(F.sum("n_shingles")).first()[0] or 0
        sets = keep(shared_shingles(texts, total, words).join(same, "set_id").select("set_id", "n", "entries"), "sets")
        # From set ids to the smallest document of each component.
        groups = connected_components(linked_sets(sets, similarity), "a", "b").withColumnRenamed("node", "set_id")
        placed = same.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
        same = placed.join(lowest, "component").select("set_id", "component_id")
    else:
        same = same.select("set_id", F.col("first_id").alias("component_id"))
    # An empty set has no entry in ``same``, and a document with it is its own component.
    return (described.join(small(keep(same, "components")), "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
