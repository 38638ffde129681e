"""Trie of the turns that conversations start with, and what sharing these prefixes saves.

Conversations are put in the order of their turns, so those below one node of the trie are
neighbours, and cut into shards of about equal size, even inside a run of equal ones. A
node can only cross a cut if the conversation at the cut starts with it. The trie of those
few conversations, the skeleton, is sent to every task: a task finishes all other nodes of
its sorted shard by itself and returns partial counts for the nodes of the skeleton, which
are then added up.

Texts are read once and stay where they are; from then on a turn is a digest and a length.
The path of one conversation, about 30 bytes a turn, has to fit into a task's memory.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.store import keep, small

STEP = 20  # characters of a path per turn: 120 bits of a digest
SAMPLED_PER_SHARD = 20  # paths that are looked at to place each cut
IDS_PER_PIECE = 50_000  # ids that are joined in memory at a time

NODE = """conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    saved_tokens bigint, ends_sha256 string"""
# Rows with a ``node`` are shares of a skeleton node: counts, or a piece of its ids in ``ends``.
SHARE = f"{NODE}, last_bytes bigint, parent_node int, node int, ends string"

Skeleton = dict[tuple[int, str], int]  # parent's number and next turn -> number; the root is 0


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (its turns as digests, in order) and ``sizes`` (bytes of each text).

    Turns are ordered by ``turn``, null first, then by digest. Null roles and texts are
    empty. ``conversations`` may name further ``conv_id``, which have no turns. Rows without
    a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256)
    step = F.substring(F.base64(F.unhex(digest)), 1, STEP)
    rows = turns.select("conv_id", F.struct("turn", step.alias("step"), F.octet_length(text).alias("size")).alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("entry"))
    return (rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("entries"))
            .select("conv_id", F.array_join("entries.step", "").alias("path"), F.col("entries.size").alias("sizes")))


def choose_cuts(paths: DataFrame, shards: int) -> list[tuple[str, int]]:
    """Up to ``shards - 1`` conversations (path and id) that cut the table into even parts.

    They come from a sample; any cuts give the same trie.
    """
    rows = max(paths.count(), 1)
    sample = paths.sample(min(1.0, shards * SAMPLED_PER_SHARD / rows), seed=1).select("path", "conv_id").toPandas()
    found = sorted(zip(sample["path"], sample["conv_id"].astype(int)))
    return sorted({found[len(found) * i // shards] for i in range(1, shards)}) if found else []


def skeleton_of(cuts: list[tuple[str, int]]) -> Skeleton:
    nodes: Skeleton = {}
    for path, _ in cuts:
        at = 0
        for i in range(0, len(path), STEP):
            at = nodes.setdefault((at, path[i:i + STEP]), len(nodes) + 1)
    return nodes


class _Node:
    """A node whose conversations are still being read."""

    def __init__(self, depth: int, last_bytes: int, number: int | None):
        self.depth, self.last_bytes, self.number = depth, last_bytes, number
        self.low, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[str] = []  # ids of the conversations that end here
        self.below: list[list] = []  # finished children, which wait for this node's smallest member

    def row(self) -> list:
        ends = hashlib.sha256(",".join(self.ends).encode()).hexdigest() if self.number is None else None
        return [self.low, self.depth, None, self.members, self.children, self.leaves, self.saved, ends,
                self.last_bytes, None, self.number, None]


def _close(node: _Node, parent: _Node | None, out: list[list]) -> None:
    """Finish ``node``, count it in its parent, and pass on the rows that are complete."""
    if node.number is None:
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.last_bytes
        for row in node.below:
            row[2] = node.low
        out += node.below
    elif node.ends:
        out.append([int(node.ends[0])] + [None] * 9 + [node.number, ",".join(node.ends)])
    row = node.row()
    if parent is not None:
        parent.low = node.low if parent.low is None else min(parent.low, node.low)
        parent.members += node.members
        if node.number is None:
            parent.children, parent.leaves, parent.saved = (
                parent.children + 1, parent.leaves + node.leaves, parent.saved + node.saved)
        row[9] = parent.number
    (out if parent is None or parent.number is not None else parent.below).append(row)


def shard_nodes(batches: Iterator[pd.DataFrame], skeleton: Skeleton) -> Iterator[pd.DataFrame]:
    """Nodes of one shard, whose conversations come sorted by path and id."""
    columns = [c.split()[0] for c in SHARE.split(",")]
    frame = lambda rows: pd.DataFrame(rows, columns=columns, dtype=object)
    open_nodes, last, out = [_Node(0, 0, 0)], "", []
    for batch in batches:
        for conv_id, path, sizes in zip(batch["conv_id"], batch["path"], batch["sizes"]):
            common, most = 0, min(len(last), len(path))
            if path == last:
                common = len(path)
            while common < most and path[common:common + STEP] == last[common:common + STEP]:
                common += STEP
            while len(open_nodes) > common // STEP + 1:
                _close(open_nodes.pop(), open_nodes[-1], out)
            for i in range(common, len(path), STEP):
                above = open_nodes[-1].number
                number = None if above is None else skeleton.get((above, path[i:i + STEP]))
                open_nodes.append(_Node(i // STEP + 1, int(sizes[i // STEP]), number))
            node, last = open_nodes[-1], path
            node.low = conv_id if node.low is None else min(node.low, conv_id)
            node.members += 1
            node.ends.append(str(conv_id))
            if node.number is not None and len(node.ends) >= IDS_PER_PIECE:
                out.append([int(node.ends[0])] + [None] * 9 + [node.number, ",".join(node.ends)])
                node.ends = []
        if len(out) > 10_000:
            yield frame(out)
            out = []
    if open_nodes[0].members or len(open_nodes) > 1:
        while open_nodes:
            node = open_nodes.pop()
            _close(node, open_nodes[-1] if open_nodes else None, out)
    yield frame(out)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of all ids of each node, whose pieces come one after another."""
    node, digest = None, None
    for batch in batches:
        for number, ends in zip(batch["node"], batch["ends"]):
            if number == node:
                digest.update(b"," + ends.encode())
                continue
            if node is not None:
                yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})
            node, digest = number, hashlib.sha256(ends.encode())
    if node is not None:
        yield pd.DataFrame({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _add_up(shares: list[dict], skeleton: Skeleton) -> list[dict]:
    """The skeleton's nodes, from the sums of their shares. Children have larger numbers than parents."""
    above = {number: parent for (parent, _), number in skeleton.items()}
    nodes = {share["node"]: share for share in shares}
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["last_bytes"]
        parent = nodes.get(above.get(number))
        node["parent_conv_id"] = None if parent is None else parent["conv_id"]
        if parent is not None:
            for column, more in (("n_children", 1), ("n_leaves", node["n_leaves"]), ("saved_tokens", node["saved_tokens"])):
                parent[column] += more
    return list(nodes.values())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per node of the trie of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns, from the root with none; its members are
    the conversations that start with it. ``conv_id`` is the smallest member, ``n_leaves``
    counts nodes without children in its subtree, ``saved_tokens`` the bytes of last turns
    that its subtree holds once instead of once per member, and ``ends_sha256`` covers the
    ids, ascending and joined by commas, of the members that end there. See
    ``conversation_paths`` for nulls and ties; without conversations there are no nodes.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = keep(conversation_paths(turns, conversations), "paths")
    cuts = choose_cuts(paths, shards)
    skeleton = skeleton_of(cuts)
    sent = spark.sparkContext.broadcast((cuts, skeleton))

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(sent.value[0], key) for key in zip(path, conv_id)], dtype="int32")

    nodes = keep(paths.repartitionById(len(cuts) + 1, shard("path", "conv_id")).sortWithinPartitions("path", "conv_id")
                 .mapInPandas(lambda batches: shard_nodes(batches, sent.value[1]), SHARE), "nodes")
    pieces = nodes.filter("ends IS NOT NULL").select("node", "conv_id", "ends")
    digests = (pieces.repartition("node").sortWithinPartitions("node", "conv_id")
               .mapInPandas(_digests, "node int, ends_sha256 string"))

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    summed = (nodes.filter("node IS NOT NULL AND ends IS NULL").groupBy("node", "depth", "last_bytes")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counts]))
    shares = _add_up([r.asDict() for r in summed.collect()], skeleton)
    columns = [c.split()[0] for c in NODE.split(",")]
    finished = nodes.filter("node IS NULL")
    if not shares:
        return finished.select(columns)
    added = spark.createDataFrame([[share[c] for c in ["node", *columns[:-1]]] for share in shares],
                                  "node int, " + NODE.rsplit(",", 1)[0])
    no_ends = hashlib.sha256().hexdigest()
    added = keep(added.join(digests, "node", "left").fillna(no_ends, "ends_sha256"), "skeleton")
    parents = small(added.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("_above")))
    return (finished.join(parents, "parent_node", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(columns)
            .unionByName(added.select(columns)))
