"""Packing of token sequences into id matrices of fixed width.

Documents longer than a row are split without loss. The pieces are packed by best-fit
decreasing: each goes into the fullest row that still has room, found by a search in a
segment tree over the remaining capacities. A packed row stores its ids as binary, the
cumulative lengths of its segments and the position of every token in its segment.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 4096
PADDING = 0
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PACKED = ("ids binary, cu_seqlens array<int>, position_ids binary, doc_ids array<bigint>, "
          "doc_starts array<int>, n_tokens int")


class Rows:
    """Open rows by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.filled = [0] * (2 * self.leaves)  # rows below each node
        self.by_room: list[list[int]] = [[] for _ in range(width + 1)]
        self.width, self.count = width, 0

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def place(self, length: int) -> int:
        """The row with the least room for ``length`` tokens, a new one if none has."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                row, room = self.count, self.width
                self.count += 1
                return self._put(row, room - length)
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self._put(self.by_room[room].pop(), room - length)

    def _put(self, row: int, room: int) -> int:
        self.by_room[room].append(row)
        self._add(room, 1)
        return row


def pack_rows(lengths: np.ndarray, width: int) -> np.ndarray:
    """Row number of every piece; pieces of 1 to ``width`` tokens, longest first."""
    rows, found = Rows(width), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        found[i] = rows.place(int(lengths[i]))
    return found


def _packed(width: int, pack_tokens: int):
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, int, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                ids = np.asarray(ids, np.int32)
                for start in range(0, len(ids), width):
                    held.append((doc_id, start, ids[start:start + width]))
                tokens += len(ids)
                if tokens >= pack_tokens:
                    yield _matrix(held, width)
                    held, tokens = [], 0
        if held:
            yield _matrix(held, width)
    return packed


def _matrix(pieces: list[tuple[int, int, np.ndarray]], width: int) -> pd.DataFrame:
    lengths = np.array([len(p[2]) for p in pieces])
    rows = pack_rows(lengths, width)
    out = []
    for members in np.split(order := np.argsort(rows, kind="stable"), np.flatnonzero(np.diff(rows[order])) + 1):
        ids, positions = np.full(width, PADDING, np.int32), np.zeros(width, np.int32)
        ends = np.cumsum(lengths[members])
        ids[:ends[-1]] = np.concatenate([pieces[i][2] for i in members])
        positions[:ends[-1]] = np.concatenate([np.arange(n) for n in lengths[members]])
        out.append((ids.tobytes(), [0, *ends.tolist()], positions.tobytes(), [pieces[i][0] for i in members],
                    [pieces[i][1] for i in members], int(ends[-1])))
    return pd.DataFrame(out, columns=["ids", "cu_seqlens", "position_ids", "doc_ids", "doc_starts", "n_tokens"])


def pack(tokens: DataFrame, width: int = ROW_TOKENS, pack_tokens: int = 4_000_000) -> DataFrame:
    """Pack ``doc_id`` and ``ids`` into rows of ``width`` tokens.

    Returns ``ids`` and ``position_ids`` (little-endian 32-bit integers, ``width`` of each,
    padded with 0), ``cu_seqlens`` (from 0 to ``n_tokens``), and per segment the document and
    the place in it where the segment starts. Positions restart in every segment. Rows are
    filled from groups of about ``pack_tokens`` tokens, so memory is bounded and only the
    last rows of a group have padding to speak of. Documents without tokens leave nothing.
    """
    return tokens.select("doc_id", "ids").mapInPandas(_packed(width, pack_tokens), PACKED)


def unpack(packed: DataFrame) -> DataFrame:
    """The documents of packed rows: ``doc_id`` and ``ids``, in no particular order."""
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc, start, ids[a:b]) for row in batch.itertuples()
                                for ids in [np.frombuffer(row.ids, np.int32)]
                                for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:])],
                               columns=["doc_id", "start", "ids"])
    return (packed.mapInPandas(segments, "doc_id bigint, start int, ids array<int>").groupBy("doc_id")
            .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("start", "ids"))), lambda s: s.ids)).alias("ids")))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenize(docs: DataFrame, ranks_path: str, end_of_text: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` of every text with byte-pair ranks; each ends with the free id
    after the last rank, also a null or empty one."""
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoders: list[tiktoken.Encoding] = []

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not encoders:
            encoders.append(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))
        last = [len(ranks)] if end_of_text else []
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield pd.Series([np.array(encoders[0].encode_ordinary(t or "") + last, np.int32)
                                 for t in batch.iloc[start:start + 500]], dtype=object)

    return docs.select("doc_id", ids("text").alias("ids"))


def packed_documents(spark, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(tokenize(docs, ranks_path or default_ranks()))
