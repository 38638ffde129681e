"""SentencePiece encoding and decoding of document tables.

The token ids are those of the SentencePiece library. No piece crosses from a word into the
white space after it, so words are independent: each distinct word of a block of texts is
encoded once. Memory is bounded by the block size.

Texts of more than ``CHUNK_CHARS`` characters are spread over tasks by a max-plus scan. A
model trained by merges encodes a text as the only sequence of pieces in which it leaves
every two neighbours apart. So a neighbouring pair scores 0 if the model leaves it apart,
and minus infinity otherwise, and the best path is the model's own encoding. A text is cut
anywhere, also inside words. Each chunk gives the matrix of best scores from every piece
that may cross its start to every piece that may cross its end; only the zeros are kept.
The products of a text's matrices fix the piece at every cut, and each chunk then finds
its own tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.store import read_in_small_batches

BLOCK_CHARS = 400_000
CHUNK_CHARS = 50_000  # longer texts are encoded in chunks of this size, each in a task of its own
_SPACE = "▁"  # how pieces write a space
_WORDS = re.compile(r" +[^ ]*")
_WORD_START = re.compile(r"(?<=[^ ]) ")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str) -> bytes:
    """The model file; its bytes travel with the tasks, so executors need no copy."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(re.search(f"[^{_SPACE}]{_SPACE}", found.id_to_piece(i)) for i in range(len(found))):
        raise ValueError("models with pieces that hold a space after other characters are not supported")
    if found.encode("  x") == found.encode("x"):
        raise ValueError("models that change white space are not supported")
    if not any(map(found.is_byte, range(len(found)))):
        raise ValueError("models that lose unknown characters are not supported")
    return found


def _parts(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Blocks of texts, each with the space that the model puts first; long ones are cut
    where a word starts."""
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        text, start = f" {text}".replace(_SPACE, " ") if text else "", 0
        while start < len(text):
            cut = _WORD_START.search(text, start + BLOCK_CHARS)
            end = cut.start() if cut else len(text)
            owners.append(i)
            parts.append(text[start:end])
            held, start = held + end - start, end
            if held >= BLOCK_CHARS:
                yield owners, parts
                owners, parts, held = [], [], 0
    yield owners, parts


def encode_texts(texts: list[str | None], model: bytes) -> list[np.ndarray]:
    """Token ids of every text; none for a null or empty one."""
    pieces = processor(model)
    alone = [pieces.piece_to_id(_SPACE)]
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for owners, parts in _parts(texts):
        words = [_WORDS.findall(part) for part in parts]
        numbers, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
        if not len(distinct):
            continue
        # The library adds the first space of a word itself, but not to an empty string.
        coded = [ids or alone for ids in pieces.encode([w[1:] for w in distinct], num_threads=1)]
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        firsts, each = np.cumsum(counts) - counts, counts[numbers]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        flat = np.fromiter(chain.from_iterable(coded), np.int32, counts.sum())
        ids = flat[np.repeat(firsts[numbers], each) + within]
        ends = np.concatenate([[0], np.cumsum(each)])[np.cumsum([len(ws) for ws in words])]
        for owner, part in zip(owners, np.split(ids, ends[:-1])):
            found[owner].append(part)
    return [np.concatenate(f) if f else np.zeros(0, np.int32) for f in found]


@lru_cache(maxsize=2)
def _spellings(model: bytes) -> list[bytes]:
    """The UTF-8 bytes that every token id stands for."""
    pieces = processor(model)
    return [b"" if pieces.is_control(i) else bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i)
            else piece.replace(_SPACE, " ").encode() for i, piece in enumerate(map(pieces.id_to_piece, range(len(pieces))))]


def decode_ids(ids: np.ndarray, model: bytes) -> str:
    """Text of token ids; bytes that are no valid UTF-8 become replacement characters."""
    return b"".join(map(_spellings(model).__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_FREE = -1  # stands for a character without a piece and for the start of a text or word
_BARRIER = "\ue000"  # a private character, so no piece holds it and nothing merges across it


class Neighbours:
    """The pieces of a model, and which of them it leaves apart when they are neighbours."""

    def __init__(self, model: bytes):
        self.pieces = processor(model)
        self.names = [self.pieces.id_to_piece(i) for i in range(len(self.pieces))]
        self.ids = {name: i for i, name in enumerate(self.names)
                    if not (self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i))}
        self.longest = max(map(len, self.ids))
        self._barrier = len(self.pieces.encode(_BARRIER))
        self.apart = lru_cache(maxsize=1 << 16)(self._apart)

    def _apart(self, left: int, right: int) -> bool:
        if left == _FREE or right == _FREE:
            return True
        return self.pieces.encode(_BARRIER + self.names[left] + self.names[right])[self._barrier:] == [left, right]

    def find(self, text: str, begin: int, end: int) -> int | None:
        """The token of ``text[begin:end]``, if there is one."""
        return self.ids.get(text[begin:end], _FREE if end - begin == 1 else None)

    def length(self, token: int) -> int:
        return 1 if token == _FREE else len(self.names[token])

    def output(self, token: int, char: str) -> list[int]:
        """Ids of a token; a character without a piece is written as its bytes."""
        return [token] if token != _FREE else [self.pieces.piece_to_id(f"<0x{b:02X}>") for b in char.encode()]


@lru_cache(maxsize=2)
def neighbours(model: bytes) -> Neighbours:
    return Neighbours(model)


Reached = dict[int, dict[int, int]]  # position: {token that ends there: the starts it is reached from, as bits}


def _extend(text: str, reached: Reached, stop: int, known: Neighbours) -> Reached:
    """Add all positions that paths reach with pieces that begin before ``stop``."""
    first = min(reached, default=stop)
    for end in range(first + 1, min(stop - 1 + known.longest, len(text)) + 1):
        for begin in range(max(first, end - known.longest), min(end, stop)):
            token = known.find(text, begin, end) if begin in reached else None
            if token is None:
                continue
            starts = 0
            for last, bits in reached[begin].items():
                if known.apart(last, token):
                    starts |= bits
            if starts:
                here = reached.setdefault(end, {})
                here[token] = here.get(token, 0) | starts
    return reached


def _word_starts(text: str, begin: int, end: int) -> tuple[int, int] | None:
    """The first and the last place in ``text[begin:end]`` where a word starts."""
    found = re.compile(f"(?<=[^{_SPACE}]){_SPACE}")
    first = found.search(text, begin, end)
    if not first:
        return None
    last = end - 1
    while not found.match(text, last):
        last -= 1
    return first.start(), last


def chunk_links(before: str, chunk: str, after: str, known: Neighbours) -> list[tuple[int, int, int, int]]:
    """The zeros of a chunk's matrix: (overhang, token) at its start and at its end.

    An overhang is the number of characters by which a token crosses the cut. ``before``
    and ``after`` hold the neighbouring characters, as many as the longest piece has.
    """
    text, begin, stop = before + chunk + after, len(before), len(before) + len(chunk)
    starts = [(end, token) for end in range(begin, min(begin + known.longest, len(text) + 1))
              for first in range(max(0, end - known.longest), begin)
              if (token := known.find(text, first, end)) is not None] or [(0, _FREE)]
    reached: Reached = {}
    for i, (end, token) in enumerate(starts):
        reached.setdefault(end, {})[token] = 1 << i
    words = _word_starts(text, begin, stop)
    if words:  # whatever lies between two word starts links all that comes before with all that follows
        bits = 0
        for found in _extend(text, reached, words[0], known).get(words[0], {}).values():
            bits |= found
        reached = {words[1]: {_FREE: bits}}
    return [(starts[i][0] - begin, starts[i][1], end - stop, token)
            for end, tokens in _extend(text, reached, stop, known).items() if end >= stop
            for token, bits in tokens.items() for i in range(len(starts)) if bits >> i & 1]


def cut_states(links: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int]]:
    """The (overhang, token) at every cut of a text, its start and end included."""
    reached = [{(0, _FREE)}]
    for chunk in links:
        reached.append({tuple(link[2:]) for link in chunk if tuple(link[:2]) in reached[-1]})
    states = [next(state for state in reached[-1] if state[0] == 0)]
    for chunk, possible in zip(reversed(links), reversed(reached[:-1])):
        states.append(next(tuple(link[:2]) for link in chunk if tuple(link[2:]) == states[-1] and tuple(link[:2]) in possible))
    return states[::-1]


def _trace(text: str, start: tuple[int, int], end: tuple[int, int | None], stop: int, known: Neighbours) -> list[int]:
    """Ids between two (position, token); without an end token, that of the only path."""
    reached = _extend(text, {start[0]: {start[1]: 1}}, stop, known)
    (at, token), found = end, []
    if token is None:
        token = next(iter(reached[at]))
    while at > start[0]:
        begin = at - known.length(token)
        found.append(known.output(token, text[begin:at]))
        at, token = begin, next(last for last in reached[begin] if known.apart(last, token))
    return list(chain.from_iterable(reversed(found)))


def chunk_ids(before: str, chunk: str, after: str, start: tuple[int, int], end: tuple[int, int], model: bytes) -> np.ndarray:
    """Ids of the tokens that begin in a chunk, given the (overhang, token) at its two cuts."""
    known = neighbours(model)
    text, begin, stop = before + chunk + after, len(before), len(before) + len(chunk)
    start, end = (begin + start[0], start[1]), (stop + end[0], end[1])
    words = _word_starts(text, begin, stop)
    if not words:
        return np.array(_trace(text, start, end, stop, known), np.int32)
    first, last = words
    return np.concatenate([np.array(_trace(text, start, (first, None), first, known), np.int32),
                           encode_texts([text[first + 1:last]], model)[0],
                           np.array(_trace(text, (last, _FREE), end, stop, known), np.int32)])


def _long_text_ids(texts: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """``_digest`` and ``ids`` of every distinct text of ``texts`` (``_digest``, ``_text``)."""
    margin = neighbours(model).longest
    parts = F.regexp_extract_all(F.translate(F.concat(F.lit(" "), "_text"), " ", _SPACE),
                                 F.lit(f"(?s).{{1,{max(chunk, margin)}}}"), F.lit(0))
    chunks = (texts.select("_digest", parts.alias("parts"))
              .select("_digest", F.posexplode(F.transform("parts", lambda part, i: F.struct(
                  F.when(i > 0, F.right(F.get("parts", i - 1), F.lit(margin))).otherwise("").alias("before"),
                  part.alias("chunk"),
                  F.coalesce(F.left(F.get("parts", i + 1), F.lit(margin)), F.lit("")).alias("after")))).alias("n", "part"))
              .select("_digest", "n", "part.*").dropDuplicates(["_digest", "n"]))

    @F.pandas_udf("array<array<int>>")
    def links(before: pd.Series, part: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([chunk_links(*row, neighbours(model)) for row in zip(before, part, after)], dtype=object)

    @F.pandas_udf("array<array<int>>")
    def states(matrices: pd.Series) -> pd.Series:
        return pd.Series([cut_states([[tuple(link) for link in m] for m in text]) for text in matrices], dtype=object)

    @F.pandas_udf("array<int>")
    def ids(before: pd.Series, part: pd.Series, after: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([chunk_ids(b, p, a, tuple(s), tuple(e), model)
                          for b, p, a, s, e in zip(before, part, after, start, end)], dtype=object)

    cuts = (chunks.select("_digest", "n", links("before", "chunk", "after").alias("links"))
            .groupBy("_digest").agg(F.sort_array(F.collect_list(F.struct("n", "links"))).alias("links"))
            .select("_digest", states(F.col("links.links")).alias("states"))
            .select("_digest", "states", F.explode(F.sequence(F.lit(0), F.size("states") - 2)).alias("n"))
            .select("_digest", "n", F.get("states", "n").alias("start"), F.get("states", F.col("n") + 1).alias("end")))
    return (chunks.join(cuts, ["_digest", "n"])
            .select("_digest", "n", ids("before", "chunk", "after", "start", "end").alias("ids"))
            .groupBy("_digest").agg(F.sort_array(F.collect_list(F.struct("n", "ids"))).alias("ids"))
            .select("_digest", F.flatten("ids.ids").alias("ids")))


def encode(docs: DataFrame, model: bytes, text: str = "text", chunk: int = CHUNK_CHARS) -> DataFrame:
    """Add ``ids`` (token ids) to every row, replacing such a column.

    A null or empty text has no tokens. Texts of more than ``chunk`` characters are cut into
    chunks that are encoded in parallel, equal ones once; the ids are the same.
    """
    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield pd.Series(encode_texts(list(batch.iloc[start:start + 500]), model), dtype=object)

    read_in_small_batches(docs.sparkSession)
    docs = docs.drop("ids")
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    long = docs.filter(is_long).select(F.struct("*").alias("row"), F.sha2(F.col(text), 256).alias("_digest"))
    coded = _long_text_ids(long.select("_digest", F.col("row").getField(text).alias("_text")), model, chunk)
    return (docs.filter(~is_long).withColumn("ids", ids(F.col(text)))
            .union(long.join(coded, "_digest").select("row.*", "ids")))


def decode(rows: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the token ids, replacing such a column; null gives null."""
    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if i is None else decode_ids(np.asarray(i), model) for i in batch], dtype=object)

    return rows.withColumn("decoded", decoded(F.col(ids)))


def document_tokens(spark, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = read_model(model_path or default_model())
    coded = decode(encode(docs, model), model)
    return coded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
