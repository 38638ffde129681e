"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter trigram is bound into one
vector (the letters' vectors, rotated by their position, multiplied element by
element), a text is the sum of its trigram vectors, and a language is the sum of
the unit vectors of its training texts. A text gets the language whose profile has
the largest cosine with it. Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.text import blocks

DIMENSIONS = 512
UNDETERMINED = "und"
_SCALE = 1_000_000  # profiles are summed as integers, so the order of addition is irrelevant
_SLOTS = 160


def _letter_slots() -> np.ndarray:
    """Slot of every letter (lower-cased); 0 for any other character."""
    slots = np.zeros(0x110000, np.uint8)
    for code in range(0x33000):  # Unicode has no letters beyond
        if (char := chr(code)).isalpha():
            slots[code] = 1 + ord(char.lower()[0]) % (_SLOTS - 1)
    return slots


class _Space:
    """Letter vectors and the letter table, built once per Python worker."""

    _instance = None

    def __init__(self):
        letters = np.random.default_rng(11).integers(0, 2, (_SLOTS, DIMENSIONS), dtype=np.int8) * 2 - 1
        letters[0] = 1
        self.rotated = [np.roll(letters, 2 - place, axis=1) for place in range(3)]
        self.slots = _letter_slots()
        self.seen = np.zeros(_SLOTS**3, bool)
        self.number = np.zeros(_SLOTS**3, np.int32)

    @classmethod
    def get(cls) -> _Space:
        if cls._instance is None:
            cls._instance = cls()
        return cls._instance

    def text_vectors(self, texts: list[str | None]) -> np.ndarray:
        """One row per text: the sum of the vectors of its trigrams around a letter."""
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        padded = [f" {t} " if t else "" for t in texts]
        for owners, pieces in blocks(padded, overlap=2):
            codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
            if len(codes) < 3:
                continue
            slots = self.slots[codes].astype(np.int32)
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
            inside = slots[1:-1] > 0
            ends = np.cumsum(lengths)
            for back in (1, 2):  # trigrams that reach into the next piece
                cut = ends - back
                inside[cut[(cut >= 0) & (cut < len(inside))]] = False
            at = np.flatnonzero(inside)
            trigrams = (slots[at] * _SLOTS + slots[at + 1]) * _SLOTS + slots[at + 2]
            self.seen[trigrams] = True
            distinct = np.flatnonzero(self.seen)
            self.seen[distinct] = False
            self.number[distinct] = np.arange(len(distinct), dtype=np.int32)
            piece = np.repeat(np.arange(len(pieces)), lengths)[at]
            counts = np.bincount(piece * len(distinct) + self.number[trigrams],
                                 minlength=len(pieces) * len(distinct))
            first, second, third = self.rotated
            vectors = (first[distinct // _SLOTS**2] * second[distinct // _SLOTS % _SLOTS]
                       * third[distinct % _SLOTS])
            sums = counts.reshape(len(pieces), -1).astype(np.float32) @ vectors.astype(np.float32)
            np.add.at(out, owners, sums)
        return out


def _units(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms == 0, 1, norms)


def _bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the unit text vectors per language of one partition."""
    space, sums = _Space.get(), {}
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start:start + 500]
            units = np.rint(_units(space.text_vectors(list(part["text"]))) * _SCALE).astype(np.int64)
            for lang, rows in part.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + units[rows].sum(axis=0)
    if sums:
        yield pd.DataFrame({"lang": list(sums), "profile": [list(v) for v in sums.values()]})


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Unit profile of every language of ``labelled``; rows without text or label are skipped.

    Only one vector per language and partition is shuffled and one per language
    reaches the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    partial = rows.mapInPandas(_bundle, "lang string, profile array<bigint>")
    summed = (partial.select("lang", F.posexplode("profile").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("p"))
              .select("lang", F.col("p.value").alias("profile")))
    profiles = {r.lang: np.array(r.profile, np.float64) for r in summed.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def _predictor(profiles: dict[str, np.ndarray]):
    names = np.array([*profiles, UNDETERMINED], dtype=object)
    matrix = np.array(list(profiles.values()), np.float32).reshape(len(profiles), DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        space = _Space.get()
        for batch in batches:
            langs, scores = [np.zeros(0, object)], [np.zeros(0)]
            for start in range(0, len(batch), 500):
                vectors = _units(space.text_vectors(list(batch.iloc[start:start + 500])))
                known = vectors.any(axis=1)
                cosines = vectors @ matrix.T if len(matrix) else np.zeros((len(vectors), 1), np.float32)
                best = np.where(known, cosines.argmax(axis=1), -1)
                langs.append(names[best])
                scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64))
            yield pd.DataFrame({"lang_pred": np.concatenate(langs), "score": np.concatenate(scores)})

    # Else Spark repeats the prediction, in a Python worker of its own, for a filter on its result.
    return predict.asNondeterministic()


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine, 0 to 1) to every row.

    A text that is null or has no letter gets ``und`` and 0. Equal cosines go to
    the first language in code point order. Columns that already have these names
    are replaced; all others are kept. An empty table gives an empty result.
    """
    found = _predictor(profiles)(F.col(text))
    return (docs.withColumn("_found", found)
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
            .drop("_found"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One quarter of the documents, by a checksum of the id: never used for learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    profiles = learn_profiles(docs.filter(~is_held_out()))
    found = identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
