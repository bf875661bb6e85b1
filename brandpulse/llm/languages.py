"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of signs.  A run of three letters is the product of its
letters' vectors, each rotated by its place in the run.  The sum over all runs of a text is
the text's profile, and the language whose own profile has the largest cosine with it wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.llm.hashing import mix, text_slices

UNKNOWN = "und"
DIMENSIONS = 1024
RUN = 3
_SCALE = 2**20
# Vectors of letter runs that are held at once: 16 MB.
_RUNS_AT_ONCE = 4096


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def letter_runs(text: str | None) -> np.ndarray:
    """The runs of letters of a text as 64-bit codes; anything between letters counts as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.uint64)
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    return codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """One vector of signs for each run."""
    bits = np.zeros((len(runs), DIMENSIONS // 8), dtype=np.uint8)
    for place in range(RUN):
        codes = runs >> np.uint64(21 * place) & np.uint64(0x1FFFFF)
        letters, which = np.unique(codes, return_inverse=True)
        words = mix(letters[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64))
        vectors = np.roll(np.unpackbits(words.view(np.uint8), axis=1), place, axis=1)
        bits ^= np.packbits(vectors, axis=1)[which]
    return 1 - 2 * np.unpackbits(bits, axis=1).astype(np.float32)


def text_profiles(texts: list) -> np.ndarray:
    """The profile of each text, scaled to length one; zeros for a text without letters."""
    own = [np.unique(letter_runs(text), return_counts=True) for text in texts]
    profiles = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    counts = np.concatenate([counts for _, counts in own]).astype(np.float32)
    runs, which = np.unique(np.concatenate([runs for runs, _ in own]), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(runs) for runs, _ in own])
    for first in range(0, len(runs), _RUNS_AT_ONCE):
        vectors = run_vectors(runs[first : first + _RUNS_AT_ONCE])
        inside = np.flatnonzero((which >= first) & (which < first + _RUNS_AT_ONCE))
        present, starts = np.unique(owner[inside], return_index=True)
        for text, rows in zip(present, np.split(inside, starts[1:]), strict=True):
            profiles[text] += counts[rows] @ vectors[which[rows] - first]
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 2000
) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled``.

    About ``per_language`` rows of each language are used, drawn at random.  Null texts and labels, and texts without letters, teach nothing.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text <> '' AND lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return {}
    share = F.create_map(*[F.lit(value) for row in counts for value in (row["lang"], per_language / row["count"])])
    sample = labelled.where(F.rand(seed=11) < share[F.col("lang")])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                total = sum(text_profiles(texts[part]).sum(axis=0, dtype=np.float64) for part in text_slices(texts))
                yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": np.rint(total * _SCALE).astype(np.int64)})

    sums = sample.mapInPandas(learn, "lang string, place int, value long").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    learned = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values")).collect()
    profiles = {row["lang"]: np.array([value for _, value in row["values"]], dtype=np.float32) for row in learned}
    return {lang: profile / np.linalg.norm(profile) for lang, profile in sorted(profiles.items()) if profile.any()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, one of the learned languages, and ``score``, the cosine with it.

    A null text, one without letters, or any text when nothing was learned gets ``und`` and 0.
    A negative cosine gives 0; of equal cosines the first language by name wins.  Rows and other columns
    stay as they are; columns of these two names are replaced.
    """
    names = np.array([*profiles, UNKNOWN], dtype=object)
    known = np.array([*profiles.values(), np.zeros(DIMENSIONS)], dtype=np.float32)[: len(profiles) or 1]

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def identify(column: pd.Series) -> pd.DataFrame:
        texts, langs, scores = column.tolist(), [], []
        for part in text_slices(texts):
            found = text_profiles(texts[part])
            cosines = found @ known.T
            langs.append(np.where(found.any(axis=1), names[cosines.argmax(axis=1)], UNKNOWN))
            scores.append(np.clip(cosines.max(axis=1), 0, 1).astype(float))
        return pd.DataFrame({"lang": np.concatenate(langs or [[]]), "score": np.concatenate(scores or [[]])})

    found = docs.withColumn("_found", identify(text_col))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def held_out(id_col: Column | str) -> Column:
    """Whether a document is kept from training: a fixed quarter of the ids."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(column.cast("string").cast("binary")) % 4 == 2
