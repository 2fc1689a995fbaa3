"""Language of a text by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three characters, the most frequent first. A text gets
the language whose profile is nearest by out-of-place distance: the sum, over the text's own profile, of how
many places each n-gram is away from its place in the language's, with a fixed charge for absent ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import spare
from tillroll.llm.quality import held_out
from tillroll.session import ship_package
from tillroll.sources.tables import read_table

#: Length of a profile, and the charge for an n-gram that a language's profile lacks.
PLACES = 300
#: Characters counted at a time, so that a text of any length needs bounded memory beside itself.
SLICE = 1 << 20
NO_LANGUAGE = "und"
BLANK = 32


@cache
def is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])


def letters(text: str) -> np.ndarray:
    """The code points of a lower-cased text's words, with one blank before and after each; empty without letters."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    wanted = is_letter()[codes]
    if not wanted.any():
        return codes[:0]
    next_is_letter = np.append(wanted[1:], True)  # of what lies between two words, the last character stands for all
    return np.where(wanted, codes, BLANK)[wanted | next_is_letter]


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up (n-grams, counts) pairs; n-grams come out in ascending order."""
    if len(parts) == 1:
        return parts[0]
    grams, places = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(places, np.concatenate([n for _, n in parts])).astype(np.int64)


def count_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in the code points of a text, as ``letters`` gives them, and how often each occurs.

    An n-gram is a number made of its code points, 21 bits each.
    """
    parts = []
    for start in range(0, len(words), SLICE):
        codes = words[start:start + SLICE + 2].astype(np.int64)
        pairs = codes[:-1] << 21 | codes[1:]
        triples = pairs[:-1] << 21 | codes[2:]
        own = [grams[:SLICE] for grams in (codes, pairs, triples)]
        parts.append(np.unique(np.concatenate(own), return_counts=True))
    return merge_counts(parts)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The profile of counted n-grams: the most frequent first, equally frequent ones in order of their numbers."""
    return grams[np.argsort(-counts, kind="stable")[:PLACES]]


@dataclass
class Profiles:
    """Languages in alphabetical order, their n-grams in ascending order and each one's place by language."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 less the share of the greatest possible distance; ``und`` without letters."""
        words = letters(text or "")
        if not self.languages or not len(words):
            return NO_LANGUAGE, 0.0
        profile = ranked(*count_grams(words))
        at = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        known = (self.grams[at] == profile)[:, None]
        away = np.abs(self.places[at] - np.arange(len(profile))[:, None])
        distances = np.where(known & (self.places[at] < PLACES), away, PLACES).sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], 1 - float(distances[best]) / (PLACES * len(profile))

    def predict(self, text_column: str) -> Column:
        """(lang_pred, score) of a text column."""
        nearest = F.pandas_udf(lambda texts: pd.DataFrame([self.nearest(t) for t in texts], columns=["lang_pred", "score"]),
                               "lang_pred string, score double")
        return nearest(text_column)


def count_by_language(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts of each language in each batch of (lang, text) rows."""
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            parts, waiting = [], 0
            for text in filter(len, map(letters, texts)):
                parts.append(count_grams(text))
                waiting += len(parts[-1][0])
                if waiting > SLICE:
                    parts, waiting = [merge_counts(parts)], 0
            if parts:
                grams, counts = merge_counts(parts)
                yield pd.DataFrame({"lang": language, "gram": grams, "n": counts})


def learn_profiles(docs: DataFrame, language_column: str = "lang", text_column: str = "text") -> Profiles:
    """The profile of every language in ``docs``, counted over all whole texts that have one.

    Rows without a language or without a letter teach nothing. Only the profiles reach the driver, a few
    hundred numbers for each language.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    totals = (known.mapInPandas(count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = totals.withColumn("place", F.row_number().over(first) - 1).filter(F.col("place") < PLACES).collect()
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], dtype=np.int64))
    places = np.full((len(grams), len(languages)), PLACES)
    for r in rows:
        places[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.place
    return Profiles(languages, grams, places)


def identify_languages(docs: DataFrame, profiles: Profiles, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) added; columns of these names are replaced.

    Null texts and texts without a letter get ``und`` and the score 0. Equally near languages go by name.
    """
    found, = spare(docs, "found")
    others = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn(found, profiles.predict(text_column)).select(*others, f"{found}.lang_pred", f"{found}.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every whole text of ``documents``, learnt from four fifths of those with a language.

    Returns doc_id, held_out, lang_pred and score. Only the text counts.
    """
    docs = read_table(spark, data_dir, "documents")
    kept_out = held_out("doc_id", 5, 0)
    profiles = learn_profiles(docs.filter(~kept_out))
    return identify_languages(docs.select("doc_id", kept_out.alias("held_out"), "text"), profiles).drop("text")
