"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams, in
order. A document's own list is compared with each profile by the out-of-place
distance: how many places apart each n-gram stands, summed up; an n-gram that a
profile lacks counts as the full length of the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import small_python_batches, text_or_empty

# N-grams in a profile, and in the list of a document.
PROFILE_GRAMS = 400
# Prediction for texts without a letter, or when no language was learned.
UNDETERMINED = "und"
# Stands for anything between words. Not 0, which would make " a" the same number as "a".
_BOUNDARY = 1
# Characters counted at a time, which bounds the memory for a huge text.
_STEP = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters in ``text``, sorted, with their counts.

    Letters are lower-cased; anything between two words counts as one boundary,
    which may open or close an n-gram. An n-gram is one number, 21 bits a
    character.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, _BOUNDARY)
    codes = np.concatenate([[_BOUNDARY], codes, [_BOUNDARY]])
    codes = codes[(codes != _BOUNDARY) | (np.concatenate([[0], codes[:-1]]) != _BOUNDARY)]
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(codes), _STEP):
        one = codes[at : at + _STEP + 2]
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        # A boundary neither stands alone nor inside an n-gram.
        letters, inner = one[:_STEP], one[1:-1][:_STEP]
        part = np.concatenate([letters[letters != _BOUNDARY], two[:_STEP], three[:_STEP][inner != _BOUNDARY]])
        found, times = np.unique(part, return_counts=True)
        grams, where = np.unique(np.concatenate([grams, found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, times]), len(grams)).astype(np.int64)
    return grams, counts


@dataclass
class LanguageProfiles:
    """``ranks[i, j]``: place of n-gram ``grams[i]`` in the profile of ``languages[j]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 minus its distance as a share of the greatest possible."""
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[: self.size]]
        place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[place] == grams
        ranks = np.where(known[:, None], self.ranks[place], self.size)
        apart = np.where(ranks < self.size, abs(ranks - np.arange(len(grams))[:, None]), self.size).sum(0)
        nearest = int(apart.argmin())
        return self.languages[nearest], float(1 - apart[nearest] / (self.size * len(grams)))


def learn_profiles(
    labelled: DataFrame, *, text: str = "text", language: str = "lang", size: int = PROFILE_GRAMS
) -> LanguageProfiles:
    """Profiles of every language in ``labelled``, from all of its texts.

    Rows without a language are left out. N-grams are counted per batch before
    the shuffle; only ``size`` n-grams a language reach the driver. Equally
    frequent n-grams stand in the order of their characters.
    """
    small_python_batches(labelled.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                grams, counts = gram_counts(" ".join(texts))
                yield pd.DataFrame({"language": name, "gram": grams, "n": counts})

    rows = labelled.where(F.col(language).isNotNull()).select(
        F.col(language).alias("language"), text_or_empty(text).alias("text")
    )
    counts = rows.mapInPandas(count, "language string, gram bigint, n bigint").groupBy("language", "gram")
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = (
        counts.agg(F.sum("n").alias("n"))
        # Spark limits the rows of each task by this filter, before they meet in one per language.
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= size)
        .select("language", "gram", (F.col("place") - 1).alias("rank"))
        .toPandas()
    )
    languages = sorted(top["language"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    ranks[np.searchsorted(grams, top["gram"]), np.searchsorted(languages, top["language"])] = top["rank"]
    return LanguageProfiles(languages, grams, ranks, size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text", predicted: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """``docs`` with the language of each whole text and a score from 0 to 1.

    A NULL text, or one without a letter, is ``und`` with score 0. A text that
    shares no n-gram with any profile gets the first language with score 0.
    Equally near languages are taken in alphabetical order.
    """
    small_python_batches(docs.sparkSession)

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["language", "score"])

    return (
        docs.withColumn("_language", predict(F.col(text)))
        .withColumns({predicted: F.col("_language.language"), score: F.col("_language.score")})
        .drop("_language")
    )
