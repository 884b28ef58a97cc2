"""Token counts with a SentencePiece BPE model, for texts of any length.

The library's time and memory for one text grow faster than its length, so a
huge text is encoded in overlapping chunks. BPE has a property that makes
splicing exact: a row of tokens is the encoding of its text if and only if every
two neighbours are the encoding of theirs. So if two chunks hold the same token
at the same place, the tokens up to it from the first chunk and those after it
from the second are what encoding the whole text gives.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripstar.llm.common import small_python_batches, text_or_empty

# Characters a chunk adds, and characters it shares with the one before at first.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200


@lru_cache(maxsize=1)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _located(processor: SentencePieceProcessor, text: str, at: int) -> list[tuple[int, int, int]]:
    """(id, first byte, end) of the tokens of a chunk that starts at byte ``at``."""
    return [(p.id, at + p.begin, at + p.end) for p in processor.encode(text, return_type="proto").pieces]


def encode_long(
    processor: SentencePieceProcessor, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> list[int]:
    """The ids of a whole text, encoded in chunks.

    If two neighbouring chunks have no token in common, their overlap doubles,
    at last up to the start of the text.
    """
    tokens = _located(processor, text[:chunk], 0)
    border = len(text[:chunk].encode())
    for end in range(chunk, len(text), chunk):
        shared = overlap
        while True:
            start = max(end - shared, 0)
            at = border - len(text[start:end].encode())
            following = _located(processor, text[start : end + chunk], at)
            if start == 0:
                tokens = following
                break
            # Tokens without bytes of their own are parts of one character.
            places = {t: i for i, t in enumerate(following) if t[1] < t[2] and t[1] < border}
            last = len(tokens) - 1
            while last >= 0 and tokens[last][2] > at and tokens[last] not in places:
                last -= 1
            if last >= 0 and tokens[last] in places:
                tokens[last:] = following[places[tokens[last]] :]
                break
            shared *= 2
        border += len(text[end : end + chunk].encode())
    return [t[0] for t in tokens]


def count_tokens(
    docs: DataFrame, model_path: str, *, limit: int = 4096, text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the library for the whole text, without begin or end
    tokens; a NULL text counts as empty.
    """
    small_python_batches(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = f.read()

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        processor = _processor(model)
        short = iter(processor.encode([t for t in texts if len(t) <= CHUNK_CHARS], num_threads=1))
        return pd.Series([len(next(short) if len(t) <= CHUNK_CHARS else encode_long(processor, t)) for t in texts])

    return docs.withColumns(
        {"n_bytes": F.octet_length(text_or_empty(text)).cast("bigint"), "n_tokens": count(text_or_empty(text))}
    ).withColumn("over_limit", F.col("n_tokens") > limit)
