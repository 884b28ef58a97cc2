"""Encoding text to SentencePiece ids under a unigram model, and back.

A unigram model gives each piece a log probability; a text's encoding is the
sequence of pieces with the highest total. The pieces lie in a double-array
trie over their bytes, and a Viterbi pass over a segment of text finds the best
sequence. Spaces become the marker U+2581, which pieces hold only in front, so
a text falls into segments (a word with its markers) that can be encoded on
their own, each distinct one once.
"""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain, count, groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tripstar.llm.common import small_python_batches

MARKER = "▁"
# Added to the lowest score for a character that no piece covers.
UNKNOWN_PENALTY = -10.0
# Scores are kept to 1 / SCORE_UNIT: sums are then exact, and ties repeatable.
SCORE_UNIT = 2.0**20
# Marks that often follow a word directly.
SENTENCE_MARKS = ".,;:!?"
# Distinct segments whose ids a Python worker remembers before it starts anew, some 200 bytes each.
REMEMBERED_SEGMENTS = 150_000
# Segments encoded side by side, few enough for their arrays to stay in the processor's cache.
_TOGETHER = 4_096
# Characters of texts that are cut into segments at a time; a longer text is cut at once.
_PORTION_CHARS = 500_000

_PIECE = model_format.ModelProto.SentencePiece


class _Remembered:
    """Segments that a process has met, numbered in order, and the ids of each."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def append(self, ids: list[bytes]) -> None:
        """Store the packed ids of the segments numbered last."""
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.int32)])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of segments one after another."""
        start = self.ends[numbers]
        size = self.ends[numbers + 1] - start
        return self.ids[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


@lru_cache(maxsize=2)
def _remembered(digest: str) -> _Remembered:
    """What this process has met under one model."""
    return _Remembered()


def _order(keys: np.ndarray) -> np.ndarray:
    """A stable order of non-negative keys; small types are sorted much faster."""
    return np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")


@dataclass
class UnigramModel:
    """Pieces with log scores, ready to encode and decode.

    ``base`` and ``check`` are the double array: from node ``s`` byte ``c``
    leads to ``t = base[s] + c`` if ``check[t] == s``. ``piece[t]`` is the id of
    the piece that ends at ``t``, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    surfaces: list[bytes]
    byte_ids: np.ndarray
    unknown_score: float
    leading_marker: bool
    one_space: bool
    segment: str
    spaces_lead: bool
    lines_end: bool
    words_end: bool
    digest: str

    def _matches(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, id) of every piece that occurs in ``data``.

        All characters walk the trie at once, a byte at a time, up to ``stop``.
        A character that is no piece by itself gets a match with id -1.
        """
        first = np.flatnonzero((data & 0xC0) != 0x80)
        lead = data[first]
        after = np.zeros(len(data), np.int64)
        after[first] = first + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        start, at, node = first, first, np.zeros(len(first), np.int32)
        found = []
        while len(start):
            to = self.base[node] + data[at]
            on = self.check[to] == node
            start, at, node = start[on], at[on] + 1, to[on]
            hit = self.piece[node] >= 0
            found.append((start[hit], at[hit], self.piece[node[hit]]))
            on = at < stop[start]
            start, at, node = start[on], at[on], node[on]
        starts, ends, ids = (np.concatenate(x) for x in zip(*found))
        covered = np.zeros(len(data), bool)
        covered[starts[ends == after[starts]]] = True
        loose = first[~covered[first]]
        return (
            np.concatenate([starts, loose]),
            np.concatenate([ends, after[loose]]),
            np.concatenate([ids, np.full(len(loose), -1, np.int32)]),
        )

    def segment_ids(self, segments: list[bytes]) -> list[bytes]:
        """For each non-empty UTF-8 segment the ids of its best-scoring pieces, as packed int32.

        Viterbi over all segments side by side: step ``i`` extends the best
        encodings that end at byte ``i`` of their segment. Of equal totals the
        one whose last piece starts first wins.
        """
        count = len(segments)
        data = np.frombuffer(b"".join(segments), np.uint8)
        lengths = np.fromiter(map(len, segments), np.int64, count)
        last = np.cumsum(lengths)
        owner = np.repeat(np.arange(count), lengths)
        start, end, ids = self._matches(data, last[owner])
        owner = owner[start]
        step = start - (last - lengths)[owner]
        order = _order(step)
        start, end, ids, owner = start[order], end[order], ids[order], owner[order]
        score = np.where(ids >= 0, self.scores[ids], self.unknown_score)

        # One node before each byte and one after each segment.
        source, target = start + owner, end + owner
        first_node = last - lengths + np.arange(count)
        best, via = np.full(len(data) + count, -np.inf), np.zeros(len(data) + count, np.int64)
        best[first_node] = 0.0
        cuts = np.flatnonzero(np.diff(step[order], prepend=-1)).tolist() + [len(order)]
        for lo, hi in zip(cuts, cuts[1:]):
            total, to = best[source[lo:hi]] + score[lo:hi], target[lo:hi]
            better = np.flatnonzero(total > best[to])
            best[to[better]], via[to[better]] = total[better], lo + better

        node, open_ = last + np.arange(count), np.arange(count)
        path, path_owner = [], []
        while len(open_):
            edge = via[node[open_]]
            path.append(edge)
            path_owner.append(open_)
            node[open_] = source[edge]
            open_ = open_[node[open_] > first_node[open_]]
        edges, owners = np.concatenate(path)[::-1], np.concatenate(path_owner)[::-1]
        edges = edges[_order(owners)]

        # Characters without a piece become one id per byte.
        width = np.where(ids[edges] >= 0, 1, end[edges] - start[edges])
        result = np.repeat(ids[edges], width)
        offset = np.arange(len(result)) - np.repeat(np.cumsum(width) - width, width)
        spelled = result < 0
        result[spelled] = self.byte_ids[data[(np.repeat(start[edges], width) + offset)[spelled]]]
        ends = 4 * np.cumsum(np.bincount(owner[edges], weights=width, minlength=count).astype(np.int64))
        packed, ends = result.astype(np.int32).tobytes(), ends.tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _encoded(self, segments: list[str]) -> list[bytes]:
        """The packed ids of distinct segments, encoding a word once for all marks behind it."""
        parts = {}
        if self.words_end:
            for s in segments:
                word = s.rstrip(SENTENCE_MARKS)
                if len(word) < len(s) and word[-1:].isalpha():
                    parts[s] = word, s[len(word) :]
        whole = [s for s in set(segments).difference(parts).union(*parts.values()) if s]
        ids = {"": b""}
        for at in range(0, len(whole), _TOGETHER):
            some = whole[at : at + _TOGETHER]
            ids.update(zip(some, self.segment_ids([s.replace(" ", MARKER).encode("utf-8", "replace") for s in some])))
        return [ids[parts[s][0]] + ids[parts[s][1]] if s in parts else ids[s] for s in segments]

    def _segments(self, text: str) -> list[str]:
        """A text's segments, with a space for each marker; some may be empty."""
        if self.one_space:
            text = re.sub(" +", " ", text).strip(" ")
        text = (" " if self.leading_marker and text else "") + text.replace(MARKER, " ")
        if not self.spaces_lead or "  " in text or "\0" in text:
            return re.findall(self.segment, text, re.DOTALL)
        # The same as the pattern gives, but several times as fast.
        if self.lines_end:
            text = text.replace("\n", "\0\n\0")
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts, a portion at a time: its segments take ten times its size."""
        portions = groupby(zip(accumulate(map(len, texts)), texts), key=lambda text: text[0] // _PORTION_CHARS)
        return [ids for _, some in portions for ids in self._encode_portion([text for _, text in some])]

    def _encode_portion(self, texts: list[str]) -> list[np.ndarray]:
        known = _remembered(self.digest)
        if len(known.numbers) > REMEMBERED_SEGMENTS:
            known.clear()
        before = len(known.numbers)
        parts = [self._segments(text) for text in texts]
        numbers = np.fromiter(map(known.numbers.__getitem__, chain.from_iterable(parts)), np.int64)
        known.append(self._encoded(list(islice(known.numbers, before, None))))
        ends = np.cumsum([len(segments) for segments in parts]).tolist()
        return [known.joined(numbers[a:b]) for a, b in zip([0, *ends], ends)]

    def decode(self, ids) -> str:
        """The text that ids stand for; markers become spaces again."""
        surfaces = self.surfaces
        text = b"".join([surfaces[i] for i in ids]).decode("utf-8", "replace").replace(MARKER, " ")
        return text[1:] if self.leading_marker and text.startswith(" ") else text


def load_model(path: str) -> UnigramModel:
    """Read a SentencePiece model file as a unigram model.

    Files of the unigram kind hold log probabilities. Files of the BPE kind
    hold merge ranks instead (0, -1, -2, ...), most frequent first; these become
    log probabilities by Zipf's law, proportional to 1 / (rank + 1). A model that
    rewrites characters before encoding is refused.
    """
    model = model_format.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    return build_model(model)


def build_model(model: model_format.ModelProto) -> UnigramModel:
    if model.normalizer_spec.precompiled_charsmap:
        raise ValueError("models that rewrite characters before encoding are not supported")
    normal = {_PIECE.NORMAL, _PIECE.USER_DEFINED}
    scores = [p.score for p in model.pieces]
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        ranked = [-s for s, p in zip(scores, model.pieces) if p.type in normal]
        total = math.log(sum(1 / (r + 1) for r in ranked))
        scores = [-math.log(1 - s) - total if p.type in normal else 0.0 for s, p in zip(scores, model.pieces)]
    words = {p.piece.encode(): i for i, p in enumerate(model.pieces) if p.type in normal}
    lowest = min((scores[i] for i in words.values()), default=0.0)
    scores = [s if p.type in normal else lowest for s, p in zip(scores, model.pieces)]
    surfaces = [
        bytes([int(p.piece[3:5], 16)]) if p.type == _PIECE.BYTE
        else " ⁇ ".encode() if p.type == _PIECE.UNKNOWN
        else b"" if p.type == _PIECE.CONTROL
        else p.piece.encode()
        for p in model.pieces
    ]
    bytes_ = {surfaces[i][0]: i for i, p in enumerate(model.pieces) if p.type == _PIECE.BYTE}
    if len(bytes_) < 256:
        raise ValueError("the model has no piece for every byte, so it cannot spell unknown characters")
    # Where no piece can span two characters, a text falls apart between them.
    several = [p.piece for p in model.pieces if p.type in normal and len(p.piece) > 1]
    inner_marker = any(MARKER in p.lstrip(MARKER) for p in several)
    lines_end = not any("\n" in p for p in several)
    newline = "\n" if lines_end else ""
    base, check, piece = _double_array(words)
    return UnigramModel(
        base=base,
        check=check,
        piece=piece,
        scores=np.round(np.array(scores) * SCORE_UNIT) / SCORE_UNIT,
        surfaces=surfaces,
        byte_ids=np.array([bytes_[b] for b in range(256)], np.int32),
        unknown_score=lowest + UNKNOWN_PENALTY,
        leading_marker=model.normalizer_spec.add_dummy_prefix,
        one_space=model.normalizer_spec.remove_extra_whitespaces,
        segment=".+" if inner_marker else f" +[^ {newline}]*|[^ {newline}]+|\n",
        spaces_lead=not inner_marker,
        lines_end=lines_end,
        words_end=not any(re.search(f"[^\\W\\d_][{SENTENCE_MARKS}]", p) for p in several),
        digest=hashlib.sha256(model.SerializeToString()).hexdigest(),
    )


def _double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay out a trie of ``words``: each node's children fill free slots."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, number in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    size = 2 * len(children) + 512
    base, check, piece = array("i", [0]) * size, array("i", [-1]) * size, array("i", [-1]) * size
    check[0] = 0
    place, first_free = {0: 0}, 256
    order = [0]
    for node in order:
        if not children[node]:
            continue
        slots = sorted(children[node])
        while check[first_free] >= 0:
            first_free += 1
        start = first_free - slots[0]
        while any(check[start + c] >= 0 for c in slots):
            start += 1
            if start + 512 > len(check):
                check.extend([-1] * 4096), base.extend([0] * 4096), piece.extend([-1] * 4096)
        at = place[node]
        base[at] = start
        for c in slots:
            child = children[node][c]
            check[start + c], piece[start + c], place[child] = at, ends[child], start + c
            order.append(child)
    return tuple(np.array(x, np.int32) for x in (base, check, piece))


def encode_texts(docs: DataFrame, model: UnigramModel, *, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of each whole text as array<int>.

    A NULL or empty text has no ids. The model travels to the executors; its
    size is that of the vocabulary.
    """
    small_python_batches(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(model.encode([t or "" for t in texts]), dtype=object)

    # Spark would otherwise encode every text once more for a decoding that follows.
    return docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))


def decode_pieces(docs: DataFrame, model: UnigramModel, *, ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the text that each array of ids stands for.

    Decoding what :func:`encode_texts` made gives the text back exactly, except
    that a literal U+2581 comes back as a space, and NULL as empty text. NULL ids
    give an empty text.
    """
    small_python_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: "" if row is None else model.decode(row.tolist()))

    return docs.withColumn(decoded, decode(F.col(ids)))
