"""Token ids of a corpus in length-delimited binary files with an offset index.

A file is a row of records, each framed so that damage is noticed and a reader
can skip from one to the next:

    length of the payload    8 bytes
    checksum of the length   4 bytes
    payload                  `length` bytes
    checksum of the payload  4 bytes

Numbers are little-endian. A checksum is a CRC-32, rotated right by 15 bits plus
0xa282ead8, so that data which holds checksums itself does not weaken it. The
payload is the document's key (8 bytes, the lowest number for NULL), the width of
an id (1 byte: 2 or 4) and the ids.

The index names file, offset and length of every record. Only files that it names
belong to the corpus: a task that is repeated writes a new file, and what a lost one
left behind is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstar.llm.common import small_python_batches, stage, text_or_empty
from tripstar.plans.joins import sized_broadcast
from tripstar.session import scratch_path

NO_KEY = -(2**63)
# Distinct words whose ids a Python worker remembers before it drops rare ones.
REMEMBERED_WORDS = 700_000
# Words encoded as one text, and the control character that separates their ids.
WORDS_AT_ONCE = 50
MARK = "\x01"
SENTENCE_MARKS = ".,;:!?"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A payload as one record."""
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))]
    )


def unframe(record: bytes) -> bytes:
    """The payload of one record; damage raises ValueError."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if check != masked_checksum(record[:8]) or length != len(payload):
        raise ValueError("a record's length is damaged")
    if struct.unpack("<I", record[-4:])[0] != masked_checksum(payload):
        raise ValueError("a record's payload is damaged")
    return payload


def document_record(key: int, width: int, ids: bytes) -> bytes:
    """A document's packed ids, ``width`` bytes each, as one record."""
    return frame(struct.pack("<qB", key, width) + ids)


def read_document(record: bytes) -> tuple[int | None, bytes]:
    """A record's key, and its ids with four bytes each."""
    payload = unframe(record)
    key, width = struct.unpack_from("<qB", payload)
    return None if key == NO_KEY else key, np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4").tobytes()


class TextEncoder:
    """Texts to packed token ids.

    Many tokenizers drop white space and never join what it separates. Then each
    distinct word is encoded once and remembered; otherwise whole texts are encoded.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        a, b, mark, text = self._ids(["a", "b", MARK, f" a \n {MARK} b"])
        self.by_word = len(mark) == 1 and np.array_equal(text, np.concatenate([a, mark, b]))
        self.mark = mark[0]
        # Whether sentence marks behind a word can be encoded apart from it.
        spans = re.compile(f"[^\\W\\d_][{SENTENCE_MARKS}]").search
        apart = np.array_equal(self._ids(["a."])[0], np.concatenate(self._ids(["a", "."])))
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words_end = apart and self.tokenizer.pre_tokenizer is not None and not any(map(spans, added))
        self.ends_word = lru_cache(maxsize=None)(self._ends_word)
        self.words: dict[str, bytes] = {}

    def _ends_word(self, letter: str) -> bool:
        """Whether the tokenizer splits a text between this letter and a mark, before it looks for tokens."""
        text = f"{letter}."
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        parts = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return len(parts) > 1 and parts[-1] == "."

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}") for e in encoded]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, encoding a word once for all marks behind it."""
        parts = {}
        if self.words_end:
            for w in words:
                stem = w.rstrip(SENTENCE_MARKS)
                if len(stem) < len(w) and stem[-1:].isalpha() and self.ends_word(stem[-1]):
                    parts[w] = stem, w[len(stem) :]
        self._encode_words((words - parts.keys()).union(*parts.values()).difference(self.words))
        self.words.update((w, self.words[stem] + self.words[marks]) for w, (stem, marks) in parts.items())

    def _encode_words(self, words: set[str]) -> None:
        """Remember the ids of words, encoded many at a time with a mark after each."""
        plain = [w for w in words if MARK not in w]
        rows = [plain[i : i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        for row, ids in zip(rows, self._ids([f" {MARK} ".join([*row, ""]) for row in rows])):
            packed, start = ids.tobytes(), 0
            for word, end in zip(row, (self.width * np.flatnonzero(ids == self.mark)).tolist()):
                self.words[word] = packed[start:end]
                start = end + self.width
        marked = [w for w in words if MARK in w]
        self.words.update(zip(marked, (ids.tobytes() for ids in self._ids(marked))))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [ids.tobytes() for ids in self._ids(texts)]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        distinct = set().union(*split)
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {w: self.words[w] for w in distinct.intersection(self.words)}
        self._learn(distinct.difference(self.words))
        words = self.words
        return [b"".join([words[w] for w in row]) for row in split]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """The encoder of a Python worker. Spark runs a task on every core, so the library's own threads would only compete."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, *, folder: str | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of every whole text, in ascending order of keys, and return the index.

    Each document's ids are those of the tokenizer without special tokens of its own,
    then ``end_id``. Special strings inside a text are encoded as the tokenizer does
    by default. NULL texts count as empty. Rows with equal keys follow each other;
    NULL keys come first. ``folder`` must be reachable from all executors; by default it
    is a new one under the shared checkpoint folder.

    The index has a row per document: ``part`` (files in order), ``file``, ``at``
    (offset), ``length`` and the key.
    """
    spark = docs.sparkSession
    small_python_batches(spark)
    folder = folder or scratch_path(spark, "token-files")
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        file = f"{part:06d}-{uuid.uuid4().hex}.tokens"
        end, at = end_id.to_bytes(encoder.width, "little"), 0
        with store.open_output_stream(f"{path}/{file}") as out:
            for batch in batches:
                keys = [NO_KEY if missing else k for k, missing in zip(batch["key"], batch["no_key"])]
                records = [
                    document_record(k, encoder.width, ids + end)
                    for k, ids in zip(keys, encoder.encode(batch["text"].tolist()))
                ]
                out.write(b"".join(records))
                lengths = np.fromiter(map(len, records), np.int64, len(records))
                offsets = at + np.cumsum(lengths) - lengths
                at += int(lengths.sum())
                yield pd.DataFrame(
                    {"part": part, "file": f"{folder}/{file}", "at": offsets, "length": lengths, "key": keys}
                )

    ordered = (
        docs.select(
            F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("key"),
            F.col(key).isNull().alias("no_key"),
            text_or_empty(text).alias("text"),
        )
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("key", "tie")
        .sortWithinPartitions("key", "tie")
    )
    index = stage(ordered.mapInPandas(write, "part int, file string, at long, length long, key long"), "token-index")
    return index.select("part", "file", "at", "length", F.when(F.col("key") != NO_KEY, F.col("key")).alias(key))


def read_token_files(index: DataFrame, *, key: str = "doc_id", tasks: int | None = None) -> DataFrame:
    """The documents that ``index`` names: ``part``, ``at``, the key and ``ids``.

    ``index`` may be any selection of what :func:`write_token_files` returned, so one
    can read a random sample or one shuffled portion after the other without touching
    the rest. ``ids`` is binary, an unsigned 32-bit little-endian number each. Records
    of a file are read in order by one task. Damaged records raise an error.
    """
    small_python_batches(index.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids = [], []
            for file, rows in groupby(batch.rename(columns={"at": "offset"}).itertuples(), key=lambda row: row.file):
                store, path = _open_folder(file)
                with store.open_input_file(path) as source:
                    for row in rows:
                        source.seek(row.offset)
                        found, packed = read_document(source.read(row.length))
                        keys.append(found)
                        ids.append(packed)
            yield pd.DataFrame({"part": batch["part"], "at": batch["at"], key: pd.array(keys, "Int64"), "ids": ids})

    tasks = tasks or max(1, index.select("file").distinct().count())
    rows = index.select("part", "file", "at", "length").repartition(tasks, "file").sortWithinPartitions("file", "at")
    return rows.mapInPandas(read, f"part int, at long, `{key}` long, ids binary")


def sequence_digests(index: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document, from the files.

    ``start`` is the number of ids before the document's own in the whole corpus.
    """
    digests = stage(
        read_token_files(index, key=key).select(
            "part", "at", key, (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
        ),
        "token-digests",
    )
    in_part = Window.partitionBy("part").orderBy("at")
    parts = digests.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    # One row a file.
    before = parts.select(
        "part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("part_start")
    )
    return digests.join(sized_broadcast(before), "part").select(
        key,
        (F.col("part_start") + F.sum("n_tokens").over(in_part) - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
