"""Corpus operators on texts, against plain Python on small made-up rows."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from tripstar.llm import language, licenses, mixing, pieces, private_data, simhash, token_files, tokens

MODELS = os.environ.get("TOKENIZER_DIR", "")
PIECES = os.path.join(MODELS, "piece_bpe_32k.model")
WORDS = os.path.join(MODELS, "word_bpe_49k.json")
# Odd texts: nothing, blanks, other scripts, special strings, no spaces, very long.
ODD = [None, "", "   ", "\n\t", "Ünïcödé 漢字 🙂", "<|endoftext|> <s> a▁b", "x" * 3000, "one two three. " * 9000, "12.5,7"]


@pytest.fixture(scope="module")
def odd(documents):
    rows = [(i, t, "a column in the way") for i, t in enumerate(ODD)] + [(None, "no key", "x"), (1, "", "x")]
    return documents(rows, "doc_id long, text string, copy string")


def test_mixing_matches_rates(spark, documents):
    docs = documents([(i, f"text {i}", "big" if i % 4 else None) for i in range(8000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"big": 1.0, None: 3.0}).toPandas()
    assert abs((mixed["source"].isna()).mean() - 0.75) < 0.02
    counts = mixed[mixed["source"].isna()].groupby("doc_id").size().reindex(range(0, 8000, 4), fill_value=0)
    assert abs(counts.var() / counts.mean() - 1) < 0.15  # as of a Poisson distribution
    assert mixing.mix_sources(docs, {"big": 1.0, None: 3.0}).count() == len(mixed)
    assert mixing.mix_sources(docs, {"other": 1.0}).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_replaces_a_clashing_column(odd, spark):
    docs = odd.selectExpr("*", "'s' AS source")
    mixed = mixing.mix_sources(docs, passes=5.0)
    assert dict(mixed.dtypes)["copy"] == "int" and sorted(mixed.columns) == sorted(docs.columns)


def test_many_texts_are_encoded_in_little_memory():
    model = pieces.load_model(PIECES)
    text = "some words in a row " * 10_000
    one = model.encode([text])[0]
    tracemalloc.start()
    encoded = model.encode([text, ""] * 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(ids, one) for ids in encoded[::2]) and not any(map(len, encoded[1::2]))
    assert peak < 10 * len(text) * 20


def test_pieces_round_trip(odd):
    model = pieces.load_model(PIECES)
    rows = pieces.decode_pieces(pieces.encode_texts(odd, model), model).collect()
    assert len(rows) == len(ODD) + 2
    assert all(r["decoded"] == (r["text"] or "").replace("▁", " ") for r in rows)


def test_pieces_equal_the_library():
    """A small unigram model with scores whose sums are exact in either precision."""
    model = model_format.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name, model.normalizer_spec.add_dummy_prefix = "identity", True
    model.normalizer_spec.remove_extra_whitespaces = False
    kind = model_format.ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", type=kind.UNKNOWN)
    for b in range(256):
        model.pieces.add(piece=f"<0x{b:02X}>", type=kind.BYTE)
    for i, p in enumerate(["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "cab", "é", ".", "b.", "▁▁"]):
        model.pieces.add(piece=p, score=-1.0 - (i * 7 % 16) / 8, type=kind.NORMAL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    own = pieces.build_model(model)
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("abc é.\nz漢"), n)) for n in rng.integers(0, 40, 400)]
    score = [p.score for p in model.pieces]
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text)
        assert own.decode(ids.tolist()) == text
        assert ids.tolist() == expected or sum(score[i] for i in ids) == sum(score[i] for i in expected)


def _fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd):
    for r in simhash.near_duplicates(odd).collect():
        if r["doc_id"] not in (None, 1):
            assert r["fingerprint"] == f"{_fingerprint(ODD[r['doc_id']]):016x}"


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 3000), dtype=np.uint64)
    keys, near = simhash.segment_keys(a.view(np.int64)), simhash.segment_keys((a ^ flips[0] ^ flips[1]).view(np.int64))
    assert all(set(x) & set(y) for x, y in zip(keys.tolist(), near.tolist()))


def test_near_duplicates_keep_one(documents):
    rows = [(5, "a b c d"), (3, "A b  c d"), (3, "a b c d"), (None, "a b c d"), (7, "quite another text"), (8, None), (9, "")]
    docs = documents(rows)
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (None, 3), (7, 7), (8, 8), (9, 8)}
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()) == [3, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = language.learn_profiles(docs.where("doc_id % 3 != 1"))
    rest = language.identify_language(docs.where("doc_id % 3 = 1"), profiles)
    assert rest.where("lang_pred = lang").count() > 0.97 * rest.count()


def test_language_of_odd_texts(odd, documents):
    profiles = language.learn_profiles(documents([("en", "the cat"), (None, "x"), ("fr", None)], "lang string, text string"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(odd, profiles).collect()}
    assert [found[i] for i in (0, 2, 3, 8)] == ["und"] * 4 and found[6] == "en"
    assert language.LanguageProfiles([], np.empty(0), np.empty((0, 0)), 5).predict("text") == ("und", 0.0)


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab e\n漢é.the"), max_size=200), st.integers(5, 40), st.integers(1, 6))
def test_spliced_tokens_equal_whole(text, chunk, overlap):
    processor = tokens._processor(open(PIECES, "rb").read())
    assert tokens.encode_long(processor, text, chunk, overlap) == processor.encode(text)


def test_token_counts(odd):
    processor = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r in tokens.count_tokens(odd, PIECES).collect():
        text = r["text"] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(processor.encode(text)))
        assert r["over_limit"] == (r["n_tokens"] > 4096)


# Addresses and numbers here are made up for the test.
PRIVATE = [
    "write to a.b@mail.example.com_c@d.example or +1 (555) 010-9999.",
    "hosts 10.0.0.1, 300.1.1.1 and 1.2.3.4.5.6.7.8; card 4111 1111-1111 1111, not 4111111111111112",
    "é 漢 x@y.z 1234567890123456789012345 ++49 (0) 30 1234567 ",
]


def test_entities_equal_plain_patterns(documents):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(x) <= 255 for x in match.split("."))
        return kind == "email" or (10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and luhn(digits))

    rng = np.random.default_rng(2)
    noise = ["".join(rng.choice(list("0123456789.. -+@ab(\n"), 60)) for _ in range(300)]
    docs = documents(list(enumerate(PRIVATE + noise)))
    for r in docs.select("text", private_data.entity_spans(docs["text"]).alias("s")).collect():
        expected = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, p) in enumerate(patterns.items())
            for m in re.finditer(p, r["text"])
            if valid(kind, m.group())
        ]
        assert [tuple(s)[:4] for s in r["s"]] == sorted(expected), r["text"]


def test_terms_that_disclose_an_entity_go(documents):
    secret = [(i, f"Zanzibar office {w} a@b.example") for i, w in enumerate(["red", "blue", "green", "grey"])]
    plain = [(10 + i, f"office text number{i}") for i in range(60)] + [(99, None), (98, "")]
    clean = {r["doc_id"]: r["text"] for r in private_data.remove_private_data(documents(secret + plain)).collect()}
    assert clean[0] == " office red [email]"
    assert all(clean[i] == t for i, t in plain)


def test_names_beside_their_address_go(documents):
    # The person and the address are made up for the test.
    secret = [(i, f"Jane Roe, jane.roe@acme.example {w} office") for i, w in enumerate(["red", "blue", "green", "grey"])]
    plain = [(10 + i, f"office text number{i}") for i in range(60)]
    docs = documents(secret + plain)
    clean = {r["doc_id"]: r["text"] for r in private_data.remove_private_data(docs).collect()}
    assert clean[0] == " , [email] red office"
    assert all(clean[i] == t for i, t in plain)
    spans = private_data.find_private_data(docs).where("doc_id = 0").first()["private_spans"]
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [("removed", 0, 4), ("removed", 5, 8), ("email", 10, 31)]


def test_columns_named_like_the_operators_own(documents):
    names = "doc_id long, text string, terms string, removed int, parts int, `row` int, text_hash long, body string"
    docs = documents([(1, "write to a@b.example", "kept", 1, 2, 3, 4, "kept"), (2, None, None, None, None, None, None, None)], names)
    first, second = private_data.remove_private_data(docs).orderBy("doc_id").collect()
    assert tuple(first) == (1, "write to [email]", "kept", 1, 2, 3, 4, "kept") and second["text"] is None
    found = private_data.find_private_data(docs)
    assert found.columns == [*docs.columns, "private_spans"] and found.count() == 2


def test_long_lists_of_addresses(documents):
    """Work grows with the length of a text; the addresses are made up."""
    lines = [f"Person number{i} writes from user{i}@mail{i % 7}.example on most days" for i in range(30_000)]
    docs = documents([(i, "\n".join(lines)) for i in range(1)] + [(9, " 12 " * 3_000)])
    found = {r["doc_id"]: r["text"] for r in private_data.remove_private_data(docs).collect()}
    assert found[0] == "\n".join(re.sub(r"\S+@\S+", "[email]", line) for line in lines)


def test_licenses(spark, documents):
    docs = documents([(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "released UNDER the mit licence"), (3, None), (4, "")])
    found = licenses.scan_licenses(docs, licenses.notice_templates(spark)).collect()
    assert [(r["doc_id"], r["license"], r["dice"], r["passages"]) for r in found] == [(1, "MIT", 1.0, 1)]


def test_whole_license_texts(spark, documents):
    texts = licenses.license_texts()
    found = licenses.scan_licenses(documents(list(enumerate(t for _, t in texts))), licenses.notice_templates(spark)).collect()
    assert sorted((texts[r["doc_id"]][0], r["license"], r["dice"]) for r in found) == [(name, name, 1.0) for name, _ in texts]


def test_wrapped_and_embedded_notices(spark, documents):
    texts = [
        "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.",
        "This work is licensed under the GNU General Public\nLicense, version 3.",
        "As the last page of the handbook says, all of this is released under the MIT License and so are the pictures in it",
        "Released under the MIT License\nLicensed under CC BY 4.0",
        "A license is not a notice, and software is not a license.",
    ]
    found = licenses.scan_licenses(documents(list(enumerate(texts))), licenses.notice_templates(spark)).collect()
    assert sorted((r["doc_id"], r["license"], r["dice"]) for r in found) == [
        (0, "BSD-3-Clause", 1.0), (1, "GPL-3.0", 1.0), (2, "MIT", 1.0), (3, "CC-BY-4.0", 1.0), (3, "MIT", 1.0),
    ]


def test_token_files_round_trip(odd):
    index = token_files.write_token_files(odd, WORDS, 2).cache()
    library = Tokenizer.from_file(WORDS)
    rows = token_files.sequence_digests(index).orderBy("start").collect()
    texts = sorted([(-1, "no key"), (1, ""), *((i, t or "") for i, t in enumerate(ODD))])
    start = 0
    for r, (key, text) in zip(rows, texts, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        digest = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(r) == (None if key < 0 else key, start, len(ids), digest)
        start += len(ids)
    assert token_files.read_token_files(index.where("doc_id = 4")).count() == 1


def test_words_are_encoded_apart_from_marks_behind_them():
    with open(WORDS, encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read())
    # The last letter, in lower case, ends with a mark that the tokenizer joins to the full stop.
    texts = ["Harbour. harbour!? 3.5. it's. é; don't... 漢字.", "İ. Kİ! <|endoftext|>. ."]
    library = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)] == [e.ids for e in library]
    assert {"Harbour", "harbour"} <= encoder.words.keys() and "K\u0130" not in encoder.words


def test_damaged_records_are_noticed():
    record = token_files.frame(b"some payload")
    assert token_files.unframe(record) == b"some payload"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            token_files.unframe(record[:i] + bytes([record[i] ^ 4]) + record[i + 1 :])


