"""Corpus operators against plain Python that looks at every combination, on small made-up rows."""

import collections
import itertools
import math
import re
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripstar.llm import language, licenses, mixing, private_data, simhash


def _row_hash(*values):
    """The hash of a row: each value is hashed with the hash before it as seed, NULL leaves it alone."""
    digest = 42
    for v in values:
        if v is not None:
            data = v.encode() if isinstance(v, str) else v
            digest = xxhash.xxh64_intdigest(data, digest)
    return digest


def test_every_document_has_its_poisson_draw(documents):
    weights = {"a": 2.0, "b": 1.0, None: 3.0}
    sources = ["a", "a", "a", "a", "b", None, "unlisted"]
    rows = [(i if i % 50 else None, "x" * (i % 7) if i % 9 else None, sources[i % 7]) for i in range(700)]
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(text or "") + 1
    expected = collections.Counter()
    for key, text, source in rows:
        if source not in weights:
            continue
        rate = weights[source] * sum(sizes.values()) / sum(weights.values()) / sizes[source]
        uniform = (_row_hash(struct.pack("<i", 0), None if key is None else struct.pack("<q", key), text) >> 11) * 2.0**-53
        copies, reached = 0, math.exp(-rate)
        while reached <= uniform:
            copies += 1
            reached += math.exp(-rate) * rate**copies / math.factorial(copies)
        expected[key, text, source] += copies
    mixed = mixing.mix_sources(documents(rows, "doc_id long, text string, source string"), weights)
    found = collections.Counter(tuple(r)[:3] for r in mixed.collect())
    assert found == +expected


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(0, 2**63, 60)}
    for _ in range(240):  # Chains of fingerprints one to four bits apart.
        near = sorted(prints)[rng.integers(len(prints))]
        for bit in rng.choice(63, rng.integers(1, 5), replace=False):
            near ^= 1 << int(bit)
        prints.add(near)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    linked = set()
    for a, b in itertools.combinations(sorted(prints), 2):
        if (a ^ b).bit_count() <= 2:
            linked |= {a, b}
            low, high = sorted([root(a), root(b)])
            group[high] = low
    found = simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in prints] * 2, "simhash long"))
    assert {tuple(r) for r in found.collect()} == {(p, root(p)) for p in linked} and linked


def _grams(text):
    """N-grams by falling count; a blank stands for whatever is between words."""
    padded = re.sub(r"[^a-z]+", " ", f" {text.lower()} ")
    grams = [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]
    grams = [g for g in grams if g != " " and g[1:-1] != " "]
    counts = collections.Counter(grams)
    # Shorter n-grams come first among equally frequent ones, then blanks before letters.
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))


def test_languages_by_out_of_place_distance(documents):
    rng = np.random.default_rng(6)
    letters = {"one": "aaabcde ", "two": "abbbcdf ", "three": "abcccdg "}
    texts = [(name, "".join(rng.choice(list(letters[name]), 80))) for name in letters for _ in range(5)]
    profiles = language.learn_profiles(documents(texts, "lang string, text string"), size=25)
    listed = {name: _grams(" ".join(t for n, t in texts if n == name))[:25] for name in sorted(letters)}
    for n in (1, 4, 12, 60, 300):
        for _ in range(10):
            text = "".join(rng.choice(list("abcdefgh .A"), n))
            grams = _grams(text)[:25]
            apart = {
                name: sum(abs(top.index(g) - i) if g in top else 25 for i, g in enumerate(grams)) for name, top in listed.items()
            }
            nearest = min(apart, key=apart.get)
            expected = (nearest, 1 - apart[nearest] / (25 * len(grams))) if grams else ("und", 0.0)
            found = profiles.predict(text)
            assert found[0] == expected[0] and found[1] == pytest.approx(expected[1]), text


def test_disclosure_of_every_pair(documents):
    rng = np.random.default_rng(7)
    words = [f"word{i}" for i in range(12)]
    texts = set()
    for i in range(150):
        chosen = list(rng.choice(words[4:], 3))
        entity = int(rng.integers(8))
        if entity < 3:  # Word 0 goes with address 0 always, 1 and 2 mostly; the addresses are made up.
            chosen += [f"user{entity}@mail.example", words[entity], f"text{i}"]
        elif rng.random() < 0.05:
            chosen.append(words[int(rng.integers(1, 3))])
        texts.add(" ".join(chosen))
    texts = sorted(texts)
    holds = {t: set(re.findall(r"\S+@\S+", t)) for t in texts}
    terms = {t: set(re.sub(r"\S+@\S+", " ", t).split()) for t in texts}
    expected = {}
    for text in texts:
        scores = collections.defaultdict(float)
        for entity, term in itertools.product(holds[text], terms[text]):
            with_entity, with_term = ({t for t in texts if x in of[t]} for x, of in ((entity, holds), (term, terms)))
            both = len(with_entity & with_term)
            if both >= private_data.MIN_TEXTS:
                shared = math.log(both * len(texts) / len(with_entity) / len(with_term))
                scores[term] = max(scores[term], shared / math.log(len(texts) / len(with_entity)))
        strong = {t for t, s in scores.items() if s >= private_data.GENERALISE_AT}
        if strong:
            expected[text] = (strong, {t for t in strong if scores[t] >= private_data.REMOVE_AT})
    docs = documents(list(enumerate(texts + texts[:20])))
    found = private_data.disclosing_terms(docs).join(
        docs.select(F.xxhash64("text").alias("text_hash"), "text").distinct(), "text_hash"
    )
    assert {r["text"]: (set(r["terms"]), set(r["removed"])) for r in found.collect()} == expected
    assert any(removed for _, removed in expected.values()) and any(s - removed for s, removed in expected.values())


def test_dice_with_every_template(spark, documents):
    rng = np.random.default_rng(8)
    words = ["this", "text", "is", "free", "software", "forall", "under", "terms"]
    templates = [(f"license{i}", " ".join(rng.choice(words, rng.integers(2, 9)))) for i in range(25)]
    texts = [" ".join(rng.choice(words, rng.integers(0, 12))) for _ in range(120)]

    def pairs(text):
        return list(itertools.pairwise(text.split()))

    def best(text):
        """The highest coefficient of the text, or of a part as long as the template, with any template."""
        top = 0.0
        for _, template in templates:
            wanted, own = set(pairs(template)), pairs(text)
            parts = [own] + [own[i : i + len(wanted)] for i in range(len(own) - len(wanted) + 1)]
            top = max(top, *[2 * len(wanted & set(p)) / (len(wanted) + len(set(p))) for p in parts])
        return top

    expected = {i: best(t) for i, t in enumerate(texts)}
    found = licenses.scan_licenses(documents(list(enumerate(texts))), spark.createDataFrame(templates, "license string, text string"))
    highest = {r["doc_id"]: r["dice"] for r in found.groupBy("doc_id").agg(F.max("dice").alias("dice")).collect()}
    assert highest == pytest.approx({i: d for i, d in expected.items() if d >= licenses.MIN_DICE})
    assert 0 < len(highest) < len(texts)
