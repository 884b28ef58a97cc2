"""Finding and removing personal data, and terms that give it away.

Patterns find addresses and numbers. A word can disclose such an entity without
matching any pattern, because it turns up only where the entity does. How
strongly is estimated from the corpus, as in information-theoretic sanitisation:

    disclosure(term, entity) = PMI(term; entity) / IC(entity)

with PMI(t; e) = log(p(t, e) / (p(t) p(e))) and IC(e) = -log p(e), where
probabilities are shares of distinct texts, and a text counts for both if they stand in
the same stretch of it. It is 1 when every text with the term holds the entity nearby,
and 0 when the two are independent. In stretches with the entity, terms at or above one
threshold make the text's list of terms to generalise, and above a higher one to remove.

Long texts are searched in stretches of some 2,000 characters that end between words, so
the work grows with their length.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import stage, text_or_empty
from tripstar.plans.joins import sized_broadcast

# A text must share term and entity with at least this many others, since a pair
# seen once or twice says nothing about how they go together.
MIN_TEXTS = 3
GENERALISE_AT = 0.8
REMOVE_AT = 0.95
# Rows up to which terms are sent to every executor.
BROADCAST_ROWS = 200_000

# Java patterns. Possessive quantifiers and look-behinds keep them linear on
# long runs of letters or digits; they find the same matches as
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([ -]?[0-9])+       with 14 digits or more
#   phone  \+[0-9][ ().0-9-]+[0-9]
# taken from left to right without overlap.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP_PARTS = r"^(?:(?:^|\.)0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?=\.|$)){4}$"
# A character that a text must hold for the pattern to match; spares most scans.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_WORD_BREAK = r"[^\p{L}\p{N}]+"
# A stretch ends after a letter before white space, where neither an entity nor a word goes on.
_STRETCH = r"(?s).{2000}.*?\p{L}(?=\s)|.+"
_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _valid(spans: Column, kind: str) -> Column:
    """The spans whose value is an entity of its kind."""

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    if kind == "ip":
        return F.filter(spans, lambda s: s["value"].rlike(_IP_PARTS))
    if kind == "phone":
        return F.filter(spans, lambda s: F.length(digits(s)).between(10, 15))
    if kind == "card":
        return F.filter(spans, lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)))
    return spans


def _located(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Every match of ``pattern`` as a span; positions count characters from 0."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    # The text around the matches gives their positions.
    steps = F.arrays_zip(matches.alias("value"), F.split(text, pattern, -1).alias("gap"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            step["value"].alias("value"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The last gap has no match behind it.
    return F.aggregate(F.slice(steps, 1, F.size(matches)), empty, add, lambda state: state["spans"])


def _stretches(text: Column) -> Column:
    """The text in stretches: an array of (text, spans), with spans by start and then kind."""
    none = F.array().cast(f"array<{_SPAN}>")

    def searched(part: Column) -> Column:
        found = []
        for rank, (kind, pattern) in enumerate(PATTERNS.items()):
            present = part.rlike(pattern)
            if kind in _NEEDS:
                present = F.contains(part, F.lit(_NEEDS[kind])) & present
            found.append(F.when(present, _valid(_located(part, F.lit(pattern), kind, rank), kind)).otherwise(none))
        return F.struct(part.alias("text"), F.array_sort(F.concat(*found)).alias("spans"))

    return F.transform(F.regexp_extract_all(text, F.lit(_STRETCH), F.lit(0)), searched)


def _spans(stretches: Column) -> Column:
    """The spans of all stretches, with their places in the whole text."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        moved = F.transform(
            part["spans"],
            lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]),
        )
        return F.struct(
            (state["at"] + F.length(part["text"])).alias("at"), F.concat(state["found"], F.array(moved)).alias("found")
        )

    return F.aggregate(stretches, empty, add, lambda state: F.flatten(state["found"]))


def entity_spans(text: Column) -> Column:
    """The personal data in a text as an array of spans, by start and then kind.

    A span is (start, rank, end, kind, value), rank being the kind's place in
    ``PATTERNS``. Kinds are searched independently and may overlap.
    """
    return _spans(_stretches(text))


def _replaced(text: Column, spans: Column, instead: Callable[[Column, Column], Column]) -> Column:
    """The text with ``instead(span, start)`` for each span, given by start.

    ``start`` is where the part of the span begins that no earlier span covers; it
    is the end of the span or later if there is none.
    """
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.concat(state["out"], kept, instead(span, F.greatest(state["at"], span["start"]))).alias("out"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, empty, cut, finish))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with blanks in place of the spans, so that all else keeps its position."""
    return _replaced(text, spans, lambda span, start: F.repeat(F.lit(" "), F.greatest(span["end"] - start, F.lit(0))))


def disclosing_terms(
    docs: DataFrame,
    *,
    text: str = "text",
    min_texts: int = MIN_TEXTS,
    generalise_at: float = GENERALISE_AT,
) -> DataFrame:
    """(text_hash, terms, removed): the terms that disclose an entity in each text.

    ``terms`` has all of them in lower case, ``removed`` those strong enough to
    remove. Terms are the words outside entities, also if an entity holds them too,
    like the name in an address. Equal texts count once. Only entities and pairs in
    ``min_texts`` texts or more are weighed. Pairs come from within a stretch of text, so
    their number grows with the length of texts and not with its square; the counts of
    their terms cover the whole corpus.
    """
    body = text_or_empty(text)
    texts = docs.select(F.xxhash64(body).alias("text_hash"), _stretches(body).alias("parts"))
    holds = F.exists("parts", lambda part: F.size(part["spans"]) > 0)

    def words(part: Column) -> Column:
        return F.array_distinct(F.split(F.lower(_blanked(part["text"], part["spans"])), _WORD_BREAK))

    def near(part: Column) -> Column:
        entities = F.array_distinct(F.transform(part["spans"], lambda s: F.lower(s["value"])))
        return F.struct(entities.alias("entities"), words(part).alias("words"))

    holding = stage(
        texts.where(holds).select("text_hash", F.transform("parts", near).alias("parts")).dropDuplicates(["text_hash"]),
        "texts-with-entities",
    )
    entities = holding.select("text_hash", F.explode(F.array_distinct(F.flatten("parts.entities"))).alias("entity"))
    repeated = entities.groupBy("entity").agg(F.count("*").alias("entity_texts")).where(F.col("entity_texts") >= min_texts)
    together = stage(
        holding.select("text_hash", F.explode("parts").alias("part"))
        .select("text_hash", F.explode("part.entities").alias("entity"), "part.words")
        .join(repeated, "entity")
        .select("text_hash", "entity", "entity_texts", F.explode("words").alias("term"))
        .where("term != ''").distinct(),
        "terms-with-entities",
    )
    all_texts = texts.agg(F.countDistinct("text_hash")).first()[0]

    def disclosure(term_texts: str) -> Column:
        shared = F.log(F.col("both") * F.lit(float(all_texts)) / (F.col(term_texts) * F.col("entity_texts")))
        return shared / F.log(F.lit(float(all_texts)) / F.col("entity_texts"))

    # Texts with any entity already show most common words to be too common. The
    # rest are counted in all other texts as well.
    seen = holding.select(F.explode(F.array_distinct(F.flatten("parts.words"))).alias("term")).groupBy("term").agg(F.count("*").alias("seen_texts"))
    pairs = stage(
        together.groupBy("entity", "term")
        .agg(F.count("*").alias("both"), F.first("entity_texts").alias("entity_texts"))
        # An entity in every text has no content to disclose.
        .where((F.col("both") >= min_texts) & (F.col("entity_texts") < all_texts))
        .join(seen, "term")
        .where(disclosure("seen_texts") >= generalise_at),
        "term-entity-pairs",
    )
    candidates = sized_broadcast(pairs.select("term").distinct(), BROADCAST_ROWS)
    elsewhere = (
        texts.where(~holds)
        .select("text_hash", F.explode(F.array_distinct(F.flatten(F.transform("parts", words)))).alias("term"))
        .join(candidates, "term", "left_semi")
        .groupBy("term").agg(F.countDistinct("text_hash").alias("other_texts"))
    )
    strong = stage(
        pairs.join(elsewhere, "term", "left")
        .withColumn("term_texts", F.col("seen_texts") + F.coalesce("other_texts", F.lit(0)))
        .select("entity", "term", disclosure("term_texts").alias("disclosure"))
        .where(F.col("disclosure") >= generalise_at),
        "disclosing-terms",
    )
    return (
        together.join(strong, ["entity", "term"])
        .groupBy("text_hash")
        .agg(
            F.collect_set("term").alias("terms"),
            F.collect_set(F.when(F.col("disclosure") >= REMOVE_AT, F.col("term"))).alias("removed"),
        )
    )


def _searched(docs: DataFrame, text: str) -> DataFrame:
    """(row, parts): each row as a whole, and its text in stretches with all spans to hide."""
    terms = stage(disclosing_terms(docs, text=text), "terms-of-texts")
    # Terms are letters and digits only, so they can stand in a pattern as they are.
    pattern = F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])")
    )

    def with_terms(part: Column) -> Column:
        located = F.transform(
            _located(_blanked(part["text"], part["spans"]), pattern, "general", len(PATTERNS)),
            lambda s: F.when(F.array_contains("removed", F.lower(s["value"])), s.withField("kind", F.lit("removed"))).otherwise(s),
        )
        return part.withField("spans", F.array_sort(F.concat(part["spans"], located)))

    parts = F.when(F.col("terms").isNull(), F.col("parts")).otherwise(F.transform("parts", with_terms))
    rows = docs.select(F.struct("*").alias("row"), text_or_empty(text).alias("body"))
    return (
        rows.select("row", F.xxhash64("body").alias("text_hash"), _stretches(F.col("body")).alias("parts"))
        .join(terms, "text_hash", "left")
        .select("row", parts.alias("parts"))
    )


def find_private_data(docs: DataFrame, *, text: str = "text", spans: str = "private_spans") -> DataFrame:
    """``docs`` with the spans of personal data and disclosing terms in each text.

    Kinds are those of ``PATTERNS``, then ``general`` for terms to generalise and
    ``removed`` for terms to remove. A NULL or empty text has none.
    """
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != spans]
    return _searched(docs, text).select(*kept, _spans(F.col("parts")).alias(spans))


def _hidden(part: Column) -> Column:
    """A stretch with each span replaced by its kind in brackets, or by nothing."""

    def label(span: Column, start: Column) -> Column:
        general = F.when(span["value"].rlike("^[0-9]+$"), "[number]").otherwise("[word]")
        hidden = (span["start"] < start) | (span["kind"] == "removed")
        return F.when(hidden, "").when(span["kind"] == "general", general).otherwise(
            F.concat(F.lit("["), span["kind"], F.lit("]"))
        )

    return _replaced(part["text"], part["spans"], label)


def remove_private_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms taken out of each text.

    Personal data becomes its kind in brackets, like ``[email]``, and a generalised term
    ``[number]`` or ``[word]``. Where spans overlap, all that they cover goes. All documents
    stay, and texts without either stay as they are, NULL included.
    """
    row = F.col("row")
    clean = F.when(row[text].isNotNull(), F.array_join(F.transform("parts", _hidden), ""))
    return _searched(docs, text).select(*[clean.alias(c) if c == text else row[c].alias(c) for c in docs.columns])
