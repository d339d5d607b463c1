"""Information-theoretic sanitisation of personal data (Sánchez and Batet 2016), in built-in SQL only.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the
corpus. Masking them is not enough if another word, such as a rare name, gives the same person
away. With probabilities counted over all documents, term t discloses this share of entity e:

    disclosure(e, t) = PMI(e, t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

It is 0 if t says nothing about e, and 1 if t occurs only in documents with e. A term at or above the
threshold is replaced by a more general form, or removed if that form is still too telling.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.functions.frames import with_column_computed_once
from quotacast.llm.frames import (
    content_hash,
    prepare_for_skew_join,
    stored,
    text_or_empty,
)
from quotacast.llm.spans import let, map_matches, replace_spans, with_preceding_max_end
from quotacast.operators.joins import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
)

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def worth(digit: Column, place: Column) -> Column:
            return (
                F.when(place % 2 == 0, digit)
                .otherwise(F.translate(digit, "0123456789", "0246813579"))
                .cast("int")
            )

        return (
            F.aggregate(
                F.transform(F.split(F.reverse(digits), ""), worth),
                F.lit(0),
                lambda a, b: a + b,
            )
            % 10
            == 0
        )

    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


@dataclass(frozen=True)
class Identifier:
    """A kind of protected entity.

    Every match of ``pattern`` holds a character of the class ``hint``, so texts without one are not
    searched. Matches that are not ``valid`` are dropped, and those with the same ``canonical`` form
    name the same entity.
    """

    kind: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# Possessive repeats and look-behinds change no match. They keep long runs of letters or digits
# from taking quadratic time or overflowing the stack.
IDENTIFIERS = (
    Identifier(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        F.lower,
    ),
    Identifier(
        "ip",
        "0-9",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: F.forall(
            F.split(match, r"\."), lambda part: part.cast("double") <= 255
        ),
        lambda match: match,
    ),
    Identifier(
        "card", "0-9", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits
    ),
    Identifier(
        "phone",
        "0-9",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        _extract_digits,
    ),
)


def initial_letters(term: Column) -> Column:
    """The default generalisation: the class of all terms that begin with the same three characters."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """When a term counts as revealing, and what becomes of it.

    A term and an entity occur together in a document if it holds both, however far apart. That must be so
    in ``min_texts`` different texts, as a single text and its copies are no evidence of association.
    ``generalise`` maps a lower-case term to a broader one, and might look it up in a taxonomy.
    """

    max_disclosure: float = 0.8
    min_texts: int = 2
    generalise: Callable[[Column], Column] = initial_letters
    identifiers: tuple[Identifier, ...] = IDENTIFIERS


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """``docs`` with a column ``spans``, which replaces any column of that name.

    Each span has a ``kind`` (that of an identifier, or ``term``), ``start``, ``end`` and
    ``replacement``. Spans of identifiers may overlap and all stay. Revealing terms are marked
    wherever they occur, also in texts without an identifier, unless another span covers them.
    Null and empty texts get no spans. Repeated rows stay, with equal spans.
    """
    carriers = _find_docs_with_entities(docs, policy)
    replacements = broadcast_if_small(
        _build_replacements(
            _compute_disclosures(docs, carriers, policy, policy.max_disclosure), policy
        )
    )
    texts = _find_texts_with_terms(docs, replacements)
    words = texts.select(
        "address", F.inline(map_matches(F.col("text"), _WORD_PATTERN, _build_term_span))
    )
    terms = words.join(replacements, "term").withColumn("kind", F.lit(TERM_KIND))
    entities = carriers.select("address", F.inline("mentions"))
    entities = entities.withColumn(
        "replacement", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    )
    fields = ["kind", "start", "end", "replacement"]
    marked = (
        entities.select("address", *fields)
        .unionByName(terms.select("address", *fields))
        .distinct()
    )
    by_text = marked.groupBy("address").agg(
        F.collect_list(F.struct(*fields)).alias("spans")
    )
    by_text = by_text.withColumn(
        "spans", with_preceding_max_end(F.col("spans"), _drop_covered_terms)
    )

    rows = docs.drop("spans").select(
        F.struct("*").alias("row"), content_hash().alias("address")
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    return rows.join(prepare_for_skew_join(by_text), "address", "left").select(
        "row.*", spans
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Like `find_personal_data`, with every span of ``text`` replaced. ``spans`` refers to the original text."""
    clean = replace_spans(F.col("text"), F.col("spans"), lambda span: span.replacement)
    return find_personal_data(docs, policy).withColumn("text", clean)


def compute_term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """``term, disclosure``: the most that each term or general form reveals of any one entity."""
    return _compute_disclosures(docs, _find_docs_with_entities(docs, policy), policy)


def _find_docs_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """The rows that mention a protected entity: ``address, text, mentions``."""
    hints = sorted({identifier.hint for identifier in policy.identifiers})
    texts = docs.select(text_or_empty().alias("text")).filter(
        F.col("text").rlike(f"[{''.join(hints)}]")
    )
    mentions = F.concat(
        *(
            _extract_mentions(F.col("text"), identifier)
            for identifier in policy.identifiers
        )
    )
    carriers = with_column_computed_once(texts, "mentions", mentions).filter(
        "size(mentions) > 0"
    )
    return stored(carriers.withColumn("address", content_hash()), "mentions")


def _extract_mentions(text: Column, identifier: Identifier) -> Column:
    def mention(match: Column, start: Column) -> Column:
        found = F.struct(
            F.lit(identifier.kind).alias("kind"),
            start.alias("start"),
            (start + F.length(match)).alias("end"),
            F.xxhash64(F.lit(identifier.kind), identifier.canonical(match)).alias(
                "entity"
            ),
        )
        return F.when(identifier.valid(match), found)

    return F.array_compact(map_matches(text, identifier.pattern, mention))


def _find_recurring_entities(carriers: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """``entity, address, copies, with_entity``: the distinct texts of each entity that occurs in ``min_texts``.

    Entities that occur in just the same texts have the same counts with every term, so one stands for
    them all. That keeps the versions of a long address list from pairing every address with every name.
    """
    held = carriers.select(
        "address", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )
    held = held.groupBy("entity", "address").agg(F.count("*").alias("copies"))
    entities = held.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("address")).alias("texts_hash"),
    )
    alike = entities.filter(F.col("texts") >= policy.min_texts).groupBy(
        "texts_hash", "with_entity"
    )
    return held.join(
        prepare_for_skew_join(
            alike.agg(F.min("entity").alias("entity")).drop("texts_hash")
        ),
        "entity",
    )


def _compute_disclosures(
    docs: DataFrame,
    carriers: DataFrame,
    policy: RedactionPolicy,
    threshold: float = 0.0,
) -> DataFrame:
    """``term, disclosure``. Pairs that cannot reach a positive ``threshold`` are not formed."""

    def forms(text: Column) -> Column:
        terms = F.array_distinct(_extract_words(F.lower(text)))
        return F.explode(
            let(
                terms,
                lambda own: F.array_union(own, F.transform(own, policy.generalise)),
            )
        ).alias("term")

    def can_reach_threshold(with_entity: Column) -> Column:
        # At best the term is in every document of the entity. Adding one allows for rounding.
        return (
            F.col("with_term")
            <= total * F.pow(F.try_divide(with_entity, total), threshold) + 1
        )

    total = F.lit(docs.count())
    entities, measures = broadcast_if_small_with_metrics(
        _find_recurring_entities(carriers, policy), most="coalesce(max(with_entity), 0)"
    )
    terms = (
        docs.select(forms(text_or_empty()))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    terms = terms.filter(
        (F.col("with_term") >= policy.min_texts)
        & can_reach_threshold(F.lit(measures["most"]))
    )
    texts = (
        carriers.join(entities, "address", "left_semi")
        .select("address", "text")
        .distinct()
    )
    words = texts.select("address", forms(F.col("text"))).join(
        prepare_for_skew_join(terms), "term"
    )
    pairs = words.join(entities, "address").filter(
        can_reach_threshold(F.col("with_entity"))
    )
    counts = pairs.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("both"), F.count("*").alias("texts")
    )

    information = F.log(total / F.col("with_entity"))
    pointwise = information + F.log(F.col("both") / F.col("with_term"))
    # An entity that every document mentions holds no information that a term could disclose.
    disclosure = F.coalesce(F.try_divide(pointwise, information), F.lit(0.0))
    return (
        counts.filter(F.col("texts") >= policy.min_texts)
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
    )


def _build_replacements(disclosures: DataFrame, policy: RedactionPolicy) -> DataFrame:
    revealing = broadcast_if_small(
        disclosures.filter(F.col("disclosure") >= policy.max_disclosure).select("term")
    )
    still_revealing = revealing.selectExpr("term AS general", "true AS reveals")
    terms = revealing.withColumn("general", policy.generalise(F.col("term"))).join(
        still_revealing, "general", "left"
    )
    safe_form = F.when(F.col("reveals").isNull(), F.col("general"))
    return terms.select(
        "term", F.coalesce(safe_form, F.lit(REDACTION_PLACEHOLDER)).alias("replacement")
    )


def _find_texts_with_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``address, text``: the distinct texts with any of the terms. Finding words is cheaper than locating them."""
    texts = docs.select(content_hash().alias("address"), text_or_empty().alias("text"))
    words = texts.select(
        "address",
        F.explode(F.array_distinct(_extract_words(F.col("text")))).alias("word"),
    )
    holding = words.select("address", F.lower("word").alias("term")).join(
        terms, "term", "left_semi"
    )
    return texts.join(
        broadcast_if_small(holding.select("address").distinct()), "address", "left_semi"
    ).distinct()


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _build_term_span(word: Column, start: Column) -> Column:
    return F.struct(
        F.lower(word).alias("term"),
        start.alias("start"),
        (start + F.length(word)).alias("end"),
    )


def _drop_covered_terms(spans: Column, reach: Column) -> Column:
    return F.filter(
        spans, lambda span, i: (span.kind != TERM_KIND) | (span.end > reach[i])
    )
