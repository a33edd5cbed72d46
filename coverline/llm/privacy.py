"""Information-theoretic sanitisation of personal data (PII), using only DataFrame functions.

Regexes detect the protected entities: addresses, numbers and any names supplied by the caller. Masking an entity is not
enough if the surrounding words rarely occur elsewhere, so each term's disclosure risk is estimated from the corpus
("C-sanitized", Sánchez and Batet, 2016). With probabilities computed over all documents,

    disclosure(term, entity) = PMI(term, entity) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

is 0 for an unrelated term and 1 for one that never occurs without the entity. In documents containing the entity, a
term at or above the threshold is replaced by its most specific generalisation below the threshold, or redacted if
there is none. A generalisation counts as occurring wherever any of its descendants in the hierarchy does.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from coverline.functions.sql import (
    aggregate,
    array,
    with_columns,
    each,
    let,
    literal,
    struct,
)
from coverline.llm.spans import (
    find_floor_index,
    find_match_spans,
    replaced,
    prefix_scan,
)
from coverline.llm.tables import (
    fingerprint,
    pack_rows,
    to_valid_utf8,
    unpack_rows,
    with_struct_fields,
)
from coverline.operators.relational import broadcast_if_small, lookup_join
from coverline.workspace import stored

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"


@dataclass(frozen=True)
class EntityRecognizer:
    """Detects one kind of protected entity using a Java regex and a SQL predicate that validates each match.

    ``clue`` is a cheap prefilter regex. It must match every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_real: Callable[[str], str] = lambda value: "true"

    @classmethod
    def listed(cls, kind: str, names: Sequence[str]) -> EntityRecognizer:
        """Build a recognizer for case-insensitive, whole-word matches of any of ``names``."""
        alternation = (
            "|".join(map(re.escape, sorted(filter(None, names), key=len, reverse=True)))
            or "(?!)"
        )
        return cls(
            kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
        )


def _extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _is_card_number(value: str) -> str:
    def passes_luhn(digits: str) -> str:
        weighted_digit = (
            "IF(place % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit >= '5'))"
        )
        summands = f"transform(split(reverse({digits}), ''), (digit, place) -> {weighted_digit})"
        checksum = f"aggregate({summands}, 0, (total, summand) -> total + summand)"
        return f"IF(length({digits}) BETWEEN 14 AND 19, {checksum} % 10 = 0, false)"

    return let(_extract_digits(value), passes_luhn)


def _is_ipv4_address(value: str) -> str:
    return f"forall(split({value}, '[.]'), part -> double(part) <= 255)"


def _is_phone_number(value: str) -> str:
    return f"length({_extract_digits(value)}) BETWEEN 10 AND 15"


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the matches.
DEFAULT_RECOGNIZERS = (
    EntityRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _is_ipv4_address,
    ),
    EntityRecognizer("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number),
    EntityRecognizer("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone_number),
)


def _generalize_by_shape(term: str) -> str:
    """Return SQL that generalises a number to three, one, then no digits, and other terms to a word or code tag.

    Non-numeric terms become ``[CODE]`` if they contain a digit, and ``[WORD]`` otherwise.
    """
    masked_forms = (
        f"IF(length({term}) > {prefix_len}, rpad(left({term}, {prefix_len}), length({term}), '*'), NULL)"
        for prefix_len in (3, 1)
    )
    number_forms = f"array_compact({array([*masked_forms, literal('[NUMBER]')])})"
    code_or_number = f"IF({term} RLIKE '[^0-9]', array('[CODE]'), {number_forms})"
    return f"IF({term} RLIKE '[0-9]', {code_or_number}, array('[WORD]'))"


@dataclass(frozen=True)
class PrivacyPolicy:
    """The entities to protect and the thresholds for redacting related terms.

    ``max_disclosure``     The fraction of an entity's information content at or above which a term is revealing.
    ``min_texts``          The minimum number of distinct texts in which term and entity co-occur; one is no evidence.
    ``min_evidence_bits``  The minimum total PMI over those texts, to rule out chance matches with a frequent entity.
    ``taxonomy``           Maps lowercase terms to their parents, e.g. ``marlowe`` to ``physician``. Beyond its roots,
                           and for unlisted terms, generalisation is by shape: ``941**``, ``9****``, ``[NUMBER]``.
    """

    identifiers: Sequence[EntityRecognizer] = DEFAULT_RECOGNIZERS
    max_disclosure: float = 0.9
    min_texts: int = 2
    min_evidence_bits: float = 16.0
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def broader(self, term: str) -> str:
        """Return SQL for the generalisations of a lowercase term, from most to least specific."""

        def build_ancestors_entry(name: str) -> str:
            path = [name]
            while path[-1] in self.taxonomy and self.taxonomy[path[-1]] not in path:
                path.append(self.taxonomy[path[-1]])
            return f"{literal(name)}, {array(map(literal, path[1:]))}"

        taxonomy_lookup = f"coalesce(try_element_at(map({', '.join(map(build_ancestors_entry, self.taxonomy))}), {term}), array()) || "
        return (
            f"({taxonomy_lookup if self.taxonomy else ''}{_generalize_by_shape(term)})"
        )


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Add the detected ``spans`` and ``sanitized_text``, with each span replaced, to every row of ``docs``.

    A span has ``kind``, ``start``, ``end`` (zero-based code points, end exclusive) and ``replacement``. ``kind`` is the
    recognizer's kind, or ``term`` for a revealing term. Spans are sorted by start, then by recognizer order.

    Texts are not truncated. A text with no protected entity, including a null or empty one, has no spans and is
    unchanged. IDs are ignored. Duplicate rows all count towards the probabilities, but only once towards the evidence.
    Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    output_fields = ("kind", "start", "end", "replacement")
    spans = each(
        "spans", lambda span: struct({name: f"{span}.{name}" for name in output_fields})
    )
    return unpack_rows(
        _detect_and_redact(docs, policy),
        {"spans": spans, "sanitized_text": "sanitized"},
    )


def sanitize(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` redacted as in :func:`find_personal_data`."""
    return unpack_rows(_detect_and_redact(docs, policy), {"text": "sanitized"})


def _detect_and_redact(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Detect and replace sensitive spans. Only documents with a protected entity are materialised and shuffled."""
    rows = pack_rows(docs, f"{to_valid_utf8()} AS text")
    scanned = with_struct_fields(
        rows, struct({"spans": _find_entity_spans(policy.identifiers)})
    )
    pii_docs = stored(
        with_columns(scanned.filter("size(spans) > 0"), {"digest": fingerprint("text")})
    )
    with_terms = lookup_join(
        pii_docs, _find_revealing_terms(pii_docs, rows, policy), ["digest"], "left"
    )
    spans = (
        f"IF(revealing IS NULL, spans, sort_array(spans || {_find_term_spans(policy)}))"
    )
    with_all_spans = with_struct_fields(with_terms, struct({"all_spans": spans}))
    redacted = with_all_spans.selectExpr(
        "_row", "all_spans AS spans", f"{replaced('text', 'all_spans')} AS sanitized"
    )
    return redacted.unionByName(
        scanned.filter("size(spans) = 0").selectExpr(
            "_row", "spans", "_row.text AS sanitized"
        )
    )


def _find_revealing_terms(
    pii_docs: DataFrame, corpus: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """For each text containing PII, return the terms and generalisations that reveal one of its entities.

    Entities or terms that occur in exactly the same PII texts form a co-occurrence group (``circle``), keyed by a hash
    of those texts. A term's disclosure is highest for an entity in its own group. The term is therefore safe if that
    upper bound is safe, and otherwise known to be revealing if such an entity exists, as for names in a mailing list.
    Only the groups of the remaining terms are joined with the entity groups.
    """
    values = each("spans.value", lambda value: f"lower({value})")
    aggregations = {
        "copies": "count(*)",
        "text": "first(text)",
        "values": f"first(array_distinct({values}))",
    }
    texts = aggregate(pii_docs, ["digest"], aggregations)
    texts = stored(
        texts.selectExpr(
            "digest", "copies", "values", f"{_extract_vocabulary(policy)} AS terms"
        )
    )
    entity_mentions, term_mentions = (
        texts.selectExpr("digest", "copies", f"explode({name}s) AS {name}")
        for name in ("value", "term")
    )
    entities = lookup_join(
        entity_mentions,
        _group_by_cooccurrence(entity_mentions, "value", policy),
        ["value"],
    )
    entities = stored(
        entities.selectExpr(
            "digest", "circle AS entity", "n_rows AS n_entity"
        ).distinct()
    )
    n_docs = literal(float(corpus.count()))

    def is_revealing(n_both: str, n_entity: str) -> str:
        pmi = f"log2({n_both} / n_term * {n_docs} / {n_entity})"
        information_content = f"log2({n_docs} / {n_entity})"
        meets_threshold = (
            f"{pmi} >= {literal(policy.max_disclosure)} * {information_content}"
        )
        return f"{pmi} > 0 AND {meets_threshold} AND n_texts * {pmi} >= {literal(policy.min_evidence_bits)}"

    all_terms = corpus.selectExpr(f"explode({_extract_vocabulary(policy)}) AS term")
    doc_frequencies = aggregate(all_terms, ["term"], {"n_term": "count(*)"})
    candidates = (
        _group_by_cooccurrence(term_mentions, "term", policy)
        .join(doc_frequencies, "term")
        .filter(is_revealing("n_rows", "n_rows"))
    )
    entity_groups = entities.selectExpr(
        "entity AS circle", "true AS has_twin"
    ).distinct()
    candidates = stored(
        candidates.join(entity_groups, "circle", "left").selectExpr(
            "term", "circle", "n_term", "has_twin"
        )
    )
    term_mentions = stored(term_mentions.join(broadcast_if_small(candidates), "term"))

    cooccurrences = _meetings(term_mentions.filter("has_twin IS NULL"), entities)
    pair_keys = ["circle", "n_term", "entity"]
    pair_counts = aggregate(
        cooccurrences,
        [*pair_keys, "n_entity"],
        {"n_texts": "count(*)", "n_both": "sum(copies)"},
    )
    revealing_pairs = pair_counts.filter(
        f"n_texts >= {policy.min_texts} AND {is_revealing('n_both', 'n_entity')}"
    )
    pair_matches = cooccurrences.join(
        broadcast_if_small(stored(revealing_pairs.select(pair_keys))),
        pair_keys,
        "left_semi",
    )
    revealing_terms = term_mentions.filter("has_twin").unionByName(
        term_mentions.join(pair_matches, ["digest", "circle", "n_term"], "left_semi")
    )
    return aggregate(
        revealing_terms, ["digest"], {"revealing": "sort_array(collect_list(term))"}
    )


def _group_by_cooccurrence(
    occurrences: DataFrame, name: str, policy: PrivacyPolicy
) -> DataFrame:
    """Return text count, row count and group key (``circle``) per entity or term in at least ``min_texts`` texts."""
    aggregations = {
        "n_texts": "count(*)",
        "n_rows": "sum(copies)",
        "circle": "bit_xor(xxhash64(digest))",
    }
    return aggregate(occurrences, [name], aggregations).filter(
        f"n_texts >= {policy.min_texts}"
    )


def _meetings(uses: DataFrame, entities: DataFrame) -> DataFrame:
    """Return co-occurrences, with one row per text, term group, term document frequency and entity group."""
    return (
        uses.select("digest", "copies", "circle", "n_term")
        .distinct()
        .join(entities, "digest")
    )


def _extract_vocabulary(policy: PrivacyPolicy) -> str:
    """Return SQL for the distinct terms in ``text`` and their generalisations."""
    distinct_terms = (
        f"array_distinct(regexp_extract_all(lower(text), {literal(_TERM_PATTERN)}, 0))"
    )
    return let(
        distinct_terms,
        lambda terms: f"array_union({terms}, flatten({each(terms, policy.broader)}))",
    )


def _find_entity_spans(recognizers: Sequence[EntityRecognizer]) -> str:
    def build_spans(order: int, recognizer: EntityRecognizer) -> str:
        valid_matches = f"filter({find_match_spans('text', recognizer.pattern)}, match -> {recognizer.is_real('match.value')})"
        placeholder = literal(f"[{recognizer.kind.upper()}]")
        spans = each(
            valid_matches,
            lambda match: _build_span(match, order, recognizer.kind, placeholder),
        )
        return f"IF(text RLIKE {literal(recognizer.clue)}, {spans}, array())"

    return f"sort_array(concat({', '.join(build_spans(*entry) for entry in enumerate(recognizers))}))"


def _find_term_spans(policy: PrivacyPolicy) -> str:
    """Return SQL for the spans of ``revealing`` terms in ``text``, excluding those contained in entity ``spans``."""

    def is_revealing(term: str) -> str:
        return f"(get(revealing, {find_floor_index('revealing', term)}) <=> {term})"

    def build_term_span(match: str) -> str:
        safe_terms = f"filter({let(f'lower({match}.value)', policy.broader)}, broader -> NOT {is_revealing('broader')})"
        return _build_span(
            match,
            len(policy.identifiers),
            TERM_KIND,
            f"coalesce(get({safe_terms}, 0), {literal(REDACTION_PLACEHOLDER)})",
        )

    def find_unmasked_matches(starts: str, max_ends: str) -> str:
        is_unmasked = f"coalesce(get({max_ends}, {find_floor_index(starts, 'match.start')}), 0) < match.end"
        return f"filter({find_match_spans('text', _TERM_PATTERN)}, match -> {let('lower(match.value)', is_revealing)} AND {is_unmasked})"

    running_max_ends = prefix_scan(
        "spans.end", lambda left, right: f"greatest({left}, {right})"
    )
    return each(
        let(
            "spans.start",
            lambda starts: let(
                running_max_ends,
                lambda max_ends: find_unmasked_matches(starts, max_ends),
            ),
        ),
        build_term_span,
    )


def _build_span(match: str, order: int, kind: str, replacement: str) -> str:
    """Return SQL that converts a match to a span struct, which sorts by start and then by ``order``."""
    match_fields = {
        name: f"{match}.{name}" for name in ("end", "start_byte", "end_byte", "value")
    }
    return struct(
        {
            "start": f"{match}.start",
            "order": str(order),
            "kind": literal(kind),
            **match_fields,
            "replacement": replacement,
        }
    )
