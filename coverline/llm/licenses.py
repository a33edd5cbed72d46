"""Detect license notices by aligning text to templates with the patience diff algorithm.

Anchors are words that occur exactly once in both a template and a text window. The longest sequence of anchors in the
same order on both sides is kept. The process repeats within the gaps between them, where more words become unique.
*Coverage* is the fraction of template words that are aligned. Case, punctuation and line breaks are ignored.

SPDX tags are parsed as expressions, so each identifier is reported as a notice without alignment.

Spark prefilters on template keywords, so only the few candidate texts are sent to Python.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coverline.functions.sql import array, each, let, literal
from coverline.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
    get_license_category,
)
from coverline.llm.tables import pack_rows, make_batch_udf, to_valid_utf8, unpack_rows

_WORD = re.compile(r"[^\W\d_]+|\d+")
_SPDX_TAG = re.compile(r"SPDX[- ]License[- ]Identifier\s*:", re.IGNORECASE)
_SPDX_TERM = re.compile(
    r"[ \t(]*(?P<id>[a-z0-9]+(?:[.-][a-z0-9]+)*)\+?(?:[ \t]+WITH[ \t]+[\w.-]+)?(?P<more>[ \t)]+(?:AND|OR)\b)?",
    re.IGNORECASE,
)
# "All rights reserved" within this many characters of a license notice is treated as part of its header.
_HEADER_CHARS = 120
# Maximum keywords per template in the Spark prefilter. The rest are checked after alignment.
_MAX_PREFILTER_KEYWORDS = 3
_NOTICES_SCHEMA = "array<struct<license: string, category: string, start: int, end: int, coverage: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    stretch: float = 1.3,
) -> DataFrame:
    """Add the ``notices`` found in the full ``text``, in order, and their most restrictive ``license_category``.

    Each notice has a license, category, coverage and character span, and may be up to ``stretch`` times as many words
    long as its template. Among overlapping notices, the highest score (aligned minus missing words) wins, with ties
    going to the earlier template. "All rights reserved" next to a license notice is ignored. Every license in an SPDX
    expression is reported, including ``OR`` alternatives. Null or empty text has no notices and a null category. Rows
    are scanned independently, existing output columns are overwritten, and empty input produces empty output.
    """
    tokenized_templates = [
        (template, _tokenize(template.text), _tokenize(template.keys))
        for template in templates
    ]
    if not 0 < min_coverage <= 1 <= stretch or not all(
        keywords and set(keywords) <= set(text)
        for _, text, keywords in tokenized_templates
    ):
        raise ValueError(
            "coverage must be in (0, 1], stretch at least 1, and a template's keys among its words"
        )
    return_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [
            (
                _find_notices(text, tokenized_templates, min_coverage, stretch)
                if text
                else []
            )
            for text in texts.to_pylist()
        ]
        return pa.array(results, return_type)

    normalized_text = "replace(lower(text), 'licence', 'license')"
    keyword_sets = [
        ["spdx"],
        *(
            list(dict.fromkeys(keywords))[:_MAX_PREFILTER_KEYWORDS]
            for _, _, keywords in tokenized_templates
        ),
    ]
    is_candidate = let(
        normalized_text, lambda text: _contains_any_keyword_set(text, keyword_sets)
    )
    notices = make_batch_udf(docs.sparkSession, scan_batch, _NOTICES_SCHEMA)(
        expr(f"IF({is_candidate}, text, NULL)")
    )
    categories = array(map(literal, CATEGORIES))
    category_ranks = each(
        "notices.category",
        lambda category: f"int(array_position({categories}, {category}))",
    )
    output_cols = {
        "notices": "notices",
        "license_category": f"get({categories}, array_max({category_ranks}) - 1)",
    }
    return unpack_rows(
        pack_rows(docs, f"{to_valid_utf8()} AS text").withColumn("notices", notices),
        output_cols,
    )


def patience_align(left: Sequence[str], right: Sequence[str]) -> list[tuple[int, int]]:
    """Return the index pairs of aligned words, in ascending order on both sides."""
    pairs, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        if a == a_end or b == b_end:
            continue
        unique_left, unique_right = _index_unique_words(
            left, a, a_end
        ), _index_unique_words(right, b, b_end)
        anchors = _longest_increasing_subsequence(
            [
                (idx, unique_right[word])
                for word, idx in unique_left.items()
                if word in unique_right
            ]
        )
        anchors = anchors or _match_prefix_and_suffix(left, right, a, a_end, b, b_end)
        if anchors:
            pairs += anchors
            bounds = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


def _index_unique_words(words: Sequence[str], start: int, end: int) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[idx]: idx for idx in range(start, end) if counts[words[idx]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs whose second elements increase, using patience sorting.

    Each pair goes on the first pile with a larger top and stores a back-pointer to the top of the previous pile.
    """
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _match_prefix_and_suffix(
    left: Sequence[str], right: Sequence[str], a: int, a_end: int, b: int, b_end: int
) -> list[tuple]:
    """Align the common prefix and suffix of a gap that has no anchors."""
    prefix_len, suffix_len, max_len = 0, 0, min(a_end - a, b_end - b)
    while prefix_len < max_len and left[a + prefix_len] == right[b + prefix_len]:
        prefix_len += 1
    while (
        prefix_len + suffix_len < max_len
        and left[a_end - suffix_len - 1] == right[b_end - suffix_len - 1]
    ):
        suffix_len += 1
    return [(a + i, b + i) for i in range(prefix_len)] + [
        (a_end + i, b_end + i) for i in range(-suffix_len, 0)
    ]


def _find_notices(
    text: str, tokenized_templates: Sequence[tuple], min_coverage: float, stretch: float
) -> list[dict]:
    words = _tokenize(text)
    word_set, candidates = set(words), []
    for template_idx, (template, template_words, keywords) in enumerate(
        tokenized_templates
    ):
        if word_set.issuperset(keywords):
            min_matches = math.ceil(min_coverage * len(template_words) - 1e-9)
            width = int(stretch * len(template_words))
            for start in _promising_starts(words, template_words, min_matches, width):
                pairs = patience_align(template_words, words[start : start + width])
                if len(pairs) >= min_matches and {
                    template_words[idx] for idx, _ in pairs
                }.issuperset(keywords):
                    first = start + pairs[0][1]
                    last = start + pairs[-1][1]
                    rank = (
                        len(template_words) - 2 * len(pairs),
                        last - first,
                        template_idx,
                        first,
                    )
                    candidates.append(
                        (rank, first, last, template, len(pairs) / len(template_words))
                    )

    word_spans = [match.span() for match in _WORD.finditer(text)] if candidates else []
    matches = list(_find_spdx_matches(text))
    for _, first, last, template, coverage in sorted(
        candidates, key=lambda match: match[0]
    ):
        matches.append(
            (
                template.license,
                template.category,
                word_spans[first][0],
                word_spans[last][1],
                coverage,
            )
        )
    span_mask, notices = bytearray(len(text)), []
    for name, category, start, end, coverage in sorted(
        matches, key=lambda match: match[0] == ALL_RIGHTS_RESERVED
    ):
        margin = _HEADER_CHARS * (name == ALL_RIGHTS_RESERVED)
        if not any(span_mask[max(0, start - margin) : end + margin]):
            span_mask[start:end] = bytes([not margin]) * (end - start)
            notices.append(
                {
                    "license": name,
                    "category": category,
                    "start": start,
                    "end": end,
                    "coverage": coverage,
                }
            )
    return sorted(
        {notice["start"]: notice for notice in notices}.values(),
        key=lambda notice: notice["start"],
    )


def _find_spdx_matches(text: str) -> Iterator[tuple]:
    for tag in _SPDX_TAG.finditer(text):
        term = _SPDX_TERM.match(text, tag.end())
        while term:
            name = term["id"].removesuffix("-only").removesuffix("-or-later")
            yield name, get_license_category(name), *term.span("id"), 1.0
            term = term["more"] and _SPDX_TERM.match(text, term.end())


def _promising_starts(
    words: Sequence[str], template_words: Sequence[str], min_matches: int, width: int
) -> Iterator[int]:
    """Yield candidate start indices: leading template words with at least ``min_matches`` matches within ``width``."""
    missing = Counter(template_words)
    leading_words = set(template_words[: len(template_words) - min_matches + 1])
    hits = [idx for idx, word in enumerate(words) if word in missing]
    next_hit = n_matched = 0
    for start in hits:
        while next_hit < len(hits) and hits[next_hit] < start + width:
            n_matched += missing[words[hits[next_hit]]] > 0
            missing[words[hits[next_hit]]] -= 1
            next_hit += 1
        if n_matched >= min_matches and words[start] in leading_words:
            yield start
        missing[words[start]] += 1
        n_matched -= missing[words[start]] > 0


def _tokenize(text: str) -> list[str]:
    return [word.lower().replace("licence", "license") for word in _WORD.findall(text)]


def _contains_any_keyword_set(text: str, keyword_sets: Sequence[Sequence[str]]) -> str:
    """Build a SQL predicate for text containing every keyword of any set. Sets with a common prefix share checks."""
    if not all(keyword_sets):
        return "true"
    clauses = [
        f"{_contains_keyword(text, first)} AND {_contains_any_keyword_set(text, [rest for key, *rest in keyword_sets if key == first])}"
        for first in dict.fromkeys(keywords[0] for keywords in keyword_sets)
    ]
    return f"({' OR '.join(clauses) or 'false'})"


def _contains_keyword(text: str, key: str) -> str:
    """Build a SQL predicate for a whole-word keyword match.

    Keywords such as ``mit`` and ``cc`` occur inside common words, so substring matches are confirmed with a regex.
    """
    char_class = "[0-9]" if key.isdigit() else "[a-z]"
    return f"contains({text}, {literal(key)}) AND {text} RLIKE {literal(f'{key}(?!{char_class})(?<!{char_class}{key})')}"
