"""SQL expressions for extracting divs, comments, table cells and links from possibly malformed HTML.

Tag and attribute names are case-insensitive, attributes may use any order and quoting style, and
closing tags are optional for rows, cells and links. Repeated regex groups are possessive to avoid
backtracking and recursion on long pages. Nesting depth is tracked by folding over fragments split at tags.
"""

from __future__ import annotations

import re
from html.entities import html5

from coverline.functions.sql import each, let, literal, struct

_TAG_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+>"""
_ATTRIBUTE = r"""[\s/]*[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?"""
_ANY_TAG = rf"</?[A-Za-z]{_TAG_REST}"
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_COMMENT_TEXT = r"(?>[^-]*)(?:-(?!->)[^-]*)*+"
_COMMENT_REST = rf"!--{_COMMENT_TEXT}(?:-->|\z)"
_SCRIPT_REST = "|".join(
    rf"(?is:{name}{_TAG_NAME_END}.*?(?:</{name}\s*>|\z))"
    for name in ("script", "style")
)
_ASCII_SPACE = r"' \t\n\r\u000C\u000B'"
_EMPTY_STRING_ARRAY = "CAST(array() AS ARRAY<STRING>)"
_EMPTY_INT_ARRAY = "CAST(array() AS ARRAY<INT>)"

# Lookup string of all HTML5 named character references. Each entry is a separator, the name with its ";", and the value.
_SEPARATOR = "\x01"
_COMMON_ENTITIES = ("amp;", "nbsp;", "quot;", "apos;", "lt;", "gt;")
_ENTITIES = literal(
    "".join(
        f"{_SEPARATOR}{name}{value}"
        for name, value in html5.items()
        if name.endswith(";")
    )
)
_CHAR_REFERENCE = r"\A(?:#[0-9]{1,8}|#[xX][0-9A-Fa-f]{1,7}|[A-Za-z][A-Za-z0-9]*);"


def strip_invisible_markup(html: str) -> str:
    """Remove comments, scripts and styles from HTML."""
    return _regexp_remove(html, f"<(?=[!sS])(?:{_COMMENT_REST}|{_SCRIPT_REST})")


def clean_text(raw_text: str) -> str:
    """Decode HTML entities and trim leading and trailing ASCII whitespace."""

    def decode(fragment: str) -> str:
        def replace_reference(reference: str) -> str:
            return f"coalesce({_decode_char_reference(reference)} || substring({fragment}, length({reference}) + 1), '&' || {fragment})"

        return let(_regexp_extract(fragment, _CHAR_REFERENCE), replace_reference)

    def decode_all(value: str) -> str:
        # Decode entities individually so a malformed one is left unchanged without affecting the others.
        fragments = f"transform(split({value}, '&'), (part, index) -> IF(index = 0, part, {decode('part')}))"
        return f"IF(contains({value}, '&'), array_join({fragments}, ''), {value})"

    return f"btrim({let(raw_text, decode_all)}, {_ASCII_SPACE})"


def text(markup: str) -> str:
    """Strip all tags and return the cleaned text."""
    return clean_text(
        let(
            markup,
            lambda value: f"IF(contains({value}, '<'), {_regexp_remove(value, _ANY_TAG)}, {value})",
        )
    )


def own_texts(markup: str) -> str:
    """Extract an element's cleaned, non-blank direct text nodes, excluding text inside child elements."""
    depth_neutral_pattern = literal(
        rf"\A(?: |</?(?i:{_VOID_TAGS}){_TAG_NAME_END}|<[^>]*/>)"
    )
    depth = f"""CASE
        WHEN piece RLIKE {depth_neutral_pattern} THEN walk.depth
        WHEN startswith(piece, '</') THEN greatest(walk.depth - 1, 0)
        ELSE walk.depth + 1 END"""

    def update_state(new_depth: str) -> str:
        return struct(
            {
                "depth": new_depth,
                "own": f"IF({new_depth} = 0, array_append(walk.own, piece), walk.own)",
            }
        )

    fragments = _regexp_extract_all(
        f"concat(' ', {markup})", r"(?s:.)[^<]*(?:<(?!/?[A-Za-z])[^<]*)*+"
    )
    initial_state = struct({"depth": "0", "own": _EMPTY_STRING_ARRAY})
    top_level_fragments = f"aggregate({fragments}, {initial_state}, (walk, piece) -> {let(depth, update_state)}).own"
    candidates = f"IF(contains({markup}, '<'), {top_level_fragments}, array({markup}))"
    return f"array_remove({each(candidates, text)}, '')"


def split_div_fragments(markup: str, div_id: str) -> str:
    """Split the markup before every opening or closing div tag, from the first div with ``div_id`` to the end."""
    opening_tag = _opening_tag_pattern("div", div_id)
    return _regexp_extract_all(
        markup,
        rf"(?:{opening_tag}|\G(?!\A)</?(?i:div){_TAG_NAME_END}){_until_tags_pattern('/?div')}",
    )


def extract_child_divs(fragments: str) -> str:
    """Extract the child divs of the first div in a :func:`split_div_fragments` array, each as a fragment array."""

    def collect_children(parts: str) -> str:
        is_closing_tag = "startswith(piece, '</')"
        next_state = {
            "at": "walk.at + 1",
            "depth": f"walk.depth + IF({is_closing_tag}, -1, 1)",
            "starts": f"IF(walk.depth = 1 AND NOT {is_closing_tag}, array_append(walk.starts, walk.at), walk.starts)",
            "ends": f"IF(walk.depth = 2 AND {is_closing_tag}, array_append(walk.ends, walk.at), walk.ends)",
        }
        return f"""aggregate(
            {parts},
            {struct({"at": "1", "depth": "0", "starts": _EMPTY_INT_ARRAY, "ends": _EMPTY_INT_ARRAY})},
            (walk, piece) -> IF(walk.depth = 0 AND walk.at > 1, walk, {struct(next_state)}),
            walk -> zip_with(walk.starts, walk.ends,
                (opened, closed) -> slice({parts}, opened, coalesce(closed, walk.at) - opened)))"""

    return let(fragments, collect_children)


def extract_first_comment(html: str, div_id: str) -> str:
    """Extract the trimmed content of the first comment in the first div with ``div_id``; null if there is none."""
    opening_tag = _opening_tag_pattern("div", div_id)
    up_to_div = rf"\A(?:[^<]+|<(?![!sSdD])|<(?:{_COMMENT_REST}|{_SCRIPT_REST})|(?!{opening_tag})<)*+{opening_tag}"
    up_to_comment = rf"(?:[^<]+|<(?:{_SCRIPT_REST}|(?!!--)))*+"

    def extract_content(matched: str, prefix: str) -> str:
        slashes = _regexp_extract_all(
            strip_invisible_markup(prefix), f"<(/?)(?i:div){_TAG_NAME_END}", 1
        )
        div_depth = f"aggregate({slashes}, 1, (depth, slash) -> IF(depth = 0, 0, depth + IF(slash = '', 1, -1)))"
        comment = f"substring({matched}, length({prefix}) + length('<!--') + 1)"
        return f"CASE WHEN {matched} <> '' AND {div_depth} > 0 THEN btrim({comment}, {_ASCII_SPACE}) END"

    return let(
        _regexp_extract(html, f"{up_to_div}({up_to_comment}<!--{_COMMENT_TEXT})-->", 1),
        lambda matched: let(
            _regexp_extract(matched, rf"\A{up_to_comment}"),
            lambda prefix: extract_content(matched, prefix),
        ),
    )


def extract_table_rows(markup: str, table_id: str | None = None) -> str:
    """Extract the body rows of the first table (matching ``table_id``, if given), each as an array of ``td`` markup."""
    header_pattern = _opening_tag_pattern("thead") + _until_tags_pattern(
        "/thead|tbody|tfoot"
    )
    row_pattern = _opening_tag_pattern("tr") + _until_tags_pattern("/?tr|thead")
    rows = f"array_remove({_regexp_extract_all(_extract_table(markup, table_id), f'{header_pattern}|({row_pattern})', 1)}, '')"
    return each(
        rows,
        lambda row: _regexp_extract_all(
            row, f"{_opening_tag_pattern('td')}({_until_tags_pattern('/td|td|th')})", 1
        ),
    )


def extract_anchors(markup: str) -> str:
    """Extract every ``a`` element, from its opening tag to the end of its text."""
    return _regexp_extract_all(
        markup, _opening_tag_pattern("a") + _until_tags_pattern("/?a")
    )


def href(anchor: str) -> str:
    """Return the cleaned ``href`` of an anchor from :func:`extract_anchors`, or null if it has none."""
    value_pattern = r"""["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    return clean_text(
        f"get({_regexp_extract_all(anchor, '^' + _attribute_prefix_pattern('a', 'href') + value_pattern, 1)}, 0)"
    )


def _decode_char_reference(reference: str) -> str:
    """Decode a character reference given without its leading ampersand; null if it is empty or unknown."""

    def decode_code_point(code_point: str) -> str:
        is_valid = f"{code_point} BETWEEN 1 AND {0x10FFFF} AND {code_point} NOT BETWEEN {0xD800} AND {0xDFFF}"
        return f"IF({is_valid}, decode(unhex('0000FEFF' || lpad(hex({code_point}), 8, '0')), 'UTF-32'), NULL)"

    parsed_code_point = f"int(conv(btrim({reference}, '#xX;'), IF({reference} RLIKE '[xX]', 16, 10), 10))"
    separator = literal(_SEPARATOR)
    entity_lookup = f"substring_index(substring_index({_ENTITIES}, {separator} || {reference}, -1), {separator}, 1)"
    numeric = let(parsed_code_point, decode_code_point)
    named = let(entity_lookup, lambda value: f"IF({value} = '', NULL, {value})")
    common_cases = " ".join(
        f"WHEN {reference} = {literal(name)} THEN {literal(html5[name])}"
        for name in _COMMON_ENTITIES
    )
    return f"CASE WHEN startswith({reference}, '#') THEN {numeric} {common_cases} WHEN {reference} <> '' THEN {named} END"


def _extract_table(markup: str, table_id: str | None) -> str:
    """Extract a table's markup up to its matching closing tag, stripping row and cell tags from nested tables."""
    fragments = _regexp_extract_all(
        markup,
        rf"(?:{_opening_tag_pattern('table', table_id)}|\G(?!\A)</?(?i:table){_TAG_NAME_END}){_until_tags_pattern('/?table')}",
    )
    flattened = _regexp_remove(
        "piece", f"</?(?i:thead|tbody|tfoot|tr|td|th){_TAG_NAME_END}{_TAG_REST}"
    )
    depth = "IF(walk.depth = 0 AND walk.content <> '', 0, walk.depth + IF(startswith(piece, '</'), -1, 1))"

    def update_state(new_depth: str) -> str:
        new_content = (
            f"CASE {new_depth} WHEN 0 THEN '' WHEN 1 THEN piece ELSE {flattened} END"
        )
        return struct(
            {"depth": new_depth, "content": f"concat(walk.content, {new_content})"}
        )

    initial_state = struct({"depth": "0", "content": "''"})
    return f"aggregate({fragments}, {initial_state}, (walk, piece) -> {let(depth, update_state)}).content"


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    name_pattern = rf"[\s/]*+(?i:{attribute})\s*+=\s*+"
    return (
        rf"<(?i:{tag}){_TAG_NAME_END}(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"
    )


def _opening_tag_pattern(tag: str, element_id: str | None = None) -> str:
    if element_id is None:
        return f"<(?i:{tag}){_TAG_NAME_END}{_TAG_REST}"
    escaped_id = re.escape(element_id)
    return rf"""{_attribute_prefix_pattern(tag, "id")}(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>])){_TAG_REST}"""


def _until_tags_pattern(tags: str) -> str:
    """Build a regex that matches everything before the next occurrence of any of ``tags``."""
    return f"(?>[^<]*)(?:<(?!(?i:{tags}){_TAG_NAME_END})[^<]*)*+"


def _regexp_extract(value: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract({value}, {literal(pattern)}, {group})"


def _regexp_extract_all(value: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract_all({value}, {literal(pattern)}, {group})"


def _regexp_remove(value: str, pattern: str) -> str:
    return f"regexp_replace({value}, {literal(pattern)}, '')"
