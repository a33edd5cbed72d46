"""SQL expression builders for locating regex matches and replacing text spans.

A span is a struct with code point offsets ``start`` and ``end`` and UTF-8 byte offsets ``start_byte`` and ``end_byte``.
Ranges are zero-based and end-exclusive. Text is sliced by byte offset, because indexing by code point requires a linear
scan. No expression takes quadratic time in the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from coverline.functions.sql import let, literal, struct


def find_match_spans(text: str, pattern: str) -> str:
    """Build SQL for the span and ``value`` of each leftmost, non-overlapping match. Matches must be non-empty."""
    regex = literal(pattern)

    def locate_matches(matches: str, gaps: str) -> str:
        def get_ends(length_func: str) -> str:
            lengths = f"transform({matches}, (value, i) -> {length_func}({gaps}[i]) + {length_func}(value))"
            return prefix_scan(lengths, lambda left, right: f"{left} + {right}")

        def to_spans(char_ends: str, byte_ends: str) -> str:
            fields = {
                "start": f"{char_ends}[i] - length(value)",
                "end": f"{char_ends}[i]",
                "start_byte": f"{byte_ends}[i] - octet_length(value)",
                "end_byte": f"{byte_ends}[i]",
                "value": "value",
            }
            return f"transform({matches}, (value, i) -> {struct(fields)})"

        return let(
            get_ends("length"),
            lambda chars: let(
                get_ends("octet_length"), lambda octets: to_spans(chars, octets)
            ),
        )

    def split_and_locate(matches: str) -> str:
        gaps = f"IF(size({matches}) = 0, array(), split({text}, {regex}))"
        return let(gaps, lambda gaps_ref: locate_matches(matches, gaps_ref))

    return let(f"regexp_extract_all({text}, {regex}, 0)", split_and_locate)


def replaced(text: str, spans: str) -> str:
    """Build SQL that replaces each span with its ``replacement``. The ``spans`` column must be sorted by ``start``.

    Overlapping spans are all removed, and only the first one's replacement is inserted.
    """

    def replace_spans(content: str, max_ends: str) -> str:
        prev_end = f"coalesce(get({max_ends}, i - 1), 0)"
        gap = f"string(substring({content}, {prev_end} + 1, span.start_byte - {prev_end}))"
        segments = f"transform({spans}, (span, i) -> IF(span.start_byte < {prev_end}, '', {gap} || span.replacement))"
        return f"array_join({segments}, '') || string(substring({content}, coalesce(array_max({max_ends}), 0) + 1))"

    running_max = prefix_scan(
        f"{spans}.end_byte", lambda left, right: f"greatest({left}, {right})"
    )
    return let(
        f"binary({text})",
        lambda content: let(
            running_max, lambda max_ends: replace_spans(content, max_ends)
        ),
    )


def prefix_scan(values: str, merge: Callable[[str, str], str]) -> str:
    """Build SQL for an inclusive prefix scan of an array, using a logarithmic number of passes."""

    def scan(items: str) -> str:
        passes = f"sequence(0, int(log2(greatest(size({items}), 1))))"
        merged = merge("partial[place - shiftleft(1, pass)]", "own")
        scan_step = f"transform(partial, (own, place) -> IF(place < shiftleft(1, pass), own, {merged}))"
        return f"aggregate({passes}, {items}, (partial, pass) -> {scan_step})"

    return let(values, scan)


def find_floor_index(sorted_array: str, value: str) -> str:
    """Build SQL to binary search an ascending array for the index of the last element <= ``value``, or -1 if none."""
    bits = f"sequence(int(log2(greatest(size({sorted_array}), 1))) + 1, 0)"
    probe = "reached + shiftleft(1, bit)"
    return f"aggregate({bits}, -1, (reached, bit) -> IF(get({sorted_array}, {probe}) <= {value}, {probe}, reached))"
