"""SQL expressions for resolving links against a base URL, following RFC 3986 section 5.2."""

from __future__ import annotations

from coverline.functions.sql import each, let, literal, struct

# Each URL component includes its delimiter, so an empty string means the component is absent.
_URL_PARTS_PATTERN = literal(
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?"
)
_PART_NAMES = ("scheme", "authority", "path", "query")
_PLAIN_PATH = literal(r"\A(?:/[^/.#][^/#]*)++\z")
_DIRECTORY = literal(r"(?s)\A(.*/)")
_TRAILING_DOT_SEGMENT = literal(r"(/\.\.?)\z")


def resolve_urls(base_url: str, links: str) -> str:
    """Resolve an array of links against ``base_url``, returning absolute URLs without fragments."""

    def resolve(base: str, link: str) -> str:
        resolved_url = let(
            _parse_url(link), lambda parsed_link: _join_url(base, parsed_link)
        )
        return f"IF({link} RLIKE {_PLAIN_PATH}, concat({base}.scheme, {base}.authority, {link}), {resolved_url})"

    return let(
        _parse_url(base_url), lambda base: each(links, lambda link: resolve(base, link))
    )


def _parse_url(url: str) -> str:
    return struct(
        {
            name: f"regexp_extract({url}, {_URL_PARTS_PATTERN}, {group})"
            for group, name in enumerate(_PART_NAMES, 1)
        }
    )


def _join_url(base: str, link: str) -> str:
    has_origin = f"({link}.scheme <> '' OR {link}.authority <> '')"
    scheme = f"IF({link}.scheme = '', {base}.scheme, {link}.scheme)"
    authority = f"IF({has_origin}, {link}.authority, {base}.authority)"
    directory = f"IF({base}.authority <> '' AND {base}.path = '', '/', regexp_extract({base}.path, {_DIRECTORY}, 1))"
    path = f"IF({has_origin} OR startswith({link}.path, '/'), {link}.path, concat({directory}, {link}.path))"
    base_path_query = (
        f"concat({base}.path, IF({link}.query = '', {base}.query, {link}.query))"
    )
    link_path_query = f"concat({let(path, _remove_dot_segments)}, {link}.query)"
    return f"concat({scheme}, {authority}, IF({has_origin} OR {link}.path <> '', {link_path_query}, {base_path_query}))"


def _remove_dot_segments(path: str) -> str:
    min_segments = f"int(startswith({path}, '/'))"
    return f"""aggregate(
        split(regexp_replace({path}, {_TRAILING_DOT_SEGMENT}, '$1/'), '/'),
        CAST(array() AS ARRAY<STRING>),
        (kept, segment) -> CASE segment
            WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, {min_segments}))
            ELSE array_append(kept, segment) END,
        kept -> array_join(kept, '/'))"""
