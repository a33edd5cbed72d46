"""Resolve the links in a stored crawl from season indexes to box scores.

A URL may have been fetched many times. Its current fetch is the latest one that returned a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverline.functions import markup, urls
from coverline.functions.sql import aggregate, with_columns, each, literal
from coverline.operators.pages import FETCHED, validate_fetches, get_valid_fetches
from coverline.operators.relational import deduplicate_by_key
from coverline.schema import GAME_FIELDS
from coverline.workspace import materialize

LINK_TEXT = "boxscore"
FETCH_PRECEDENCE = ("fetched_at", "page_id")

_IS_INDEX = "endswith(url, '/games.htm')"


def filter_index_fetches(fetches: DataFrame) -> DataFrame:
    """Filter to successful season index fetches. Apply this before parsing, as it is pushed down to the scan."""
    return fetches.filter(f"{_IS_INDEX} AND {FETCHED}")


def with_links(fetches: DataFrame, link_text: str = LINK_TEXT) -> DataFrame:
    """Add ``links``: for a season index, the absolute URL of every anchor whose text contains ``link_text``."""
    anchors = markup.extract_anchors(markup.strip_invisible_markup("html"))
    matching_anchors = f"filter({anchors}, anchor -> contains({markup.text('anchor')}, {literal(link_text)}))"
    links = urls.resolve_urls(
        "url", f"array_compact({each(matching_anchors, markup.href)})"
    )
    return with_columns(
        fetches, {"fetched": FETCHED, "links": f"IF({_IS_INDEX}, {links}, NULL)"}
    )


def parse_crawl(fetches: DataFrame) -> DataFrame:
    """Parse each fetch into its links and its game or reject reason, in a single pass over the HTML."""
    return validate_fetches(with_links(fetches))


def get_current_links(fetches_with_links: DataFrame) -> DataFrame:
    """Return ``index_url``, ``league_id`` and ``link_url`` for every link in each index's current fetch."""
    current = deduplicate_by_key(
        fetches_with_links.filter(f"{_IS_INDEX} AND fetched"), ["url"], FETCH_PRECEDENCE
    )
    return current.selectExpr(
        "url AS index_url", "explode(links) AS link_url", "league_id"
    )


def get_linked_games(crawl: DataFrame) -> DataFrame:
    """Return the game for every linked URL whose current fetch is valid, given :func:`parse_crawl` output."""
    current = deduplicate_by_key(
        crawl.filter("fetched").drop("links"), ["url"], FETCH_PRECEDENCE
    )
    linked_urls = get_current_links(crawl).selectExpr("link_url AS url").distinct()
    return get_valid_fetches(current).join(linked_urls, "url", "left_semi")


def get_crawl_backlog(crawl: DataFrame) -> DataFrame:
    """Return the links from :func:`parse_crawl` still to be fetched: ``never_fetched``, ``failed`` or ``unreadable``."""
    crawl = materialize(crawl.drop("html", *GAME_FIELDS))
    recency = f"struct({', '.join(FETCH_PRECEDENCE)})"
    aggregates = {
        "attempts": "count(*)",
        "last_status": f"max_by(http_status, {recency})",
        "readable": f"max_by(reason IS NULL, IF(fetched, {recency}, NULL))",
    }
    fetch_stats = aggregate(
        crawl.withColumnRenamed("url", "link_url"), ["link_url"], aggregates
    )
    state = "CASE WHEN attempts IS NULL THEN 'never_fetched' WHEN readable IS NULL THEN 'failed' ELSE 'unreadable' END"
    linked_urls = get_current_links(crawl).select("link_url").distinct()
    backlog = linked_urls.join(fetch_stats, "link_url", "left").filter(
        "readable IS NOT TRUE"
    )
    return backlog.selectExpr(
        "link_url",
        f"{state} AS state",
        "coalesce(attempts, 0) AS attempts",
        "last_status",
    )
