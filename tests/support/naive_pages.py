"""Reference implementation of the crawl jobs, parsing each page into a DOM tree with Python's ``html.parser``."""

import datetime as dt
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from string import whitespace
from urllib.parse import urljoin, urlsplit

from coverline.schema import get_box_score_field

VOID_TAGS = {"br", "img", "meta", "hr", "input"}
IMPLIED_END_TAGS = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
TABLE_DIVS = {"team_stats": "all_team_stats", "game_info": "all_game_info"}


@dataclass
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)
    data: str = ""

    def find_all(self, tag, outside=()):
        for child in self.children:
            if child.tag == tag:
                yield child
            if child.tag not in outside:
                yield from child.find_all(tag, outside)

    def find(self, tag, element_id=None):
        return next(
            (
                node
                for node in self.find_all(tag)
                if element_id in (None, node.attributes.get("id"))
            ),
            MISSING_NODE,
        )

    def own(self, tag):
        return [child for child in self.children if child.tag == tag]

    def text(self):
        return "".join(node.data for node in self.find_all("#text")).strip(whitespace)

    def cells(self):
        return [
            row.own("td") for row in self.find_all("tr", outside={"thead", "table"})
        ]


MISSING_NODE = Node("#missing")


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("#root")]

    def handle_starttag(self, tag, attrs):
        while self.open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self.open.pop()
        node = Node(tag, dict(reversed(attrs)))
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        matches = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if matches:
            del self.open[matches[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(Node("#text", data=data))

    def handle_comment(self, data):
        self.open[-1].children.append(Node("#comment", data=data))


@cache
def parse(markup):
    builder = TreeBuilder()
    builder.feed(markup or "")
    return builder.open[0]


def item(items, index, default=MISSING_NODE):
    return items[index] if -len(items) <= index < len(items) else default


def fetched(fetch):
    return fetch["http_status"] == 200 and fetch["html"] is not None


def recency(fetch):
    return fetch["fetched_at"], fetch["page_id"]


def extract_comment(html, div_id):
    node = parse(html).find("div", div_id).find("#comment")
    return None if node is MISSING_NODE else node.data.strip(whitespace)


def extract_commented_cells(html, table_id):
    return (
        parse(extract_comment(html, TABLE_DIVS[table_id]))
        .find("table", table_id)
        .cells()
    )


def parse_header(html):
    sections = parse(html).find("div", "content").own("div")
    date_text = (
        item(item(item(sections, 1).own("div"), 2).own("div"), 0)
        .text()
        .partition(" ")[2]
    )
    try:
        header = {
            "game_date": (
                dt.datetime.strptime(date_text, "%b %d, %Y").date()
                if date_text.istitle()
                else None
            )
        }
    except ValueError:
        header = {"game_date": None}
    for side_index, side in enumerate(("away", "home")):
        cells = item(item(sections, 2).find("table").cells(), side_index, [])
        header[f"{side}_team"] = item(cells, 1).find("a").text() or None
        score = item(cells, -1).text()
        header[f"{side}_score"] = (
            int(score) if re.fullmatch("[0-9]{1,9}", score) else None
        )
    texts = (
        node.data.strip(whitespace)
        for row in extract_commented_cells(html, "game_info")
        for cell in row
        for node in cell.own("#text")
    )
    info_values = [text for text in texts if text]
    header["vegasline"], header["overunder"] = (
        info_values[-2:] if len(info_values) > 1 else (None, None)
    )
    return header


def parse_team_statistics(html):
    rows = extract_commented_cells(html, "team_stats")[:12]
    if len(rows) < 12 or any(len(row) < 2 for row in rows):
        return {}
    return {
        side: _parse_statistics([None, *(row[side_index].text() for row in rows)])
        for side_index, side in enumerate(("away", "home"))
    }


def _parse_statistics(cell_texts):
    def parse_integers(row_no, count):
        parts = re.split(r"(?<=[0-9])-", cell_texts[row_no])
        is_valid = len(parts) == count and all(
            re.fullmatch("-?[0-9]{1,9}", part) for part in parts
        )
        return [int(part) for part in parts] if is_valid else [None] * count

    stats = {"passing_line": cell_texts[3] or None, "clock": cell_texts[12] or None}
    stats["rush_attempts"], stats["rush_yards"], _ = parse_integers(2, 3)
    stats["sacks"], stats["sack_yards"] = parse_integers(4, 2)
    stats["penalties"], stats["penalty_yards"] = parse_integers(9, 2)
    for name, row_no in (("net_pass_yards", 5), ("total_yards", 6), ("turnovers", 8)):
        (stats[name],) = parse_integers(row_no, 1)
    for name, row_no in (("third_rate", 10), ("fourth_rate", 11)):
        conversions, attempts = parse_integers(row_no, 2)
        stats[name] = conversions / attempts if attempts else None
    return stats


def get_reject_reason(fetch):
    if fetch["game_id"] is None:
        return None
    header = parse_header(fetch["html"])
    checks = {
        "no_page": not fetched(fetch),
        "no_team_stats": not parse_team_statistics(fetch["html"]),
        "no_game_info": header["vegasline"] is None,
        "bad_date": header["game_date"] is None,
        "no_team": None in (header["home_team"], header["away_team"]),
        "no_score": None in (header["home_score"], header["away_score"]),
    }
    return next((reason for reason, failed in checks.items() if failed), None)


def readable(fetch):
    return fetch["game_id"] is not None and get_reject_reason(fetch) is None


def parse_game(fetch):
    stats_by_side = parse_team_statistics(fetch["html"])
    return (
        fetch
        | parse_header(fetch["html"])
        | {
            get_box_score_field(side, name): value
            for side in stats_by_side
            for name, value in stats_by_side[side].items()
        }
    )


def get_latest_fetches(fetches):
    return {
        fetch["url"]: fetch for fetch in sorted(filter(fetched, fetches), key=recency)
    }


def resolve_url(base, href):
    """Resolve ``href`` against ``base`` and drop the fragment.

    ``urljoin`` keeps dot segments in absolute URLs, so the path is joined a second time to normalize it.
    """
    target = urlsplit(urljoin(base, href))
    return target._replace(path=urljoin("/", target.path), fragment="").geturl()


def extract_links(fetches):
    counts = Counter(
        (url, resolve_url(url, anchor.attributes["href"]), index_page["league_id"])
        for url, index_page in get_latest_fetches(fetches).items()
        if url.endswith("/games.htm")
        for anchor in parse(index_page["html"]).find_all("a")
        if "href" in anchor.attributes and "boxscore" in anchor.text()
    )
    return [
        dict(zip(("index_url", "link_url", "league_id", "anchors"), (*link, count)))
        for link, count in counts.items()
    ]


def parse_linked_games(fetches):
    linked_urls = {link["link_url"] for link in extract_links(fetches)}
    return [
        parse_game(fetch)
        for url, fetch in get_latest_fetches(fetches).items()
        if url in linked_urls and readable(fetch)
    ]
