"""Tests comparing the crawl jobs with a reference implementation that runs an HTML parser on each page."""

import pytest

from coverline.plans import crawl
from coverline.sources.store import TableStore
from tests.support import naive_pages
from tests.support.naive_files import with_played_and_season
from tests.support.tables import (
    assert_same_rows,
    select_columns,
    read_rows,
    collect_rows,
    stated,
)


@pytest.fixture(scope="module")
def fetches(data_dir):
    return read_rows(data_dir, "crawled_pages")


@pytest.fixture(scope="module")
def box_scores(fetches):
    return [
        fetch
        for fetch in fetches
        if fetch["game_id"] is not None and naive_pages.fetched(fetch)
    ]


def test_boxscore_links(spark, data_dir, fetches):
    assert_same_rows(
        crawl.boxscore_links(spark, data_dir), naive_pages.extract_links(fetches)
    )


def test_commented_markup(spark, data_dir, fetches):
    expected = [
        {"page_id": fetch["page_id"], "div_id": div_id, "markup": markup}
        for fetch in fetches
        for div_id in naive_pages.TABLE_DIVS.values()
        if (markup := naive_pages.extract_comment(fetch["html"], div_id)) is not None
    ]
    assert_same_rows(crawl.commented_markup(spark, data_dir), expected)


def test_stat_table_cells(spark, data_dir, fetches):
    expected = [
        {
            "page_id": fetch["page_id"],
            "table_id": table,
            "row_no": row_no,
            "cell_no": cell_no,
            "cell_text": cell.text(),
        }
        for fetch in fetches
        for table in naive_pages.TABLE_DIVS
        for row_no, row in enumerate(
            naive_pages.extract_commented_cells(fetch["html"], table), start=1
        )
        for cell_no, cell in enumerate(row, start=1)
    ]
    assert_same_rows(crawl.stat_table_cells(spark, data_dir), expected)


def test_game_headers(spark, data_dir, box_scores):
    result_df = crawl.game_headers(spark, data_dir)
    assert_same_rows(
        result_df,
        select_columns(
            (fetch | naive_pages.parse_header(fetch["html"]) for fetch in box_scores),
            result_df.columns,
        ),
    )


def test_home_and_away_stats(spark, data_dir, box_scores):
    expected = [
        {"page_id": fetch["page_id"], "side": side, **stats}
        for fetch in box_scores
        for side, stats in naive_pages.parse_team_statistics(fetch["html"]).items()
    ]
    assert_same_rows(crawl.page_side_stats(spark, data_dir), expected)


def test_rejected_pages_are_reported_and_quarantined_with_html(
    spark, data_dir, fetches, tmp_path
):
    expected = [
        fetch | {"reason": reason}
        for fetch in fetches
        if (reason := naive_pages.get_reject_reason(fetch))
    ]
    result_df = crawl.page_rejects(spark, data_dir, str(tmp_path))
    assert len({row["reason"] for row in expected}) >= 5
    assert_same_rows(result_df, select_columns(expected, result_df.columns))
    assert_same_rows(TableStore(spark, str(tmp_path)).read("rejected_pages"), expected)


def test_crawl_backlog(spark, data_dir, fetches):
    latest_fetches = naive_pages.get_latest_fetches(fetches)
    expected = []
    for url in {link["link_url"] for link in naive_pages.extract_links(fetches)}:
        attempts = sorted(
            (fetch for fetch in fetches if fetch["url"] == url), key=naive_pages.recency
        )
        if url not in latest_fetches or naive_pages.get_reject_reason(
            latest_fetches[url]
        ):
            state = (
                "unreadable"
                if url in latest_fetches
                else "failed" if attempts else "never_fetched"
            )
            status = attempts[-1]["http_status"] if attempts else None
            expected.append(
                {
                    "link_url": url,
                    "state": state,
                    "attempts": len(attempts),
                    "last_status": status,
                }
            )
    assert_same_rows(crawl.crawl_backlog(spark, data_dir), expected)


def test_scrape_games_is_idempotent(spark, data_dir, fetches, tmp_path):
    crawl.scrape_games(spark, data_dir, str(tmp_path))
    result_df = crawl.scrape_games(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df,
        select_columns(naive_pages.parse_linked_games(fetches), result_df.columns),
    )


def test_merge_crawl_upserts_games_and_is_idempotent(
    spark, data_dir, fetches, tmp_path
):
    scraped_at = {
        record["record_id"]: record["scraped_at"]
        for record in read_rows(data_dir, "scraped_games")
    }
    existing_games = {game["game_id"]: game for game in stated(data_dir, "clean_games")}
    expected = {
        game_id: game | {"action": "kept"} for game_id, game in existing_games.items()
    }
    crawled_games = [
        with_played_and_season(game)
        for game in naive_pages.parse_linked_games(fetches)
        if game["home_team"] != game["away_team"]
    ]
    for game in sorted(
        crawled_games, key=lambda game: (game["played"], *naive_pages.recency(game))
    ):
        existing = existing_games.get(game["game_id"])
        if existing is None or (game["played"], game["fetched_at"]) >= (
            existing["played"],
            scraped_at[existing["record_id"]],
        ):
            expected[game["game_id"]] = game | {
                "action": "updated" if existing else "inserted"
            }

    result_df = crawl.merge_crawl_into_games(spark, data_dir, str(tmp_path))
    assert {game["action"] for game in expected.values()} == {
        "kept",
        "updated",
        "inserted",
    }
    assert_same_rows(result_df, select_columns(expected.values(), result_df.columns))
    rerun_df = crawl.merge_crawl_into_games(spark, data_dir, str(tmp_path))
    assert_same_rows(
        rerun_df, [game | {"action": "kept"} for game in collect_rows(result_df)]
    )
