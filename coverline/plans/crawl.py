"""Jobs that process pages saved by a crawler. They make no requests of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.operators import crawl, maintenance, pages
from coverline.plans.inputs import load_fetches
from coverline.schema import GAME_FIELDS
from coverline.sources import exports
from coverline.sources.store import TableStore
from coverline.workspace import materialize


def boxscore_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute box-score links on each current season index, with the anchor count for each link."""
    links_df = crawl.get_current_links(
        crawl.with_links(crawl.filter_index_fetches(load_fetches(spark, data_dir)))
    )
    return (
        links_df.groupBy("index_url", "link_url", "league_id")
        .count()
        .withColumnRenamed("count", "anchors")
    )


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked box scores that an interrupted or partially failed crawl still has to fetch."""
    return crawl.get_crawl_backlog(crawl.parse_crawl(load_fetches(spark, data_dir)))


def commented_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the markup inside HTML comments in each fetched page's statistics and game-info sections."""
    return pages.extract_commented_tables(load_fetches(spark, data_dir))


def stat_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the commented-out tables by row and position, for debugging page layout changes."""
    return pages.extract_hidden_cells(load_fetches(spark, data_dir))


def game_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, teams, final score, line and total of every fetched box score, including older fetches."""
    headers_df = pages.with_header(
        pages.filter_box_score_fetches(load_fetches(spark, data_dir))
    )
    return headers_df.selectExpr(
        "page_id",
        "game_id",
        "game_date",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "vegasline",
        "overunder",
    )


def page_side_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both sides' statistics from every fetched box score into numbers and conversion rates."""
    return pages.parse_side_statistics(
        pages.filter_box_score_fetches(load_fetches(spark, data_dir))
    )


def page_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return box-score fetches that yield no game, with the reason. Publishes them and their HTML as ``rejected_pages``."""
    validated_df = pages.validate_fetches(
        load_fetches(spark, data_dir).filter("game_id IS NOT NULL")
    )
    store = TableStore(spark, output)
    store.quarantine("rejected_pages", pages.get_rejected_fetches(validated_df))
    store.commit()
    return store.read("rejected_pages").selectExpr(
        "page_id", "url", "game_id", "reason"
    )


def scrape_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one 33-field game record for each box score linked from the season indexes.

    Publishes ``games_csv``, with a header, and ``rejected_pages``.
    """
    store = TableStore(spark, output)
    games_df = extract_crawl(store, data_dir).selectExpr(
        "url", "league_id", "game_id", *GAME_FIELDS
    )
    exports.write_csv(games_df, store.new_location("games_csv"), header=True)
    store.commit()
    return exports.read_csv(
        spark, store.location("games_csv"), games_df.schema, header=True
    )


def merge_crawl_into_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the crawl into the stored games table and return the table with each game's ``action``.

    Results replace placeholders and newer versions replace older ones. No game is ever deleted.
    """
    store = TableStore(spark, output)
    maintenance.merge_scrape_folder(store, data_dir)
    store.commit()
    merge_crawl(store, extract_crawl(store, data_dir))
    store.commit()
    merged_df = with_merge_action(store, store.read(maintenance.GAMES_TABLE))
    return merged_df.selectExpr(
        "game_id", "action", "league_id", "season", "played", *GAME_FIELDS
    )


def extract_crawl(store: TableStore, data_dir: str) -> DataFrame:
    """Return the games linked from the crawl's indexes. Each page is parsed once, and invalid pages are quarantined."""
    parsed_df = materialize(crawl.parse_crawl(load_fetches(store.spark, data_dir)))
    store.quarantine("rejected_pages", pages.get_rejected_fetches(parsed_df))
    return crawl.get_linked_games(parsed_df)


def merge_crawl(store: TableStore, crawled_games_df: DataFrame) -> None:
    """Upsert crawled games and record which were inserted or updated in ``merge_actions``."""
    change_set = maintenance.upsert_crawled_games(store, crawled_games_df)
    actions_df = change_set.written.selectExpr(
        "game_id", "IF(displaced IS NULL, 'inserted', 'updated') AS action"
    )
    store.write("merge_actions", actions_df)


def with_merge_action(store: TableStore, games: DataFrame) -> DataFrame:
    """Add each game's ``action`` from the last merge: ``inserted``, ``updated`` or ``kept``."""
    return games.join(store.read("merge_actions"), "game_id", "left").na.fill(
        "kept", ["action"]
    )
