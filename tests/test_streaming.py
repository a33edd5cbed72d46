"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from coverline.sources.store import TableStore
from coverline.streaming import jobs
from tests.support import naive_files, naive_pages
from tests.support.awkward import render_csv_export
from tests.support.tables import (
    create_arrow_table,
    assert_same_rows,
    select_columns,
    read_rows,
    collect_rows,
    make_scrape_record,
    stated,
    write_tables,
)


def last_batch(store):
    return next(iter(store.notes.get("last_batch", {}).values()), None)


def newest_pages(data_dir):
    readable_fetches = sorted(
        filter(naive_pages.readable, read_rows(data_dir, "crawled_pages")),
        key=naive_pages.recency,
    )
    return list(
        {
            fetch["game_id"]: naive_pages.parse_game(fetch)
            for fetch in readable_fetches
        }.values()
    )


def sighted_games(data_dir):
    files = read_rows(data_dir, "game_files")
    occurrence_counts = Counter(
        naive_files.get_game_key(line)
        for line in naive_files.validate_lines(files)
        if line["kind"] == "valid"
    )
    return [
        line | {"sightings": occurrence_counts[naive_files.get_game_key(line)]}
        for line in naive_files.deduplicate_lines(files)
    ]


STREAMS = {
    jobs.stream_games_upsert: lambda data_dir: stated(data_dir, "stream_games_upsert"),
    jobs.stream_team_averages: lambda data_dir: stated(
        data_dir, "stream_team_averages"
    ),
    jobs.stream_hit_rates: lambda data_dir: stated(data_dir, "stream_hit_rates"),
    jobs.stream_page_extraction: newest_pages,
    jobs.stream_game_files: sighted_games,
}


def test_page_stream_returns_latest_readable_pages(spark, sample_dir, tmp_path):
    result = jobs.stream_page_extraction(spark, sample_dir, str(tmp_path))
    assert last_batch(TableStore(spark, str(tmp_path))) == 2
    assert_same_rows(result, select_columns(newest_pages(sample_dir), result.columns))


def test_folder_stream_ingests_each_export_once_regardless_of_file_age(spark, tmp_path):
    input_dir = tmp_path / "new exports"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    assert jobs.stream_game_folder(spark, str(input_dir), output_dir).isEmpty()
    for age_in_days, score in ((0, 20), (400, 17)):
        file = input_dir / f"{score}.csv"
        mtime = time.time() - age_in_days * 86_400
        file.write_text(render_csv_export([make_scrape_record(1, home_score=score)]))
        os.utime(file, (mtime, mtime))
        result = jobs.stream_game_folder(spark, str(input_dir), output_dir)
    assert [
        (game["home_score"], game["sightings"]) for game in collect_rows(result)
    ] == [(20, 2)]


def test_micro_batches_respect_max_files(spark, tmp_path):
    (tmp_path / "scraped_games.parquet").mkdir()
    for index in range(4):
        pq.write_table(
            create_arrow_table("scraped_games", [make_scrape_record(index)]),
            tmp_path / f"scraped_games.parquet/{index}",
        )
    result = jobs.stream_games_upsert(
        spark, str(tmp_path), str(tmp_path / "out"), batches=1, max_files=2
    )
    assert (result.count(), last_batch(TableStore(spark, str(tmp_path / "out")))) == (
        4,
        1,
    )


def test_small_exports_are_batched_by_max_bytes(spark, tmp_path):
    input_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "out")
    csv_bytes = render_csv_export([make_scrape_record(1)]).encode()
    input_dir.mkdir()
    for index in range(520):
        (input_dir / f"{index}.csv").write_bytes(csv_bytes)
    result = jobs.stream_game_folder(
        spark, str(input_dir), output_dir, max_bytes=400 * len(csv_bytes)
    )
    assert (
        [game["sightings"] for game in collect_rows(result)],
        last_batch(TableStore(spark, output_dir)),
    ) == ([520], 1)


def test_rejects_single_file_source_modified_between_runs(spark, tmp_path):
    data_dir = tmp_path / "my data"
    output_dir = str(tmp_path / "my output")
    jobs.stream_games_upsert(
        spark, write_tables(data_dir, scraped_games=[make_scrape_record(1)]), output_dir
    )
    with pytest.raises(ValueError, match="folder of files"):
        jobs.stream_games_upsert(
            spark,
            write_tables(
                data_dir, scraped_games=[make_scrape_record(1), make_scrape_record(2)]
            ),
            output_dir,
        )


def test_follow_mode_commits_batches_while_running(spark, tmp_path):
    landing_dir = tmp_path / "scraped_games.parquet"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            jobs.stream_games_upsert, spark, str(tmp_path), output_dir, follow=True
        )
        try:
            for batch_id, record in enumerate(
                [
                    make_scrape_record(1, home_score=None),
                    make_scrape_record(2, game_id=1, home_score=20),
                ]
            ):
                pq.write_table(
                    create_arrow_table("scraped_games", [record]), tmp_path / "draft"
                )
                (tmp_path / "draft").rename(landing_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while last_batch(TableStore(spark, output_dir)) != batch_id:
                    assert not stream_future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
                assert [
                    game["home_score"]
                    for game in collect_rows(
                        TableStore(spark, output_dir).read("games")
                    )
                ] == [record["home_score"]]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().count() == 1
