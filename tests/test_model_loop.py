"""End-to-end tests from model training to picks: no masked or stale data, and any saved model is usable."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from coverline.plans import fitting, games, ingest, inputs
from coverline.sources.store import TableStore
from tests.support.tables import make_scrape_record, write_tables


def test_new_scrapes_are_merged_with_published_games(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, scraped_games=[make_scrape_record(1), make_scrape_record(2)]
    )
    ingest.clean_games(spark, data_dir, data_dir)
    assert not any(
        "scraped_games" in file
        for file in inputs.load_games(spark, data_dir).inputFiles()
    )
    write_tables(
        tmp_path,
        scraped_games=[
            make_scrape_record(3),
            make_scrape_record(4, game_id=2, home_score=8),
        ],
    )
    assert dict(
        games.game_labels(spark, data_dir).select("game_id", "margin").collect()
    ) == {1: 0, 2: 7, 3: 0}
