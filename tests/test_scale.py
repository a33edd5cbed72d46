"""Scalability tests for jobs on large, skewed data, checked against Spark's executed query plans."""

import datetime as dt
import re
from functools import partial

import pytest
from pyspark import RDD

from coverline.models import stored
from coverline.operators import relational
from coverline.plans import (
    backtests,
    crawl,
    forecasts,
    form,
    games,
    ingest,
    inputs,
    profile,
)
from coverline.schema import EFF9, TABLE_SCHEMAS
from coverline.sources.text_files import numbered_lines
from coverline.streaming import jobs
from tests.support.tables import (
    assert_same_rows,
    configured,
    collect_rows,
    make_scrape_record,
    stated,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def get_partition_sizes(df):
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def test_season_bounds_prunes_unused_columns(spark, awkward_dir, plan_of):
    (read_schema,) = set(
        re.findall(
            r"ReadSchema: (.*)", plan_of(games.season_bounds(spark, awkward_dir))
        )
    )
    assert len(read_schema.split(",")) == 11 and "home_oyds" not in read_schema


def test_boxscore_links_pushes_down_season_index_filter(spark, awkward_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*StringEndsWith\(url",
        plan_of(crawl.boxscore_links(spark, awkward_dir)),
    )


@pytest.mark.parametrize("job", [form.team_form, games.team_games, games.game_weeks])
def test_week_assignment_does_not_rescan_raw_scrapes(spark, awkward_dir, job):
    assert not any(
        "scraped_games" in file for file in job(spark, awkward_dir).inputFiles()
    )


def test_training_scan_prunes_partitions_and_columns(spark, awkward_dir, plan_of):
    dataset = inputs.load_backtest_dataset(
        spark, awkward_dir, EFF9, inputs.BACKTEST_START
    )
    plan = plan_of(dataset.train.select("sack_diff"))
    assert re.search(r"PartitionFilters: .*season#\d+ <= 2015", plan)
    assert not re.search("ReadSchema: .*(turnovers|team)", plan)


def test_correlation_matrix_does_not_explode_rows(spark, awkward_dir, plan_of):
    assert "Generate" not in plan_of(profile.correlation_matrix(spark, awkward_dir))


def test_games_are_deduplicated_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(games.earliest_games(spark, awkward_dir))
    assert "row_number(), 1, Partial" in plan and "row_number(), 20, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [form.team_form, form.matchup_covers, forecasts.hit_rates, crawl.crawl_backlog],
)
def test_core_jobs_avoid_python_udfs_and_cartesian_joins(
    spark, awkward_dir, plan_of, job
):
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop",
        plan_of(job(spark, awkward_dir)),
    )


def test_home_and_away_form_reuse_same_exchange(spark, awkward_dir, plan_of):
    with configured(spark, NO_BROADCAST_CONF):
        assert "ReusedExchange" in plan_of(form.matchup_covers(spark, awkward_dir))


def test_group_aggregate_join_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    skewed_df = spark.range(0, 200_000, numPartitions=10).selectExpr(
        "id", "IF(id % 10 = 0, id % 1000, -1) AS league_id"
    )
    with configured(spark, NO_BROADCAST_CONF | skew_join_conf):
        sizes = get_partition_sizes(
            relational.with_group_aggregates(
                skewed_df, ["league_id"], {"first": "min(id)"}
            ).where("id >= first")
        )
    assert sum(sizes) == 200_000 and max(sizes) < 50_000


def test_large_file_lines_are_distributed_across_partitions(spark):
    files_df = spark.createDataFrame(
        [(1, "a line\n" * 50_000)], "file_id bigint, file_text string"
    )
    sizes = get_partition_sizes(numbered_lines(files_df.repartition(4)))
    assert sum(sizes) == 50_000 and max(sizes) < 20_000


def test_jobs_on_published_games_prune_season_partitions(
    spark, awkward_dir, tmp_path, plan_of
):
    ingest.clean_games(spark, awkward_dir, str(tmp_path))
    earliest_df = games.earliest_games(spark, str(tmp_path))
    assert re.search(r"PartitionFilters: .*season#\d+ >= 2016", plan_of(earliest_df))
    assert_same_rows(earliest_df, stated(awkward_dir, "earliest_games"))


def test_form_as_known_avoids_quadratic_self_join_on_hot_key(spark, tmp_path):
    template_df = spark.createDataFrame(
        [make_scrape_record(0, scraped_at=dt.datetime(2016, 8, 1))],
        TABLE_SCHEMAS["scraped_games"],
    )
    overrides = {
        "record_id": "id",
        "game_id": "id",
        "away_team": "string(id)",
        "game_date": "string(date_add(DATE '2016-09-11', 7 * int(id % 10)))",
    }
    records_df = template_df.selectExpr("*", "explode(sequence(0L, 199999L)) AS id")
    records_df.selectExpr(
        *(f"{overrides.get(name, name)} AS {name}" for name in template_df.columns)
    ).write.parquet(f"{tmp_path}/scraped_games.parquet")
    counts = collect_rows(
        form.form_as_known(spark, str(tmp_path)).groupBy("home_known_games").count()
    )
    assert_same_rows(
        counts,
        [{"home_known_games": 20_000 * week, "count": 20_000} for week in range(10)],
    )


def test_streaming_results_match_when_batches_are_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    expected = collect_rows(jobs.stream_hit_rates(spark, awkward_dir, batches=1))
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    with configured(spark, NO_BROADCAST_CONF):
        assert_same_rows(jobs.stream_hit_rates(spark, awkward_dir, batches=2), expected)


def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, tmp_path):
    records = [
        make_scrape_record(
            1,
            "2016-03-13",
            scraped_at=dt.datetime(2016, 3, 19, 23, 30),
            hrush_att=0,
            home_poss="--",
        ),
        make_scrape_record(2, "2016-03-20", home_oyds=-(2**31)),
    ]
    data_dir = write_tables(tmp_path, scraped_games=records)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.ansi.enabled", "false")
    other_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    for job in (form.form_as_known, games.game_differentials):
        assert_same_rows(job(other_session, data_dir), stated(data_dir, job.__name__))


@pytest.mark.parametrize(
    "job",
    [
        profile.normal_probability_fit,
        partial(backtests.neural_regressor_backtest, units=8, steps=10),
        partial(backtests.neural_classifier_backtest, units=8, steps=150),
        partial(backtests.forest_backtest, size=5),
    ],
)
def test_results_are_unchanged_after_losing_cached_blocks_and_shuffle_output(
    spark, awkward_dir, monkeypatch, job
):
    expected = collect_rows(job(spark, awkward_dir))
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()

    def with_executor_loss(original_collect):
        def evict_and_collect(dataset):
            for rdd_id in list(jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            return original_collect(dataset)

        return evict_and_collect

    for dataset_class in (type(spark.range(0)), RDD):
        monkeypatch.setattr(
            dataset_class, "collect", with_executor_loss(dataset_class.collect)
        )
    assert_same_rows(
        [row.asDict() for row in job(spark, awkward_dir).collect()], expected
    )
