"""Test helpers for building small tables, reading them without Spark and comparing results."""

import datetime as dt
import math
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coverline import plain_sql
from coverline.schema import COUNT_FIELDS, RATE_FIELDS, TABLE_SCHEMAS


def create_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(TABLE_SCHEMAS[name]))


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_scrape_record(
    record_id, game_date="2016-09-11", home="Ash", away="Birch", **fields
):
    """Build a valid record for a played game, scraped the next day. ``fields`` overrides the defaults."""
    record = {
        "record_id": record_id,
        "game_id": record_id,
        "league_id": 1,
        "game_date": game_date,
        "home_team": home,
        "away_team": away,
        "vegasline": f"{home} -3.0",
        "overunder": "41.5",
        **dict.fromkeys(COUNT_FIELDS, 1),
        **dict.fromkeys(RATE_FIELDS, 0.5),
        **dict.fromkeys(["hpass_tot", "apass_tot"], "1-2-3-0-0"),
        **dict.fromkeys(["home_poss", "away_poss"], "30:00"),
        **fields,
    }
    if "scraped_at" not in record:
        record["scraped_at"] = dt.datetime.fromisoformat(game_date) + dt.timedelta(
            days=1
        )
    return record


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def read_part_lines(export_dir):
    """Read the lines of an export's part files in filename order."""
    return "".join(
        part.read_text() for part in sorted(Path(export_dir).glob("part-*"))
    ).splitlines()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@cache
def stated(data_dir, name):
    """Run the named ``plain_sql`` reference query in DuckDB and return its rows."""
    return run_sql(data_dir, plain_sql.build_statement(name))


def collect_rows(df):
    return df.toArrow().to_pylist()


def select_columns(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, absolute or relative."""
    actual, expected = (
        data if isinstance(data, list) else collect_rows(data)
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(got, wanted) {mismatches} in {expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value)
        for value in values
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]
