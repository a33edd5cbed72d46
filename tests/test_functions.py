"""Hand-computed test cases for the scalar SQL expressions. All input strings, even malformed ones, are synthetic."""

import datetime as dt
import math
from statistics import NormalDist

import pytest

from coverline.functions import (
    betting,
    boxscore,
    dates,
    delimited,
    markup,
    numbers,
    urls,
)
from coverline.functions.normal import normal_quantile
from coverline.functions.sql import array, each, literal, quote


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return assert_cases


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b\n",
        "",
        -3,
        0.1 + 0.2,
        -1e-300,
        math.inf,
        dt.date(2016, 2, 29),
        dt.datetime(2016, 1, 2, 3, 4),
    ],
)
def test_literals_round_trip(spark, value):
    assert (
        spark.sql(f"SELECT {literal(value)} AS {quote('odd `name`')}").first()[
            "odd `name`"
        ]
        == value
    )


def test_parses_numbers(check):
    check(
        numbers.whole_number("x"),
        {
            "-7": -7,
            "007": 7,
            "+7": None,
            "7\n": None,
            "1234567890": None,
            "1.0": None,
            None: None,
        },
    )
    check(
        numbers.parse_plain_decimal("x"),
        {"+2.5": 2.5, "-3": -3.0, ".5": None, "5.": None, "1e1": None},
    )
    check(
        numbers.decimal_number("x"),
        {
            "2.1e+01": 21.0,
            "-.5": -0.5,
            "nan": None,
            "inf": None,
            "1e999": None,
            "1d": None,
        },
    )


def test_parses_dates_and_derives_season(check):
    check(
        dates.parse_iso_date("x"),
        {
            "2016-02-29": dt.date(2016, 2, 29),
            "2015-02-29": None,
            "2016-2-9": None,
            "2016": None,
        },
    )
    check(
        dates.parse_long_date("x"),
        {
            "Sunday Sep 14, 2008": dt.date(2008, 9, 14),
            "Someday May 1, 2016": dt.date(2016, 5, 1),
            "Monday Feb 30, 2016": None,
            "": None,
        },
    )
    check(
        dates.season("x"),
        {dt.date(2016, 7, 31): 2015, dt.date(2016, 8, 1): 2016},
        "date",
    )


def test_weeks_start_on_tuesday_by_default(check):
    thursday = dt.date(2016, 9, 8)
    tuesday = dt.date(2016, 9, 13)
    cases = {
        thursday: 1,
        dt.date(2016, 9, 12): 1,
        tuesday: 2,
        dt.date(2016, 9, 29): 4,
        dt.date(2017, 2, 5): 22,
    }
    check(dates.week_number("x", literal(thursday)), cases, "date")
    check(
        dates.week_number("x", "x"),
        {tuesday: 2, dt.date(1950, 9, 12): 2, dt.date(1950, 9, 13): 1},
        "date",
    )
    check(
        dates.week_number("x", literal(thursday), "MON"),
        {dt.date(2016, 9, 11): 1, dt.date(2016, 9, 12): 2},
        "date",
    )


def test_parses_compound_boxscore_stats(check):
    passing_stats = array(
        boxscore.parse_passing_stat("x", stat) for stat in boxscore.PASSING_STATS
    )
    check(
        passing_stats,
        {
            "1-5--7-0-2": [1, 5, -7, 0, 2],
            " 1-5-neg7-0-2 ": [1, 5, -7, 0, 2],
            "1-5-7-0": [None] * 5,
            "1--5-7-0-2": [None] * 5,
        },
    )
    check(
        array(boxscore.parse_hyphenated_ints("x", 3)),
        {"20--4-0": [20, -4, 0], "20-4": [None] * 3},
    )
    check(boxscore.conversion_rate("x"), {"3-12": 0.25, "0-0": None, "3-": None})
    check(
        boxscore.parse_clock_seconds("x"),
        {"39:00": 2340, " 9:05": 545, "30:60": None, "30.00": None},
    )
    check(boxscore.share_of_total("x", "(2 * x / 3)"), {39: 0.6, 0: None}, "int")


def test_converts_win_probability_to_spread(check):
    cases = {
        0.5: -0.5,
        0.513: -1,
        0.6: -3,
        0.4: 3,
        0.75: -6.5,
        0.9: -13.5,
        0.998: -16.5,
        0.0: 16.5,
        1.2: -16.5,
        None: None,
        math.nan: None,
    }
    check(betting.win_prob_to_spread("x"), cases, "double")


def test_spread_is_non_increasing_in_home_win_probability(evaluate):
    spreads = evaluate(
        betting.win_prob_to_spread("x"), [step / 2000 for step in range(2001)], "double"
    )
    assert spreads == sorted(spreads, reverse=True)
    assert len(set(spreads)) == 66


def test_computes_picks_covers_and_pushes(check):
    check(betting.pick("x", "-2D"), {-5.5: 1, -2.0: 1, 6.0: 0, None: None}, "double")
    check(
        array([betting.cover("21", "24", "x"), betting.is_push("21", "24", "x")]),
        {3.5: [1, 0], 3.0: [0, 1], None: [None, None]},
        "double",
    )


def test_splits_lines_and_parses_csv_fields(check):
    check(
        delimited.lines("x"),
        {"": [], "\n": [""], "a\r\n\nb": ["a", "", "b"], "a\rb\n\n": ["a\rb", ""]},
    )
    check(
        delimited.parse_csv_fields("x"),
        {
            "a,,": ["a", "", ""],
            ' "a,""b""" ,""': ['a,"b"', ""],
            'a "b" c,d': ['a "b" c', "d"],
            '"a,b': None,
        },
    )


def test_url_resolution_matches_rfc_3986_examples(check):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y#s": "http://a/b/c/g?y",
        "#s": "http://a/b/c/d;p?q",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
    }
    check(urls.resolve_urls("'http://a/b/c/d;p?q'", "array(x)") + "[0]", cases)
    check(
        urls.resolve_urls("'http://a'", "array(x)") + "[0]", {"g//h": "http://a/g//h"}
    )


def test_extracts_text_from_html(check):
    cases = {
        " <b>1</b>-2\n": "1-2",
        "&lt;b&gt; &amp;amp; &apos;&#x27;&#233;&eacute;": "<b> &amp; ''éé",
        "a < b & c": "a < b & c",
        "&nbsp;": "\N{NO-BREAK SPACE}",
        "&#99999999; &amp;": "&#99999999; &",
        "&ccaron;&period;&colon;&AMP;&semi;&bsol;&dollar;&lbrace;&nvlt;&#X1F600;": "č.:&;\\${<\u20d2😀",
        "&nosuch; &caron &#xD800; &#; &; &&": "&nosuch; &caron &#xD800; &#; &; &&",
    }
    check(markup.text("x"), cases)
    check(
        markup.own_texts("x"),
        {
            "a<br>b <i>c<i>d</i>e</i> f": ["a", "b", "f"],
            " <b>a</b> ": [],
            "a<x/>b": ["a", "b"],
        },
    )


def test_extracts_children_and_comments_from_nested_divs(check):
    children = each(
        markup.extract_child_divs(markup.split_div_fragments("x", "p")),
        lambda div: f"array_join({div}, '')",
    )
    child_cases = {
        "<div>-</div><div id=p><div>a<div>b</div></div> <DIV>c</DIV></div><div>d": [
            "<div>a<div>b</div>",
            "<DIV>c",
        ],
        "<div id=p><div>cut": ["<div>cut"],
        "<div><div>a</div></div>": [],
    }
    check(children, child_cases)
    comment_cases = {
        "<div id=a><div></div><!-- x --></div>": "x",
        "<div id=a><!----></div>": "",
        "<div id=a></div><div><!-- x --></div>": None,
        "<div id=a></div><div id=a><!-- x --></div>": None,
        "<div id=A><!-- x -->": None,
        "<div title=' id=a '><!-- x -->": None,
        "<div id=a><!-- x": None,
    }
    check(markup.extract_first_comment("x", "a"), comment_cases)


def test_nested_table_adds_no_rows(check):
    rows = each(markup.extract_table_rows("x"), lambda row: each(row, markup.text))
    inner_table = "<table><tr><td>b<table><tr><td>c</table></table>"
    page = f"<table><tr><td>a{inner_table}d</td><td>e<tr><td>f</table><table><tr><td>g"
    check(rows, {page: [["abcd", "e"], ["f"]], "no table": []})


def test_handles_large_and_deeply_nested_pages(evaluate):
    filler = "<p class='x'>a - b</p><!-- c -->" * 20_000
    page = f"{filler}<div id=a>{'<div>' * 2000}{'</div>' * 2000}<!--{'<tr><td>1-2' * 50_000}--></div>"
    assert evaluate(f"length({markup.extract_first_comment('x', 'a')})", [page]) == [
        550_000
    ]


def test_normal_quantile_is_accurate_in_extreme_tails(evaluate):
    probabilities = [1e-300, 1e-13, 1e-5, 0.074, 0.076, 0.5, 0.8, 0.975, 1 - 1e-12]
    expected = [NormalDist().inv_cdf(probability) for probability in probabilities]
    assert evaluate(normal_quantile("x"), probabilities, "double") == pytest.approx(
        expected, rel=1e-14
    )
