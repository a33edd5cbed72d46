"""Generate synthetic tables with deliberately malformed values. All teams, pages and URLs here are fictional."""

import csv
import datetime as dt
import html
import io
import itertools
import math
import random

from coverline.schema import (
    BOX_SCORE,
    COUNT_FIELDS,
    EFF9,
    GAME_FIELDS,
    RATE_FIELDS,
    RESULT_FIELDS,
)

TEAMS = (
    "Ash",
    "Birch 49",
    'Cedar "Old" Boys',
    "Elm, Reserves",
    "Föhre & Söhne",
    "Oak's",
)
LEAGUES = (1, 2, -7)
OPENING_DAYS = (
    dt.date(2013, 9, 5),
    dt.date(2014, 9, 2),
    dt.date(2015, 8, 1),
    dt.date(2016, 9, 8),
)

MALFORMED_VALUES = {
    "game_date": (
        None,
        "",
        "TBD",
        "2015-02-30",
        "2015-9-13",
        "0000-09-01",
        "2015-09-13\n",
        "2015-07-31",
        " 2016-08-01 ",
    ),
    "home_team": (
        None,
        "",
        "  ",
        " Ash ",
        "ASH",
        "Ash\t",
        "Two\r\nLines",
        "Back\\slash",
    ),
    "vegasline": (
        None,
        "",
        "Pick",
        " Pick ",
        "pick",
        "7",
        "0",
        "Ash  +2.5",
        "Ash -.5",
        "Ash 1e1",
        "Nobody -3",
        "wet,\n'cold'\r",
    ),
    "overunder": (None, "", " 44 ", "+38.5", "-40", "0", "40.", "#calm"),
    "home_score": (None, 0),
    "away_oyds": (None, -21, 900),
    "hrush_att": (None, 0),
    "home_pens": (None, 2**31 - 1),
    "asack_yds": (None, 99),
    "away_turn": (None,),
    "home_third": (None, math.nan, math.inf, -0.0, 1.25, -0.1),
    "hpass_tot": (
        None,
        "",
        "1-5--7-0-2",
        "1-5-neg7-0-2",
        " 0-0-0-0-0 ",
        "1-5-NEG7-0-2",
        "-1-5-7-0-2",
        "1-2-3-4",
        "1-2-1234567890-0-0",
    ),
    "away_poss": (
        None,
        "",
        "00:00",
        "9:05",
        " 39:00 ",
        "30:60",
        "100:00",
        "30.00",
        "３０:００",
    ),
}


def generate_tables(seed=1):
    """Generate rows for every declared table."""
    rng = random.Random(seed)
    games = list(_generate_games(rng))
    return {
        "scraped_games": _generate_scrapes(rng, games[:-12]),
        "crawled_pages": _generate_fetches(rng, games[-90:]),
        "game_files": _generate_game_files(rng, games[:60]),
        "forecasts": _generate_forecasts(rng, games),
        "week_overrides": _overrides(rng, games),
        "feature_files": _generate_feature_files(rng),
        "vector_files": _generate_vector_files(rng),
        "stored_models": _generate_stored_models(rng),
    }


def _generate_games(rng):
    ids = itertools.count(1)
    for opening_day, week, league in itertools.product(OPENING_DAYS, range(9), LEAGUES):
        teams = rng.sample(TEAMS, len(TEAMS))
        for home, away in [*zip(teams[::2], teams[1::2]), teams[1:3]][
            : rng.choice([2, 3, 3, 4])
        ]:
            game_date = opening_day + dt.timedelta(
                days=7 * week + rng.choice([0, 0, 3, 4, 5])
            )
            matchup = {
                "game_date": game_date.isoformat(),
                "home_team": home,
                "away_team": away,
            }
            market_lines = {
                "vegasline": f"{rng.choice([home, away])} {rng.choice(['-', '-', ''])}{rng.randrange(15) / 2}",
                "overunder": "44",
            }
            yield {
                "game_id": next(ids),
                "league_id": league,
                **matchup,
                **market_lines,
                **_generate_box_score(rng, home, away),
            }


def _generate_box_score(rng, home, away):
    fields, home_minutes = {}, rng.randrange(22, 38)
    for side_index, team in enumerate((home, away)):
        rush_yards = rng.randrange(-5, 200)
        gross_pass_yards = rng.randrange(100, 300) + 15 * TEAMS.index(team)
        sack_yards = rng.randrange(30)
        turnovers = rng.randrange(4)
        stats = {
            "score": max(
                0,
                (rush_yards + gross_pass_yards) // 14
                - 3 * turnovers
                + rng.randrange(6),
            ),
            "total_yards": rush_yards + gross_pass_yards - sack_yards,
            "rush_yards": rush_yards,
            "rush_attempts": rng.randrange(15, 40),
            "net_pass_yards": gross_pass_yards - sack_yards,
            "sacks": rng.randrange(5),
            "sack_yards": sack_yards,
            "turnovers": turnovers,
            "penalties": rng.randrange(10),
            "penalty_yards": rng.randrange(90),
            "third_rate": rng.randrange(9) / 13,
            "fourth_rate": rng.choice([math.nan, 0.0, 0.5, 1.0]),
            "passing_line": f"20-{rng.randrange(22, 45)}-{gross_pass_yards}-1-0",
            "clock": f"{(home_minutes, 60 - home_minutes)[side_index]}:{rng.randrange(60):02d}",
        }
        fields |= {BOX_SCORE[name][side_index]: value for name, value in stats.items()}
    return fields


def _make_placeholder(game):
    zeros = dict.fromkeys(COUNT_FIELDS, 0) | dict.fromkeys(RATE_FIELDS, 0.0)
    return game | zeros | {"home_poss": "00:00", "away_poss": "00:00"}


def _generate_game_version(rng, game):
    """Return a random source record for the game: unchanged, a placeholder or corrected, and possibly malformed."""
    shifted_date = dt.date.fromisoformat(game["game_date"]) + dt.timedelta(
        days=rng.choice([-364, -21, -14, 14])
    )
    version = rng.choice(
        [game] * 4
        + [
            _make_placeholder(game),
            game | _generate_box_score(rng, game["home_team"], game["away_team"]),
            game | {"game_date": shifted_date.isoformat()},
            game | {"away_team": rng.choice(TEAMS), "league_id": rng.choice(LEAGUES)},
        ]
    )
    return version | {
        field: rng.choice(values)
        for field, values in MALFORMED_VALUES.items()
        if rng.random() < 0.06
    }


def _generate_timestamp(rng, game):
    hours = rng.choice([-500, -400, -48, 0, 23, 24, 24, 24, 7 * 24, 20 * 24, 9000])
    return dt.datetime.fromisoformat(game["game_date"]) + dt.timedelta(hours=hours)


def _assign_ids_and_add_duplicates(rng, rows, id_column, repeats=0):
    rng.shuffle(rows)
    rows = [row | {id_column: row_id} for row_id, row in enumerate(rows, start=1)]
    return rows + rng.sample(rows, repeats)


def _generate_scrapes(rng, games):
    records = [
        _generate_game_version(rng, game)
        | {"scraped_at": _generate_timestamp(rng, game)}
        for game in games
        for _ in range(rng.choice([1, 1, 2, 4]))
    ]
    return _assign_ids_and_add_duplicates(rng, records, "record_id", repeats=40)


def _overrides(rng, games):
    override_keys = [
        {
            "league_id": game["league_id"],
            "game_date": dt.date.fromisoformat(game["game_date"]),
        }
        for game in rng.sample(games, 15)
    ]
    return _assign_ids_and_add_duplicates(
        rng,
        [
            key | {"week_no": rng.choice([None, -1, 0, 3, 7, 21, 30])}
            for key in override_keys * 2
        ],
        "override_id",
    )


def _generate_forecasts(rng, games):
    edge_case_probabilities = (
        None,
        math.nan,
        -math.inf,
        0.5,
        0.513,
        0.487,
        0.1,
        0.9,
        0.998,
        0.0,
        1.2,
        -0.2,
    )
    rows = []
    for game in [*rng.choices(games, k=900), games[0] | {"game_id": 99_999}]:
        forecaster_id = rng.choice([1, 1, 1, 2, 3, 4])
        rows.append(
            {
                "game_id": game["game_id"],
                "forecaster_id": forecaster_id,
                "issued_at": _generate_timestamp(rng, game),
                "home_prob": (
                    0.6
                    if forecaster_id == 4
                    else rng.choice([rng.random(), rng.choice(edge_case_probabilities)])
                ),
                "home_margin": rng.choice(
                    [rng.gauss(0, 7)] * 5 + [None, math.nan, math.inf]
                ),
            }
        )
    return _assign_ids_and_add_duplicates(rng, rows, "forecast_id", repeats=30)


def _generate_stored_models(rng):
    saved_year_by_model = {1: 2015, 2: 2016, 3: 2016, 4: 2014}
    weight_columns = [f"w_{feature}" for feature in EFF9]
    return [
        {
            "model_id": model_id,
            "model_name": f"model {model_id}",
            "saved_at": dt.datetime(year, 7, 1),
        }
        | {name: rng.uniform(-1, 1) for name in ("intercept", *weight_columns)}
        for model_id, year in saved_year_by_model.items()
    ]


def _generate_fetches(rng, games):
    rows = []
    anchors = {league: [] for league in LEAGUES}
    for game in games:
        path = f"/{game['league_id']}/boxscores/{game['game_id']}.htm" + rng.choice(
            ["", "", "?a=1&b=2"]
        )
        anchors[game["league_id"]] += [
            _render_anchor(rng, html.escape(path)) for _ in range(rng.choice([1, 2]))
        ]
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            fetch = {
                "league_id": game["league_id"],
                "game_id": rng.choice(
                    [game["game_id"]] * 20 + [None, games[0]["game_id"]]
                ),
            }
            page = rng.choice(
                [
                    render_box_score_page(
                        rng, rng.choice([game] * 4 + [_make_placeholder(game)])
                    )
                ]
                * 15
                + [None, "", "<p>Busy"]
            )
            rows.append(
                fetch
                | {
                    "url": f"https://scores.example{path}",
                    "fetched_at": _generate_timestamp(rng, game),
                    "html": page,
                }
            )
    for league, links in anchors.items():
        for day, page_links in ((1, links[:5]), (2, links[3:]), (2, links), (3, None)):
            page = (
                page_links
                and f"<html><body><a href='/boxscore'>All</a>{'<br>'.join(page_links)}</body></html>"
            )
            url = f"https://scores.example/{league}/years/2016/games.htm"
            rows.append(
                {
                    "league_id": league,
                    "game_id": None,
                    "url": url,
                    "fetched_at": dt.datetime(2017, 1, day),
                    "html": page,
                }
            )
    return _assign_ids_and_add_duplicates(
        rng,
        [row | {"http_status": rng.choice([200] * 12 + [503, None])} for row in rows],
        "page_id",
    )


def _render_anchor(rng, path):
    relative_path = "../../" + path.split("/", 2)[2]
    return rng.choice(
        [
            f'<a href="{path}">boxscore</a>',
            f"<A class=go HREF='{relative_path}#stats' title=\"a > b\">the <b>boxscore</b> &raquo;</A>",
            f'<a data-href="/elsewhere" href = "https://scores.example/x/..{path}">box&#115;core</a>',
            f'<a\nhref="//scores.example/.{path}">boxscore (print)</a>',
            f"<a href={path}>boxscore</a>",
            f'<!-- <a href="{path}">boxscore</a> --><a name="soon">boxscore</a>',
            f'<a href="{path}">Boxscore</a><abbr href="{path}">boxscore</abbr>',
        ]
    )


def render_box_score_page(rng, game):
    """Render a box score page in the expected layout, with randomized markup and occasional malformed content."""

    def maybe_corrupt(valid_value, *malformed_values):
        return rng.choice(malformed_values) if rng.random() < 0.04 else valid_value

    def render_start_tag(name, element_id):
        return rng.choice(
            [
                f'<{name} id="{element_id}">',
                f"<{name.upper()} class='x' ID='{element_id}'>",
                f'<{name} title="1 > 0" data-id="other"\n id={element_id}>',
            ]
        )

    def render_row(*cells, header=""):
        end_tags = rng.choice([("</td>", "</tr>")] * 3 + [("", "")])
        return (
            f"<tr>{header}"
            + "".join(f'<td class="n">{cell}{end_tags[0]}' for cell in cells)
            + end_tags[1]
            + "\n"
        )

    def render_stat_cells(side_index):
        stats = {name: game[columns[side_index]] for name, columns in BOX_SCORE.items()}
        template = (
            "18 {rush_attempts}-{rush_yards}-1 {passing_line} {sacks}-{sack_yards} {net_pass_yards} {total_yards} "
            "0-0 {turnovers} {penalties}-{penalty_yards} {sacks}-13 0-{turnovers} {clock}"
        )
        formatted_cells = (
            rng.choice([text, f" <b>{text}</b>\n", text.replace("-", "&#45;")])
            for text in template.format(**stats).split()
        )
        return [
            maybe_corrupt(text, "", "&mdash;", "3-", "1-2-3-4", "1234567890", "-2--3")
            for text in formatted_cells
        ]

    def render_team_row(side):
        team = html.escape(game[f"{side}_team"])
        link = maybe_corrupt(f'<a href="../teams/"> {team}</a> (3-1)', team, "<a></a>")
        return render_row(
            '<img src="b.png">',
            link,
            *[7] * rng.choice([4, 5]),
            maybe_corrupt(game[f"{side}_score"], "", "-3", "n/a"),
        )

    def render_commented_table(div_id, table):
        prefix = rng.choice(
            [
                "",
                "<div class=head><div><h2>More</h2></div></div>",
                "<script>var a = '</div><!--';</script>",
            ]
        )
        section = rng.choice(
            [
                f"{prefix}<!--\n {table}\n--><!-- end -->",
                f"{prefix}<div><!--{table}--></div>",
            ]
        )
        return maybe_corrupt(
            f"{render_start_tag('div', div_id)}{section}</div>",
            "",
            f"{render_start_tag('div', div_id)}{prefix}</div><div><!--{table}--></div>",
        )

    game_date = dt.date.fromisoformat(game["game_date"])
    date_text = maybe_corrupt(
        f"\n{game_date:%A %b} {game_date.day}, {game_date.year} ",
        "Sunday Feb 30, 2016",
        "Oct 2, 2016",
        "to be set",
        "Sunday oct 2, 2016",
    )
    info_rows = [
        render_row("grass", header="<th>Ground</th>"),
        render_row(
            html.escape(game["vegasline"])
            + rng.choice(["", " <span><span>a</span> b</span> "])
        ),
        render_row(
            rng.choice(
                ["44.5", "44.5 <b>(over)</b>", "<i>about</i> 44.5", "dry<br>44.5", " "]
            )
        ),
    ]
    stat_rows = [
        render_row(away, home, header="<th scope=row>Figure</th>")
        for away, home in zip(render_stat_cells(1), render_stat_cells(0))
    ]
    table_template = rng.choice(
        ["<thead><tr><td></td><th>Away</th></tr></thead><tbody>{}</tbody>", "{}"]
    )
    page = (
        '<html><body><!-- <div id="all_team_stats"> --><div data-id="content" id="contents"></div>'
        f"{render_start_tag('div', 'content')}<div><br></div>"
        f"<div><div><div>a</div></div><!-- <div> --><div></div><div><div>{date_text}</div><div>5 pm</div></div></div>"
        f"<div><table>{table_template.format(render_team_row('away') + maybe_corrupt(render_team_row('home'), ''))}</table></div>"
        + render_commented_table(
            "all_game_info",
            f"<table><tr><td>x</table>{render_start_tag('table', 'game_info')}{''.join(maybe_corrupt(info_rows, info_rows[:1]))}</table>",
        )
        + render_commented_table(
            "all_team_stats",
            f"{render_start_tag('table', 'team_stats')}{table_template.format(''.join(maybe_corrupt(stat_rows, stat_rows[:-1])))}</table>",
        )
        + "</div><!-- footer --></body></html>"
    )
    return maybe_corrupt(page, page[: page.rfind("</table>")])


def render_csv_export(games, fields=GAME_FIELDS, line_ending="\n"):
    """Serialize games to CSV text with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_ending)
    writer.writerow(fields)
    writer.writerows([game.get(field) for field in fields] for game in games)
    return buffer.getvalue()


def _generate_game_files(rng, games):
    edge_case_overrides = (
        {},
        {},
        {},
        {"home_score": " 21 "},
        {"away_rush": "+5"},
        {"home_pass": "1.0"},
        {"away_four": "1e-1"},
        {"away_third": "0x1"},
    )
    texts = [
        "",
        "\n",
        "\n" + render_csv_export(games[:2]),
        render_csv_export(games[:3]).partition("\n")[2],
        '"game_date\n2016-09-11',
    ]
    for _ in range(16):
        fields = rng.sample([*GAME_FIELDS, "notes"], len(GAME_FIELDS) + 1)
        fields.remove(rng.choice(RESULT_FIELDS))
        versions = (
            _generate_game_version(rng, game) | rng.choice(edge_case_overrides)
            for game in rng.sample(games, 25)
        )
        single_line_games = [
            game
            for game in versions
            if not any("\n" in str(value) for value in game.values())
        ]
        line_ending = rng.choice(["\n", "\r\n"])
        sample_line = render_csv_export(
            single_line_games[:1], fields, line_ending
        ).split(line_ending)[1]
        malformed_lines = line_ending.join(
            ["", " ", sample_line[:40], sample_line + ",", sample_line + '"', ""]
        )
        texts.append(
            render_csv_export(single_line_games, fields, line_ending)
            + malformed_lines
            + render_csv_export(single_line_games[:4], fields, line_ending)
            + rng.choice(["", sample_line, sample_line + "\r"])
        )
    export_timestamps = (
        dt.datetime(2016, 1, 1),
        dt.datetime(2016, 1, 1, 0, 0, 0, 500),
        dt.datetime(2016, 3, 27, 2, 30, 0, 120000),
    )
    files = [
        {
            "league_id": rng.choice(LEAGUES),
            "file_name": "export.csv",
            "exported_at": rng.choice(export_timestamps),
            "file_text": text,
        }
        for text in texts
    ]
    return _assign_ids_and_add_duplicates(rng, files, "file_id")


def _generate_feature_files(rng):
    files = [
        {"field_sep": ",", "file_text": text}
        for text in (
            "",
            "x1,x2\n1,2\n",
            "x1,x2,x3,x4,x5,x6,x7,x8,Class\n1,2,3,4,5,6,7,8,9",
        )
    ]
    for separator in (",", ";", "\t", "|", "::"):
        columns = rng.sample(
            ["class", *(f"x{i}" for i in range(1, 9))], 9
        ) + rng.choice([[], ["x1"], ["note"]])
        lines = [separator.join(f" {name}" for name in columns)]
        for _ in range(80):
            values = {
                name: rng.gauss(1000 * (name == "x8"), 1 + len(name))
                for name in columns
            }
            values["class"] = 3 * values["x1"] - values["x2"] + rng.gauss(0, 1)
            fields = [
                rng.choice(["{:.3f}", "{:+.4e}", " {:.2f} "]).format(values[name])
                for name in columns
            ]
            if rng.random() < 0.2:
                fields[rng.randrange(len(fields))] = rng.choice(
                    ["", "nan", "inf", "?", "1e999", "1d", "0x10", ".5", "5."]
                )
            lines.append(
                rng.choice(
                    [separator.join(fields)] * 15
                    + ["", lines[0], lines[-1], separator.join(fields[1:])]
                )
            )
        files.append(
            {
                "field_sep": separator,
                "file_text": rng.choice(["\n", "\r\n"]).join(lines)
                + rng.choice(["", "\n"]),
            }
        )
    return _assign_ids_and_add_duplicates(rng, files, "file_id")


def _generate_vector_files(rng):
    files = []
    for run_id, name in itertools.product(
        range(6), ("home_score", "away_score", "market_line", "model_line", "notes")
    ):
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            lines = [
                rng.choice(
                    [f"{rng.randrange(-3, 4):.18e}"] * 8 + ["", "nan", "?", " 2 "]
                )
                for _ in range(rng.choice([0, 1, 20, 25, 25]))
            ]
            line_ending = rng.choice(["\n", "\r\n"])
            files.append(
                {
                    "run_id": run_id,
                    "vector_name": name,
                    "file_text": line_ending.join(lines)
                    + rng.choice(["", line_ending]),
                }
            )
    return _assign_ids_and_add_duplicates(rng, files, "file_id")
