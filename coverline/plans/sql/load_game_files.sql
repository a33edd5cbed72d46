-- One row per exported game, from its best line.
SELECT * EXCLUDE (exported_at)
FROM valid_export_lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY league_id, game_date, home_team, away_team
    ORDER BY played DESC, exported_at DESC, file_id DESC, line_no DESC
)
