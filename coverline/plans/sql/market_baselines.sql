-- Hit rates of blind strategies and the market's error by league season.
SELECT
    league_id,
    season,
    count(*) AS graded,
    sum(push)::BIGINT AS pushes,
    avg(cover) AS home_rate,
    avg(1 - cover) AS away_rate,
    avg(if(home_line <= 0, cover, 1 - cover)) AS favourite_rate,
    avg(abs(margin + home_line)) AS market_mae
FROM game_labels JOIN clean_games USING (game_id)
WHERE home_line IS NOT NULL
GROUP BY ALL
