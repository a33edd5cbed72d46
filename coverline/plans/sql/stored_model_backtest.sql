-- Every stored model's record against the spread by league season.
SELECT
    model_id,
    league_id,
    season,
    count(*) AS graded,
    count(*) FILTER ((model_line <= home_line) = (cover = 1)) AS hits,
    sum(push)::BIGINT AS pushes,
    count(*) FILTER (model_line <= home_line) AS home_picks,
    hits / graded AS hit_rate,
    avg(abs(margin + model_line)) AS model_mae
FROM scaled_matchups JOIN game_labels USING (game_id) JOIN stored_model_scores USING (game_id)
WHERE home_line IS NOT NULL
GROUP BY model_id, league_id, season
