-- The newest stored model's picks for the latest week of each league season from August 2016 on.
WITH latest AS (
    SELECT *, home_prior_games > 0 AND away_prior_games > 0 AS has_form
    FROM matchup_features
    QUALIFY week = max(week) OVER (PARTITION BY league_id, season) AND game_date >= DATE '2016-08-01'
)
SELECT
    game_id, league_id, season, week, game_date, home_team, away_team, model_id,
    if(has_form, scores.home_prob, NULL) AS home_prob,
    if(has_form, scores.model_line, NULL) AS model_line,
    home_line,
    if(has_form, 1 - (scores.model_line > home_line)::INT, NULL) AS pick
FROM latest JOIN market_lines USING (game_id) JOIN stored_model_scores AS scores USING (game_id)
WHERE model_id = (SELECT model_id FROM stored_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)
