-- Every stored model's accuracy from form and from the box score, by season.
SELECT
    model_id,
    season,
    count(*) AS games,
    avg(((form_score > 0) = (home_win = 1))::INT) AS forecast_accuracy,
    avg(((box_score > 0) = (home_win = 1))::INT) AS hindsight_accuracy,
    hindsight_accuracy - forecast_accuracy AS gap
FROM scaled_matchups JOIN game_labels USING (game_id) JOIN stored_model_scores USING (game_id)
GROUP BY model_id, season
