-- Every stored model's log-odds for every game, from form and from the game's own box score.
WITH terms AS (
    SELECT game_id, model_id, basis, scaled * weight AS term
    FROM scaled_features
    JOIN (UNPIVOT stored_models ON COLUMNS('^w_') INTO NAME weight_name VALUE weight) ON weight_name = 'w_' || feature
), trials AS (
    SELECT game_id, unnest((SELECT list(model_id) FROM stored_models)) AS model_id FROM clean_games
), scores AS (
    SELECT
        game_id,
        model_id,
        intercept + coalesce(sum(term) FILTER (basis = 'form'), 0) AS form_score,
        intercept + coalesce(sum(term) FILTER (basis = 'box_score'), 0) AS box_score,
        1 / (1 + exp(-form_score)) AS home_prob
    FROM trials JOIN stored_models USING (model_id) LEFT JOIN terms USING (game_id, model_id)
    GROUP BY game_id, model_id, intercept
)
SELECT scores.*, if(home_prob < 0.5, points, -points) AS model_line
FROM scores
LEFT JOIN ladder_rungs ON greatest(home_prob, 1 - home_prob) >= low AND greatest(home_prob, 1 - home_prob) < high
