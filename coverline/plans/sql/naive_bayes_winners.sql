-- Gaussian naive Bayes on the eight efficiency features, from class means and variances.
WITH slots AS (
    SELECT
        game_id,
        game_date,
        unnest([
            'sack_diff', 'sack_ydiff', 'pens_diff', 'poss_diff', 'third_diff', 'turn_diff', 'pass_diff', 'rush_diff'
        ]) AS feature
    FROM clean_games
), history AS (
    SELECT feature, home_win, coalesce(scaled, 0) AS value
    FROM slots
    JOIN game_labels USING (game_id)
    LEFT JOIN (SELECT * FROM scaled_features WHERE basis = 'box_score') USING (game_id, feature)
    WHERE game_date < DATE '2015-08-01'
), classes AS (
    SELECT
        feature,
        home_win,
        count(*) AS games,
        avg(value) AS mean,
        var_pop(value) + 1e-9
            * (SELECT var_pop(value) FROM history GROUP BY feature ORDER BY 1 DESC LIMIT 1) AS variance
    FROM history
    GROUP BY feature, home_win
), evidence AS (
    SELECT
        game_id, league_id, season, week, home_win,
        ln(any_value(games)) - sum(ln(variance) + (value - mean) ** 2 / variance) / 2 AS log_weight
    FROM (UNPIVOT scaled_matchups ON COLUMNS('diff$') INTO NAME feature VALUE value) JOIN classes USING (feature)
    WHERE variance > 0
    GROUP BY ALL
)
SELECT
    game_id, win.league_id, win.season, win.week,
    1 / (1 + exp(other.log_weight - win.log_weight)) AS home_prob,
    (home_prob > 0.5)::INT AS predicted_win
FROM evidence AS win JOIN evidence AS other USING (game_id)
WHERE win.home_win = 1 AND other.home_win = 0
