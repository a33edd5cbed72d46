-- The scaled form features of the games from August 2015 and week 5 on in which both teams have form.
SELECT
    game_id, league_id, season, week, played,
    coalesce(max(scaled) FILTER (feature = 'sack_diff'), 0) AS sack_diff,
    coalesce(max(scaled) FILTER (feature = 'sack_ydiff'), 0) AS sack_ydiff,
    coalesce(max(scaled) FILTER (feature = 'pens_diff'), 0) AS pens_diff,
    coalesce(max(scaled) FILTER (feature = 'poss_diff'), 0) AS poss_diff,
    coalesce(max(scaled) FILTER (feature = 'third_diff'), 0) AS third_diff,
    coalesce(max(scaled) FILTER (feature = 'turn_diff'), 0) AS turn_diff,
    coalesce(max(scaled) FILTER (feature = 'pass_diff'), 0) AS pass_diff,
    coalesce(max(scaled) FILTER (feature = 'rush_diff'), 0) AS rush_diff,
    coalesce(max(scaled) FILTER (feature = 'fourth_diff'), 0) AS fourth_diff,
    coalesce(max(scaled) FILTER (feature = 'yards_diff'), 0) AS yards_diff,
    coalesce(max(scaled) FILTER (feature = 'net_pass_diff'), 0) AS net_pass_diff,
    coalesce(max(scaled) FILTER (feature = 'rush_yards_diff'), 0) AS rush_yards_diff,
    coalesce(max(scaled) FILTER (feature = 'rush_attempt_diff'), 0) AS rush_attempt_diff,
    coalesce(max(scaled) FILTER (feature = 'p_attempt_diff'), 0) AS p_attempt_diff,
    coalesce(max(scaled) FILTER (feature = 'p_yards_diff'), 0) AS p_yards_diff
FROM matchup_features
JOIN (SELECT game_id, played FROM clean_games) USING (game_id)
LEFT JOIN (SELECT * FROM scaled_features WHERE basis = 'form') USING (game_id)
WHERE game_date >= DATE '2015-08-01' AND week >= 5 AND home_prior_games > 0 AND away_prior_games > 0
GROUP BY game_id, league_id, season, week, played
