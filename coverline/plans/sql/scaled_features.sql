-- The scaled non-null features of every game, from the teams' form and from its own box score.
SELECT game_id, basis, feature, (value - mean) / deviation AS scaled
FROM (
    SELECT game_id, 'form' AS basis, feature, value
    FROM (UNPIVOT matchup_features ON COLUMNS('diff$') INTO NAME feature VALUE value)
    UNION ALL
    SELECT game_id, 'box_score', feature, value
    FROM (UNPIVOT game_differentials ON COLUMNS('diff$') INTO NAME feature VALUE value)
) JOIN history_scaling USING (feature)
