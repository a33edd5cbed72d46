-- The favourites' record by size of line. The monotone fit is the highest, over all starts, of the lowest pooled rate.
WITH records AS (
    SELECT league_id, least(ceil(2 * abs(home_line)) / 2, 16.5) AS line_size,
        count(*) AS games, count(*) FILTER (margin * sign(home_line) < 0) AS wins
    FROM clean_games JOIN game_labels USING (game_id)
    WHERE home_line <> 0
    GROUP BY ALL
), stretches AS (
    SELECT league_id, a.line_size AS smallest, b.line_size AS largest, sum(c.wins) / sum(c.games) AS rate
    FROM records a JOIN records b USING (league_id) JOIN records c USING (league_id)
    WHERE c.line_size BETWEEN a.line_size AND b.line_size
    GROUP BY ALL
), lowest AS (
    SELECT records.*, smallest, min(rate) AS rate
    FROM records JOIN stretches USING (league_id)
    WHERE line_size BETWEEN smallest AND largest
    GROUP BY ALL
)
SELECT league_id, line_size, games, wins, wins / games AS win_rate, max(rate) AS fitted_prob, low AS ladder_prob
FROM lowest JOIN ladder_rungs ON points = line_size
GROUP BY ALL
