-- The dated home lines from August 2016 and week 4 on.
SELECT game_date, home_line
FROM game_weeks JOIN market_lines USING (game_id)
WHERE game_date >= DATE '2016-08-01' AND week >= 4
