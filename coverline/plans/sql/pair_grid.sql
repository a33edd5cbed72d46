-- Two-dimensional bin counts of every pair of main variables other than possession.
SELECT a.variable AS variable_a, b.variable AS variable_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS games
FROM variable_bins AS a JOIN variable_bins AS b USING (game_id)
WHERE a.variable < b.variable AND 'poss_diff' NOT IN (a.variable, b.variable)
GROUP BY ALL
