-- Each feature's mean and deviation over the games before August 2015.
SELECT feature, avg(value) AS mean, if(count(DISTINCT value) > 1, stddev_pop(value), 1) AS deviation
FROM (UNPIVOT game_differentials ON COLUMNS('diff$') INTO NAME feature VALUE value)
WHERE game_date < DATE '2015-08-01'
GROUP BY feature
