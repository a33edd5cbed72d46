-- Once every scrape has arrived, the stored games are the cleaned games.
SELECT * FROM clean_games
