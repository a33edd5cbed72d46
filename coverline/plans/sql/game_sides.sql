-- Both sides of every game.
SELECT * FROM scrape_sides WHERE record_id IN (SELECT record_id FROM clean_games)
