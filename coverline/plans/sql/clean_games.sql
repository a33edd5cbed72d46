-- One row per game, from its best valid scrape.
SELECT * EXCLUDE (scraped_at)
FROM valid_scrapes
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY played DESC, scraped_at DESC, record_id DESC) = 1
