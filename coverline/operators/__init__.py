"""DataFrame transformations. Each handles any number of leagues and seasons in one query plan."""
