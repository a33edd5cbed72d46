-- The spread ladder: the size of the line for each range of the favourite's chance of winning.
WITH thresholds AS (
    SELECT unnest([
        0.500,
        0.513, 0.525, 0.535, 0.545, 0.594, 0.643, 0.658, 0.673, 0.681, 0.690, 0.707, 0.724, 0.752, 0.781, 0.791, 0.802,
        0.807, 0.811, 0.836, 0.860, 0.871, 0.882, 0.885, 0.887, 0.893, 0.900, 0.924, 0.949, 0.956, 0.963, 0.981, 0.998
    ])::DOUBLE AS low
)
SELECT low, lead(low, 1, 'infinity'::DOUBLE) OVER (ORDER BY low) AS high, row_number() OVER (ORDER BY low) / 2 AS points
FROM thresholds
