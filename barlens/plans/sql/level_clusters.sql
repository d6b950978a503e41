WITH sides AS (
    SELECT symbol, n, unnest(['support', 'resistance']) AS side, unnest([swing_low, swing_high]) AS price
    FROM swing_points JOIN numbered_bars USING (symbol, bar_ts)
    WHERE recency <= 100
), prices AS (
    SELECT *, if((price - lag(price) OVER w) / lag(price) OVER w < 0.003, 0, 1) AS opens
    FROM sides
    WHERE price > 0
    WINDOW w AS (PARTITION BY symbol, side ORDER BY price, n)
), clusters AS (
    SELECT symbol, side, avg(price) AS level, count(*)::INT AS members
    FROM (SELECT *, sum(opens) OVER (PARTITION BY symbol, side ORDER BY price, n) AS id FROM prices)
    GROUP BY symbol, side, id
), touched AS (
    SELECT symbol, side, level, members, count_if(abs(price / level - 1) < 0.003)::INT AS touches
    FROM clusters JOIN prices USING (symbol, side)
    GROUP BY ALL
)
SELECT symbol, side,
       row_number() OVER (PARTITION BY symbol, side ORDER BY touches DESC, level)::INT AS place,
       level, members, touches
FROM touched
