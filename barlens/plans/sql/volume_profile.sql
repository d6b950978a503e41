WITH ranges AS (
    SELECT symbol, min(close) AS lowest, max(close) AS highest,
           CASE WHEN lowest <> highest THEN 0 WHEN lowest = 0 THEN 0.001 ELSE abs(lowest) * 0.001 END AS margin,
           lowest - margin AS base, (highest + margin - base) / 10 AS width
    FROM numbered_bars
    GROUP BY symbol
), filled AS (
    SELECT symbol, least(greatest(ceil((close - base) / width - 1e-9) - 1, 0), 9) AS bucket,
           count(*) AS bars, sum(volume) AS volume
    FROM numbered_bars JOIN ranges USING (symbol)
    GROUP BY ALL
)
SELECT symbol, bucket::INT AS bucket, base + bucket * width AS price_low,
       price_low + width / 2 AS price_mid, price_low + width AS price_high,
       coalesce(bars, 0) AS bars, coalesce(volume, 0) AS volume
FROM (SELECT *, unnest(range(10)) AS bucket FROM ranges) LEFT JOIN filled USING (symbol, bucket)
