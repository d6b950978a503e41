WITH sides AS (
    SELECT symbol, close, unnest(['support', 'resistance']) AS side,
           unnest([composite_support, composite_resistance]) AS level,
           unnest([support_strength, resistance_strength]) AS strength
    FROM composite_levels
    WHERE composite_support IS NOT NULL AND close > 0
), measured AS (
    SELECT *, round(abs(close - level) / close, 9) AS distance FROM sides
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY distance, symbol)::INT AS place,
       symbol, measured.close, level, distance, strength, trend
FROM measured JOIN market_state USING (symbol)
QUALIFY place <= 20
