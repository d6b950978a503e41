SELECT symbol,
       max(level) FILTER (side = 'support' AND place = 1) AS price_support_1,
       max(level) FILTER (side = 'support' AND place = 2) AS price_support_2,
       max(level) FILTER (side = 'support' AND place = 3) AS price_support_3,
       max(level) FILTER (side = 'resistance' AND place = 1) AS price_resistance_1,
       max(level) FILTER (side = 'resistance' AND place = 2) AS price_resistance_2,
       max(level) FILTER (side = 'resistance' AND place = 3) AS price_resistance_3
FROM (SELECT DISTINCT symbol FROM numbered_bars) LEFT JOIN level_clusters USING (symbol)
GROUP BY symbol
