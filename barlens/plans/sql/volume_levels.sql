SELECT symbol, list(price_mid ORDER BY volume DESC, bucket)[1] AS vol_support,
       list(price_mid ORDER BY volume DESC, bucket)[2] AS vol_resistance
FROM volume_profile
GROUP BY symbol
