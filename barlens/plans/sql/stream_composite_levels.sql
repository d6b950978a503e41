SELECT * FROM composite_levels
