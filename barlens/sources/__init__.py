"""Input tables, raw feed parsers and job output tables."""
