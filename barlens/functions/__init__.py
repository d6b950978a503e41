"""Row-wise expressions for numbers, times, text, JSON and price levels."""
