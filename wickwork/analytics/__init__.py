"""Reports and features computed from cleaned candles, trades and coin listings. No output tables are written."""
