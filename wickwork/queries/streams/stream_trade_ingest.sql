-- uses: normalize_trade_lines
SELECT DISTINCT * EXCLUDE (line_id, status) FROM normalize_trade_lines WHERE status = 'ok'
