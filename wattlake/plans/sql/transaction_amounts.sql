SELECT * EXCLUDE (month, is_priced) FROM trades
