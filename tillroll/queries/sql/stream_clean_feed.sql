SELECT * EXCLUDE (sent_at, date_id, amount) FROM {feed_lines}
