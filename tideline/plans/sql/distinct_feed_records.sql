-- The raw sensor feed, one row per topic position.
SELECT DISTINCT ON (feed_offset) feed_offset, arrived_at, value FROM sensor_feed
