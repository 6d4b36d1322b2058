-- The catalog row of every track id the event log mentions.
SELECT e.track_id, t.id IS NOT NULL AS found, t.name, t.duration_ms, t.explicit, t.popularity, t.album_id
FROM (SELECT DISTINCT track_id FROM track_events) e LEFT JOIN tracks t ON t.id = e.track_id
