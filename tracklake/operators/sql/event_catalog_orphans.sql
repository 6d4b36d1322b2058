-- Event ids unknown to the catalog, with the number of events carrying each.
SELECT 'playlist' AS id_kind, playlist_id AS missing_id, count(*) AS event_count FROM track_events
WHERE playlist_id NOT IN (SELECT id FROM playlists) GROUP BY 2
UNION ALL
SELECT 'track', track_id, count(*) FROM track_events WHERE track_id NOT IN (SELECT id FROM tracks) GROUP BY 2
UNION ALL
SELECT 'artist', artist_id, count(*) FROM track_events WHERE artist_id NOT IN (SELECT id FROM artists) GROUP BY 2
