-- Catalog rows whose non-null reference names a missing parent.
SELECT 'tracks.album_id' AS fk_name, id AS child_key, album_id AS missing_value
FROM tracks WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT id FROM albums)
UNION ALL
SELECT 'playlist_tracks.playlist_id', playlist_id || '/' || track_id, playlist_id
FROM playlist_tracks WHERE playlist_id NOT IN (SELECT id FROM playlists)
UNION ALL
SELECT 'playlist_tracks.track_id', playlist_id || '/' || track_id, track_id
FROM playlist_tracks WHERE track_id NOT IN (SELECT id FROM tracks)
UNION ALL
SELECT 'audio_features.track_id', track_id, track_id
FROM audio_features WHERE track_id NOT IN (SELECT id FROM tracks)
UNION ALL
SELECT 'track_artists.track_id', track_id || '/' || artist_id, track_id
FROM track_artists WHERE track_id NOT IN (SELECT id FROM tracks)
UNION ALL
SELECT 'track_artists.artist_id', track_id || '/' || artist_id, artist_id
FROM track_artists WHERE artist_id NOT IN (SELECT id FROM artists)
