-- Per artist, mean features over all its listed tracks with a known album and a feature row.
SELECT p.artist_id, avg(af.danceability::DOUBLE) AS avg_danceability, avg(af.energy::DOUBLE) AS avg_energy,
       avg(af.valence::DOUBLE) AS avg_valence, avg(af.tempo::DOUBLE) AS avg_tempo, count(*) AS track_count
FROM (SELECT DISTINCT artist_id, track_id FROM track_artists WHERE artist_id IN (SELECT id FROM artists)) p
JOIN tracks t ON t.id = p.track_id
JOIN albums al ON al.id = t.album_id
JOIN audio_features af ON af.track_id = t.id
WHERE t.id IN (SELECT track_id FROM playlist_tracks)
GROUP BY p.artist_id
