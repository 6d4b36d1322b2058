-- Each artist's five most popular listed tracks that have a known album.
WITH pairs AS (
  SELECT DISTINCT ta.artist_id, ta.track_id
  FROM track_artists ta
  WHERE ta.artist_id IN (SELECT id FROM artists)
), ranked AS (
  SELECT p.artist_id, t.*, row_number() OVER (PARTITION BY p.artist_id ORDER BY t.popularity DESC, t.id) AS rnk
  FROM pairs p JOIN tracks t ON t.id = p.track_id
  WHERE t.id IN (SELECT track_id FROM playlist_tracks) AND t.album_id IN (SELECT id FROM albums)
)
SELECT r.artist_id, r.id AS track_id, CAST(r.rnk AS INTEGER) AS rank, r.name, r.popularity, r.duration_ms, r.explicit,
       r.album_id, al.name AS album_name, al.release_date, al.album_type,
       af.danceability, af.energy, af.valence, af.tempo
FROM ranked r JOIN albums al ON al.id = r.album_id LEFT JOIN audio_features af ON af.track_id = r.id
WHERE r.rnk <= 5
