-- Twenty most energetic playlists over add events with known energy.
WITH e AS (
  SELECT playlist_id, artist_id, energy::DOUBLE AS energy
  FROM track_events WHERE action = 'add' AND energy > 0
), stats AS (
  SELECT playlist_id, count(*) AS total_tracks,
         quantile_cont(energy, [0.25, 0.5, 0.9]) AS energy_quartiles, avg(energy) AS avg_energy
  FROM e GROUP BY playlist_id HAVING count(*) >= 5
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_energy DESC, playlist_id) AS INTEGER) AS rank, *
  FROM stats QUALIFY rank <= 20
), freq AS (
  SELECT playlist_id, artist_id, count(*) AS n FROM e GROUP BY playlist_id, artist_id
), topk AS (
  SELECT playlist_id, list(artist_id ORDER BY n DESC, artist_id) AS top_artists_by_frequency
  FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY n DESC, artist_id) AS k FROM freq)
  WHERE k <= 5 GROUP BY playlist_id
)
SELECT r.rank, r.playlist_id, r.total_tracks, r.energy_quartiles, r.avg_energy, t.top_artists_by_frequency
FROM ranked r LEFT JOIN topk t USING (playlist_id)
