-- Energy quartiles and five most frequent artists of every playlist, all events.
WITH e AS (SELECT playlist_id, artist_id, energy::DOUBLE AS energy FROM track_events),
freq AS (SELECT playlist_id, artist_id, count(*) AS n FROM e GROUP BY playlist_id, artist_id),
topk AS (
  SELECT playlist_id, list(artist_id ORDER BY n DESC, artist_id) AS top_artists
  FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY n DESC, artist_id) AS k FROM freq)
  WHERE k <= 5 GROUP BY playlist_id
)
SELECT s.playlist_id, s.energy_quartiles, t.top_artists
FROM (SELECT playlist_id, quantile_cont(energy, [0.25, 0.5, 0.9]) AS energy_quartiles FROM e GROUP BY playlist_id) s
LEFT JOIN topk t USING (playlist_id)
