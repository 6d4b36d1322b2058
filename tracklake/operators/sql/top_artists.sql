-- Ten artists with the most distinct tracks added since 2024-02-09 (as_of 2024-03-10 minus 30 days).
SELECT CAST(row_number() OVER (ORDER BY unique_tracks_added DESC, avg_popularity DESC, artist_id) AS INTEGER) AS rank,
       artist_id, unique_tracks_added, avg_popularity, total_additions
FROM (
  SELECT artist_id, count(DISTINCT track_id) AS unique_tracks_added,
         avg(popularity)::DOUBLE AS avg_popularity, count(*) AS total_additions
  FROM track_events
  WHERE action = 'add' AND added_at >= TIMESTAMPTZ '2024-02-09 00:00:00+00'
  GROUP BY artist_id
) a
QUALIFY rank <= 10
