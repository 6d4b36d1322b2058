-- Every artist ranked by distinct tracks added over the whole log.
SELECT CAST(row_number() OVER (ORDER BY unique_tracks_added DESC, avg_popularity DESC, artist_id) AS INTEGER) AS rank,
       artist_id, unique_tracks_added, avg_popularity, total_additions
FROM (
  SELECT artist_id, count(DISTINCT track_id) AS unique_tracks_added,
         avg(popularity)::DOUBLE AS avg_popularity, count(*) AS total_additions
  FROM track_events WHERE action = 'add' GROUP BY artist_id
) a
