-- Five top artists of every UTC day of the log.
SELECT date, CAST(daily_rank AS INTEGER) AS daily_rank, artist_id, unique_tracks_added, avg_popularity
FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY unique_tracks_added DESC, avg_popularity DESC, artist_id) AS daily_rank
  FROM (
    SELECT (added_at AT TIME ZONE 'UTC')::DATE AS date, artist_id, count(DISTINCT track_id) AS unique_tracks_added,
           avg(popularity)::DOUBLE AS avg_popularity
    FROM track_events WHERE action = 'add' GROUP BY 1, 2
  ) d
) r
WHERE daily_rank <= 5
