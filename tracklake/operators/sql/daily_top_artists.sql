-- Five top artists per UTC day since 2024-03-03 (as_of 2024-03-10 minus 7 days).
SELECT date, CAST(daily_rank AS INTEGER) AS daily_rank, artist_id, unique_tracks_added,
       round_even(avg_popularity * 100, 0) / 100 AS avg_popularity, total_additions
FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY unique_tracks_added DESC, avg_popularity DESC, artist_id) AS daily_rank
  FROM (
    SELECT (added_at AT TIME ZONE 'UTC')::DATE AS date, artist_id, count(DISTINCT track_id) AS unique_tracks_added,
           avg(popularity)::DOUBLE AS avg_popularity, count(*) AS total_additions
    FROM track_events
    WHERE action = 'add' AND added_at >= TIMESTAMPTZ '2024-03-03 00:00:00+00'
    GROUP BY 1, 2
  ) d
) r
WHERE daily_rank <= 5
