-- Exact daily per-artist rollup over all add events.
SELECT (added_at AT TIME ZONE 'UTC')::DATE AS date, artist_id, count(DISTINCT track_id) AS unique_tracks,
       count(*) AS total_additions, avg(popularity)::DOUBLE AS avg_popularity, avg(energy::DOUBLE) AS avg_energy
FROM track_events WHERE action = 'add' GROUP BY 1, 2
