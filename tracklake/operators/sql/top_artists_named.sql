-- The 30-day top artists with catalog name, popularity and followers.
WITH top AS (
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
)
SELECT t.*, ar.name, ar.popularity AS catalog_popularity, ar.followers
FROM top t LEFT JOIN artists ar ON ar.id = t.artist_id
