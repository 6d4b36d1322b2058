-- Daily mean energy since 2024-02-09 with a 7-row moving average and day-over-day change.
WITH daily AS (
  SELECT (added_at AT TIME ZONE 'UTC')::DATE AS date, avg(energy::DOUBLE) AS daily_avg_energy,
         count(*) AS daily_additions, count(DISTINCT playlist_id) AS active_playlists
  FROM track_events
  WHERE action = 'add' AND energy > 0 AND added_at >= TIMESTAMPTZ '2024-02-09 00:00:00+00'
  GROUP BY 1
)
SELECT date, daily_avg_energy, daily_additions, active_playlists,
       avg(daily_avg_energy) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS energy_7day_moving_avg,
       daily_avg_energy - lag(daily_avg_energy) OVER (ORDER BY date) AS energy_day_change
FROM daily
