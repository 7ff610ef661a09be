SELECT event_date, count(*) AS symbols, sum(volume) AS total_volume, avg(close) AS mean_close
FROM {{current_candles}}
GROUP BY event_date
