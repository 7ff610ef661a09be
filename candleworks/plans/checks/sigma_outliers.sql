SELECT symbol, date_trunc('month', event_date)::DATE AS month_start, sum(number_of_trades)::BIGINT AS total_trades,
    (total_trades - avg(total_trades) OVER ()) / nullif(stddev_samp(total_trades) OVER (), 0) AS sigma
FROM {{current_candles}}
GROUP BY symbol, month_start
QUALIFY abs(sigma) > 3
