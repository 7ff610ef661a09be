WITH RECURSIVE passes AS (
    SELECT symbol, event_date, number_of_trades, 0 AS pass, false AS removed
    FROM {{current_candles}}
    WHERE number_of_trades IS NOT NULL
    UNION ALL
    SELECT symbol, event_date, number_of_trades, pass + 1,
        abs(number_of_trades - avg(number_of_trades) OVER kept) > 3 * stddev_samp(number_of_trades) OVER kept
    FROM (SELECT * FROM passes QUALIFY pass = 0 OR bool_or(removed) OVER (PARTITION BY symbol))
    WHERE NOT removed
    WINDOW kept AS (PARTITION BY symbol)
)
SELECT symbol, event_date, number_of_trades, pass AS removed_in_round FROM passes WHERE removed
