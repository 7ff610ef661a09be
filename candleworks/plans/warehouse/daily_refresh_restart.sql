WITH batches AS (
    SELECT batch_id, arg_max(fetched_at, response_id)::DATE AS run_date
    FROM {{classified_tickers}}
    WHERE entries IS NOT NULL
    GROUP BY batch_id
),
ingested AS (SELECT run_date, symbol, event_date FROM {{ingested_rows}} JOIN batches USING (batch_id))
SELECT run_date,
    (SELECT count(*) FROM ingested i WHERE i.run_date = r.run_date) AS rows_ingested,
    (SELECT count(*) FROM ingested i WHERE i.run_date <= r.run_date) AS raw_rows,
    (SELECT count(*) FROM ingested i WHERE i.run_date <= r.run_date) AS landing_rows,
    (SELECT count(DISTINCT (symbol, event_date)) FROM ingested i WHERE i.run_date <= r.run_date) AS fact_rows
FROM (SELECT DISTINCT run_date FROM batches) r
