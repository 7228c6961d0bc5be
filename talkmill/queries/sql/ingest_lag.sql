WITH lags AS (
    SELECT
        timezone('UTC', min(conversationstarttime))::DATE AS conversation_startdate,
        floor((epoch_us(min(_ingested_at)) - epoch_us(min(conversationstarttime))) / 1000000)::BIGINT AS lag
    FROM conversationtranscript
    GROUP BY id
)
SELECT
    conversation_startdate, count(*) AS conversations,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS median_lag,
    list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag,
    max(lag) AS max_lag, count(*) FILTER (WHERE lag > 172800) AS late_conversations
FROM lags
WHERE lag IS NOT NULL
GROUP BY ALL
