SELECT
    make_timestamp((floor(sent_second / 900)::BIGINT - back) * 900000000) AS window_start, channel,
    count(*) AS messages, count(*) FILTER (WHERE role = 1) AS user_messages
FROM message_rows, range(4) steps (back)
WHERE change = 'stored' AND sent IS NOT NULL
GROUP BY ALL
