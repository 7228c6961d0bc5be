SELECT
    * EXCLUDE (activity),
    activity ->> '$.id' AS activity_id,
    activity ->> '$.replyToId' AS reply_to,
    activity ->> '$.text' AS text,
    activity ->> '$.channelId' AS channel,
    activity ->> '$.from.id' AS sender_id,
    activity ->> '$.from.aadObjectId' AS directory_id,
    TRY_CAST(regexp_extract(activity ->> '$.from.role', '^[+-]?\d+$') AS BIGINT) AS role,
    TRY_CAST(regexp_extract(activity ->> '$.timestamp', '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS epoch,
    CASE WHEN trunc(epoch) BETWEEN -62135596800 AND 253402300799 THEN trunc(epoch)::BIGINT END AS sent_second,
    make_timestamp(sent_second * 1000000) AS sent,
    sent - INTERVAL 4 HOUR AS conversation_part_starttime,
    trim(regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g'), ' ') AS phrase
FROM activity_rows
WHERE (activity ->> '$.type') = 'message'
