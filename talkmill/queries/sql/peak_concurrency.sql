WITH spans AS (
    SELECT id, c.agent_id, c.started, greatest(c.started, max(sent)) AS ended
    FROM conversation_rows c LEFT JOIN conversation_messages USING (id)
    GROUP BY id, c.agent_id, c.started
), loads AS (
    SELECT s.id, s.agent_id, s.started, count(*) AS open_now
    FROM spans s JOIN spans other ON other.agent_id = s.agent_id AND s.started BETWEEN other.started AND other.ended
    GROUP BY ALL
)
SELECT agent_id, started::DATE AS conversation_startdate, max(open_now) AS peak_open, first(started ORDER BY open_now DESC, started) AS peak_at
FROM loads
GROUP BY ALL
