WITH versions AS (
    SELECT *, (directory_id, fullname, internalemailaddress, isdisabled) AS identity
    FROM ranked_users
    WHERE modifiedon IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY id, modifiedon)
), openings AS (
    SELECT * FROM versions QUALIFY identity IS DISTINCT FROM lag(identity) OVER (PARTITION BY id ORDER BY modifiedon)
)
SELECT
    id AS userid, timezone('UTC', modifiedon) AS valid_from,
    timezone('UTC', lead(modifiedon) OVER (PARTITION BY id ORDER BY modifiedon)) AS valid_to,
    directory_id AS userentraid, fullname AS userfullname, internalemailaddress AS useremailaddress, isdisabled
FROM openings
