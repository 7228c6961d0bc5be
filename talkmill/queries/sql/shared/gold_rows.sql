SELECT
    m.*,
    u.id AS userid,
    u.azureactivedirectoryobjectid AS userentraid,
    u.fullname AS userfullname,
    u.internalemailaddress AS useremailaddress,
    CASE role WHEN 0 THEN agent_name WHEN 1 THEN u.fullname END AS "from",
    CASE role WHEN 0 THEN '🤖' WHEN 1 THEN '👤' ELSE '' END AS from_icon
FROM message_rows m LEFT JOIN systemuser u ON m.directory_id = u.azureactivedirectoryobjectid
