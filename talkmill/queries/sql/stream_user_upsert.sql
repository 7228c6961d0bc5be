SELECT
    id, azureactivedirectoryobjectid, fullname, internalemailaddress, parentsystemuserid, isdisabled,
    timezone('UTC', modifiedon) AS modifiedon, versionnumber
FROM ranked_users
QUALIFY recency = max(recency) OVER (PARTITION BY id)
