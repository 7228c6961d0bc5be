SELECT
    *,
    azureactivedirectoryobjectid AS directory_id,
    row_number() OVER (
        ORDER BY versionnumber NULLS FIRST, _ingested_at, id, azureactivedirectoryobjectid NULLS FIRST,
            fullname NULLS FIRST, internalemailaddress NULLS FIRST, parentsystemuserid NULLS FIRST,
            isdisabled NULLS FIRST, modifiedon NULLS FIRST, _source_file
    ) AS recency
FROM systemuser
