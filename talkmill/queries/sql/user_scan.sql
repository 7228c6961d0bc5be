SELECT id AS userid, azureactivedirectoryobjectid AS userentraid, fullname AS userfullname, internalemailaddress AS useremailaddress
FROM systemuser
WHERE azureactivedirectoryobjectid IS NOT NULL
