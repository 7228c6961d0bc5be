SELECT id, message_index, directory_id AS from_aadObjectId, userid, userentraid, userfullname, useremailaddress
FROM gold_rows
WHERE change = 'stored'
