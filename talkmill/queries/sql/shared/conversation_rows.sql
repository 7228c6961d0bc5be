SELECT * FROM transcript_rows WHERE change = 'stored' QUALIFY recency = max(recency) OVER (PARTITION BY id)
