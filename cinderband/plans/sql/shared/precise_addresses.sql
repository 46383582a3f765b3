select * from {{ingest_addresses}} where geocoded_level = 7
