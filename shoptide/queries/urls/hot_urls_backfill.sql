-- One batch gives what the stream gives.
SELECT * FROM {{hot_urls_job}}
