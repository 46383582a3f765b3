select * from {{feed_versions}}
qualify row_number() over (
    partition by objectid order by fetched_at desc, request_id desc, position desc) = 1
