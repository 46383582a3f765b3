with history as (
    select objectid, count(distinct request_id) as deliveries,
           make_timestamp(epoch_us(min(fetched_at))) as first_seen,
           make_timestamp(epoch_us(max(fetched_at))) as last_seen
    from {{feed_versions}} group by all
)
select history.*, firetype, firename, fireyear, areaha
from history join {{feed_fires}} using (objectid)
