-- Raw-zone inventory: event type and date partition from each key.
select object_key, split_part(object_key, '/', 1) as event_type,
       make_date(split_part(object_key, '/', 2)::int, split_part(object_key, '/', 3)::int,
                 split_part(object_key, '/', 4)::int) as partition_date,
       size_bytes, last_modified
from raw_objects order by object_key
