-- Processed-zone inventory: dataset, date partition and stamp from each key.
select object_key, split_part(object_key, '/', 1) as dataset,
       make_date(split_part(object_key, '/', 2)::int, split_part(object_key, '/', 3)::int,
                 split_part(object_key, '/', 4)::int) as partition_date,
       strptime(left(split_part(object_key, '/', 5), 16), '%Y%m%dT%H%M%SZ') as stamp,
       size_bytes, last_modified
from summary_snapshots order by object_key
