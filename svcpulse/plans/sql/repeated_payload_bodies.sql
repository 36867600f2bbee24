-- Bodies carried by two or more lines of one request log, compared as exact text.
with logs as (
  select 'metric' as kind, line_id, received_at, body from metric_payloads
  union all
  select 'incident', line_id, received_at, body from incident_payloads)
select kind, body, count(*)::bigint as lines, min(line_id) as first_line_id,
       max(line_id) as last_line_id, min(received_at) as first_received_at,
       max(received_at) as last_received_at
from logs where body is not null
group by kind, body having count(*) >= 2
