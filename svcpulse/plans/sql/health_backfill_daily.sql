-- For every metric event date D, health over all rows with timestamp before D + 1 day.
with d as (select distinct "timestamp"::date as as_of_date from service_metrics),
m as (
  select d.as_of_date, s.service_name, count(*)::bigint as n,
         sum((cpu_usage * 100)::bigint)::hugeint as cpu,
         sum((memory_usage * 100)::bigint)::hugeint as mem,
         sum(response_time_ms::bigint)::hugeint * 100 as rt,
         sum((error_rate * 100)::bigint)::hugeint as err,
         sum(request_count::bigint)::bigint as total_requests
  from d join service_metrics s on s."timestamp" < d.as_of_date + interval 1 day
  group by 1, 2),
i as (
  select d.as_of_date, s.service_name, count(*)::bigint as k
  from d join incidents s on s."timestamp" < d.as_of_date + interval 1 day
  group by 1, 2),
r as (
  select m.as_of_date, m.service_name, total_requests, coalesce(i.k, 0) as k,
         (2 * cpu + n) // (2 * n) as c, (2 * mem + n) // (2 * n) as me,
         (2 * rt + n) // (2 * n) as t, (2 * err + n) // (2 * n) as e
  from m left join i on m.as_of_date = i.as_of_date and m.service_name = i.service_name),
x as (select *, 200000 - 100 * e - t - 2 * c - 1000 * k as x from r)
select as_of_date, service_name,
       (c::decimal(18,0) * 0.01)::decimal(10,2) as avg_cpu_usage,
       (me::decimal(18,0) * 0.01)::decimal(10,2) as avg_memory_usage,
       (t::decimal(18,0) * 0.01)::decimal(10,2) as avg_response_time_ms,
       (e::decimal(18,0) * 0.01)::decimal(10,2) as avg_error_rate,
       total_requests, k::integer as incident_count,
       ((sign(x) * ((abs(x) + 10) // 20))::decimal(18,0) * 0.01)::decimal(10,2) as health_score
from x
