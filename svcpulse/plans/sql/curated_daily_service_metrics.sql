-- Per service and UTC event date: samples, exact means, request total, incidents.
with m as (
  select service_name, "timestamp"::date as day, count(*)::bigint as n,
         sum((cpu_usage * 100)::bigint)::hugeint as cpu,
         sum((memory_usage * 100)::bigint)::hugeint as mem,
         sum(response_time_ms::bigint)::hugeint * 100 as rt,
         sum((error_rate * 100)::bigint)::hugeint as err,
         sum(request_count::bigint)::bigint as req
  from service_metrics group by 1, 2),
i as (select service_name, "timestamp"::date as day, count(*)::bigint as k
      from incidents group by 1, 2)
select coalesce(m.service_name, i.service_name) as service_name, coalesce(m.day, i.day) as day,
       coalesce(n, 0)::bigint as samples,
       (((2 * cpu + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_cpu_usage,
       (((2 * mem + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_memory_usage,
       (((2 * rt + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_response_time_ms,
       (((2 * err + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_error_rate,
       coalesce(req, 0)::bigint as total_requests, coalesce(k, 0)::bigint as incident_count
from m full join i on m.service_name = i.service_name and m.day = i.day
