-- Per-service metric summary: exact means in hundredths, request total and sample count.
with m as (
  select service_name, count(*)::bigint as n,
         sum((cpu_usage * 100)::bigint)::hugeint as cpu,
         sum((memory_usage * 100)::bigint)::hugeint as mem,
         sum(response_time_ms::bigint)::hugeint * 100 as rt,
         sum((error_rate * 100)::bigint)::hugeint as err,
         sum(request_count::bigint)::bigint as total_requests
  from service_metrics group by service_name)
select service_name,
       (((2 * cpu + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_cpu_usage,
       (((2 * mem + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_memory_usage,
       (((2 * rt + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_response_time_ms,
       (((2 * err + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_error_rate,
       total_requests, n as metric_count
from m
order by avg_error_rate desc, service_name
