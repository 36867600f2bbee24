-- Dashboard dataset: the health score per service, worst first.
with m as (
  select service_name, count(*)::bigint as n,
         sum((cpu_usage * 100)::bigint)::hugeint as cpu,
         sum((memory_usage * 100)::bigint)::hugeint as mem,
         sum(response_time_ms::bigint)::hugeint * 100 as rt,
         sum((error_rate * 100)::bigint)::hugeint as err,
         sum(request_count::bigint)::bigint as total_requests
  from service_metrics group by service_name),
r as (
  select service_name, total_requests,
         (2 * cpu + n) // (2 * n) as c, (2 * mem + n) // (2 * n) as me,
         (2 * rt + n) // (2 * n) as t, (2 * err + n) // (2 * n) as e
  from m),
i as (select service_name, count(*)::bigint as k from incidents group by service_name),
x as (
  select r.*, coalesce(i.k, 0) as k,
         200000 - 100 * e - t - 2 * c - 1000 * coalesce(i.k, 0) as x
  from r left join i using (service_name))
select service_name, ((sign(x) * ((abs(x) + 10) // 20))::decimal(18,0) * 0.01)::decimal(10,2) as health_score
from x
order by health_score, service_name
