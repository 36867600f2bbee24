-- Exact mean response time per service.
with g as (select service_name, count(*)::bigint as n,
                  sum(response_time_ms::bigint)::hugeint * 100 as s
           from service_metrics group by service_name)
select service_name,
       (((2 * s + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_response_time_ms
from g order by service_name
