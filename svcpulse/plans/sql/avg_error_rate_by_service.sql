-- Exact mean error rate per service.
with g as (select service_name, count(*)::bigint as n,
                  sum((error_rate * 100)::bigint)::hugeint as s
           from service_metrics group by service_name)
select service_name,
       (((2 * s + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_error_rate
from g order by avg_error_rate desc, service_name
