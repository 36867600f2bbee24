-- Per service and severity: incident count and exact mean duration.
with g as (
  select service_name, severity, count(*)::bigint as n,
         sum(duration_minutes::bigint)::hugeint * 100 as d
  from incidents group by service_name, severity)
select service_name, severity, n as incident_count,
       (((2 * d + n) // (2 * n))::decimal(18,0) * 0.01)::decimal(12,2) as avg_duration_minutes
from g
order by incident_count desc, service_name, severity
