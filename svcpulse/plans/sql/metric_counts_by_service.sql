-- Stored metric samples per service.
select service_name, count(*)::bigint as "count"
from service_metrics group by service_name order by service_name
