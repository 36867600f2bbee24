-- Stored incidents per service and severity.
select service_name, severity, count(*)::bigint as "count"
from incidents group by service_name, severity order by service_name, severity
