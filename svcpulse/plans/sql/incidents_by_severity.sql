-- Incidents per severity label.
select severity, count(*)::bigint as incident_count
from incidents group by severity order by incident_count desc, severity
