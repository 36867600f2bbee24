-- Incident rows repeated in every column but id.
select service_name, "timestamp", severity, incident_type, duration_minutes, resolved,
       count(*)::bigint as copies, min(id) as first_id, max(id) as last_id
from incidents
group by all having count(*) >= 2
