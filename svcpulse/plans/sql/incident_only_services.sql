-- Services with incidents and no metric rows.
select service_name, count(*)::bigint as incident_count,
       count(*) filter (where not resolved)::bigint as unresolved_count,
       min("timestamp") as first_incident_at, max("timestamp") as last_incident_at
from incidents
where service_name not in (select service_name from service_metrics)
group by service_name
