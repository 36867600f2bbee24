-- Registered services that never reported a metric sample.
select s.id, s.service_name, s.team, s.environment, s.criticality, s.created_at,
       (select count(*) from incidents i where i.service_name = s.service_name)::bigint as incident_count
from services s
where s.service_name not in (select service_name from service_metrics)
