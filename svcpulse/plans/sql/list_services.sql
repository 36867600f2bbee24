-- The whole registry ordered by name.
select id, service_name, team, environment, criticality, created_at
from services order by service_name
