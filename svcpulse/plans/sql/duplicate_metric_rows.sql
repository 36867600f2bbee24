-- Metric rows repeated in every column but id.
select service_name, "timestamp", cpu_usage, memory_usage, response_time_ms, request_count,
       error_rate, count(*)::bigint as copies, min(id) as first_id, max(id) as last_id
from service_metrics
group by all having count(*) >= 2
