-- The platform's data checks: fact, summary and zone object counts.
select 'service_metrics_rows' as "check", (select count(*) from service_metrics)::bigint as value
union all select 'incidents_rows', (select count(*) from incidents)::bigint
union all select 'service_health_rows', (select count(distinct service_name) from service_metrics)::bigint
union all select 'raw_metrics_objects', (select count(*) from raw_objects where starts_with(object_key, 'metrics/'))::bigint
union all select 'raw_incidents_objects', (select count(*) from raw_objects where starts_with(object_key, 'incidents/'))::bigint
union all select 'processed_objects', (select count(*) from summary_snapshots)::bigint
union all select 'distinct_services', (select count(distinct service_name) from service_metrics)::bigint
