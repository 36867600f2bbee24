-- Row counts of the fact tables and of the summary a refresh would store.
select 'service_metrics' as table_name, count(*)::bigint as row_count from service_metrics
union all
select 'incidents', count(*)::bigint from incidents
union all
select 'service_health_summary', count(distinct service_name)::bigint from service_metrics
