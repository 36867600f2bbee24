-- Fact service names without an exact registry entry.
with m as (select service_name, count(*)::bigint as mr, min("timestamp") as mf, max("timestamp") as ml
           from service_metrics group by service_name),
i as (select service_name, count(*)::bigint as ir, min("timestamp") as i_f, max("timestamp") as il
      from incidents group by service_name),
b as (select coalesce(m.service_name, i.service_name) as service_name,
             coalesce(mr, 0) as metric_rows, coalesce(ir, 0) as incident_rows,
             least(coalesce(mf, i_f), coalesce(i_f, mf)) as first_seen,
             greatest(coalesce(ml, il), coalesce(il, ml)) as last_seen
      from m full join i on m.service_name = i.service_name)
select * from b where service_name not in (select service_name from services)
