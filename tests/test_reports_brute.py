"""Jobs without reference SQL, against plain-Python versions over the sf0.01 tables."""

import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import brute_rules as B
from jobs import job
from svcpulse.sources.tables import read_table


def _rows(spark, root, name):
    return read_table(spark, root, name).collect()


def test_rejects_by_day_and_sender(spark, sf001):
    by_day, by_sender = Counter(), defaultdict(lambda: [0, 0, None, None])
    for kind, table, rules in [("service", "service_payloads", B.SERVICE),
                               ("metric", "metric_payloads", B.METRIC),
                               ("incident", "incident_payloads", B.INCIDENT)]:
        for r in _rows(spark, sf001, table):
            ok = B.check(r["body"], rules) is not None
            by_day[(kind, r["received_at"].date(), ok)] += 1
            g = by_sender[(kind, r["sender"])]
            g[0] += 1
            g[1] += not ok
            g[2] = min(g[2] or r["received_at"], r["received_at"])
            g[3] = max(g[3] or r["received_at"], r["received_at"])
    got = {(r["kind"], r["day"]): (r["lines"], r["accepted"], r["rejected"])
           for r in job("payload_rejects_by_day")(spark, sf001).collect()}
    days = {(k, d) for k, d, _ in by_day}
    assert got == {(k, d): (by_day[(k, d, True)] + by_day[(k, d, False)], by_day[(k, d, True)],
                            by_day[(k, d, False)]) for k, d in days}
    got = {(r["kind"], r["sender"]): [r["lines"], r["rejected"], r["first_received_at"],
                                      r["last_received_at"]]
           for r in job("payload_rejects_by_sender")(spark, sf001).collect()}
    assert got == dict(by_sender)


def test_late_arrivals(spark, sf001):
    per = defaultdict(list)
    for r in _rows(spark, sf001, "metric_payloads"):
        v = B.check(r["body"], B.METRIC)
        if v is not None:
            per[r["received_at"].date()].append(r["received_at"] - v[1])
    exp = {d: (len(lags), sum(lag > timedelta(hours=1) for lag in lags),
               max(lags) // timedelta(seconds=1)) for d, lags in per.items()}
    got = {r["day"]: (r["accepted"], r["late"], r["max_lag_seconds"])
           for r in job("late_metric_arrivals")(spark, sf001).collect()}
    assert got == exp


def test_near_duplicate_names(spark, sf001):
    reg = {r["service_name"] for r in _rows(spark, sf001, "services")}
    m = Counter(r["service_name"] for r in _rows(spark, sf001, "service_metrics"))
    i = Counter(r["service_name"] for r in _rows(spark, sf001, "incidents"))
    groups = defaultdict(set)
    for n in reg | set(m) | set(i):
        groups[unicodedata.normalize("NFC", n).strip().casefold()].add(n)
    exp = {k: (sorted(v), sum(n in reg for n in v), sum(m[n] for n in v), sum(i[n] for n in v))
           for k, v in groups.items() if len(v) >= 2}
    got = {r["normal_name"]: (r["names"], r["registered"], r["metric_rows"], r["incident_rows"])
           for r in job("near_duplicate_service_names")(spark, sf001).collect()}
    assert got == exp


def test_raw_zone_reconcile(spark, sf001):
    from test_zones import _readable_envelope
    table = Counter()
    for r in _rows(spark, sf001, "service_metrics"):
        table[("metrics", r["service_name"])] += 1
    for r in _rows(spark, sf001, "incidents"):
        table[("incidents", r["service_name"])] += 1
    archived = Counter()
    for r in _rows(spark, sf001, "raw_objects"):
        env = _readable_envelope(r["object_key"], r["body"])
        if env and env["event_type"] in ("metrics", "incidents") and isinstance(
                env["payload"].get("service_name"), str):
            archived[(env["event_type"], env["payload"]["service_name"])] += 1
    exp = {k: (table[k], archived[k], table[k] - archived[k]) for k in set(table) | set(archived)}
    got = {(r["event_type"], r["service_name"]): (r["table_rows"], r["archived_objects"],
                                                   r["difference"])
           for r in job("raw_zone_reconcile")(spark, sf001).collect()}
    assert got == exp


def test_score_history_and_published_vs_current(spark, sf001):
    recs = job("snapshot_records")(spark, sf001).collect()
    per = {}
    for r in sorted(recs, key=lambda r: (r["object_key"], -r["position"])):
        per[(r["service_name"], r["calculated_at"])] = r["health_score"]
    exp, last = {}, {}
    for (name, at), score in sorted(per.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        prev = last.get(name)
        exp[(name, at)] = (score, prev, None if prev is None else score - prev)
        last[name] = score
    got = {(r["service_name"], r["calculated_at"]): (r["health_score"], r["previous_score"],
                                                      r["change"])
           for r in job("score_history_by_service")(spark, sf001).collect()}
    assert got == exp
    pub = {r["service_name"]: r for r in job("latest_published_health")(spark, sf001).collect()}
    cur = {r["service_name"]: r for r in job("service_health")(spark, sf001).collect()}
    got = {r["service_name"]: tuple(r)[1:]
           for r in job("published_vs_current_health")(spark, sf001).collect()}
    exp = {}
    for n in set(pub) | set(cur):
        p, c = pub.get(n), cur.get(n)
        ps, cs = p and p["health_score"], c and c["health_score"]
        exp[n] = (ps, cs, p and p["incident_count"], c and c["incident_count"],
                  None if ps is None or cs is None else cs - ps)
    assert got == exp


def test_health_report_is_stamped_health(spark, sf001):
    rep = job("health_report")(spark, sf001).collect()
    h = job("service_health")(spark, sf001).collect()
    assert [(r["service_name"], r["avg_error_rate"], r["incident_count"], r["health_score"])
            for r in rep] == [(r["service_name"], r["avg_error_rate"], r["incident_count"],
                               r["health_score"]) for r in h]
    assert len({r["calculated_at"] for r in rep}) == 1


def test_repeated_bodies_same_with_shuffle_join(spark, sf001):
    from pyspark.sql import functions as F

    from svcpulse.operators import quality

    logs = (read_table(spark, sf001, "metric_payloads").withColumn("kind", F.lit("metric"))
            .unionByName(read_table(spark, sf001, "incident_payloads")
                         .withColumn("kind", F.lit("incident"))))
    broadcast = sorted(map(tuple, quality.repeated_bodies(logs).collect()))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        shuffled = sorted(map(tuple, quality.repeated_bodies(logs).collect()))
    finally:
        spark.conf.set(threshold, before)
    assert broadcast == shuffled and broadcast
