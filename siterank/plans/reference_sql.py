"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states what a query returns, step by step and row by row,
over the raw tables registered as views under their own names. Tests run
these statements in DuckDB and compare their rows with the Spark queries;
the SQL follows the definitions directly rather than the Spark plans (for
instance, dwell and sessions come from a window over every hit instead of
over distinct seconds).
"""

from __future__ import annotations

# One IPv4 octet (0-255, at most three digits), as in siterank.functions.net.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[0-9]?[0-9])"
_IPV4 = f"{_OCTET}(?:\\.{_OCTET}){{3}}"
_IPV4_PORT = f"{_IPV4}(?::[0-9]+)?"

_GATEWAY_TIME = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\\.[0-9]+)?"
)

_SUFFIX_KEYS = """
rules AS (
  SELECT lower(trim(rule)) AS r FROM suffixes
  WHERE trim(rule) <> '' AND NOT starts_with(trim(rule), '//')
),
suffix_keys AS (
  SELECT CASE WHEN starts_with(r, '!') THEN substr(r, 2)
              WHEN starts_with(r, '*.') THEN substr(r, 3) ELSE r END AS key,
         bool_or(NOT starts_with(r, '!') AND NOT starts_with(r, '*.')) AS plain,
         bool_or(starts_with(r, '*.')) AS wild,
         bool_or(starts_with(r, '!')) AS exc
  FROM rules GROUP BY 1
)"""


def _suffix_depth(source: str, key: str, name: str, out: str) -> str:
    """CTE ``out`` (key, dep): public-suffix label count of ``name`` per ``key``."""
    return f"""
{out}_cand AS (
  SELECT {key} AS k, n, d,
         array_to_string(labels[n - d + 1:], '.') AS c
  FROM (SELECT {key}, labels, len(labels) AS n, unnest(range(1, len(labels) + 1)) AS d
        FROM (SELECT {key}, string_split({name}, '.') AS labels FROM {source}
              WHERE {name} IS NOT NULL))
),
{out} AS (
  SELECT k AS {key},
         coalesce(max(CASE WHEN s.exc THEN d - 1 END),
                  greatest(coalesce(max(CASE WHEN s.plain THEN d END), 0),
                           coalesce(max(CASE WHEN s.wild AND n >= d + 1 THEN d + 1 END), 0))) AS dep
  FROM {out}_cand LEFT JOIN suffix_keys s ON s.key = c
  GROUP BY k
)"""


# Gateway rows to hits ---------------------------------------------------------

_NORMALIZED = f"""
normalized AS (
  SELECT CASE WHEN regexp_full_match(start_time, '{_GATEWAY_TIME}')
              THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         user_ip AS ip, user_ip AS visitor_id, dst_ip, host
  FROM gateway_log
)"""

_HOST_SITES = f"""
host_names AS (
  SELECT DISTINCT host, lower(host) AS h,
         CASE WHEN regexp_full_match(lower(host), '{_IPV4_PORT}') THEN NULL
              ELSE regexp_replace(lower(host), ':[0-9]+$', '') END AS name
  FROM gateway_log WHERE host IS NOT NULL
),
{_suffix_depth('host_names', 'host', 'name', 'host_depth')},
host_sites AS (
  SELECT n.host,
         CASE WHEN n.name IS NULL THEN n.h
              WHEN coalesce(d.dep, 0) > 0 AND len(string_split(n.name, '.')) > d.dep
                THEN array_to_string(string_split(n.name, '.')[len(string_split(n.name, '.')) - d.dep:], '.')
              ELSE n.name END AS domain
  FROM host_names n LEFT JOIN host_depth d USING (host)
)"""

GATEWAY_HITS_CTES = f"""
{_SUFFIX_KEYS},
{_NORMALIZED},
{_HOST_SITES},
deduped AS (
  SELECT DISTINCT ts, ip, dst_ip, host FROM normalized
  WHERE ts IS NOT NULL AND ip IS NOT NULL AND visitor_id IS NOT NULL AND host IS NOT NULL
),
hits AS (
  SELECT d.ts, CAST(d.ts AS DATE) AS day, d.ip, d.ip AS visitor_id, d.dst_ip, d.host, s.domain
  FROM deduped d JOIN host_sites s USING (host)
),
gaps AS (
  SELECT day, domain, ip, ts,
         epoch_us(ts) // 1000000
           - lag(epoch_us(ts) // 1000000) OVER (PARTITION BY day, domain, ip ORDER BY ts) AS gap
  FROM hits
),
scores AS (
  SELECT day, domain,
         CAST(count(DISTINCT ip) AS BIGINT) AS visitors,
         CAST(count(*) AS BIGINT) AS page_views,
         CAST(count_if(gap IS NULL OR gap > 1800) AS BIGINT) AS sessions,
         CAST(sum(coalesce(gap, 25)) AS BIGINT) AS dwell_seconds
  FROM gaps GROUP BY day, domain
),
scored AS (
  SELECT *, (visitors + sessions) / 2.0 * dwell_seconds AS score FROM scores
),
ranked AS (
  SELECT day, domain, md5(domain) AS site_id, 2 AS log_type_id,
         visitors, page_views, sessions, dwell_seconds, score,
         CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, domain) AS INTEGER) AS rank
  FROM scored
  WHERE sessions > 0 AND dwell_seconds > 0 AND page_views > 0 AND visitors > 0 AND score > 0
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


NORMALIZE_GATEWAY_SQL = _with(
    _NORMALIZED,
    "SELECT ts, CAST(ts AS DATE) AS day, ip, visitor_id, dst_ip, host FROM normalized",
)

CLEAN_GATEWAY_SQL = _with(
    _NORMALIZED,
    """SELECT ts, CAST(ts AS DATE) AS day, ip, visitor_id, dst_ip, host FROM normalized
       WHERE ts IS NOT NULL AND ip IS NOT NULL AND visitor_id IS NOT NULL AND host IS NOT NULL""",
)

DEDUPE_GATEWAY_SQL = _with(
    _NORMALIZED,
    """SELECT DISTINCT ts, CAST(ts AS DATE) AS day, ip, visitor_id, dst_ip, host FROM normalized
       WHERE ts IS NOT NULL AND ip IS NOT NULL AND visitor_id IS NOT NULL AND host IS NOT NULL""",
)

REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
      WHEN NOT coalesce(regexp_full_match(start_time, '{_GATEWAY_TIME}'), false)
        OR try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
      WHEN user_ip IS NULL THEN 'no_ip'
      WHEN host IS NULL THEN 'no_host' END AS reason
  FROM gateway_log) WHERE reason IS NOT NULL
"""

ATTACH_SITES_SQL = _with(f"{_SUFFIX_KEYS},\n{_HOST_SITES}", "SELECT host, domain FROM host_sites")

GATEWAY_HITS_SQL = _with(GATEWAY_HITS_CTES, "SELECT ts, day, ip, visitor_id, dst_ip, host, domain FROM hits")

DROP_BLOCKLISTED_SQL = _with(
    GATEWAY_HITS_CTES,
    """SELECT ts, day, ip, visitor_id, dst_ip, host, domain FROM hits
       WHERE ip IS NULL OR ip NOT IN (SELECT fraud_ip FROM blocklist WHERE fraud_ip IS NOT NULL)""",
)

TAG_SITES_SQL = _with(
    GATEWAY_HITS_CTES,
    "SELECT DISTINCT domain, md5(domain) AS site_id, 2 AS log_type_id FROM hits",
)

HIT_DWELL_SQL = _with(
    GATEWAY_HITS_CTES,
    "SELECT day, domain, ip, ts, CAST(coalesce(gap, 25) AS BIGINT) AS dwell FROM gaps",
)

SESSIONIZE_SQL = _with(
    GATEWAY_HITS_CTES,
    """SELECT day, domain, ip, ts,
         CAST(sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY day, domain, ip ORDER BY ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session
       FROM (SELECT day, domain, ip, ts,
                    epoch_us(ts) // 1000000 - lag(epoch_us(ts) // 1000000)
                      OVER (PARTITION BY day, domain, ip ORDER BY ts) AS gap
             FROM (SELECT DISTINCT day, domain, ip, ts FROM hits))""",
)

VISITOR_SESSIONS_SQL = _with(
    GATEWAY_HITS_CTES,
    """SELECT day, domain, ip, CAST(count_if(gap IS NULL OR gap > 1800) AS BIGINT) AS sessions
       FROM gaps GROUP BY day, domain, ip""",
)

UNIQUE_VISITORS_SQL = _with(GATEWAY_HITS_CTES, "SELECT day, domain, visitors FROM scores")
PAGE_VIEWS_SQL = _with(GATEWAY_HITS_CTES, "SELECT day, domain, page_views FROM scores")
SITE_SESSIONS_SQL = _with(GATEWAY_HITS_CTES, "SELECT day, domain, sessions FROM scores")
SITE_DWELL_SQL = _with(GATEWAY_HITS_CTES, "SELECT day, domain, dwell_seconds FROM scores")
MEAN_SESSION_DURATION_SQL = _with(
    GATEWAY_HITS_CTES,
    "SELECT day, domain, CAST(dwell_seconds AS DOUBLE) / sessions AS seconds FROM scores",
)
DAILY_SCORE_SQL = _with(
    GATEWAY_HITS_CTES,
    "SELECT day, domain, visitors, page_views, sessions, dwell_seconds, score FROM scored",
)
DAILY_RANK_SQL = _with(GATEWAY_HITS_CTES, "SELECT * FROM ranked")
SITE_DIRECTORY_SQL = _with(GATEWAY_HITS_CTES, "SELECT DISTINCT site_id, domain FROM ranked")

BLOCKLIST_IMPACT_SQL = _with(
    GATEWAY_HITS_CTES,
    """SELECT day, domain,
         CAST(count(*) AS BIGINT) AS hits,
         CAST(count_if(blocked) AS BIGINT) AS blocked_hits,
         CAST(count(DISTINCT ip) AS BIGINT) AS visitors,
         CAST(count(DISTINCT CASE WHEN blocked THEN ip END) AS BIGINT) AS blocked_visitors
       FROM (SELECT *, ip IN (SELECT fraud_ip FROM blocklist WHERE fraud_ip IS NOT NULL) AS blocked
             FROM hits)
       GROUP BY day, domain""",
)

_GATEWAY_JOB_CTES = GATEWAY_HITS_CTES.replace(
    "FROM deduped d JOIN host_sites s USING (host)",
    "FROM deduped d JOIN host_sites s USING (host)\n"
    "  WHERE d.ip NOT IN (SELECT fraud_ip FROM blocklist WHERE fraud_ip IS NOT NULL)",
)

GATEWAY_JOB_SQL = _with(_GATEWAY_JOB_CTES, "SELECT * FROM ranked")
TOP_SITES_DAILY_SQL = _with(_GATEWAY_JOB_CTES, "SELECT * FROM ranked WHERE rank <= 10")

# Lookups --------------------------------------------------------------------

LOAD_DIMENSION_SQL = """
SELECT dimension, name, arg_max(id, line_no) AS id
FROM (SELECT dimension, line_no, lower(regexp_replace(name, '^[ \\t]+|[ \\t]+$', '', 'g')) AS name, id
      FROM dim_labels)
WHERE name <> '' AND id IS NOT NULL
GROUP BY dimension, name
"""

LOAD_IP_DOMAINS_SQL = """
SELECT ip, arg_max(domain, line_no) AS domain
FROM (SELECT line_no,
             lower(regexp_replace(ip, '^[ \\t]+|[ \\t]+$', '', 'g')) AS ip,
             lower(regexp_replace(domain, '^[ \\t]+|[ \\t]+$', '', 'g')) AS domain
      FROM ip_domains)
WHERE ip <> '' AND domain <> ''
GROUP BY ip
"""

GEOLOCATE_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_ip FROM gateway_log
),
n AS (
  SELECT user_ip,
         CASE WHEN regexp_full_match(regexp_replace(user_ip, '^[ \\t]+|[ \\t]+$', '', 'g'), '{_IPV4}')
              THEN list_reduce(
                     list_transform(string_split(regexp_replace(user_ip, '^[ \\t]+|[ \\t]+$', '', 'g'), '.'),
                                    lambda x: CAST(x AS BIGINT)),
                     lambda acc, x: acc * 256 + x) END AS num
  FROM a
)
SELECT n.user_ip,
       coalesce(lower(g.country), '') AS country,
       CASE WHEN g.country IS NULL THEN '' ELSE coalesce(lower(g.province), '') END AS province,
       CASE WHEN g.country IS NULL THEN '' ELSE coalesce(lower(g.city), '') END AS city
FROM n LEFT JOIN geo_ranges g ON n.num BETWEEN g.ip_from AND g.ip_to
"""

CLASSIFY_CLIENTS_SQL = """
WITH agents AS (SELECT DISTINCT user_agent FROM gateway_log),
b AS (
  SELECT a.user_agent, arg_min(r.label, r.priority) AS browser
  FROM agents a JOIN client_rules r
    ON r.kind = 'browser' AND regexp_matches(a.user_agent, r.pattern)
  GROUP BY a.user_agent
),
o AS (
  SELECT a.user_agent, arg_min(r.label, r.priority) AS os
  FROM agents a JOIN client_rules r
    ON r.kind = 'os' AND regexp_matches(a.user_agent, r.pattern)
  GROUP BY a.user_agent
)
SELECT a.user_agent, coalesce(b.browser, 'unknown') AS browser,
       CASE WHEN b.browser = 'bot' THEN 'unknown' ELSE coalesce(o.os, 'unknown') END AS os
FROM agents a LEFT JOIN b ON a.user_agent IS NOT DISTINCT FROM b.user_agent
              LEFT JOIN o ON a.user_agent IS NOT DISTINCT FROM o.user_agent
"""

# Stored history and the period ranking -----------------------------------------

_HISTORY_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END"
)

SCAN_RANK_HISTORY_SQL = f"SELECT *, {_HISTORY_DAY} AS day FROM rank_history"

VALID_METRICS_SQL = """
SELECT * FROM rank_history
WHERE daily_session_count > 0 AND daily_session_duration > 0 AND daily_visit_count > 0
  AND daily_visitor_count > 0 AND rank_score > 0
"""

REJECTED_SCORES_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN NOT coalesce(daily_session_count > 0, false) THEN 'daily_session_count'
      WHEN NOT coalesce(daily_session_duration > 0, false) THEN 'daily_session_duration'
      WHEN NOT coalesce(daily_visit_count > 0, false) THEN 'daily_visit_count'
      WHEN NOT coalesce(daily_visitor_count > 0, false) THEN 'daily_visitor_count'
      WHEN NOT coalesce(rank_score > 0, false) THEN 'rank_score' END AS reason
  FROM rank_history) WHERE reason IS NOT NULL
"""

HISTORY_DAYS_SQL = f"SELECT DISTINCT {_HISTORY_DAY} AS day FROM rank_history WHERE {_HISTORY_DAY} IS NOT NULL ORDER BY day"

HISTORY_WINDOW_SQL = f"""
WITH h AS (SELECT *, {_HISTORY_DAY} AS day FROM rank_history)
SELECT * FROM h WHERE day > (SELECT max(day) FROM h) - INTERVAL 30 DAY AND day <= (SELECT max(day) FROM h)
"""

_PERIOD = """
scores AS (
  SELECT target_site_id AS site_id,
         sum(rank_score) - avg(rank_score) * (count(rank_score) - 30) + count(rank_score) / 30 * 0.1
           AS period_score
  FROM {source} GROUP BY target_site_id
)"""

PERIOD_SCORE_SQL = "WITH " + _PERIOD.format(source="rank_history").strip() + "\nSELECT * FROM scores"

_RANKED = """
SELECT site_id, period_score,
       CAST(row_number() OVER (ORDER BY period_score DESC NULLS LAST, site_id) AS INTEGER) AS rank
FROM scores"""

PERIOD_RANK_SQL = "WITH " + _PERIOD.format(source="rank_history").strip() + _RANKED
PERIOD_JOB_SQL = PERIOD_RANK_SQL

PERIOD_JOB_RECENT_SQL = (
    f"WITH h AS (SELECT *, {_HISTORY_DAY} AS day FROM rank_history),\n"
    "w AS (SELECT * FROM h WHERE day > (SELECT max(day) FROM h) - INTERVAL 30 DAY),\n"
    + _PERIOD.format(source="w").strip()
    + _RANKED
)

# Added traffic and history views ----------------------------------------------

HOURLY_TRAFFIC_SQL = _with(
    GATEWAY_HITS_CTES,
    """SELECT day, CAST(hour(ts) AS INTEGER) AS hour, domain,
              CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT ip) AS BIGINT) AS visitors
       FROM hits GROUP BY day, hour(ts), domain""",
)

SESSION_LENGTHS_SQL = _with(
    GATEWAY_HITS_CTES,
    """SELECT day, domain,
              CASE WHEN len = 0 THEN '0s' WHEN len <= 60 THEN '1-60s' WHEN len <= 300 THEN '61-300s'
                   WHEN len <= 900 THEN '301-900s' WHEN len <= 1800 THEN '901-1800s'
                   WHEN len <= 3600 THEN '1801-3600s' ELSE '>3600s' END AS bucket,
              CAST(count(*) AS BIGINT) AS sessions
       FROM (SELECT day, domain, ip, session,
                    max(epoch_us(ts) // 1000000) - min(epoch_us(ts) // 1000000) AS len
             FROM (SELECT day, domain, ip, ts,
                          sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
                            OVER (PARTITION BY day, domain, ip ORDER BY ts) AS session
                   FROM gaps)
             GROUP BY day, domain, ip, session)
       GROUP BY ALL""",
)

RANK_MOVERS_SQL = f"""
WITH h AS (
  SELECT target_site_id, log_type_id, {_HISTORY_DAY} AS day, min(rank_num) AS rank_num
  FROM rank_history WHERE {_HISTORY_DAY} IS NOT NULL
  GROUP BY target_site_id, log_type_id, day
)
SELECT target_site_id, log_type_id, day, rank_num,
       lag(day) OVER w AS previous_day,
       lag(rank_num) OVER w - rank_num AS change
FROM h WINDOW w AS (PARTITION BY target_site_id, log_type_id ORDER BY day)
"""

RANK_HISTORY_MERGE_SQL = _with(
    _GATEWAY_JOB_CTES + """,
new_rows AS (
  SELECT site_id AS target_site_id, CAST(2 AS BIGINT) AS log_type_id, CAST(rank AS BIGINT) AS rank_num,
         visitors AS daily_visitor_count, page_views AS daily_visit_count,
         sessions AS daily_session_count, dwell_seconds AS daily_session_duration,
         score AS rank_score, strftime(day, '%Y%m%d') AS date
  FROM ranked
)""",
    """SELECT * FROM rank_history h
       WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.target_site_id = h.target_site_id
                         AND n.log_type_id = h.log_type_id AND n.date = h.date)
       UNION ALL SELECT * FROM new_rows""",
)

SITE_RETENTION_SQL = _with(
    GATEWAY_HITS_CTES,
    """SELECT day, domain, CAST(count(*) AS BIGINT) AS visitors,
              CAST(count_if(back) AS BIGINT) AS returning_visitors,
              count_if(back) / count(*) AS returning_share
       FROM (SELECT v.day, v.domain,
                    EXISTS (SELECT 1 FROM (SELECT DISTINCT domain, ip, day FROM hits) p
                            WHERE p.domain = v.domain AND p.ip = v.ip
                              AND p.day < v.day AND p.day >= v.day - INTERVAL 7 DAY) AS back
             FROM (SELECT DISTINCT domain, ip, day FROM hits) v)
       GROUP BY day, domain""",
)

SIMILAR_SITES_SQL = _with(
    _GATEWAY_JOB_CTES,
    """, audience AS (SELECT DISTINCT domain, ip FROM hits),
       sizes AS (SELECT domain, count(*) AS n FROM audience GROUP BY domain),
       pairs AS (
         SELECT a.domain, b.domain AS similar_domain, count(*) AS shared
         FROM audience a JOIN audience b ON a.ip = b.ip AND a.domain <> b.domain GROUP BY ALL),
       compared AS (
         SELECT p.*, shared / (s.n + o.n - shared) AS similarity
         FROM pairs p JOIN sizes s ON s.domain = p.domain JOIN sizes o ON o.domain = similar_domain)
       SELECT domain, similar_domain, shared, similarity,
              row_number() OVER (PARTITION BY domain
                                 ORDER BY similarity DESC, shared DESC, similar_domain) AS rank
       FROM compared QUALIFY rank <= 10""",
)

REPAIR_RANK_HISTORY_SQL = f"""
WITH single AS (SELECT DISTINCT * EXCLUDE (rank_num) FROM rank_history),
usable AS (
  SELECT * FROM single
  WHERE {_HISTORY_DAY} IS NOT NULL AND daily_visitor_count > 0 AND daily_visit_count > 0
    AND daily_session_count > 0 AND daily_session_duration > 0
    AND rank_score > 0 AND isfinite(rank_score)),
alone AS (
  SELECT * FROM usable QUALIFY count(*) OVER (PARTITION BY target_site_id, log_type_id, date) = 1)
SELECT *, row_number() OVER (PARTITION BY date, log_type_id
                             ORDER BY rank_score DESC, target_site_id) AS rank_num
FROM alone
"""

WEEKLY_REACH_SQL = _with(
    _GATEWAY_JOB_CTES,
    """, days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
                 FROM hits),
       windows AS (SELECT d.day, h.domain, h.ip FROM days d
                   JOIN (SELECT DISTINCT day, domain, ip FROM hits) h
                     ON h.day <= d.day AND h.day > d.day - INTERVAL 7 DAY),
       everyone AS (SELECT day, count(DISTINCT ip) AS n FROM windows GROUP BY day)
       SELECT day, domain, count(DISTINCT ip) AS visitors, count(DISTINCT ip) / any_value(n) AS reach
       FROM windows JOIN everyone USING (day) GROUP BY day, domain""",
)

SITE_FLOWS_SQL = _with(
    _GATEWAY_JOB_CTES,
    """, steps AS (
         SELECT ip, domain, lead(domain) OVER w AS next_domain,
                epoch_us(lead(ts) OVER w) // 1000000 - epoch_us(ts) // 1000000 AS apart
         FROM hits WINDOW w AS (PARTITION BY day, ip ORDER BY ts, domain))
       SELECT domain, next_domain, count(*) AS moves, count(DISTINCT ip) AS visitors,
              count(*) / sum(count(*)) OVER (PARTITION BY domain) AS share
       FROM steps WHERE domain <> next_domain AND apart <= 1800 GROUP BY domain, next_domain""",
)

VISITOR_IMPACT_SQL = _with(
    _GATEWAY_JOB_CTES,
    """, visits AS (
         SELECT day, domain, ip, count_if(gap IS NULL OR gap > 1800) AS s, sum(coalesce(gap, 25)) AS d
         FROM gaps GROUP BY ALL),
       without AS (
         SELECT r.day, r.domain, r.score, r.rank, v.ip,
                (visitors - 1 + sessions - s) / 2.0 * (dwell_seconds - d) AS score_without
         FROM ranked r JOIN visits v USING (day, domain)
         QUALIFY row_number() OVER (PARTITION BY r.day, r.domain ORDER BY score_without, v.ip) = 1)
       SELECT day, domain, score, rank, ip AS top_ip, score_without,
              CASE WHEN score_without > 0 THEN 1 + (
                SELECT count(*) FROM ranked o WHERE o.day = w.day AND o.domain <> w.domain
                  AND (o.score > w.score_without OR o.score = w.score_without AND o.domain < w.domain)) END
                AS rank_without
       FROM without w""",
)
