"""A plain-Python restatement of the beacon pipeline, for small tables.

It reads every row into memory and follows the rules one line at a time, so
it is only used to check the Spark queries on the small and odd tables.
"""

from __future__ import annotations

import bisect
import calendar
import datetime as dt
import hashlib
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import duckdb

MONTHS = {m.lower(): i for i, m in enumerate(calendar.month_abbr) if m}
ENGINES = {"google", "yahoo", "bing", "ask", "baidu", "parsijoo"}
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[0-9]?[0-9])"
IPV4 = re.compile(rf"{OCTET}(?:\.{OCTET}){{3}}")
IPV4_PORT = re.compile(rf"{OCTET}(?:\.{OCTET}){{3}}(?::[0-9]+)?")


def table(folder: str, name: str) -> list[tuple]:
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def decode(s):
    if s is None or re.search(r"%(?![0-9A-Fa-f]{2})", s):
        return None
    return unquote_to_bytes(s.replace("+", " ")).decode("utf-8", "replace")


def first(pattern, s):
    m = re.search(pattern, s)
    return m.group(1) if m else None


def parse(line):
    day = ts = None
    m = re.match(r"[^\[]*\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4})", line)
    if m and m.group(2).lower() in MONTHS:
        try:
            day = dt.date(int(m.group(3)), MONTHS[m.group(2).lower()], int(m.group(1)))
        except ValueError:
            day = None
    if day is not None:
        t = re.match(r"[^\[]*\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([0-9]{2}):([0-9]{2}):([0-9]{2})", line)
        if t:
            try:
                ts = dt.datetime(day.year, day.month, day.day, *map(int, t.groups()))
            except ValueError:
                ts = None
    address = re.split(r"(?<=&)(?=sessionId=)", line, maxsplit=1)[0]
    host = decode(first(r"%3A%2F%2F(.*?)(?:%2F|&)", address))
    agent = first(r'&t=l.*?" "(.*)$', line)
    if agent is not None and agent.endswith('"'):
        agent = agent[:-1]
    return {
        "ts": ts, "day": day, "ip": line.split(" ", 1)[0],
        "host": None if host is None else host.lower(),
        "referrer": decode(first(r"&referrer=(.*?)&rnd=", line)),
        "user_agent": agent,
    }


def suffix_keys(rules):
    keys = defaultdict(lambda: [False, False, False])
    for (rule,) in rules:
        r = rule.strip().lower()
        if not r or r.startswith("//"):
            continue
        if r.startswith("!"):
            keys[r[1:]][2] = True
        elif r.startswith("*."):
            keys[r[2:]][1] = True
        else:
            keys[r][0] = True
    return keys


def site(host, keys):
    if host is None:
        return None
    h = host.lower()
    if IPV4_PORT.fullmatch(h):
        return h
    name = re.sub(r":[0-9]+$", "", h)
    labels = name.split(".")
    n = len(labels)
    exc, depth = None, 0
    for d in range(1, n + 1):
        plain, wild, is_exc = keys.get(".".join(labels[n - d:]), (False, False, False))
        if is_exc:
            exc = d - 1 if exc is None else max(exc, d - 1)
        if plain:
            depth = max(depth, d)
        if wild and n >= d + 1:
            depth = max(depth, d + 1)
    if exc is not None:
        depth = exc
    if depth > 0 and n > depth:
        return ".".join(labels[n - depth - 1:])
    return name


def label(agent, rules, kind):
    if agent is None:
        return "unknown"
    for _, pattern, lab in sorted((p, pat, lab) for k, p, pat, lab in rules if k == kind):
        if re.search(pattern, agent):
            return lab
    return "unknown"


def referrer_type(r):
    if r is None:
        return None
    if r == "":
        return "direct"
    low = r.lower()
    host = re.search(r"://([^/?#:]*)", low).group(1) if "://" in low else low
    return "se" if set(host.split(".")) & ENGINES else "link"


def beacon_hits(folder):
    keys = suffix_keys(table(folder, "suffixes"))
    rules = table(folder, "client_rules")
    out = []
    for (line,) in table(folder, "beacon_log"):
        if "GET /script.php" not in line:
            continue
        f = parse(line)
        domain = site(f["host"], keys)
        if f["day"] is None or f["ip"] is None or domain is None:
            continue
        browser = label(f["user_agent"], rules, "browser")
        os_ = "unknown" if browser == "bot" else label(f["user_agent"], rules, "os")
        out.append({
            "ts": f["ts"], "day": f["day"], "ip": f["ip"],
            "visitor_id": f"{f['ip']}|{os_}|{browser}", "domain": domain,
            "browser": browser, "os": os_, "referrer_type": referrer_type(f["referrer"]),
        })
    return out


def locate(folder):
    ranges = sorted(table(folder, "geo_ranges"))
    starts = [r[0] for r in ranges]

    def find(ip):
        a = None if ip is None else ip.strip(" \t")
        if a is None or not IPV4.fullmatch(a):
            return ("", "", "")
        o = list(map(int, a.split(".")))
        n = ((o[0] * 256 + o[1]) * 256 + o[2]) * 256 + o[3]
        i = bisect.bisect_right(starts, n) - 1
        if i >= 0 and ranges[i][0] <= n <= ranges[i][1]:
            r = ranges[i]
            return (r[2].lower(), (r[3] or "").lower(), (r[4] or "").lower())
        return ("", "", "")

    return find


def dictionary(folder):
    best = {}
    for dim, line_no, name, id_ in table(folder, "dim_labels"):
        n = name.strip(" \t").lower()
        if n == "" or id_ is None:
            continue
        if (dim, n) not in best or line_no > best[(dim, n)][0]:
            best[(dim, n)] = (line_no, id_)
    return {k: v[1] for k, v in best.items()}


def breakdown(folder, dimension, column):
    hits = beacon_hits(folder)
    if column in ("country", "province", "city"):
        find = locate(folder)
        idx = ("country", "province", "city").index(column)
        for h in hits:
            h[column] = find(h["ip"])[idx]
    groups = defaultdict(set)
    for h in hits:
        groups[(h["day"], h["domain"], h[column])].add(h["visitor_id"])
    names = dictionary(folder)
    rows, missing = [], []
    for (day, domain, lab), visitors in groups.items():
        key = (dimension, lab)
        if lab is not None and key in names:
            rows.append((1, day, hashlib.md5(domain.encode()).hexdigest(), lab, names[key], len(visitors)))
        else:
            missing.append((dimension, lab))
    return rows, missing


def url_site(url, keys):
    """A URL reduced to a site by the untidy-URL rules, or None when invalid."""
    import regex

    if url is None:
        return None
    text = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", url)
    text = re.sub(r"[\r\n]", "", text).lower()
    if "//" in text:
        text = text.split("//", 1)[1]
    name = re.match(r"[^/ ?#&:]*", text).group(0)
    if name.startswith("www."):
        name = name[4:]
    labels = name.split(".")
    if len(labels) == 1:
        return None
    if len(labels) == 2:
        return name
    if any(re.search(r"^[-_]|[-_]$", lab) for lab in labels):
        return None
    if any(not regex.fullmatch(r"[\p{L}0-9_-]{1,63}", lab) for lab in labels) or re.match(
        r"[0-9]", labels[-1]
    ):
        return name if IPV4.fullmatch(name) else None
    reduced = site(name, keys)
    return reduced if reduced != name or _has_suffix(name, keys) else None


def _has_suffix(name, keys):
    labels = name.split(".")
    n = len(labels)
    for d in range(1, n):
        plain, wild, exc = keys.get(".".join(labels[n - d:]), (False, False, False))
        if plain or exc or (wild and n >= d + 1):
            return True
    return False


def referrer_sites(folder):
    """Distinct visitors per (day, site, referring site), as the query defines them."""
    keys = suffix_keys(table(folder, "suffixes"))
    rules = table(folder, "client_rules")
    groups = defaultdict(set)
    for (line,) in table(folder, "beacon_log"):
        if "GET /script.php" not in line:
            continue
        f = parse(line)
        domain = site(f["host"], keys)
        if f["day"] is None or f["ip"] is None or domain is None:
            continue
        ref = url_site(f["referrer"], keys)
        if ref is None or ref == domain:
            continue
        browser = label(f["user_agent"], rules, "browser")
        os_ = "unknown" if browser == "bot" else label(f["user_agent"], rules, "os")
        groups[(f["day"], domain, ref)].add(f"{f['ip']}|{os_}|{browser}")
    return [(day, domain, ref, len(v)) for (day, domain, ref), v in groups.items()]
