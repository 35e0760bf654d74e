"""Field extraction for beacon request lines.

A beacon line is an access-log line whose request carries the page address,
session and referrer as percent-encoded query parameters::

    IP - - [dd/Mon/yyyy:HH:mm:ss +zzzz] "GET /script.php?url=..&sessionId=..
        &referrer=..&rnd=..&t=l HTTP/1.1" 200 43 "<ref>" "<agent>"

Fields are cut out with position arithmetic (``instr`` and ``substring``)
rather than regular expressions, in three projections: marker positions,
then the text after each marker, then the fields. Each long line is scanned
once per marker, and no scan is repeated inside conditional expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.time import bracket_parts

BEACON_FIELDS = ("ts", "day", "ip", "url", "path", "host", "referrer", "user_agent")

# Markers located in every line, with the column holding the text after them.
_MARKERS = {
    "_url": "?url=",
    "_host": "%3A%2F%2F",
    "_ref": "&referrer=",
    "_tail": "&t=l",
}

_REST = 1 << 30


def _after(x: Column, at: Column, width: int) -> Column:
    return F.when(at > 0, x.substr(at + F.lit(width), F.lit(_REST)))


def _cut(x: Column, end: Column) -> Column:
    """Text of ``x`` before position ``end`` (1-based), or null when ``end`` is null."""
    return F.when(end.isNotNull(), x.substr(F.lit(1), end - 1))


def parse_beacon_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of each beacon line; a field that cannot be read is null.

    ip: text before the first space. day and ts: the bracketed date and
    clock time. url: after ``?url=`` up to the next ``&`` or the line end,
    percent-decoded (a bad escape gives null); path: the url after its third
    ``/``. host: between the first ``%3A%2F%2F`` and the next ``%2F`` or
    ``&``, decoded and lowercased. referrer: between ``&referrer=`` and the
    next ``&rnd=``, decoded. user_agent: after ``&t=l``, the text following
    the first ``" "``, less its closing quote. Columns in ``keep`` are
    carried along.

    Only an address that begins before the first ``&sessionId=`` gives the host, so
    that the referrer's host never stands in for that of a url without a scheme.
    """
    x = F.col(line)
    located = lines.select(
        *keep,
        x.alias("_line"),
        *(F.instr(x, m).alias(f"{c}_at") for c, m in _MARKERS.items()),
        F.instr(x, "&sessionId=").alias("_session_at"),
    )
    in_url = (F.col("_session_at") == 0) | (F.col("_host_at") < F.col("_session_at"))
    located = located.withColumn("_host_at", F.when(in_url, F.col("_host_at")))
    lx = F.col("_line")
    sliced = located.select(
        *keep,
        "_line",
        *(_after(lx, F.col(f"{c}_at"), len(m)).alias(c) for c, m in _MARKERS.items()),
    )
    host_end = F.least(
        F.when(F.instr("_host", "%2F") > 0, F.instr("_host", "%2F")),
        F.when(F.instr("_host", "&") > 0, F.instr("_host", "&")),
    )
    ref_end = F.instr("_ref", "&rnd=")
    agent_at = F.instr("_tail", '" "')
    pieces = sliced.select(
        *keep,
        F.substring_index("_line", " ", 1).alias("ip"),
        *bracket_parts(lx),
        F.try_url_decode(F.substring_index("_url", "&", 1)).alias("url"),
        F.lower(F.try_url_decode(_cut(F.col("_host"), host_end))).alias("host"),
        F.try_url_decode(_cut(F.col("_ref"), F.when(ref_end > 0, ref_end))).alias("referrer"),
        _after(F.col("_tail"), agent_at, 3).alias("_agent"),
    )
    agent = F.col("_agent")
    url = F.col("url")
    head = F.substring_index(url, "/", 3)
    return pieces.select(
        *keep,
        "ts",
        "day",
        "ip",
        "url",
        F.when(F.length(head) < F.length(url), url.substr(F.length(head) + 2, F.lit(_REST)))
        .otherwise(url)
        .alias("path"),
        "host",
        "referrer",
        F.when(agent.endswith('"'), agent.substr(F.lit(1), F.length(agent) - 1))
        .otherwise(agent)
        .alias("user_agent"),
    )
