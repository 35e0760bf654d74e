"""User agents labelled with a browser and an operating system.

Labels come from a rule table (kind, priority, pattern, label): for each
kind, the rule with the smallest priority whose Java regular expression
matches somewhere in the agent gives the label. The rule table is
configuration of bounded size; it is compiled once into a single CASE
expression that runs inside whole-stage code generation.

Every row is labelled where it is read: most rules only list texts, and looking
these up costs less than a shuffle or a second read of the log would.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.config import UNKNOWN_CLIENT

# Rule tables larger than this are rejected rather than compiled.
MAX_CLIENT_RULES = 5000

_KINDS = ("browser", "os")


@dataclass(frozen=True)
class ClientRules:
    """Rules of each kind as (pattern, label), in priority order."""

    browser: tuple[tuple[str, str], ...]
    os: tuple[tuple[str, str], ...]


def client_rules(rules: DataFrame) -> ClientRules:
    """Read a rule table of bounded size into priority order per kind."""
    picked = rules.where(F.col("kind").isin(*_KINDS)).select(
        "kind", "priority", "pattern", "label"
    ).distinct()
    rows = picked.orderBy("kind", "priority").limit(MAX_CLIENT_RULES + 1).collect()
    if len(rows) > MAX_CLIENT_RULES:
        raise ValueError(f"more than {MAX_CLIENT_RULES} client rules")
    by_kind: dict[str, list[tuple[str, str]]] = {k: [] for k in _KINDS}
    for r in rows:
        by_kind[r["kind"]].append((r["pattern"], r["label"]))
    return ClientRules(tuple(by_kind["browser"]), tuple(by_kind["os"]))


# Plain characters and escaped punctuation.
_PLAIN = re.compile(r"(?:[^\\^$.|?*+()\[\]{}]|\\[^A-Za-z0-9])+")


def _plain_texts(pattern: str) -> list[str] | None:
    """The texts that a pattern lists, or None if it is more than a list of texts."""
    if pattern.startswith("(") and pattern.endswith(")"):
        pattern = pattern[1:-1]
    texts = pattern.split("|")
    if not all(_PLAIN.fullmatch(text) for text in texts):
        return None
    return [re.sub(r"\\(.)", r"\1", text) for text in texts]


def _matches(agent: Column, pattern: str) -> Column:
    """Whether the pattern matches; texts are looked up without a regular expression."""
    any_case = pattern.startswith("(?i)")
    texts = _plain_texts(pattern.removeprefix("(?i)"))
    if texts is None:
        return agent.rlike(pattern)
    if not any_case:
        return reduce(or_, [agent.contains(text) for text in texts])
    lowered = F.lower(agent)
    found = reduce(or_, [lowered.contains(text.lower()) for text in texts])
    # Patterns ignore the case of ASCII letters only.
    return F.when(F.octet_length(agent) == F.length(agent), found).otherwise(agent.rlike(pattern))


def _label(agent: Column, ordered: tuple[tuple[str, str], ...]) -> Column:
    expr = None
    for pattern, label in ordered:
        hit = _matches(agent, pattern)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    if expr is None:
        return F.lit(UNKNOWN_CLIENT)
    return expr.otherwise(F.lit(UNKNOWN_CLIENT))


def browser_label(agent: Column | str, rules: ClientRules) -> Column:
    """The browser label of an agent; no match or a null agent gives ``unknown``."""
    a = F.col(agent) if isinstance(agent, str) else agent
    return _label(a, rules.browser)


def os_label(agent: Column | str, rules: ClientRules, browser: Column | None = None) -> Column:
    """The OS label of an agent; a ``bot`` browser always has OS ``unknown``."""
    a = F.col(agent) if isinstance(agent, str) else agent
    label = _label(a, rules.os)
    if browser is None:
        return label
    return F.when(browser == F.lit("bot"), F.lit(UNKNOWN_CLIENT)).otherwise(label)


def add_client_labels(df: DataFrame, agent: str, rules: ClientRules) -> DataFrame:
    """Add ``browser`` and ``os`` columns from column ``agent``."""
    df = df.withColumn("browser", browser_label(agent, rules))
    return df.withColumn("os", os_label(agent, rules, F.col("browser")))


def classify_clients(agents: DataFrame, rules: ClientRules, agent: str = "user_agent") -> DataFrame:
    """One row per distinct agent, null included: (user_agent, browser, os)."""
    distinct = agents.select(F.col(agent).alias("user_agent")).distinct()
    return add_client_labels(distinct, "user_agent", rules).select("user_agent", "browser", "os")
