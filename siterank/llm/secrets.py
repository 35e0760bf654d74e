"""Secret scanning over the versions of a corpus, with a ledger of what was scanned.

Every version of a text is addressed by its content (a *blob*). The ledger
records per blob which rules, at which version, have run and what they found.
A later scan runs only the pairs of blob and rule version that are new, and
joins findings back to every place where the blob occurs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``min_length`` are dropped.

    Change ``version`` with the pattern, so that stored blobs are scanned anew.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=1, min_length=8),
    Rule("access", "AKIA[A-Z0-9]{12,}+"),
    Rule("hex", "[0-9a-f]{32,}+"),
)
PROVIDER_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", version=2),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("chat_app", "xox[abeprs]-[A-Za-z0-9-]{10,}+"),
    Rule("maps_key", "AIza[A-Za-z0-9_-]{35}"),
    # Only the start of a word can begin one, so long runs are read once.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
         version=2),
)
RULES = BASE_RULES + PROVIDER_RULES

SPANS = "array<struct<start:long,end:long,rule:string>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, spans {SPANS}"


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per blob with all rule versions that ran; empty if no scan was stored yet."""
    try:
        stored = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], LEDGER_SCHEMA)
    return stored.groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"),
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
    )


def _matches(text: Column, rule: Rule) -> Column:
    """Per match: the text before it, the match and its judged part, as lengths."""
    pattern = F.lit(rule.pattern)
    before = F.split(text, rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    part = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    zipped = F.transform(
        F.arrays_zip(whole.alias("whole"), part.alias("part"),
                     F.slice(before, F.lit(1), F.size(whole)).alias("before")),
        lambda m: F.struct(
            F.lit(rule.key).alias("rule"),
            F.length(m["before"]).alias("before"), F.length(m["whole"]).alias("length"),
            (F.length(m["part"]) >= rule.min_length).alias("valid")),
    )
    return F.when(F.array_contains("pending", rule.key) & F.regexp_like(text, pattern), zipped)


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for blobs (``blob``, ``text``, ``pending`` rule keys).

    Positions are running sums of the lengths between and of the matches.
    """
    nothing = F.array().cast("array<struct<rule:string,before:int,length:int,valid:boolean>>")
    found = F.concat(*[F.coalesce(_matches(F.col("text"), rule), nothing) for rule in rules])
    matches = (
        blobs.withColumn("copy", F.monotonically_increasing_id())
        .select("blob", "copy", "pending", F.posexplode_outer(found).alias("n", "match"))
        .select("blob", "copy", "pending", "n", "match.*")
    )
    so_far = Window.partitionBy("blob", "copy", "rule").orderBy("n")
    end = F.sum(F.col("before") + F.col("length")).over(so_far)
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "end", "rule")
    return (
        matches.withColumn("end", end)
        .groupBy("blob", "copy")
        .agg(F.first("pending").alias("rules"),
             F.collect_list(F.when(F.col("valid"), span)).alias("spans"))
        .select("blob", "rules", F.col("spans").cast(SPANS).alias("spans"))
    )


def scan_versions(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger folder lacks, store it there, and return findings per row.

    Returns the id, ``blob`` and ``spans``: kind, start and end (in code points,
    end exclusive) of every match of the given rules, by start, then in the
    order of the rules. Matches of one rule do not overlap; those of different
    rules may.

    Null texts are empty; repeated rows and copies share one blob, which is
    scanned once; columns other than those named are not read. A run that is
    repeated after a failure scans only what was not stored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    versions = docs.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"),
        F.xxhash64(F.col(id_col)).alias("id_key"),
    )
    known = _read_ledger(spark, ledger).select("blob", F.col("rules").alias("known"))
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    pending = F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))
    unseen = (
        versions.groupBy("blob").agg(F.min("id_key").alias("id_key"))
        .join(known, "blob", "left")
        .select("blob", "id_key", pending.alias("pending"))
        .where(F.size("pending") > 0)
    )
    _scan(versions.join(unseen, ["blob", "id_key"]), rules).write.mode("append").parquet(ledger)

    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)])
    current = F.filter("spans", lambda s: F.array_contains(wanted, s["rule"]))
    ordered = F.array_sort(F.transform(current, lambda s: F.struct(
        s["start"].alias("start"), order[s["rule"]].alias("rank"), s["end"].alias("end"),
        F.substring_index(s["rule"], "@", 1).alias("kind"))))
    findings = (
        _read_ledger(spark, ledger).where(F.size("spans") > 0)
        .select("blob", F.transform(ordered, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
            .alias("spans"))
    )
    none = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    return versions.select("id", "blob").join(findings, "blob", "left").select(
        F.col("id").alias(id_col), "blob", F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[redacted]") -> Column:
    """Replace every span (sorted by start) by ``mark``; overlapping spans give one mark."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        fresh = (span["start"] >= done["end"])
        return F.struct(
            F.when(fresh, F.concat(done["text"], between, F.lit(mark)))
            .otherwise(done["text"]).alias("text"),
            F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, start, step, lambda done: F.concat(
        done["text"], F.substring(text, done["end"] + 1, F.length(text))))


def spans_text(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
