"""Constants shared by the ranking and audience jobs."""

# Log type ids stored with every rank and breakdown row.
LOG_TYPES = {"beacon": 1, "gateway": 2}

# The only supported rank formula.
RANK_FORMULAS = ("LogRank",)

# Seconds credited to the first hit of a visitor on a site and day.
FIRST_HIT_SECONDS = 25

# A gap of more than this many seconds between hits starts a new session.
SESSION_GAP_SECONDS = 1800

# Days over which a period score is spread.
PERIOD_HORIZON_DAYS = 30

# Column names of the gateway TSV header, in order.
GATEWAY_COLUMNS = (
    "start_time",
    "user_ip",
    "dst_ip",
    "host",
    "up_bytes",
    "down_bytes",
    "user_agent",
    "uri",
    "content_type",
    "referer",
)

GATEWAY_SCHEMA = (
    "start_time string, user_ip string, dst_ip string, host string, "
    "up_bytes bigint, down_bytes bigint, user_agent string, uri string, "
    "content_type string, referer string"
)

# Text that marks a beacon request line in an access log.
BEACON_MARKER = "GET /script.php"

# Host labels that make a referrer a search engine.
SEARCH_ENGINES = ("google", "yahoo", "bing", "ask", "baidu", "parsijoo")

# Audience dimensions of each log type, as (dimension, hit column).
BEACON_DIMENSIONS = (
    ("browser", "browser"),
    ("os", "os"),
    ("referrer", "referrer_type"),
    ("country", "country"),
    ("province", "province"),
    ("city", "city"),
)
GATEWAY_DIMENSIONS = (
    ("country", "country"),
    ("province", "province"),
    ("city", "city"),
)

# Label given to a user agent that no rule matches.
UNKNOWN_CLIENT = "unknown"

# Upper bound on rows of a lookup table that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def log_type_id(log_type: str) -> int:
    """Return the stored id of a log type name; unknown names are an error."""
    try:
        return LOG_TYPES[log_type]
    except KeyError:
        raise ValueError(
            f"unknown log type {log_type!r}; expected one of {sorted(LOG_TYPES)}"
        ) from None


def check_formula(formula: str) -> None:
    """Fail when a rank formula other than the supported one is asked for."""
    if formula not in RANK_FORMULAS:
        raise ValueError(
            f"unknown rank formula {formula!r}; only {RANK_FORMULAS[0]} is supported"
        )
