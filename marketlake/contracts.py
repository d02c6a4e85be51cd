"""Feed contracts: the one place that says what each marketing feed looks like.

A contract holds the typed schema applied on read, the columns a record must
fill to enter bronze, the natural key silver keeps one row per, the column
that links the feed to the campaign dimension and the column that carries
the business date.  Operators take these as arguments, so the four feeds are
presets rather than special cases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Landing metadata carried by every landed record: the landing path (which
# holds the feed name and dt=YYYY-MM-DD), the 1-based line in that file and
# the time the file landed.
LANDING_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
]
LANDING_COLUMNS = [f.name for f in LANDING_FIELDS]

# Survivor order inside a natural key: latest landing, then greatest file,
# then greatest line.
LATEST_FIRST = ["landed_at", "source_file", "line_no"]

QUARANTINE_REASON = "missing_required_field"
QUARANTINE_RATIO_THRESHOLD = 0.02


@dataclass(frozen=True)
class FeedContract:
    name: str
    file_format: str
    schema: T.StructType
    required: tuple[str, ...]
    natural_key: tuple[str, ...]
    silver_not_null: tuple[str, ...]
    campaign_key: str
    business_time: str
    landed_table: str
    rules: tuple[dict, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def landed_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + LANDING_FIELDS)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, D, TS, I, DBL = T.StringType(), T.DateType(), T.TimestampType(), T.IntegerType(), T.DoubleType()

ADS = FeedContract(
    name="ad_campaign_performance",
    file_format="json",
    schema=_schema(
        ("campaign_id", S), ("channel", S), ("report_date", D), ("impressions", I),
        ("clicks", I), ("spend_usd", DBL), ("conversions", I), ("currency", S),
    ),
    required=("campaign_id", "channel", "report_date"),
    natural_key=("campaign_id", "channel", "report_date"),
    silver_not_null=("campaign_id", "report_date"),
    campaign_key="campaign_id",
    business_time="report_date",
    landed_table="ad_performance",
    rules=(
        {"rule": "not_null", "columns": ["campaign_id", "channel", "report_date"], "action": "quarantine"},
        {"rule": "uniqueness", "columns": ["campaign_id", "channel", "report_date"], "action": "dedupe_keep_latest"},
        {"rule": "range_check", "column": "spend_usd", "min": 0, "max": 1000000, "action": "flag"},
    ),
)

WEB = FeedContract(
    name="web_analytics_events",
    file_format="json",
    schema=_schema(
        ("event_id", S), ("visitor_id", S), ("session_id", S), ("event_ts", TS),
        ("event_type", S), ("page_url", S), ("utm_campaign_id", S), ("utm_channel", S),
        ("country_code", S),
    ),
    required=("event_id", "visitor_id", "event_ts"),
    natural_key=("event_id",),
    silver_not_null=("visitor_id", "event_ts"),
    campaign_key="utm_campaign_id",
    business_time="event_ts",
    landed_table="web_events",
    rules=(
        {"rule": "not_null", "columns": ["event_id", "visitor_id", "event_ts"], "action": "quarantine"},
        {"rule": "uniqueness", "columns": ["event_id"], "action": "dedupe_keep_latest"},
        {"rule": "freshness", "column": "event_ts", "max_lag_hours": 3, "action": "alert"},
    ),
)

# The six CRM funnel stages, in funnel order.
CRM_STAGES = ["new", "mql", "sql", "opportunity", "closed_won", "closed_lost"]

CRM = FeedContract(
    name="crm_leads_opportunities",
    file_format="json",
    schema=_schema(
        ("lead_id", S), ("opportunity_id", S), ("campaign_id", S), ("stage", S),
        ("stage_change_ts", TS), ("deal_value_usd", DBL), ("owner_region", S),
    ),
    required=("lead_id", "stage", "stage_change_ts"),
    natural_key=("lead_id", "stage", "stage_change_ts"),
    silver_not_null=("lead_id", "stage_change_ts"),
    campaign_key="campaign_id",
    business_time="stage_change_ts",
    landed_table="crm_stage_changes",
    rules=(
        {"rule": "not_null", "columns": ["lead_id", "stage", "stage_change_ts"], "action": "quarantine"},
        {"rule": "allowed_values", "column": "stage", "values": CRM_STAGES, "action": "flag"},
        {"rule": "referential_integrity", "column": "campaign_id", "reference": "campaigns", "action": "flag"},
    ),
)

# The five email engagement event types.
EMAIL_EVENT_TYPES = ["send", "open", "click", "unsubscribe", "bounce"]

EMAIL = FeedContract(
    name="email_campaign_engagement",
    file_format="csv",
    schema=_schema(
        ("engagement_id", S), ("email_campaign_id", S), ("visitor_id", S), ("event_type", S),
        ("event_ts", TS), ("linked_ad_campaign_id", S),
    ),
    required=("engagement_id", "email_campaign_id", "event_ts"),
    natural_key=("engagement_id",),
    silver_not_null=("email_campaign_id", "event_ts"),
    campaign_key="linked_ad_campaign_id",
    business_time="event_ts",
    landed_table="email_lines",
    rules=(
        {"rule": "not_null", "columns": ["engagement_id", "email_campaign_id", "event_ts"], "action": "quarantine"},
        {"rule": "allowed_values", "column": "event_type", "values": EMAIL_EVENT_TYPES, "action": "flag"},
    ),
)

# The registered CSV header of the email feed, in column order.
EMAIL_HEADER = "engagement_id,email_campaign_id,visitor_id,event_type,event_ts,linked_ad_campaign_id"
EMAIL_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

FEEDS: dict[str, FeedContract] = {c.name: c for c in (ADS, WEB, CRM, EMAIL)}

CAMPAIGN_SCHEMA = _schema(
    ("campaign_id", S), ("campaign_name", S), ("channel_type", S), ("budget_usd", DBL),
    ("start_date", S), ("end_date", S),
)

# Funnel stages that the funnel mart reports, with their position.
FUNNEL_STAGE_ORDER = {"new": 0, "mql": 1, "sql": 2, "opportunity": 3, "closed_won": 4}


def get_contract(feed: str) -> FeedContract:
    """Look up a registered feed; an unknown feed is an error."""
    try:
        return FEEDS[feed]
    except KeyError:
        raise ValueError(f"unknown feed {feed!r}; registered feeds: {sorted(FEEDS)}") from None
