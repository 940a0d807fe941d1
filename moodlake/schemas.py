"""The declared schema of every stored table.

Reads always pass one of these, so an empty layer is still readable and no job is spent on
inferring a schema from files.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_BINARY = BinaryType()
_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


TIMELINE_PAGE = _build_struct(
    page_id=_LONG,
    instance=_STRING,
    fetched_at=_TIMESTAMP,
    http_status=_INT,
    body=_STRING,
)

CURSOR = _build_struct(instance=_STRING, since_id=_STRING)

RECORD = _build_struct(
    topic=_STRING,
    partition=_INT,
    offset=_LONG,
    timestamp=_TIMESTAMP,
    key=_BINARY,
    value=_BINARY,
)

# On the wire `raw` is the whole status as a JSON object; it is stored as JSON text.
ENVELOPE = _build_struct(
    id=_STRING,
    created_at=_STRING,
    content=_STRING,
    account=_build_struct(id=_STRING, acct=_STRING, display_name=_STRING),
    visibility=_STRING,
    language=_STRING,
    raw=_STRING,
)

BRONZE = _build_struct(
    topic=_STRING,
    partition=_INT,
    offset=_LONG,
    timestamp=_TIMESTAMP,
    key=_STRING,
    value=ENVELOPE,
    event_timestamp=_TIMESTAMP,
    event_date=_DATE,
)

SILVER = _build_struct(
    post_id=_STRING,
    created_at=_TIMESTAMP,
    clean_content=_STRING,
    language=_STRING,
    visibility=_STRING,
    author_id=_STRING,
    author_acct=_STRING,
    author_name=_STRING,
    reblogs_count=_INT,
    favourites_count=_INT,
    replies_count=_INT,
    quotes_count=_INT,
    application_name=_STRING,
    author_followers_count=_INT,
    author_following_count=_INT,
    author_statuses_count=_INT,
    is_bot=_BOOLEAN,
    tags=ArrayType(_STRING),
    event_date=_DATE,
)

ENRICHED = StructType([*SILVER.fields, StructField("sentiment_score", _DOUBLE)])


# Which scorer gave a score. The enriched layer and the facts have these once a model has written.
PROVENANCE = _build_struct(arm=_STRING, model_version=_STRING)


def _build_post_schema(*names: str, **others: DataType) -> StructType:
    """The named columns, typed as in the enriched layer, followed by the others."""
    return _build_struct(**{name: ENRICHED[name].dataType for name in names}, **others)


ENGAGEMENT_COUNTERS = (
    "reblogs_count",
    "favourites_count",
    "replies_count",
    "quotes_count",
)

DIM_AUTHORS = _build_post_schema(
    "author_id",
    "author_acct",
    "author_name",
    "author_followers_count",
    "author_following_count",
    "author_statuses_count",
    "is_bot",
)

FACT_POSTS = _build_post_schema(
    "post_id",
    "author_id",
    "event_date",
    "created_at",
    "application_name",
    "sentiment_score",
    *ENGAGEMENT_COUNTERS,
    "visibility",
    "language",
)

STAR_SCHEMAS = {
    "dim_authors": DIM_AUTHORS,
    "dim_date": _build_struct(event_date=_DATE, year=_LONG, month=_LONG, day=_LONG),
    "dim_tags": _build_struct(tag_name=_STRING),
    "fact_posts": FACT_POSTS,
    "fact_post_tags": _build_struct(
        post_id=_STRING, tag_name=_STRING, event_date=_DATE, sentiment_score=_DOUBLE
    ),
}

# Tables that are updated in place, and the ledgers behind those kept current load by load.

SAVED_CURSOR = _build_struct(instance=_STRING, since_id=_STRING, bucket=_INT)

POST_FACT = _build_post_schema(
    "post_id", "author_id", "event_date", "sentiment_score", *ENGAGEMENT_COUNTERS
)

AUTHOR_SNAPSHOT = _build_post_schema(
    *DIM_AUTHORS.names, last_post_at=_TIMESTAMP, last_post_id=_STRING, bucket=_INT
)

LATEST_DELIVERY = _build_post_schema(
    "post_id",
    "language",
    "event_date",
    topic=_STRING,
    partition=_INT,
    offset=_LONG,
    timestamp=_TIMESTAMP,
)

VERSION = _build_struct(version=_INT)

SENTIMENT_WINDOW = _build_struct(
    window_start=_TIMESTAMP,
    window_end=_TIMESTAMP,
    row_count=_LONG,
    avg_sentiment=_DOUBLE,
    positive_rows=_LONG,
    negative_rows=_LONG,
    event_date=_DATE,
)

SESSION = _build_struct(
    author_id=_STRING,
    first_post_at=_TIMESTAMP,
    last_post_at=_TIMESTAMP,
    row_count=_LONG,
    score_sum=_DOUBLE,
    is_merged=_BOOLEAN,
    event_date=_DATE,
)

TAG_DAY = _build_struct(event_date=_DATE, tag_name=_STRING)

BRAND_HOUR = _build_struct(event_date=_DATE, brand=_STRING, hour_start=_TIMESTAMP)

TAG_WINDOW = _build_struct(
    event_date=_DATE, window_start=_TIMESTAMP, window_end=_TIMESTAMP, tag_name=_STRING
)

MART_GROUP_KEYS = {
    "sentiment_by_hour": _build_struct(event_date=_DATE, hour_start=_TIMESTAMP),
    "sentiment_by_day": _build_struct(event_date=_DATE),
    "sentiment_by_tag": _build_struct(tag_name=_STRING),
    "sentiment_by_author": _build_struct(author_id=_STRING),
    "post_volume_rollup": _build_struct(grain=_STRING, start=_DATE, kind=_STRING),
}

# A row of a ledger or a summary is one of the groups above, with a bucket if it has no date,
# followed by these columns.

BUCKET = _build_struct(bucket=_INT)

LEDGER_ENTRY = _build_struct(post_id=_STRING, sentiment_score=_DOUBLE, engagement=_LONG)

RUNNING_TOTALS = _build_struct(
    posts=_LONG,
    scored_posts=_LONG,
    score_sum=_DOUBLE,
    positive_posts=_LONG,
    negative_posts=_LONG,
    engagement=_LONG,
)

# Tables that people keep: ratings, word lists and the watch list.

VOTE = _build_struct(
    label_id=_LONG,
    post_id=_STRING,
    annotator=_STRING,
    verdict=_STRING,
    labeled_at=_TIMESTAMP,
)

LEXICON = _build_struct(token=_STRING, kind=_STRING, valence=_DOUBLE)

IDIOM = _build_struct(phrase=_STRING, valence=_DOUBLE)

EMOJI = _build_struct(emoji=_STRING, valence=_DOUBLE)

MODEL_WEIGHT = _build_struct(model_version=_STRING, word=_STRING, weight=_DOUBLE)

BRAND_TERM = _build_struct(brand=_STRING, term=_STRING)
