"""Builders for small test inputs. All posts, accounts and brands in the tests are fictional."""

import datetime as dt
import json

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodlake import schemas
from moodlake.operators.bronze import to_bronze

LEXICON = [
    ("good", "word", 2.0),
    ("bad", "word", -2.0),
    ("meh", "word", -0.1),
    ("plain", "word", 0.0),
    ("café", "word", 1.0),
    (":)", "word", 1.5),
    (":d", "word", 2.5),
    ("very", "booster", 0.0),
    ("so", "booster", 0.0),
    ("slightly", "dampener", 0.0),
    ("not", "negator", 0.0),
    ("never", "negator", 0.0),
    ("without", "negator", 0.0),
    ("isn't", "negator", 0.0),
]


def day(day_number: int) -> dt.date:
    """Return the given day of January 2025; 0 and below fall in December 2024."""
    return dt.date(2024, 12, 31) + dt.timedelta(day_number)


def at(day_number: int, hours: float = 0, minutes: float = 0) -> dt.datetime:
    """Return a UTC timestamp offset from midnight on the given day."""
    midnight = dt.datetime.combine(day(day_number), dt.time(), dt.UTC)
    return midnight + dt.timedelta(hours=hours, minutes=minutes)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_post(post_id, **fields) -> dict:
    """Build an enriched row with defaults; `event_date` defaults to the date of `created_at`."""
    created_at = fields.get("created_at", at(1))
    return {
        "post_id": post_id,
        "created_at": created_at,
        "clean_content": "",
        "language": "en",
        "author_id": "ann",
        **dict.fromkeys(schemas.ENGAGEMENT_COUNTERS, 0),
        "is_bot": False,
        "tags": [],
        "event_date": created_at.date() if created_at else day(1),
        "sentiment_score": 0.0,
        **fields,
    }


def enriched(spark, posts):
    return table(spark, schemas.ENRICHED, posts)


def silver(spark, posts):
    return table(spark, schemas.SILVER, posts)


def status(status_id, **fields) -> dict:
    """Build a status payload as returned by a server."""
    return {
        "id": status_id,
        "created_at": "2025-01-01T10:00:00.000Z",
        "content": "<p>good</p>",
        "language": "en",
        "account": {"id": "ann", "acct": "ann@example.org", "display_name": "Ann"},
        **fields,
    }


def make_record(offset: int, value, timestamp=at(2), partition: int = 0) -> dict:
    """Build a broker record; a status dict gets a JSON envelope, other values are used as is."""
    if isinstance(value, dict):
        value = json.dumps({"raw": value, **value}).encode()
    position = {"topic": "posts", "partition": partition, "offset": offset}
    return {**position, "timestamp": timestamp, "key": b"key", "value": value}


def records(spark, rows):
    return table(spark, schemas.RECORD, rows)


def bronze(spark, rows):
    """Create a bronze DataFrame from broker records."""
    return to_bronze(records(spark, rows))


def page(page_id: int, body, instance="one.example", http_status=200) -> dict:
    """Build a timeline page; a list body is serialized to JSON, any other body is used as is."""
    return {
        "page_id": page_id,
        "instance": instance,
        "fetched_at": at(2),
        "http_status": http_status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def pages(spark, rows):
    return table(spark, schemas.TIMELINE_PAGE, rows)


def append_file(df, directory) -> None:
    """Append the DataFrame to a directory as a single Parquet file."""
    df.coalesce(1).write.mode("append").parquet(str(directory))
