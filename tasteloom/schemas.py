"""Declared schemas of the site's tables, and the column groups that several jobs share."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
TEXTS = ArrayType(StringType())
TIME = TimestampType()

# Composite key of an entry in a user's anime list.
RATING_KEY_COLUMNS = ("user_id", "anime_id")

# Features used to cluster rating rows.
FEATURE_COLUMNS = ("my_score", "score", "scored_by", "rank", "popularity")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def enforce_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Validate that all columns in `schema` are present and cast them to their declared types.

    Values that cannot be cast become null. Extra columns pass through unchanged.
    """
    missing = [name for name in schema.names if name not in frame.columns]
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")
    return frame.withColumns(
        {f.name: frame[f.name].try_cast(f.dataType) for f in schema}
    )


RATINGS_SCHEMA = build_schema(
    user_id=BIGINT,
    anime_id=BIGINT,
    my_score=INT,
    title=TEXT,
    genre=TEXT,
    score=DOUBLE,
    scored_by=INT,
    rank=DOUBLE,
    popularity=INT,
)
RATING_LINES_SCHEMA = build_schema(file_name=TEXT, line_no=BIGINT, line=TEXT)
RATING_UPDATES_SCHEMA = build_schema(
    update_id=BIGINT,
    user_id=BIGINT,
    anime_id=BIGINT,
    my_score=INT,
    removed=BooleanType(),
    updated_at=TIME,
    received_at=TIME,
)
STORED_CLUSTERS_SCHEMA = build_schema(
    anime_id=BIGINT,
    my_score=INT,
    score=DOUBLE,
    scored_by=INT,
    rank=DOUBLE,
    popularity=INT,
    cluster=INT,
)
REQUESTS_SCHEMA = build_schema(
    request_id=BIGINT, anime=TEXTS, genres=TEXTS, requested_at=TIME
)
SCORED_CANDIDATES_SCHEMA = build_schema(
    request_id=BIGINT, anime_id=BIGINT, rating=FLOAT, scored_at=TIME
)
SAVED_RECOMMENDATIONS_SCHEMA = build_schema(
    request_id=BIGINT, rec_rank=INT, genre=TEXT, title=TEXT, cluster=INT
)
SERVE_CALLS_SCHEMA = build_schema(
    call_id=BIGINT, request_id=BIGINT, body=TEXT, called_at=TIME
)
TYPED_QUERIES_SCHEMA = build_schema(
    query_id=BIGINT,
    visitor_id=BIGINT,
    box=TEXT,
    typed=TEXT,
    selected=TEXTS,
    typed_at=TIME,
)
TITLE_LIST_SCHEMA = build_schema(anime_id=BIGINT, title=TEXT)
GENRE_LIST_SCHEMA = build_schema(genre=TEXT)

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "rating_updates": RATING_UPDATES_SCHEMA,
    "stored_clusters": STORED_CLUSTERS_SCHEMA,
    "rec_requests": REQUESTS_SCHEMA,
    "scored_candidates": SCORED_CANDIDATES_SCHEMA,
    "saved_recommendations": SAVED_RECOMMENDATIONS_SCHEMA,
    "serve_calls": SERVE_CALLS_SCHEMA,
    "typed_queries": TYPED_QUERIES_SCHEMA,
    "title_list": TITLE_LIST_SCHEMA,
    "genre_list": GENRE_LIST_SCHEMA,
}
