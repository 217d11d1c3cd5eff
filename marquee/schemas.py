"""Fixed schemas of the four landed tables and of the JSON post record.

Nothing is inferred: every reader takes one of these schemas. Fields that are
not nullable must be present in a CSV line, else the line is malformed.
"""

from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

MOVIE_MASTER = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), nullable=False),
        T.StructField("movie_id", T.LongType(), nullable=False),
        T.StructField("rating", T.DoubleType(), nullable=False),
        T.StructField("rated_at", T.LongType()),
    ]
)

POST_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

CONTROL_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# The parts of a post record the jobs read. Other fields of the record are
# ignored by the parser, so the JSON scan materialises only these paths.
_HASHTAG = T.StructType([T.StructField("text", T.StringType())])

POST_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField(
            "entities",
            T.StructType([T.StructField("hashtags", T.ArrayType(_HASHTAG))]),
        ),
        T.StructField(
            "delete",
            T.StructType(
                [
                    T.StructField(
                        "status",
                        T.StructType(
                            [
                                T.StructField("id", T.LongType()),
                                T.StructField("user_id", T.LongType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "post_feed": POST_FEED,
    "control_lines": CONTROL_LINES,
}
