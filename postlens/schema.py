"""Declared schemas for captured posts and the result layouts.

The capture archive is read with a declared, all-nullable schema rather than
inference: a capture without hashtags would otherwise infer the tag array as
``array<string>``, and a field that never occurs would be missing from the
struct, so the rankings would not resolve.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screenName", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("timeZone", T.StringType()),
        T.StructField("utcOffset", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("followersCount", T.LongType()),
        T.StructField("friendsCount", T.LongType()),
        T.StructField("favouritesCount", T.LongType()),
        T.StructField("statusesCount", T.LongType()),
        T.StructField("isVerified", T.BooleanType()),
        T.StructField("createdAt", T.StringType()),
    ]
)

# Fields of one post as the feed delivers it (a capture file line).
POST_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweetCount", T.LongType()),
    T.StructField("favoriteCount", T.LongType()),
    T.StructField("inReplyToStatusId", T.LongType()),
    T.StructField("inReplyToScreenName", T.StringType()),
    T.StructField(
        "retweetedStatus",
        T.StructType(
            [
                T.StructField("id", T.LongType()),
                T.StructField("userScreenName", T.StringType()),
                T.StructField("retweetCount", T.LongType()),
            ]
        ),
    ),
    T.StructField("user", USER_TYPE),
    T.StructField(
        "hashtagEntities",
        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
    ),
    T.StructField(
        "userMentionEntities",
        T.ArrayType(
            T.StructType(
                [
                    T.StructField("screenName", T.StringType()),
                    T.StructField("id", T.LongType()),
                ]
            )
        ),
    ),
    T.StructField(
        "urlEntities",
        T.ArrayType(
            T.StructType(
                [
                    T.StructField("url", T.StringType()),
                    T.StructField("expandedURL", T.StringType()),
                    T.StructField("displayURL", T.StringType()),
                ]
            )
        ),
    ),
    T.StructField(
        "geoLocation",
        T.StructType(
            [
                T.StructField("latitude", T.DoubleType()),
                T.StructField("longitude", T.DoubleType()),
            ]
        ),
    ),
    T.StructField(
        "place",
        T.StructType(
            [
                T.StructField("countryCode", T.StringType()),
                T.StructField("fullName", T.StringType()),
            ]
        ),
    ),
]

# One post as delivered by the feed, before it is archived.
FEED_POST_SCHEMA = T.StructType(POST_FIELDS)

# One archived post: the feed fields plus the capture run and arrival time.
POST_SCHEMA = T.StructType(
    POST_FIELDS
    + [
        T.StructField("run_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Raw capture lines as archived per run.
CAPTURE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Creation-time text layout written by the feed client, e.g. "Jan 5, 2016 1:30:00 PM".
CREATED_AT_FORMAT = "MMM d, yyyy h:mm:ss a"

# The five rankings of a report: analysis key, result folder, JSON keys of a
# result line in order, and the ranking limit.  Folder and key names are the
# Spanish ones the chart pages read back.
RANKINGS = [
    ("languages", "Idiomas", ("idioma", "cantidad"), 15),
    ("zone_days", "Lugares", ("lugar", "hora", "cantidad"), 15),
    ("users_by_favourites", "InfluenciaFavoritos", ("identificador", "lugar", "numero"), 10),
    ("users_by_followers", "InfluenciaSeguidores", ("identificador", "lugar", "numero"), 10),
    ("first_hashtags", "Hashtags", ("hashtag", "cantidad"), 10),
]

# Stacked report layout shared by every report plan.
REPORT_COLUMNS = ["analysis", "rank", "label", "detail", "value"]
