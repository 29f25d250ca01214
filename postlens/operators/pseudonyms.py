"""An archive without identities: each account gets one lasting pseudonym wherever it appears.

Accounts are user ids.  A screen name, whatever its case, stands for the id beside
which it appears (the smallest, if several); a name that never appears beside one is
an account of its own.  Pseudonyms are keyed hashes (HMAC-SHA256), so nobody can work them out from
an id or a name without the secret.

The table of accounts turns pseudonyms back into people: keep it away from the archive's readers.
Passing it on with later posts keeps every pseudonym as it was.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postlens.schema import POST_SCHEMA
from postlens.session import stored

# A name in a text: the longest run of ASCII letters, digits and underscores after an @.
NAMED = "@([A-Za-z0-9_]+)"


def _id_key(user_id: Column) -> Column:
    return F.concat(F.lit("id "), user_id.cast("string"))


def _name_key(name: Column) -> Column:
    return F.concat(F.lit("name "), F.lower(name))


def _keys() -> Column:
    """Every account that a row's new version has to show, once each."""
    mentioned = F.transform("userMentionEntities", lambda m: _id_key(m["id"]))
    written = F.transform(F.regexp_extract_all("text", F.lit(NAMED), F.lit(1)), _name_key)
    single = F.array(_id_key(F.col("user.id")), _name_key(F.col("inReplyToScreenName")), _name_key(F.col("retweetedStatus.userScreenName")))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.array_compact(F.concat(single, F.coalesce(mentioned, none), F.coalesce(written, none))))


def name_owners(posts: DataFrame) -> DataFrame:
    """(key, owner): for each screen name that appears beside an id, the smallest such id."""
    author = F.array(F.struct(F.col("user.screenName").alias("screenName"), F.col("user.id").alias("id")))
    beside = posts.select(F.explode(F.concat(author, F.coalesce("userMentionEntities", F.array_except(author, author)))).alias("a"))
    known = beside.where("a.screenName is not null and a.id is not null")
    return known.groupBy(_name_key(F.col("a.screenName")).alias("key")).agg(_id_key(F.min("a.id")).alias("owner"))


def account_pseudonyms(posts: DataFrame, secret: bytes, known: DataFrame | None = None) -> DataFrame:
    """(key, account, pseudonym) of every id and name in ``posts`` and of those in ``known``.

    ``known`` is the table that an earlier call gave; its pseudonyms stay.  A new id
    whose name was an account of its own takes over that name's pseudonym.
    """

    @F.pandas_udf(StringType())
    def pseudonym_of(accounts: pd.Series) -> pd.Series:
        return accounts.map(lambda a: "u" + hmac.digest(secret, a.encode(), "sha256").hex()[:32])

    if known is None:
        known = posts.sparkSession.createDataFrame([], "key string, account string, pseudonym string")
    owners = stored(name_owners(posts), "name-owners")
    # Names that no text mentions yet count too: later posts may mention them.
    beside = owners.select(F.explode(F.array("key", "owner")).alias("key"))
    keys = posts.select(F.explode(_keys()).alias("key")).unionByName(beside).distinct()
    new = stored(keys.join(known, "key", "left_anti"), "new-accounts")

    # Names that had no id before and now have a new one.
    loose = known.where("key = account and startswith(key, 'name ')").join(owners, "key").join(new.select(F.col("key").alias("owner")), "owner")
    taken = loose.groupBy(F.col("owner").alias("key")).agg(F.min(F.struct("key", "pseudonym")).alias("old"))
    ids = new.where("startswith(key, 'id ')").join(taken, "key", "left")
    ids = stored(
        ids.select("key", F.col("key").alias("account"), F.coalesce("old.pseudonym", pseudonym_of("key")).alias("pseudonym"), F.col("old.key").alias("name")),
        "new-ids",
    )
    kept = known.join(ids.where("name is not null").select(F.col("name").alias("key"), F.col("key").alias("now")), "key", "left")
    kept = kept.select("key", F.coalesce("now", "account").alias("account"), "pseudonym")

    every_id = kept.where("key = account").unionByName(ids.drop("name")).select(F.col("key").alias("owner"), F.col("pseudonym").alias("shown"))
    names = new.where("startswith(key, 'name ')").join(owners, "key", "left").join(every_id, "owner", "left")
    names = names.select("key", F.coalesce("owner", "key").alias("account"), F.coalesce("shown", pseudonym_of("key")).alias("pseudonym"))
    return kept.unionByName(ids.drop("name")).unionByName(names)


def pseudonymise(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """``posts`` in the same layout, one row each, with pseudonyms in place of screen names.

    Ids, display names and profile locations of accounts are null.  Mentions in texts keep
    their ``@``; all other text stays, and so do links.
    """
    # Row numbers must not change when a lost task runs again.
    rows = stored(posts.select(*POST_SCHEMA.names).withColumn("row", F.monotonically_increasing_id()), "numbered-posts")
    shown = rows.select("row", F.explode(_keys()).alias("key")).join(accounts.select("key", "pseudonym"), "key")
    shown = shown.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("key", "pseudonym"))).alias("shown"))

    def pseudonym(key: Column) -> Column:
        return F.try_element_at("shown", key)

    names = F.transform(F.regexp_extract_all("text", F.lit(NAMED), F.lit(1)), lambda n: F.concat(F.lit("@"), pseudonym(_name_key(n))))
    # One more part than names: what stands before, between and after them.
    parts = F.split("text", NAMED, -1)
    text = F.array_join(F.transform(F.arrays_zip(parts.alias("part"), names.alias("name")), lambda p: F.concat(p["part"], F.coalesce(p["name"], F.lit("")))), "")
    no_id, no_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    user = F.col("user").withField("screenName", pseudonym(_id_key(F.col("user.id"))))
    for field, value in (("id", no_id), ("name", no_text), ("location", no_text)):
        user = user.withField(field, value)
    mentions = F.transform("userMentionEntities", lambda m: F.struct(pseudonym(_id_key(m["id"])).alias("screenName"), no_id.alias("id")))
    changed = {
        "text": text,
        "user": user,
        "userMentionEntities": mentions,
        "inReplyToScreenName": pseudonym(_name_key(F.col("inReplyToScreenName"))),
        "retweetedStatus": F.col("retweetedStatus").withField("userScreenName", pseudonym(_name_key(F.col("retweetedStatus.userScreenName")))),
    }
    return rows.join(shown, "row", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in POST_SCHEMA.names])


def pseudonymised_archive(posts: DataFrame, secret: bytes, archive_dir: str, accounts_dir: str, known: DataFrame | None = None) -> DataFrame:
    """Write ``posts`` without identities to ``archive_dir`` and the accounts to ``accounts_dir``; returns what was written.

    For later posts, pass the accounts of the last call as ``known`` and new folders.
    """
    spark = posts.sparkSession
    account_pseudonyms(posts, secret, known).write.parquet(accounts_dir)
    pseudonymise(posts, spark.read.parquet(accounts_dir)).write.parquet(archive_dir)
    return spark.read.schema(POST_SCHEMA).parquet(archive_dir)
