"""A stored table of service replies that later runs complete.

Every run asks only for keys that have no final reply yet. A reply is final when its status
says that asking again would change nothing: success, or a request the service refuses as
such. Lost connections, rate limits, expired credentials and server errors are asked again.
Each run adds its attempts under ``path``, so failures stay on record and a stopped run
costs its own attempts only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.markup import company_descriptions
from landfall.operators.documents import strict_object
from landfall.operators.entities import profile_dates
from landfall.sinks.tables import read_if_there

#: Client errors that another attempt can overcome: no authorisation, timeout, conflict, too early, too many requests.
PASSING = (401, 408, 409, 425, 429)

#: Sends requests (key, payload) and returns (key, status_code, reply); a null status means no reply.
Send = Callable[[DataFrame], DataFrame]


def is_final(status: Column) -> Column:
    return F.coalesce((status >= 200) & (status < 500) & ~status.isin(*PASSING), F.lit(False))


def recorded(replies: DataFrame, key: str) -> Send:
    """Answers from a table of recorded replies (``key``, status_code, reply)."""
    held = replies.select(F.col(key).alias("key"), F.col("status_code").cast("int").alias("status_code"), "reply")
    return lambda requests: requests.select("key").join(held, "key", "left")


def attempts(spark: SparkSession, path: str, key_type: T.DataType) -> DataFrame | None:
    """All attempts so far: key, status_code, reply and attempt, or None before the first run."""
    return read_if_there(spark, path, T.StructType([
        T.StructField("key", key_type), T.StructField("status_code", T.IntegerType()), T.StructField("reply", T.StringType()),
        T.StructField("attempt", T.IntegerType())]))


def ask(requests: DataFrame, send: Send, path: str) -> DataFrame:
    """Ask for every key of ``requests`` (key, payload; keys unique) without a final reply under ``path``.

    Returns the last reply of each requested key: key, status_code, reply and n_attempts. When
    every key has its final reply, nothing is sent and nothing written.
    """
    spark, key_type = requests.sparkSession, requests.schema["key"].dataType
    before = attempts(spark, path, key_type)
    number, todo = 0, requests
    if before is not None:
        number = (before.agg(F.max("attempt")).first()[0] or 0) + 1
        todo = requests.join(before.where(is_final(F.col("status_code"))).select("key").distinct(), "key", "left_anti")
    if before is None or not todo.isEmpty():
        send(todo).select("key", "status_code", "reply").write.mode("overwrite").parquet(f"{path}/attempt={number}")
    last = attempts(spark, path, key_type).groupBy("key").agg(
        F.max_by(F.struct("status_code", "reply"), "attempt").alias("last"), F.count(F.lit(1)).alias("n_attempts"))
    return requests.select("key").join(last, "key").select("key", "last.status_code", "last.reply", "n_attempts")


def _outcome(readable: Column) -> Column:
    """answered, unreadable (success with a broken text), refused, or failed (worth asking again)."""
    status = F.col("status_code")
    return F.when(status.between(200, 299), F.when(readable, "answered").otherwise("unreadable")).when(is_final(status), "refused").otherwise("failed")


def tag_articles(bodies: DataFrame, send: Send, path: str) -> DataFrame:
    """The tagging service's answer for each article of ``bodies`` (article_id, body).

    article_id, status_code, outcome, rdf_xml (of answered articles, laid out like stored
    responses) and n_attempts. Articles whose request failed are kept.
    """
    asked = ask(bodies.select(F.col("article_id").alias("key"), F.col("body").alias("payload")), send, path)
    readable = F.coalesce(company_descriptions("reply")["well_formed"], F.lit(False))
    return asked.withColumn("outcome", _outcome(readable)).select(
        F.col("key").alias("article_id"), "status_code", "outcome", F.when(F.col("outcome") == "answered", F.col("reply")).alias("rdf_xml"), "n_attempts")


def look_up_profiles(companies: DataFrame, send: Send, path: str) -> DataFrame:
    """The profile of each public company of ``companies`` (org_perm_id, is_public).

    org_perm_id, status_code, outcome, profile (of answered companies), ipo_date and
    n_attempts. Companies whose lookup failed are kept; private ones are not asked for.
    """
    public = companies.where("is_public").select(F.col("org_perm_id").alias("key"), F.col("org_perm_id").alias("payload")).distinct()
    readable = strict_object(F.col("reply"), "_any: string").isNotNull()
    asked = ask(public, send, path).withColumn("outcome", _outcome(readable)).select(
        F.col("key").alias("org_perm_id"), "status_code", "outcome", F.when(F.col("outcome") == "answered", F.col("reply")).alias("profile"), "n_attempts")
    dates = profile_dates(asked.where("profile is not null")).select(F.col("org_perm_id").alias("_id"), "ipo_date")
    return asked.join(dates, F.col("org_perm_id") == F.col("_id"), "left").select(
        "org_perm_id", "status_code", "outcome", "profile", "ipo_date", "n_attempts")
