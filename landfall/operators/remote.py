"""Calls to outside services, spread over Spark tasks under one request-rate budget.

The tagging service takes an article body and answers with RDF/XML naming the
companies in it; the identifier service answers a company id with its profile
document. Both are reached through a ``fetch`` function of one text argument,
so the transport (HTTP client, credentials, retries) stays the caller's choice
and tests can use a stand-in.

Requests are I/O-bound and go out one at a time per task, so they run in
``mapInPandas``. The overall budget of ``rate_per_second`` is split evenly over
``tasks`` partitions, each pacing its own calls; a failed call is kept as a row
with its error instead of failing the job. Every evaluation of the returned
frame calls the service again (as does a retried task), so write the answers
once and read them back.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall._shipping import ship_with_tasks
from landfall.operators.entities import article_bodies

Fetch = Callable[[str], str]


def call_service(df: DataFrame, key_col: str, payload_col: str, fetch: Fetch, rate_per_second: float,
                 tasks: int, response_col: str = "response") -> DataFrame:
    """(key, response, error) for every row, calling ``fetch(payload)`` at a bounded rate."""
    if rate_per_second <= 0 or tasks <= 0:
        raise ValueError("rate_per_second and tasks must be positive")
    gap = tasks / rate_per_second
    key_type = dict(df.dtypes)[key_col]
    schema = f"`{key_col}` {key_type}, `{response_col}` string, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_at = time.monotonic()
        for pdf in batches:
            keys, responses, errors = [], [], []
            for key, payload in zip(pdf["_key"], pdf["_payload"]):
                wait = next_at - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                next_at = max(next_at, time.monotonic()) + gap
                try:
                    responses.append(fetch(payload))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                keys.append(key)
            yield pd.DataFrame({key_col: keys, response_col: responses, "error": errors})

    calls = df.select(F.col(key_col).alias("_key"), F.col(payload_col).alias("_payload"))
    return calls.repartition(tasks).mapInPandas(run, schema)


def remote_company_tagging(articles: DataFrame, fetch: Fetch, rate_per_second: float = 1.0,
                           tasks: int = 1) -> DataFrame:
    """(article_id, rdf_xml, error): the service's answer for each article with a valid body.

    Rows with an answer have the layout of stored tagging responses, so the
    response-based companies job reads them directly.
    """
    bodies = article_bodies(articles)
    return call_service(bodies, "article_id", "body", fetch, rate_per_second, tasks, "rdf_xml")


def remote_profile_lookup(companies: DataFrame, fetch: Fetch, rate_per_second: float = 1.0,
                          tasks: int = 1) -> DataFrame:
    """(org_perm_id, is_public, profile, error) for each company; only public ones are looked up.

    Private companies and failed lookups are kept with a null profile.
    """
    public = companies.filter(F.col("is_public")).select("org_perm_id").distinct()
    fetched = call_service(public, "org_perm_id", "org_perm_id", fetch, rate_per_second, tasks, "profile")
    return companies.select("org_perm_id", "is_public").distinct().join(fetched, "org_perm_id", "left")


ship_with_tasks(__name__)
