"""The content provider's response cache: fetch each URL once, append the answers.

Feeds and the carousel never call the provider per row. They list the
distinct URLs they may need (:func:`shelfwise.operators.enrichment.enrichment_urls`);
this module fetches the ones the cache lacks and appends the answers to the
``responses`` table. The fetch runs on the executors in Arrow batches
(``mapInPandas``) over a hash-partitioned set of distinct URLs, so the
requests spread over the cluster and no URL is asked twice in a run.

The fetcher is injected: a function from URL to ``(status_code,
content_type, body)`` or ``None`` when the provider did not answer.
Only found (200) and missing (404) are final answers. After any other status,
or none, a later run asks again.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize, path_exists

Answer = tuple[int, str | None, bytes] | None
Fetcher = Callable[[str], Answer]

ATTEMPT_SCHEMA = "url string, kind string, status_code int, content_type string, body binary, fetched_gmt timestamp"


def http_fetcher(timeout: float = 10.0) -> Fetcher:
    """A fetcher over HTTP(S); errors with a status are answers, others are not."""

    def fetch(url: str) -> Answer:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.headers.get("Content-Type") if err.headers else None, b""
        except (urllib.error.URLError, OSError, ValueError):
            return None

    return fetch


def offline_fetcher(url: str) -> Answer:
    """A fetcher for environments without the provider: nothing is answered."""
    return None


def pending_urls(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """The ``url, kind`` rows whose URL has no cached answer yet."""
    return urls.join(responses.select("url"), "url", "left_anti")


def fetch_responses(
    urls: DataFrame,
    responses: DataFrame,
    fetcher: Fetcher,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every pending URL once; one attempt row per URL.

    ``status_code`` is NULL for URLs the provider did not answer. The URLs are
    hash-partitioned so each executor fetches a disjoint share.
    """
    pending = pending_urls(urls.select("url", "kind").dropDuplicates(["url"]), responses)
    if partitions:
        pending = pending.repartition(partitions, "url")

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.reset_index(drop=True)
            answers = [fetcher(u) for u in batch["url"]]
            now = pd.Timestamp(datetime.now(timezone.utc))
            yield pd.DataFrame(
                {
                    "url": batch["url"],
                    "kind": batch["kind"],
                    "status_code": pd.array([a[0] if a else None for a in answers], dtype="Int32"),
                    "content_type": [a[1] if a else None for a in answers],
                    "body": [a[2] if a else None for a in answers],
                    "fetched_gmt": pd.Series(
                        [now if a else pd.NaT for a in answers], dtype="datetime64[us, UTC]"
                    ),
                }
            )

    return pending.mapInPandas(fetch_batches, ATTEMPT_SCHEMA)


#: Statuses that settle a URL; others are faults that may pass.
FINAL_STATUSES = (200, 404)


def answered(attempts: DataFrame) -> DataFrame:
    """Attempts with a final answer, in the ``responses`` layout."""
    return attempts.filter(F.col("status_code").isin(*FINAL_STATUSES)).select(
        "url", "status_code", "content_type", "body", "fetched_gmt"
    )


def fetch_in_parts(urls: DataFrame, responses: DataFrame, fetcher: Fetcher, path: str, part_urls: int) -> DataFrame:
    """Fetch every pending URL once, appending the answers to ``path`` part by part; returns all attempts.

    A part has about ``part_urls`` URLs. Its attempts are written as they come, so a lost executor
    repeats only the URLs of the tasks that it was running.
    """
    pending = materialize(pending_urls(urls.select("url", "kind").dropDuplicates(["url"]), responses))
    parts = max(1, -(-pending.count() // part_urls))
    part = F.pmod(F.xxhash64("url"), F.lit(parts))
    attempts = []
    for number in range(parts):
        attempts.append(materialize(fetch_responses(pending.filter(part == number), responses.limit(0), fetcher)))
        append_responses(attempts[-1], path)
    return reduce(DataFrame.unionByName, attempts)


def answer_index(responses: DataFrame, path: str) -> DataFrame:
    """``url, status_code, body_bytes`` of every answer, kept at ``path`` so that image bodies are read once.

    Each call adds the answers that the index lacks, told by their URLs. Only for those are bodies read. An answer is
    final, so the index never has to change one.
    """
    spark = responses.sparkSession
    schema = "url string, status_code int, body_bytes int"
    missing = responses.select("url")
    if path_exists(spark, path):
        missing = missing.join(spark.read.schema(schema).parquet(path), "url", "left_anti")
    missing = materialize(missing.distinct())
    if not missing.isEmpty() or not path_exists(spark, path):
        added = responses.join(missing, "url", "left_semi")
        added.select("url", "status_code", F.octet_length("body").alias("body_bytes")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def with_fetched(responses: DataFrame, path: str | None) -> DataFrame:
    """The exported responses and those that earlier fetches appended at ``path``."""
    if path is None:
        return responses
    spark = responses.sparkSession
    if not path_exists(spark, path):
        return responses
    return responses.unionByName(spark.read.schema(responses.schema).parquet(path))


def append_responses(attempts: DataFrame, path: str) -> None:
    """Append the answered attempts to a responses table stored at ``path``."""
    answered(attempts).write.mode("append").parquet(path)
