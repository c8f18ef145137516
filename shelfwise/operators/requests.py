"""Request-table operators: fingerprints, first-per-fingerprint dedup, context, limits, retries.

A crawl request is identified by its fingerprint: method, body and URL with the ``#fragment``
removed and the query's ``key=value`` pairs sorted. Scheme, host, path case and a trailing
``/`` still distinguish requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import col_or


def canonical_url(url: Column | str) -> Column:
    """The URL without its fragment and with its query parameters sorted."""
    u = F.substring_index(col_or(url), "#", 1)
    has_query = F.instr(u, "?") > 0
    base = F.substring_index(u, "?", 1)
    query = F.when(has_query, F.substr(u, F.instr(u, "?") + 1))
    params = F.array_sort(F.filter(F.split(query, "&"), lambda p: p != ""))
    return F.when(has_query & (F.size(params) > 0), F.concat(base, F.lit("?"), F.array_join(params, "&"))).otherwise(base)


def canonical_json(body: Column | str) -> Column:
    """A JSON body by value: keys sorted, numbers and texts kept apart; other text unchanged.

    Two bodies that differ only in white space, escapes or key order get the same text.
    """
    b = col_or(body)
    return F.coalesce(F.to_json(F.try_parse_json(b)), b)


def url_key(url: Column | str) -> Column:
    """The URL by meaning: no fragment, percent-escapes read as UTF-8, query pairs sorted."""

    def plain(text: Column) -> Column:
        return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)

    u = F.substring_index(col_or(url), "#", 1)
    base = plain(F.substring_index(u, "?", 1))
    query = F.when(F.instr(u, "?") > 0, F.substr(u, F.instr(u, "?") + 1))
    pairs = F.array_sort(F.transform(F.filter(F.split(query, "&"), lambda p: p != ""), plain))
    return F.when(F.size(pairs) > 0, F.concat(base, F.lit("?"), F.array_join(pairs, "&"))).otherwise(base)


def fingerprint(method: Column | str, body: Column | str, url: Column | str, by_meaning: bool = False) -> Column:
    """SHA-256 over method, body and canonical URL.

    Body and URL are compared as text. With ``by_meaning``, bodies are compared by JSON value and
    URLs by :func:`url_key`, so escapes and white space don't tell requests apart.
    """
    b, u = (canonical_json(body), url_key(url)) if by_meaning else (col_or(body), canonical_url(url))
    return F.sha2(F.concat_ws("\u0001", col_or(method), F.coalesce(b, F.lit("")), u), 256)


def with_fingerprint(requests: DataFrame) -> DataFrame:
    return requests.withColumn("fingerprint", fingerprint("method", "request_body", "url"))


def dedup_requests(requests: DataFrame, seen: DataFrame | None = None, include_posts: bool = False) -> DataFrame:
    """The first request (earliest ``queued_at``, then lowest ``request_id``) per GET fingerprint.

    Fingerprints in ``seen`` are dropped. POSTs pass unchanged unless ``include_posts``. The
    choice is a ``min`` over a struct, which Spark aggregates partially before the shuffle, so a
    fingerprint queued millions of times costs one row per map task, not one hot reducer.

    ``seen`` may be far larger than ``requests``: it is first reduced to the fingerprints asked for. Spark does that where
    ``seen`` is read, by a broadcast of few fingerprints or a Bloom filter of many, so almost none of it is shuffled.
    """
    fp = with_fingerprint(requests)
    dedup_scope = F.lit(True) if include_posts else (F.col("method") == "GET")
    cand = fp.filter(dedup_scope)
    if seen is not None:
        met = seen.select("fingerprint").join(cand.select("fingerprint"), "fingerprint", "left_semi")
        cand = cand.join(met, "fingerprint", "left_anti")
    cols = [c for c in requests.columns if c not in ("queued_at", "request_id")]
    first = cand.groupBy("fingerprint").agg(
        F.min(F.struct("queued_at", "request_id", *cols)).alias("r")
    ).select("fingerprint", "r.*")
    passed = fp.filter(~dedup_scope)
    return first.select(*requests.columns, "fingerprint").unionByName(passed.select(*requests.columns, "fingerprint"))


def attach_context(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Each response with its request's context fields (inner match on ``request_id``).

    A retried request matches all of its responses; the shuffle join relies on adaptive skew
    handling for a request fetched very many times (a polled page).
    """
    ctx = requests.select("request_id", "context")
    return responses.select("seq", "request_id").join(ctx, "request_id", "inner").select(
        "seq",
        "request_id",
        F.col("context.brand_name").alias("brand_name"),
        F.col("context.slug").alias("slug"),
        F.col("context.category").alias("category"),
        F.col("context.page").alias("page"),
        F.col("context.is_variant").alias("is_variant"),
    )


def limit_per_parent(requests: DataFrame, n: int | None = None) -> DataFrame:
    """Children whose ``pos`` is among the ``n`` smallest distinct positions of their parent.

    Requests without a parent are kept; ``n=None`` keeps everything. The rank filter plans as
    a window group limit, applied before and after the shuffle.
    """
    cols = ["request_id", "parent_request_id", "pos", "url"]
    if n is None:
        return requests.select(*cols)
    roots = requests.filter(F.col("parent_request_id").isNull())
    kids = requests.filter(F.col("parent_request_id").isNotNull())
    w = Window.partitionBy("parent_request_id").orderBy("pos")
    kept = kids.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
    return roots.select(*cols).unionByName(kept.select(*cols))


def failed_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Queued requests without any status-200 response, with attempts and the last status."""
    per_request = responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max((F.col("status") == 200).cast("int")).alias("_ok"),
        F.max(F.struct("fetched_at", "seq", "status")).alias("_last"),
    )
    return (
        requests.select("request_id", "profile", "kind", "url")
        .join(per_request, "request_id", "left")
        .filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
        .select(
            "request_id",
            "profile",
            "kind",
            "url",
            F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts"),
            F.col("_last.status").alias("last_status"),
        )
    )
