"""Catalogue jobs: one shop's product responses -> published details, product list, rejects.

Each job extracts fields once and writes them to a work table (so HTML is parsed once and the
later stages survive a lost executor), then derives the 19-column details, the six-column
list and the rejects from that table and publishes them by retailer and day.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.time import utc_date
from shelfwise.operators.details import conform_details, product_list, split_rejects
from shelfwise.profiles import shop_profiles, with_profile
from shelfwise.schemas import DETAILS_COLUMNS, LIST_COLUMNS, LIST_SCHEMA, ORDER_COLUMNS, PARTITION_COLUMNS
from shelfwise.session import checkpoint_root, fresh_dir, ship_package
from shelfwise.sources.catalog import register_release
from shelfwise.sources.increments import derived
from shelfwise.sources.releases import read_released, release, release_name
from shelfwise.sources.responses import read_table


def latest_fetch_day(spark: SparkSession, data_root: str) -> str:
    """``yyyy-MM-dd`` of the latest UTC fetch day in the landed responses (today if none).

    The run date a job uses when it is given none: the day the crawl being processed ended.
    """
    day = read_table(spark, data_root, "crawl_responses").agg(F.max(utc_date("fetched_at"))).first()[0]
    return (day or _dt.datetime.now(_dt.timezone.utc).date()).isoformat()


#: The SQL table over all published days.
DETAILS_TABLE = "catalogue_details"
SHOP_CONSTANTS = ["base_url", "retailer_locale", "retailer_locale_name"]


@dataclass
class ShopTables:
    fields: DataFrame
    details: DataFrame
    listing: DataFrame
    rejects: DataFrame


def shop_fields(responses: DataFrame, requests: DataFrame | None, profiles: DataFrame, profile: str) -> DataFrame:
    """Resolved product fields of one shop, one row per (seq, variant_pos), with reasons."""
    if profile == "uk":
        from shelfwise.operators.uk import parse_uk_documents, uk_fields

        docs = with_profile(parse_uk_documents(responses, requests), profiles, SHOP_CONSTANTS)
        return uk_fields(docs)
    if profile == "dk":
        from shelfwise.operators.dk import dk_fields, dk_pages

        pages = with_profile(dk_pages(responses), profiles, SHOP_CONSTANTS)
        return dk_fields(pages)
    if profile == "de":
        from shelfwise.operators.de import de_fields, de_pages

        pages = with_profile(de_pages(responses), profiles, SHOP_CONSTANTS)
        return de_fields(pages)
    raise ValueError(f"unknown profile {profile!r}")


def _code_signature() -> str:
    """A digest of this package's source, so parsed tables of older code are never reused."""
    global _CODE_SIG
    if _CODE_SIG is None:
        h = hashlib.sha256()
        pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        for folder, _dirs, files in sorted(os.walk(pkg)):
            for f in sorted(files):
                if f.endswith(".py"):
                    with open(os.path.join(folder, f), "rb") as fh:
                        h.update(f.encode() + fh.read())
        _CODE_SIG = h.hexdigest()[:16]
    return _CODE_SIG


_CODE_SIG: str | None = None


def parsed_shop_fields(spark: SparkSession, data_root: str, profile: str) -> DataFrame:
    """One shop's product fields, for which each landed file of pages is parsed once.

    The fields of each file are kept below the checkpoint root, for this version of the code and of the
    shop's constants. uk brands come from the requests and are attached on every call, so that a request
    that lands after its pages still counts.
    """
    profiles = shop_profiles(spark, data_root)
    constants = profiles.where(F.col("profile") == profile).select(*SHOP_CONSTANTS).collect()
    table = f"{data_root}/crawl_responses.parquet"
    version = hashlib.sha256(repr((table, _code_signature(), constants)).encode()).hexdigest()[:24]
    store = f"{checkpoint_root(spark)}/parsed-fields/{profile}-{version}"
    fields = derived(spark, table, store, lambda pages: shop_fields(pages, None, profiles, profile))
    if profile != "uk":
        return fields
    from shelfwise.operators.uk import with_request_brand

    return with_request_brand(fields, read_table(spark, data_root, "crawl_requests"))


def parsed_shops(spark: SparkSession, data_root: str, shops: tuple = ("dk", "de", "uk")) -> dict[str, DataFrame]:
    """The parsed fields of several shops.

    New pages of all shops are parsed at the same time, so one shop's last tasks leave no cores idle.
    """
    # Both are set up once per session, before the shops share them.
    checkpoint_root(spark)
    ship_package(spark)
    with ThreadPoolExecutor(len(shops)) as pool:
        return dict(zip(shops, pool.map(lambda shop: parsed_shop_fields(spark, data_root, shop), shops)))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and continue from the written table (cuts lineage, parses once)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def shop_tables(fields: DataFrame, run_date: str | Column) -> ShopTables:
    """Details, list and rejects of parsed fields; ``run_date`` may be a column of ``fields``."""
    good, rejects = split_rejects(fields)
    details = conform_details(good, run_date)
    listing = product_list(details)
    rej = rejects.join(
        fields.select("seq", "retailer_locale_name", F.lit(run_date).alias("scrape_date")).dropDuplicates(["seq"]), "seq", "left"
    )
    return ShopTables(fields, details, listing, rej)


def publish_shop(tables: ShopTables, root: str, days: list[tuple[str, str]]) -> None:
    """Publish details sorted by name, the list and the rejects of exactly the given retailer-days, all at once."""
    details = tables.details.orderBy(*PARTITION_COLUMNS, "product_name", *ORDER_COLUMNS).select(*DETAILS_COLUMNS)
    release(details.sparkSession, root, {"details": details, "list": tables.listing, "rejects": tables.rejects}, days)


def run_shop_job(
    spark: SparkSession,
    data_root: str,
    profile: str,
    run_date: str | None = None,
    out_root: str | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Build, publish and return one shop's product list for ``run_date``."""
    run_date = run_date or latest_fetch_day(spark, data_root)
    requests = read_table(spark, data_root, "crawl_requests")
    profiles = shop_profiles(spark, data_root)
    out_root = out_root or fresh_dir(spark, "catalogue")
    if responses is None:
        fields = parsed_shop_fields(spark, data_root, profile)
    else:
        fields = materialize(shop_fields(responses, requests, profiles, profile), fresh_dir(spark, f"fields-{profile}"))
    tables = shop_tables(fields, run_date)
    names = [r[0] for r in profiles.filter(F.col("profile") == profile).select("retailer_locale_name").collect()]
    publish_shop(tables, out_root, [(name, run_date) for name in names])
    listing = read_released(spark, out_root, "list", LIST_SCHEMA)
    mine = listing.filter((F.col("scrape_date") == F.lit(run_date).cast("date")) & F.col("retailer_locale_name").isin(names))
    return mine.select(*LIST_COLUMNS)


def dk_catalogue_job(spark: SparkSession, data_root: str, run_date: str | None = None, out_root: str | None = None) -> DataFrame:
    return run_shop_job(spark, data_root, "dk", run_date, out_root)


def de_catalogue_job(spark: SparkSession, data_root: str, run_date: str | None = None, out_root: str | None = None) -> DataFrame:
    return run_shop_job(spark, data_root, "de", run_date, out_root)


def uk_catalogue_job(spark: SparkSession, data_root: str, run_date: str | None = None, out_root: str | None = None) -> DataFrame:
    return run_shop_job(spark, data_root, "uk", run_date, out_root)


def job_key(retailer_locale: str, run_date: str) -> str:
    """Ledger key ``<shop>-<yyyyMMdd>`` of one shop's run."""
    return f"{retailer_locale.lower()}-{_dt.date.fromisoformat(run_date).strftime('%Y%m%d')}"


LEDGER_SCHEMA = "event_id bigint, ts timestamp, job_name string, status string, message string"


def record_status(spark: SparkSession, ledger_path: str, job_name: str, status: str, message: str | None = None) -> None:
    """Append one event to the run ledger (a Parquet table of job events)."""
    import time
    import uuid

    event_id = int(time.time() * 1000) * 1000 + uuid.uuid4().int % 1000
    row = [(event_id, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), job_name, status, message)]
    spark.createDataFrame(row, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)


def all_shops_catalogue_job(
    spark: SparkSession,
    data_root: str,
    run_date: str | None = None,
    out_root: str | None = None,
    table: str = DETAILS_TABLE,
) -> DataFrame:
    """Daily workflow: every shop's job, published under one root, registered for SQL.

    The shops run at the same time, so one shop's last tasks leave no cores idle. A failing shop is recorded
    ``FAILED`` in the ledger at ``<out_root>/ledger`` and does not stop the others. Returns the union of the
    product lists.
    """
    out_root = out_root or fresh_dir(spark, "workflow")
    run_date = run_date or latest_fetch_day(spark, data_root)
    constants = {r["profile"]: r["retailer_locale"] for r in shop_profiles(spark, data_root).select("profile", "retailer_locale").collect()}
    started = release_name()
    keys = {profile: job_key(constants.get(profile, profile), run_date) for profile in ("dk", "de", "uk")}
    for key in keys.values():
        record_status(spark, f"{out_root}/ledger", key, "RUNNING")
    ship_package(spark)
    # Makes the empty folders that every shop's run reads; made by several runs at once, they could fail one another.
    read_released(spark, out_root, "list", LIST_SCHEMA)
    with ThreadPoolExecutor(len(keys)) as pool:
        running = {pool.submit(run_shop_job, spark, data_root, profile, run_date, out_root): key for profile, key in keys.items()}
        # The ledger is written here alone: concurrent appends to one folder could lose events.
        for done in as_completed(running):
            error = done.exception()
            record_status(spark, f"{out_root}/ledger", running[done], "FAILED" if error else "SUCCEEDED", str(error) if error else None)
    register_release(spark, out_root, table, since=started)
    listing = read_released(spark, out_root, "list", LIST_SCHEMA)
    return listing.filter(F.col("scrape_date") == F.lit(run_date).cast("date"))


def _landed_days(responses: DataFrame) -> DataFrame:
    """Each UTC fetch day with a digest of its responses, from two narrow columns."""
    return responses.groupBy(utc_date("fetched_at").cast("string").alias("day")).agg(
        F.concat_ws("-", F.count("*"), F.sum(F.xxhash64("seq").bitwiseAND(0xFFFFFFFF))).alias("digest")
    )


def incremental_catalogue_job(spark: SparkSession, data_root: str, out_root: str | None = None, table: str = "catalogue_by_day") -> DataFrame:
    """The catalogue of every fetch day, built from that day's pages alone.

    ``<out_root>/days`` remembers which responses each day was built from. A run parses only the
    pages of days that are new or have changed since, replaces exactly their retailer-days and leaves all
    others. The days are noted last, so a run that stops in between is repeated in full.
    """
    out_root = out_root or fresh_dir(spark, "daily-catalogue")
    responses, requests = (read_table(spark, data_root, f"crawl_{name}") for name in ("responses", "requests"))
    profiles = shop_profiles(spark, data_root)
    done, started = f"{out_root}/days", release_name()
    spark.createDataFrame([], "day string, digest string").write.mode("ignore").parquet(done)
    known = spark.read.schema("day string, digest string").parquet(done)
    # One row per day: small enough for the driver, however many pages landed.
    built, landed = ({r["day"]: r["digest"] for r in t.collect()} for t in (known, _landed_days(responses)))
    new = {day: digest for day, digest in landed.items() if built.get(day) != digest}
    if new:
        # The plain lower bound lets the scan skip the row groups of earlier days.
        since = F.lit(f"{min(new)}T00:00:00Z").cast("timestamp")
        pages = responses.where((F.col("fetched_at") >= since) & utc_date("fetched_at").cast("string").isin(list(new)))

        def build(shop: Row) -> None:
            fields = materialize(shop_fields(pages, requests, profiles, shop["profile"]), fresh_dir(spark, f"fields-{shop['profile']}"))
            tables = shop_tables(fields, utc_date("fetched_at").cast("string"))
            publish_shop(tables, out_root, [(shop["retailer_locale_name"], day) for day in new])

        ship_package(spark)
        shops = profiles.select("profile", "retailer_locale_name").collect()
        with ThreadPoolExecutor(max(1, len(shops))) as pool:
            list(pool.map(build, shops))
        spark.createDataFrame(sorted((built | new).items()), "day string, digest string").coalesce(1).write.mode("overwrite").parquet(done)
    register_release(spark, out_root, table, since=started)
    return read_released(spark, out_root, "list", LIST_SCHEMA)
