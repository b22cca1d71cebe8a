"""Published queries that run the pipeline jobs against a fresh warehouse and read the result.

Each function builds its own warehouse under the session's shared scratch
folder, runs the jobs a scenario needs (one full run, two runs, or monthly
loads) and returns the stored table it is about.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.parsing import SOURCE_FIELDS
from tidemart.functions.time import utc_date, utc_timestamp
from tidemart.operators import marts, quality
from tidemart.operators.bronze import LINEAGE_COLUMNS
from tidemart.operators.changes import change_counts
from tidemart.operators.silver import BUSINESS_COLUMNS, SILVER_COLUMNS
from tidemart.plans import derive, jobs
from tidemart.plans.history import mart_before_and_july
from tidemart.plans.jobs import Warehouse
from tidemart.plans.upkeep import health_of
from tidemart.sinks import tables
from tidemart.sources import landing

UTC = dt.timezone.utc
RUN_AT = dt.datetime(2025, 4, 1, tzinfo=UTC)
MID_YEAR = dt.datetime(2024, 7, 1, tzinfo=UTC)
BRONZE_OUTPUT = (*SOURCE_FIELDS, "coupon_code", *LINEAGE_COLUMNS)


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(tables.workspace(spark, name))


# ------------------------------------------------------------ single steps


def stage_submitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage accepted submissions and acknowledge each one; rejected records are not staged."""
    wh = new_warehouse(spark, "stage")
    jobs.stage_submissions(spark, landing.submissions(spark, data_dir), wh)
    staged = jobs.read_staging(spark, wh)
    return staged.select(
        "record_id", F.lit("accepted").alias("status"), "transaction_id", F.col("submitted_at").alias("staged_at")
    )


def bronze_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the March 2024 files plus staged submissions into bronze with lineage columns."""
    wh = new_warehouse(spark, "bronze")
    jobs.stage_submissions(spark, landing.submissions(spark, data_dir), wh)
    jobs.ingest_bronze(
        spark, landing.file_lines(spark, data_dir), wh,
        run_at=dt.datetime(2024, 4, 1, 6, tzinfo=UTC),
        load_start=dt.datetime(2024, 3, 1, tzinfo=UTC),
        load_end=dt.datetime(2024, 4, 1, tzinfo=UTC),
    )
    return jobs.read_bronze(spark, wh).select(*BRONZE_OUTPUT)


def bronze_products_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bronze products with the latest catalog snapshot (after an earlier one)."""
    wh = new_warehouse(spark, "products")
    snaps = landing.product_snapshots(spark, data_dir)
    jobs.refresh_products(spark, snaps, wh, dt.datetime(2024, 1, 2, tzinfo=UTC), dt.date(2024, 1, 1))
    jobs.refresh_products(spark, snaps, wh, RUN_AT)
    return tables.read(spark, wh.products, jobs.PRODUCTS_SCHEMA)


def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two appends, the second with ``coupon_code``; read back with the merged schema."""
    wh = new_warehouse(spark, "evolve")
    raw = landing.file_lines(spark, data_dir)
    cut = utc_timestamp(MID_YEAR)
    first = landing.typed_file_lines(raw.where(F.col("landed_at") < cut)).drop("landed_at")
    second = landing.typed_file_lines(raw.where(F.col("landed_at") >= cut), keep_coupon=True).drop("landed_at")
    path = wh.path("sales_lines")
    tables.append(first, path)
    tables.append(second, path)
    return tables.read(spark, path, merge_schema=True).select(*SOURCE_FIELDS, "coupon_code", "file_name")


def quarantine_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines that fail a rule or do not parse, with their reasons, to a quarantine table."""
    wh = new_warehouse(spark, "quarantine")
    tables.overwrite(quality.quarantine_reasons(landing.file_lines(spark, data_dir)), wh.quarantine)
    return tables.read(spark, wh.quarantine)


# ------------------------------------------------------------ full runs


def _ingest_all(spark: SparkSession, data_dir: str, wh: Warehouse, run_at=RUN_AT) -> dict[str, int]:
    counts = {"bronze": 0}
    jobs.stage_submissions(spark, landing.submissions(spark, data_dir), wh)
    counts["bronze"] = jobs.ingest_bronze(spark, landing.file_lines(spark, data_dir), wh, run_at)
    counts.update(jobs.upsert_silver(spark, wh, run_at, ingested_at=run_at))
    return counts


def silver_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze over all data cleaned, flagged, deduplicated and upserted into silver."""
    wh = new_warehouse(spark, "silver")
    _ingest_all(spark, data_dir, wh)
    return jobs.read_silver(spark, wh).select(*SILVER_COLUMNS)


def silver_enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver left-joined to the latest catalog snapshot, stored by event date."""
    wh = new_warehouse(spark, "enrich")
    _ingest_all(spark, data_dir, wh)
    jobs.refresh_products(spark, landing.product_snapshots(spark, data_dir), wh, RUN_AT, derive.LATEST_SNAPSHOT)
    jobs.rebuild_enriched(spark, wh)
    return jobs.read_enriched(spark, wh).select(*BUSINESS_COLUMNS, *marts.PRODUCT_COLUMNS)


def full_refresh(spark: SparkSession, data_dir: str, wh: Warehouse, run_at=RUN_AT) -> list[tuple[str, int]]:
    """Every layer in order on one warehouse; returns rows per stage."""
    products = jobs.refresh_products(spark, landing.product_snapshots(spark, data_dir), wh, run_at)
    counts = _ingest_all(spark, data_dir, wh, run_at)
    enriched = jobs.rebuild_enriched(spark, wh)
    jobs.publish_sales_marts(spark, wh, "replace")
    jobs.publish_margin_mart(spark, wh)
    return [
        ("products", products),
        ("bronze", counts["bronze"]),
        ("silver_read", counts["rows_read"]),
        ("silver_merged", counts["rows_merged"]),
        ("enriched", enriched),
    ]


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every layer from raw inputs to the three marts and report rows per stage."""
    wh = new_warehouse(spark, "full")
    counts = full_refresh(spark, data_dir, wh)
    return spark.createDataFrame(counts, "stage string, rows bigint")


# ------------------------------------------------------------ two runs


def _two_runs(spark: SparkSession, data_dir: str, wh: Warehouse, publish) -> None:
    """Run 1 over data arrived before July 2024, run 2 over the rest (whole staging re-read)."""
    jobs.stage_submissions(spark, landing.submissions(spark, data_dir), wh)
    lines = landing.file_lines(spark, data_dir)
    first_at, second_at = dt.datetime(2024, 7, 1, 6, tzinfo=UTC), RUN_AT
    jobs.ingest_bronze(spark, lines, wh, first_at, load_end=MID_YEAR)
    jobs.upsert_silver(spark, wh, first_at, ingested_at=first_at)
    publish(wh)
    jobs.ingest_bronze(spark, lines, wh, second_at, load_start=MID_YEAR)
    jobs.upsert_silver(spark, wh, second_at, ingested_at=second_at)
    publish(wh)


def gold_sales_marts_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sales marts published twice by date-partition replacement; the region mart after run 2."""
    wh = new_warehouse(spark, "gold_replace")
    _two_runs(spark, data_dir, wh, lambda w: jobs.publish_sales_marts(spark, w, "replace"))
    return jobs.read_mart(spark, wh.region_mart, jobs.REGION_SCHEMA)


def gold_sales_marts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sales marts published twice by upsert on (date, dimension); the region mart after run 2."""
    wh = new_warehouse(spark, "gold_upsert")
    _two_runs(spark, data_dir, wh, lambda w: jobs.publish_sales_marts(spark, w, "upsert"))
    return jobs.read_mart(spark, wh.region_mart, jobs.REGION_SCHEMA)


def gold_margin_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin mart published twice from a rebuilt enriched table; the mart after run 2."""
    wh = new_warehouse(spark, "gold_margin")
    snaps = landing.product_snapshots(spark, data_dir)

    def publish(w: Warehouse) -> None:
        jobs.refresh_products(spark, snaps, w, RUN_AT, derive.LATEST_SNAPSHOT)
        jobs.rebuild_enriched(spark, w)
        jobs.publish_margin_mart(spark, w)

    _two_runs(spark, data_dir, wh, publish)
    return jobs.read_mart(spark, wh.margin_mart, jobs.MARGIN_SCHEMA)


def backfill_mart_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute March 2024 of a mart published before July from current silver; other dates stay."""
    wh = new_warehouse(spark, "backfill")
    jobs.stage_submissions(spark, landing.submissions(spark, data_dir), wh)
    lines = landing.file_lines(spark, data_dir)
    first_at = dt.datetime(2024, 7, 1, 6, tzinfo=UTC)
    jobs.ingest_bronze(spark, lines, wh, first_at, load_end=MID_YEAR)
    jobs.upsert_silver(spark, wh, first_at, ingested_at=first_at)
    jobs.publish_sales_marts(spark, wh, "replace")
    jobs.ingest_bronze(spark, lines, wh, RUN_AT, load_start=MID_YEAR)
    jobs.upsert_silver(spark, wh, RUN_AT, ingested_at=RUN_AT)
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    dates = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    jobs.refresh_sales_marts_for_dates(spark, wh, dates)
    return jobs.read_mart(spark, wh.region_mart, jobs.REGION_SCHEMA)


def replace_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """July 2024 rows of the all-data mart replace only their dates in the earlier mart."""
    wh = new_warehouse(spark, "replace")
    target, new = mart_before_and_july(spark, data_dir)
    tables.replace_partitions(target, wh.region_mart, "event_date", sort_by=("event_date", "region"), small=True)
    tables.replace_partitions(new, wh.region_mart, "event_date", sort_by=("event_date", "region"), small=True)
    return jobs.read_mart(spark, wh.region_mart, jobs.REGION_SCHEMA)


# ------------------------------------------------------------ monthly loads


def load_months(spark: SparkSession, data_dir: str) -> list[dt.datetime]:
    """First instants (UTC) of the months in which files landed or submissions arrived, in order."""

    def months(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.trunc(utc_date(column), "month").alias("m"))

    found = months(landing.file_lines(spark, data_dir), "landed_at").unionByName(months(landing.submissions(spark, data_dir), "submitted_at"))
    return [dt.datetime(m.year, m.month, 1, tzinfo=UTC) for m in sorted(tables.distinct_values(found, "m"))]


def _next_month(m: dt.datetime) -> dt.datetime:
    return (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def run_load(
    spark: SparkSession,
    lines: DataFrame,
    wh: Warehouse,
    month: dt.datetime,
    run_at: dt.datetime,
    refresh_marts: bool = True,
    stop_after_bronze: bool = False,
) -> dict:
    """One monthly load: bronze append, silver upsert, and a mart refresh limited to affected dates."""
    end = _next_month(month)
    appended = jobs.ingest_bronze(spark, lines, wh, run_at, load_start=month, load_end=end, staged_since=month)
    if stop_after_bronze:
        return {"bronze": appended}
    counts = jobs.upsert_silver(spark, wh, run_at, ingested_at=run_at, load=f"{month:%Y-%m}")
    if refresh_marts:
        jobs.refresh_sales_marts_for_dates(spark, wh, counts["touched_dates"])
    return {"bronze": appended, **counts}


def _monthly(spark: SparkSession, data_dir: str, name: str, refresh_marts: bool, interrupt: dt.datetime | None = None):
    wh = new_warehouse(spark, name)
    jobs.stage_submissions(spark, landing.submissions(spark, data_dir), wh)
    lines = landing.file_lines(spark, data_dir)
    for month in load_months(spark, data_dir):
        run_at = _next_month(month) + dt.timedelta(hours=6)
        if interrupt is not None and month == interrupt:
            run_load(spark, lines, wh, month, run_at, refresh_marts, stop_after_bronze=True)
        run_load(spark, lines, wh, month, run_at, refresh_marts)
    return wh


def incremental_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loads applied in order, each refreshing only its affected mart dates; the final region mart."""
    wh = _monthly(spark, data_dir, "incremental", refresh_marts=True)
    return jobs.read_mart(spark, wh.region_mart, jobs.REGION_SCHEMA)


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loads where September 2024 stops after bronze and is restarted; the final silver."""
    wh = _monthly(spark, data_dir, "resume", refresh_marts=True, interrupt=dt.datetime(2024, 9, 1, tzinfo=UTC))
    return jobs.read_silver(spark, wh).select(*BUSINESS_COLUMNS)


def silver_upsert_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored by event date after monthly loads, with the partition holding each row."""
    wh = _monthly(spark, data_dir, "silver_by_date", refresh_marts=False)
    tables.ensure(spark, wh.silver)
    silver = jobs.read_silver(spark, wh)
    part = F.regexp_extract(F.col("_metadata.file_path"), r"event_date=([^/]+)/", 1)
    partition_date = F.when(part != tables.NULL_PARTITION, F.try_to_date(part, "yyyy-MM-dd"))
    return silver.select(*BUSINESS_COLUMNS, partition_date.alias("partition_date"))


def _sales_of(silver: DataFrame, ids: DataFrame, number: int) -> DataFrame:
    """The business columns of the ``number`` sales ``ids``; silver is shuffled only if tasks can't hold the ids."""
    wanted = ids.select(F.col("transaction_id").alias("_id"))
    wanted = F.broadcast(wanted) if number <= jobs.KEYS_IN_MEMORY else wanted
    return silver.select(*BUSINESS_COLUMNS).join(wanted, F.col("transaction_id").eqNullSafe(F.col("_id")), "left_semi")


def replay_loads_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly load: lines, and sales inserted, changed or left unchanged in silver."""
    wh = new_warehouse(spark, "replay")
    jobs.stage_submissions(spark, landing.submissions(spark, data_dir), wh)
    lines = landing.file_lines(spark, data_dir)
    report = []
    for month in load_months(spark, data_dir):
        end = _next_month(month)
        run_at = end + dt.timedelta(hours=6)
        appended = jobs.ingest_bronze(spark, lines, wh, run_at, load_start=month, load_end=end, staged_since=month)
        at = utc_timestamp(run_at)
        load = jobs.read_bronze(spark, wh).where((F.col("ingestion_date") == utc_date(at)) & (F.col("_ingested_at") == at))
        keys = load.select("transaction_id").distinct()
        silver = tables.read_or_none(spark, wh.silver, jobs.SILVER_SCHEMA)
        inserted, totals = keys.count(), (0, 0)
        if silver is None:
            jobs.upsert_silver(spark, wh, run_at, ingested_at=run_at)
        else:
            # few sales of a load are stored already: only these are compared in full
            ids_path, before_path = wh.scratch("known"), wh.scratch("before")
            ids = silver.select("transaction_id")
            known, stored = tables.stage_counted(spark, ids.join(keys, ids["transaction_id"].eqNullSafe(keys["transaction_id"]), "left_semi"), ids_path)
            before = tables.stage(spark, _sales_of(silver, known, stored), before_path)
            jobs.upsert_silver(spark, wh, run_at, ingested_at=run_at)
            after = _sales_of(jobs.read_silver(spark, wh), known, stored)
            c = change_counts(before, after, ["transaction_id"], list(BUSINESS_COLUMNS[1:]))
            inserted, totals = inserted - stored, c.agg(F.sum("updated"), F.sum("unchanged")).collect()[0]
            tables.drop_staged(spark, ids_path)
            tables.drop_staged(spark, before_path)
        report.append((month.date(), appended, inserted, *[int(v or 0) for v in totals]))
    return spark.createDataFrame(report, "load_month date, lines bigint, inserted bigint, updated bigint, unchanged bigint")


# ------------------------------------------------------------ serving over stored marts


def mart_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored mart exists and can be read, with an overall status."""
    wh = new_warehouse(spark, "health")
    full_refresh(spark, data_dir, wh)
    return health_of(spark, {
        "daily_sales_by_region": (wh.region_mart, jobs.REGION_SCHEMA),
        "daily_sales_by_category": (wh.category_mart, jobs.CATEGORY_SCHEMA),
        "daily_margin_by_category": (wh.margin_mart, jobs.MARGIN_SCHEMA),
    })


def sql_over_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored marts as views and answer ad-hoc SQL: rows and revenue per mart."""
    wh = new_warehouse(spark, "sql")
    full_refresh(spark, data_dir, wh)
    marts = {
        "daily_sales_by_region": (wh.region_mart, jobs.REGION_SCHEMA),
        "daily_sales_by_category": (wh.category_mart, jobs.CATEGORY_SCHEMA),
        "daily_margin_by_category": (wh.margin_mart, jobs.MARGIN_SCHEMA),
    }
    for name, (path, schema) in marts.items():
        jobs.read_mart(spark, path, schema).createOrReplaceTempView(name)
    listed = [r.viewName for r in spark.sql("SHOW VIEWS").collect() if r.viewName in marts]
    union = " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS row_count, sum(total_revenue) AS revenue FROM {n}" for n in sorted(listed)
    )
    return spark.sql(union)


