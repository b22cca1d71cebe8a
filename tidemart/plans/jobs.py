"""Pipeline jobs: each reads its inputs, runs operators and persists one layer.

A ``Warehouse`` names the folders of one deployment.  Jobs take the clock
(``run_at``) as an argument, so reruns are reproducible, and return row counts
observed during their writes.  Stored silver keeps three hidden columns
(``_arrived_at``, ``_origin``, ``_event_text``) so later loads can be ordered
against stored versions; readers project them away.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.parsing import SOURCE_FIELDS
from tidemart.functions.time import utc_date, utc_timestamp
from tidemart.operators import marts
from tidemart.operators.dedup import latest_per_key
from tidemart.operators.bronze import BRONZE_COLUMNS, file_rows_to_bronze, staged_to_bronze, union_sources

from tidemart.operators.silver import SILVER_STORED, latest_versions, to_silver_shape, version_order
from tidemart.sinks import tables
from tidemart.sources import landing
from tidemart.sources.submissions import judge_submissions, staged_rows

_STR, _INT, _DBL = T.StringType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _BOOL = T.TimestampType(), T.DateType(), T.BooleanType()


def _source_type(f: str, date_as: T.DataType) -> T.DataType:
    if f in ("quantity", "discount_pct"):
        return _INT
    if f in ("unit_price", "discount_amount", "total_amount"):
        return _DBL
    return date_as if f == "event_date" else _STR


STAGING_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(f, _source_type(f, _STR)) for f in SOURCE_FIELDS]
    + [T.StructField("submitted_at", _TS)]
)
_BRONZE_TYPES = {
    "coupon_code": _STR, "_ingested_at": _TS, "_source_file": _STR, "ingestion_date": _DATE,
    "_arrived_at": _TS, "_origin": _STR,
}
BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, _BRONZE_TYPES.get(c) or _source_type(c, _STR)) for c in BRONZE_COLUMNS]
)
_SILVER_TYPES = {
    "_is_valid": _BOOL, "_source_file": _STR, "_ingested_at": _TS, "ingestion_date": _DATE,
    "_updated_at": _TS, "_arrived_at": _TS, "_origin": _STR, "_event_text": _STR,
}
SILVER_SCHEMA = T.StructType(
    [T.StructField(c, _SILVER_TYPES.get(c) or _source_type(c, _DATE)) for c in SILVER_STORED]
)
CATALOG_IN_MEMORY = 1_000_000  # products, of which four short columns are sent to every executor
KEYS_IN_MEMORY = 1_000_000  # keys with a new version that are sent to every executor
TOUCHED_SCHEMA = T.StructType([T.StructField("event_date", _DATE)])
PRODUCTS_SCHEMA = T.StructType(list(landing.PRODUCT_SCHEMA.fields) + [T.StructField("_ingested_at", _TS)])
ENRICHED_SCHEMA = T.StructType(
    list(SILVER_SCHEMA.fields)
    + [T.StructField("supplier", _STR), T.StructField("cost_price", _DBL), T.StructField("is_active", _BOOL)]
)
_MART_TYPES = {
    "event_date": _DATE, "region": _STR, "category": _STR, "total_revenue": _DBL,
    "total_transactions": _INT, "total_units": _INT, "avg_discount_pct": _DBL, "avg_unit_price": _DBL,
    "total_cost": _DBL, "gross_margin": _DBL, "margin_pct": _DBL,
}


def mart_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, _MART_TYPES[c]) for c in columns])


REGION_SCHEMA = mart_schema(marts.REGION_MART_COLUMNS)
CATEGORY_SCHEMA = mart_schema(marts.CATEGORY_MART_COLUMNS)
MARGIN_SCHEMA = mart_schema(marts.MARGIN_MART_COLUMNS)


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one deployment."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def bronze(self) -> str:
        return self.path("bronze_sales")

    @property
    def products(self) -> str:
        return self.path("bronze_products")

    @property
    def silver(self) -> str:
        return self.path("silver_sales")

    @property
    def enriched(self) -> str:
        return self.path("silver_enriched")

    @property
    def region_mart(self) -> str:
        return self.path("daily_sales_by_region")

    @property
    def category_mart(self) -> str:
        return self.path("daily_sales_by_category")

    @property
    def margin_mart(self) -> str:
        return self.path("daily_margin_by_category")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine_sales")

    @property
    def replacements(self) -> str:
        """Log of the partition replacements that were begun and done."""
        return self.path("replacements")

    def scratch(self, name: str) -> str:
        return self.path(f"_scratch/{name}-{uuid.uuid4().hex[:8]}")


def _ts(value) -> Column:
    return utc_timestamp(value)


# ---------------------------------------------------------------- staging


def stage_submissions(spark: SparkSession, submissions: DataFrame, wh: Warehouse) -> int:
    """Append accepted submissions not staged yet; returns the number newly staged.

    Records are judged one by one; a record id already in staging is never
    appended again, so a rerun over the same submissions stages nothing.
    """
    accepted = staged_rows(judge_submissions(submissions))
    existing = tables.read_or_none(spark, wh.staging, STAGING_SCHEMA)
    if existing is not None:
        accepted = accepted.join(existing.select("record_id"), "record_id", "left_anti")
    return tables.append(accepted.select(*STAGING_SCHEMA.fieldNames()), wh.staging)


def read_staging(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    return tables.read_or_none(spark, wh.staging, STAGING_SCHEMA)


# ---------------------------------------------------------------- bronze


def ingest_bronze(
    spark: SparkSession,
    raw_lines: DataFrame,
    wh: Warehouse,
    run_at: dt.datetime,
    load_start: dt.datetime | None = None,
    load_end: dt.datetime | None = None,
    staged_since: dt.datetime | None = None,
    with_coupon: bool = True,
) -> int:
    """Append one load to bronze: its file lines plus staged records submitted before ``load_end``.

    The load is the files whose ``landed_at`` lies in [load_start, load_end).
    By default the whole staging table up to ``load_end`` is read on each run;
    ``staged_since`` limits it to the load's own window.  Lines are typed with the
    fixed source schema and stamped with ``run_at``.  Bronze is partitioned by
    ``ingestion_date``; a load that adds ``coupon_code`` widens the table.
    """
    lines = raw_lines
    if load_start is not None:
        lines = lines.where(F.col("landed_at") >= _ts(load_start))
    if load_end is not None:
        lines = lines.where(F.col("landed_at") < _ts(load_end))
    run = _ts(run_at)
    part = file_rows_to_bronze(landing.typed_file_lines(lines, keep_coupon=with_coupon), run)
    if not with_coupon:
        part = part.drop("coupon_code")
    staging = read_staging(spark, wh)
    staged_part = None
    if staging is not None:
        if load_end is not None:
            staging = staging.where(F.col("submitted_at") < _ts(load_end))
        if staged_since is not None:
            staging = staging.where(F.col("submitted_at") >= _ts(staged_since))
        staged_part = staged_to_bronze(staging, run)
        if not with_coupon:
            staged_part = staged_part.drop("coupon_code")
    rows = union_sources(part, staged_part)
    run_date = run_at.astimezone(dt.timezone.utc) if run_at.tzinfo else run_at
    return tables.append_partition(rows, wh.bronze, "ingestion_date", run_date.date())


def read_bronze(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Bronze with every column any load added; older rows read new columns as NULL."""
    return tables.read(spark, wh.bronze, BRONZE_SCHEMA, merge_schema=True)


# ---------------------------------------------------------------- products


def refresh_products(
    spark: SparkSession, snapshots: DataFrame, wh: Warehouse, run_at: dt.datetime, snapshot_date=None
) -> int:
    """Replace the bronze product table with one catalog snapshot (default the latest)."""
    rows = landing.snapshot(snapshots, snapshot_date).select(*landing.PRODUCT_FIELDS, _ts(run_at).alias("_ingested_at"))
    return tables.overwrite(rows, wh.products)


# ---------------------------------------------------------------- silver


def upsert_partitioned(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    keys: list[str],
    partition_col: str,
    schema: T.StructType,
    scratch: str,
    order=None,
    sort_by: tuple[str, ...] = (),
    target: DataFrame | None = None,
    deduplicated: bool = False,
    small: bool = False,
    before_write: Callable[[list], None] | None = None,
    log: str | None = None,
) -> list:
    """Upsert ``new_rows`` into a partitioned table, rewriting only touched partitions.

    Touched partitions are those of the new rows and of the stored rows they
    replace, so a key whose partition value changed leaves its old partition.
    With ``order`` the newer version wins (keys match NULL-safe); without it the
    new row always wins.  Partitions left without rows are overwritten empty.
    Returns the touched partition values, which ``before_write`` also gets before
    a stored row changes.  ``deduplicated`` says the new rows already hold one row
    per key.  With a ``log``, which needs an ``order``, a replacement that is stopped halfway
    can be finished (``tables.finish_replacements``), and stored rows that stay are written once.
    """
    if target is None:
        target = tables.read_or_none(spark, path, schema)
    if order is not None and not deduplicated:
        new_rows = latest_per_key(new_rows, keys, order())
    if target is None:
        _, written = tables.write_partitions(
            new_rows.select(*schema.fieldNames()), path, partition_col, sort_by=sort_by, small=small
        )
        p_type = schema[partition_col].dataType
        return [_from_partition_text(v, p_type) for v in written]
    nk = new_rows.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    replaced = target.join(nk, _key_match(target, nk, keys), "left_semi").select(*keys, partition_col)
    replaced_path = f"{scratch}-replaced"
    if order is not None:
        # few stored rows have a new version: their keys are kept, so that all others need no shuffle by key
        replaced, replaced_rows = tables.stage_counted(spark, replaced, replaced_path)
    new_dates = new_rows.select(partition_col, F.lit(True).alias("_new"))
    sides = new_dates.unionByName(replaced.select(partition_col, F.lit(False).alias("_new")))
    gains = {r[0]: r[1] for r in sides.groupBy(partition_col).agg(F.max("_new")).collect()}
    touched = list(gains)
    part_rows = target.where(_is_any(partition_col, touched))
    winners = new_rows.select(*schema.fieldNames())
    few = order is not None and replaced_rows <= KEYS_IN_MEMORY
    if order is not None:
        # every stored version of a touched key lies in a touched partition
        nk = replaced.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        nk = F.broadcast(nk) if few else nk
        stored, contested = (df.join(nk, _key_match(df, nk, keys), "left_semi") for df in (part_rows, winners))
        inserted = winners.join(nk, _key_match(winners, nk, keys), "left_anti")
        winners = inserted.unionByName(latest_per_key(stored.unionByName(contested), keys, order()))
    kept = part_rows.join(nk, _key_match(part_rows, nk, keys), "left_anti")
    winners = winners.select(*schema.fieldNames())
    if log is not None:
        told = None if before_write is None else partial(before_write, touched)
        # partitions that only lose rows are written whole: one without any new row would need a job of its own
        losing = _is_any(partition_col, [v for v, gained in gains.items() if not gained])
        tables.replace_recorded(
            spark, winners.unionByName(kept.where(losing)), scratch, path, log, partition_col, touched, sort_by, told,
            kept=kept.where(~losing), kept_as_read=few,
        )
    else:
        staged = tables.stage(spark, kept.unionByName(winners), scratch, schema)
        if before_write is not None:
            before_write(touched)
        tables.replace_partitions(staged, path, partition_col, cleared=touched, sort_by=sort_by, small=small)
        tables.drop_staged(spark, scratch)
    if order is not None:
        tables.drop_staged(spark, replaced_path)
    return touched


def _is_any(column: str, values: list) -> Column:
    """Whether ``column`` has one of ``values``, among which NULL may be; never NULL itself."""
    found = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in values else found


def _from_partition_text(text: str, data_type: T.DataType):
    if text == tables.NULL_PARTITION:
        return None
    if isinstance(data_type, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return int(text)
    return text


def _key_match(left: DataFrame, nk: DataFrame, keys: list[str]) -> Column:
    """NULL-safe equality of ``left``'s keys with the ``_k_``-prefixed keys of ``nk``."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(nk[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return cond


def upsert_silver(
    spark: SparkSession,
    wh: Warehouse,
    run_at: dt.datetime,
    ingested_at: dt.datetime | None = None,
    load: str | None = None,
) -> dict:
    """Clean, flag and deduplicate bronze rows and upsert them into silver by ``transaction_id``.

    With ``ingested_at`` only the bronze rows of that run are read (the
    ``ingestion_date`` partition is pruned); otherwise all of bronze.  A stored
    newer version is never replaced by an older one, so replays change no
    business column.  Silver is stored by ``event_date``.  Returns the rows read
    and merged and the touched event dates (the dates whose marts may change).  A
    named ``load`` that is run again also returns the dates its earlier runs touched.
    """
    bronze = read_bronze(spark, wh)
    if ingested_at is not None:
        at = _ts(ingested_at)
        bronze = bronze.where((F.col("ingestion_date") == utc_date(at)) & (F.col("_ingested_at") == at))
    counted, obs = tables.counted(bronze, "silver_read")
    winners, merged = tables.counted(latest_versions(to_silver_shape(counted, _ts(run_at)).select(*SILVER_STORED)), "silver_merged")
    new_path = wh.scratch("silver_new")
    stored = tables.read_or_none(spark, wh.silver, SILVER_SCHEMA) is not None
    if stored:
        winners = tables.stage(spark, winners, new_path, SILVER_SCHEMA)
    touched = merge_into_silver(spark, wh, winners, load)  # the first load is written once, as nothing is compared with it
    rows_read, merged_rows = tables.observed_rows(obs), tables.observed_rows(merged)
    if stored:
        tables.drop_staged(spark, new_path)
    return {"rows_read": rows_read, "rows_merged": merged_rows, "touched_dates": touched}


def merge_into_silver(spark: SparkSession, wh: Warehouse, winners: DataFrame, load: str | None = None) -> list:
    """Upserts ``winners``, one version per sale, and returns the event dates that changed.

    A sale that moves to another date leaves its old one, which can't be told any
    more once silver is written.  So the dates of a named ``load`` are stored first;
    if it stops before its marts are refreshed, its next run gets them again.
    """
    log = wh.path(f"touched_dates/load={load}")

    def remember(dates: list) -> None:
        if load is not None:
            tables.append(spark.createDataFrame([(d,) for d in dates], TOUCHED_SCHEMA).coalesce(1), log)

    tables.finish_replacements(spark, wh.replacements)
    touched = upsert_partitioned(
        spark, wh.silver, winners, ["transaction_id"], "event_date", SILVER_SCHEMA,
        wh.scratch("silver_merge"), order=version_order, deduplicated=True, before_write=remember, log=wh.replacements,
    )
    stored = tables.read_or_none(spark, log, TOUCHED_SCHEMA) if load is not None else None
    return touched if stored is None else list({*touched, *tables.distinct_values(stored, "event_date")})


def read_silver(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return tables.read_or_empty(spark, wh.silver, SILVER_SCHEMA)


# ---------------------------------------------------------------- enriched


def rebuild_enriched(spark: SparkSession, wh: Warehouse) -> int:
    """Overwrite the enriched table (data and schema) with silver left-joined to bronze products.

    Silver is stored by event date as well, so with a catalog that every task can hold
    its rows stay where they are read.
    """
    silver = read_silver(spark, wh)
    products = tables.read(spark, wh.products, PRODUCTS_SCHEMA)
    if products.count() <= CATALOG_IN_MEMORY:
        return tables.overwrite_as_read(marts.enrich(silver, F.broadcast(products)), wh.enriched, ["event_date"])
    return tables.overwrite(marts.enrich(silver, products), wh.enriched, ["event_date"])


def read_enriched(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return tables.read_or_empty(spark, wh.enriched, ENRICHED_SCHEMA)


# ---------------------------------------------------------------- gold


def _publish(spark: SparkSession, wh: Warehouse, agg: DataFrame, path: str, dim: str, mode: str, schema) -> int:
    agg = agg.select(*schema.fieldNames())
    if mode == "replace":
        return tables.replace_partitions(agg, path, "event_date", sort_by=("event_date", dim), small=True)
    if mode == "upsert":
        return upsert_partitioned(
            spark, path, agg, ["event_date", dim], "event_date", schema, wh.scratch("mart"),
            sort_by=("event_date", dim), small=True,
        )
    raise ValueError(f"unknown publish mode {mode!r}")


def publish_sales_marts(spark: SparkSession, wh: Warehouse, mode: str = "replace") -> dict[str, int]:
    """Publish both daily sales marts from valid silver.

    ``replace``: only the event dates present in each new aggregate are
    rewritten; other dates keep their rows.  ``upsert``: groups are matched on
    (event_date, dimension), NULL-safe; absent groups keep their rows.  Marts
    are stored by ``event_date``, one file per date, sorted by the dimension.
    """
    valid = marts.valid_sales(read_silver(spark, wh))
    return {
        "region": _publish(spark, wh, marts.sales_by_region(valid), wh.region_mart, "region", mode, REGION_SCHEMA),
        "category": _publish(
            spark, wh, marts.sales_by_category(valid), wh.category_mart, "category", mode, CATEGORY_SCHEMA
        ),
    }


def publish_margin_mart(spark: SparkSession, wh: Warehouse) -> int:
    """Publish the margin mart from enriched sales, replacing only the dates present."""
    agg = marts.margin_by_category(marts.valid_active_sales(read_enriched(spark, wh)))
    return _publish(spark, wh, agg, wh.margin_mart, "category", "replace", MARGIN_SCHEMA)


def refresh_sales_marts_for_dates(spark: SparkSession, wh: Warehouse, dates: list) -> None:
    """Recompute both sales marts for ``dates`` from silver; dates left without valid sales are emptied.

    Only the silver partitions of those dates are listed and read (each exists
    after the upsert that touched it); each mart's rewrite touches only those
    dates.
    """
    if not dates:
        return
    silver = tables.read_partitions(spark, wh.silver, "event_date", dates, SILVER_SCHEMA)
    valid = marts.valid_sales(silver)
    for agg, path, dim, schema in (
        (marts.sales_by_region(valid), wh.region_mart, "region", REGION_SCHEMA),
        (marts.sales_by_category(valid), wh.category_mart, "category", CATEGORY_SCHEMA),
    ):
        tables.replace_partitions(
            agg.select(*schema.fieldNames()), path, "event_date", cleared=dates, sort_by=("event_date", dim),
            small=True,
        )


def refresh_margins_for_dates(spark: SparkSession, wh: Warehouse, dates: list) -> None:
    """Enriches the silver sales of ``dates`` again and recomputes their margins; dates left without sales are emptied."""
    if not dates:
        return
    silver = tables.read_partitions(spark, wh.silver, "event_date", dates, SILVER_SCHEMA)
    enriched = marts.enrich(silver, tables.read(spark, wh.products, PRODUCTS_SCHEMA))
    tables.replace_partitions(enriched.select(*ENRICHED_SCHEMA.fieldNames()), wh.enriched, "event_date", cleared=dates)
    found = tables.read_partitions(spark, wh.enriched, "event_date", dates, ENRICHED_SCHEMA)
    margins = marts.margin_by_category(marts.valid_active_sales(found)).select(*MARGIN_SCHEMA.fieldNames())
    tables.replace_partitions(margins, wh.margin_mart, "event_date", cleared=dates, sort_by=("event_date", "category"), small=True)


def read_mart(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return tables.read_or_empty(spark, path, schema)
