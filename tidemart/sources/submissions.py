"""Intake submissions: JSON payloads parsed, checked against the record contract and staged.

Payloads are parsed once into Spark's VARIANT type, which keeps each field's
JSON type.  That lets a string field refuse a number and an integer field
accept ``2.0`` but not ``2.5`` without any Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.parsing import (
    DECIMAL_TEXT,
    INT_FIELDS,
    MONEY_FIELDS,
    SOURCE_FIELDS,
    full_match,
    text_to_date,
)
from tidemart.functions.rules import VALID_REGIONS

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _fenced(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Project ``cols`` behind a generator so later filters cannot inline them.

    A filter on parsed fields would otherwise be pushed below the projection
    with every reference replaced by its expression, parsing each payload once
    per reference instead of once per row.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def _typed_field(name: str) -> Column:
    sub, t = F.col(f"_s_{name}"), F.col(f"_t_{name}")
    as_text = F.try_variant_get(sub, "$", "string")
    if name in INT_FIELDS:
        from_number = F.try_variant_get(sub, "$", "decimal(38,18)")
        from_text = F.when(full_match(as_text, DECIMAL_TEXT), as_text.try_cast("decimal(38,18)"))
        d = F.when(_is_number(t), from_number).when(t == "STRING", from_text)
        return F.when(d == F.floor(d), d.try_cast("int"))
    if name in MONEY_FIELDS:
        from_number = F.try_variant_get(sub, "$", "double")
        from_number = F.when(F.abs(from_number) < float("inf"), from_number)  # 1e400 is no amount
        from_text = F.when(full_match(as_text, DECIMAL_TEXT), as_text.try_cast("double"))
        return F.when(_is_number(t), from_number).when(t == "STRING", from_text)
    text = F.when(t == "STRING", as_text)
    if name == "event_date":
        return F.when(text_to_date(text).isNotNull(), text)
    return text


def parse_payloads(df: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """One row per submission: ``is_object`` and the 14 typed sale fields.

    Each payload is parsed once.  Fields are read by exact name; extra names
    are ignored; when the body is not one JSON object every field is NULL.  An
    object that names a field twice has no certain value for it and is refused too.
    """
    # The parser ignores what follows the first value.  So the body is parsed as the first of two
    # values of a list, and the second one, a hash of the body, shows that the body ended in between.
    mark = F.xxhash64(payload)
    both = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(","), mark.cast("string"), F.lit("]")))
    pair = _fenced(df, [*[F.col(k) for k in keep], both.alias("_both"), mark.alias("_mark")])
    single = (F.try_variant_get("_both", "$[1]", "long") == F.col("_mark")) & F.try_variant_get("_both", "$[2]", "variant").isNull()
    parsed = _fenced(pair, [*[F.col(k) for k in keep], F.when(single, F.try_variant_get("_both", "$[0]", "variant")).alias("_v")])
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    obj = F.when(is_object, F.col("_v"))
    subs = _fenced(
        parsed,
        [*[F.col(k) for k in keep], is_object.alias("is_object"),
         *[F.try_variant_get(obj, f"$.{f}", "variant").alias(f"_s_{f}") for f in SOURCE_FIELDS]],
    )
    typed = _fenced(
        subs,
        [*[F.col(k) for k in keep], F.col("is_object"),
         *[F.col(f"_s_{f}") for f in SOURCE_FIELDS],
         *[F.schema_of_variant(F.col(f"_s_{f}")).alias(f"_t_{f}") for f in SOURCE_FIELDS]],
    )
    return _fenced(typed, [*[F.col(k) for k in keep], F.col("is_object"), *[_typed_field(f).alias(f) for f in SOURCE_FIELDS]])


def contract_failures() -> list[tuple[str, Column]]:
    """Per field, the column that is true when the field breaks the record contract."""
    out = []
    for f in SOURCE_FIELDS:
        c = F.col(f)
        fail = c.isNull()
        if f == "quantity":
            fail = fail | (c <= 0)
        elif f == "discount_pct":
            fail = fail | (c < 0) | (c > 100)
        elif f == "region":
            fail = fail | ~c.isin(*VALID_REGIONS)
        out.append((f, fail))
    return out


def with_reasons(parsed: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed field names in source order, or ``payload``) and ``accepted``."""
    field_reasons = F.array_compact(F.array(*[F.when(fail, F.lit(name)) for name, fail in contract_failures()]))
    reasons = F.when(F.col("is_object"), field_reasons).otherwise(F.array(F.lit("payload")))
    return parsed.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def judge_submissions(submissions: DataFrame) -> DataFrame:
    """Every submission with its parsed fields, ``reasons`` and ``accepted``; extra input columns kept."""
    keep = tuple(c for c in submissions.columns if c != "payload")
    return with_reasons(parse_payloads(submissions, keep=keep))


def staged_rows(judged: DataFrame) -> DataFrame:
    """Accepted submissions as typed source rows with ``record_id`` and ``submitted_at``."""
    return judged.where("accepted").select("record_id", *SOURCE_FIELDS, "submitted_at")


def submitted_ids(submissions: DataFrame) -> DataFrame:
    """The transaction id in each body, accepted or not, without the cost of judging the record."""
    return submissions.select(F.try_variant_get(F.try_parse_json("payload"), "$.transaction_id", "string").alias("transaction_id"))
