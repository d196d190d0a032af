"""Typed records from raw feeds, with malformed records set aside.

Each ``validate_*`` function returns ``(valid, quarantine)``.  Raw feeds may
redeliver a record (the whole row repeats, position included), so both
outputs hold each record once.  Parsing happens before the deduplicating
shuffle, and only the parsed columns travel through it: an oversized fourth
field never crosses the network for a valid record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import (
    is_decimal_text,
    is_signed_int_text,
    is_signed_long_text,
    jvm_trim,
    split_words,
)


def _once(df: DataFrame, keys: Sequence[str], dedupe: bool) -> DataFrame:
    """One row per ``keys`` (redelivered copies repeat the whole record), unless the caller already did it."""
    return df.dropDuplicates(list(keys)) if dedupe else df


def _set_aside(raw: DataFrame, keys: Sequence[str], text: str, fields: Sequence[Column], checks, dedupe: bool) -> DataFrame:
    """The records that fail a check, once each, with the reason.

    Copies of a record are identical, so the few bad ones are picked out first and only they are shuffled.  The
    fields are computed by a generator, which keeps the filter from computing them again for every check.
    """
    bad = (raw.select(*keys, text, F.inline(F.array(F.struct(*fields)))).where(~_all_pass(*checks))
           .select(*keys, text, _first_failure(*checks).alias("reason")))
    return _once(bad, keys, dedupe)


def _all_pass(*checks: tuple[Column, str]) -> Column:
    """True when every check holds (evaluated left to right, stopping at the first failure)."""
    expr = None
    for ok, _ in checks:
        cond = F.coalesce(ok, F.lit(False))
        expr = cond if expr is None else expr & cond
    return expr


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for ok, reason in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def validate_sensor_feed(raw: DataFrame, dedupe: bool = True, keys: Sequence[str] = ("feed_offset",)) -> tuple[DataFrame, DataFrame]:
    """Tab-separated ``sensor_id, event_ms, temperature`` records to typed readings.

    With ``dedupe=False`` the input must already hold each record once (a
    stream deduplicated with a watermark, for instance).  ``keys`` identify a
    record; a topic of several partitions needs ``partition`` among them, and
    both outputs keep them.

    Fields are trimmed of characters up to U+0020; fields after the third are
    ignored; sensor ids keep their case.  Valid columns: feed_offset,
    arrived_at, sensor_id, event_ms, temperature.  Quarantine: feed_offset,
    value, reason.

    The record is split once in a projection and the trimmed fields are
    deduplicated before they are checked, so each split runs once per record.
    """
    parts = F.split(F.col("value"), "\t", -1)
    fields = [F.size(parts).alias("_nf"), *[jvm_trim(F.get(parts, i)).alias(f"_f{i + 1}") for i in range(3)]]
    checks = (
        (F.col("_nf") >= 3, "fewer than three fields"),
        (F.length("_f1") > 0, "empty sensor id"),
        (is_signed_long_text("_f2"), "event time is not an integer"),
        (is_decimal_text("_f3"), "temperature is not a finite number"),
    )
    valid = (
        _once(raw.select(*keys, "arrived_at", *fields), keys, dedupe)
        .where(_all_pass(*checks))
        .select(
            *keys, "arrived_at",
            F.col("_f1").alias("sensor_id"),
            F.col("_f2").cast("bigint").alias("event_ms"),
            F.col("_f3").cast("double").alias("temperature"),
        )
    )
    return valid, _set_aside(raw, keys, "value", fields, checks, dedupe)


def validate_word_feed(raw: DataFrame, dedupe: bool = True, keys: Sequence[str] = ("feed_offset",)) -> tuple[DataFrame, DataFrame]:
    """``word<SPACE>event_ms`` records to typed timed words.

    Split at single spaces, trailing empty pieces dropped, nothing trimmed: a
    leading or doubled space shifts the time into the wrong piece and makes
    the record invalid.  Valid columns: feed_offset, arrived_at, word, event_ms.
    """
    pieces = split_words(F.col("value"))
    fields = [F.get(pieces, 0).alias("_w"), F.get(pieces, 1).alias("_t"), F.size(pieces).alias("_np")]
    checks = (
        (F.col("_np") >= 2, "fewer than two pieces"),
        (is_signed_long_text("_t"), "event time is not an integer"),
    )
    valid = (
        _once(raw.select(*keys, "arrived_at", *fields), keys, dedupe)
        .where(_all_pass(*checks))
        .select(*keys, "arrived_at", F.col("_w").alias("word"), F.col("_t").cast("bigint").alias("event_ms"))
    )
    return valid, _set_aside(raw, keys, "value", fields, checks, dedupe)


def validate_browse_log(raw: DataFrame, dedupe: bool = True, also: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """JSON browse lines to typed events.

    A line is valid when it is one JSON object whose userID is an integer, or
    a string holding only an integer, within 32 bits; whose eventTime,
    eventType and productID are strings; and whose productPrice is a number,
    null or missing.  Other fields are ignored; text is kept as written.
    ``also`` names further fields to keep as text columns, null where a line has no text there.

    Each line is parsed once (to Spark's binary variant) in a projection; the
    extracted fields and their JSON types are deduplicated and then checked.
    """
    # The parser stops after one value, so the line stands in an array: only one whole object puts the 0 second.
    vv = F.try_parse_json(F.concat(F.lit("["), F.col("json"), F.lit(",0]")))

    def kind(field: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(vv, f"$[0].{field}", "variant"))

    def text(field: str) -> Column:
        return F.try_variant_get(vv, f"$[0].{field}", "string")

    trimmed = jvm_trim(F.col("json"))
    fields = [
        (vv.isNotNull() & trimmed.startswith("{") & trimmed.endswith("}")
         & F.schema_of_variant(F.try_variant_get(vv, "$[0]", "variant")).startswith("OBJECT")
         & F.coalesce(F.try_variant_get(vv, "$[1]", "string") == "0", F.lit(False))
         & F.try_variant_get(vv, "$[2]", "variant").isNull()).alias("_obj"),
        kind("userID").alias("_uk"), text("userID").alias("_u"),
        kind("eventTime").alias("_tk"), text("eventTime").alias("_t"),
        kind("eventType").alias("_ek"), text("eventType").alias("_e"),
        kind("productID").alias("_pk"), text("productID").alias("_p"),
        kind("productPrice").alias("_prk"), F.try_variant_get(vv, "$[0].productPrice", "double").alias("_pr"),
    ]
    more = [F.when(kind(name) == "STRING", text(name)).alias(name) for name in also]
    uk, prk = F.col("_uk"), F.col("_prk")
    user_ok = F.when(uk == "BIGINT", F.col("_u").try_cast("int").isNotNull()).when(
        uk == "STRING", is_signed_int_text("_u")).otherwise(F.lit(False))
    price_ok = prk.isNull() | (prk == "VOID") | prk.isin("BIGINT", "DOUBLE", "FLOAT") | prk.startswith("DECIMAL")
    checks = (
        (F.col("_obj"), "not one JSON object"),
        (user_ok, "userID is not a 32-bit integer"),
        (F.col("_tk") == "STRING", "eventTime is not text"),
        (F.col("_ek") == "STRING", "eventType is not text"),
        (F.col("_pk") == "STRING", "productID is not text"),
        (price_ok, "productPrice is not a number"),
    )
    valid = (
        _once(raw.select("log_id", "received_at", *fields, *more), ["log_id"], dedupe)
        .where(_all_pass(*checks))
        .select(
            "log_id", "received_at",
            F.col("_u").cast("int").alias("user_id"),
            F.col("_t").alias("event_time"),
            F.col("_e").alias("event_type"),
            F.col("_p").alias("product_id"),
            F.col("_pr").alias("product_price"), *also,
        )
    )
    return valid, _set_aside(raw, ["log_id"], "json", fields, checks, dedupe)


def parse_roster_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pipe-separated student lines (line 1 of each file is a header) to typed rows.

    Empty lines are skipped.  A line is valid with exactly six fields and id,
    age and score as plain 32-bit integers (no spaces); text fields are kept
    as written.  Quarantine: path, line_no, value, reason.
    """
    body = lines.where((F.col("line_no") != 1) & (F.col("value") != ""))
    fields = F.split(F.col("value"), r"\|", -1)
    staged = body.select(
        "path", "line_no", "value", F.size(fields).alias("_nf"),
        *[F.get(fields, i).alias(f"_c{i}") for i in range(6)],
    )
    staged = staged.withColumn("_reason", _first_failure(
        (F.col("_nf") == 6, "not six fields"),
        (is_signed_int_text("_c0"), "id is not an integer"),
        (is_signed_int_text("_c2"), "age is not an integer"),
        (is_signed_int_text("_c5"), "score is not an integer"),
    ))
    valid = staged.where(F.col("_reason").isNull()).select(
        F.col("_c0").cast("int").alias("id"),
        F.col("_c1").alias("name"),
        F.col("_c2").cast("int").alias("age"),
        F.col("_c3").alias("gender"),
        F.col("_c4").alias("course"),
        F.col("_c5").cast("int").alias("score"),
        "path", "line_no",
    )
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        "path", "line_no", "value", F.col("_reason").alias("reason"))
    return valid, quarantine


def parse_login_events(raw: DataFrame) -> DataFrame:
    """Login rows once per login_id, with ``event_ms`` (seconds * 1000) when event_time is all digits."""
    digits = F.coalesce(F.col("event_time").rlike(r"^[0-9]+\z"), F.lit(False))
    seconds = F.col("event_time").try_cast("bigint")
    return raw.dropDuplicates(["login_id"]).withColumn(
        "event_ms",
        F.when(digits & seconds.isNotNull(), F.try_multiply(seconds, F.lit(1000)))
        .otherwise(F.lit(None).cast("bigint")))


def parse_delimited(df: DataFrame, text: str, schema: str, sep: str, trim: bool = False,
                    exact_fields: bool = False) -> DataFrame:
    """Split ``text`` at ``sep`` and type the pieces by ``schema`` ("name type, ...").

    Pieces are taken in order; extra pieces are ignored unless
    ``exact_fields``.  With ``trim`` each piece loses the characters up to
    U+0020 at both ends.  Integer fields must be an optional sign and digits,
    fractional fields a finite decimal number.  Adds the typed columns and
    ``valid`` (all pieces present and well-formed); quotes are not special.
    """
    fields = [f.strip().split() for f in schema.split(",")]
    pieces = F.split(F.col(text), _regex_quote(sep), -1)
    n = F.size(pieces)
    checks = [((n == len(fields)) if exact_fields else (n >= len(fields)), "wrong number of fields")]
    typed = []
    for i, (name, typ) in enumerate(fields):
        raw = F.get(pieces, i)
        raw = jvm_trim(raw) if trim else raw
        t = typ.lower()
        if t in ("int", "integer"):
            checks.append((is_signed_int_text(raw), f"{name} is not an integer"))
            typed.append((name, raw.cast("int")))
        elif t in ("bigint", "long"):
            checks.append((is_signed_long_text(raw), f"{name} is not an integer"))
            typed.append((name, raw.cast("bigint")))
        elif t in ("double", "float"):
            checks.append((is_decimal_text(raw), f"{name} is not a number"))
            typed.append((name, raw.cast(t)))
        else:
            typed.append((name, raw))
    staged = df.withColumn("valid", _all_pass(*checks))
    return staged.select(*df.columns, *[F.when(F.col("valid"), value).alias(name) for name, value in typed],
                         "valid")


def _regex_quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)
