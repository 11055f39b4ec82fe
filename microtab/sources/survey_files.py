"""Reading raw survey files, delivered as lines, into typed records.

Input rows are ``line_id, file_name, line_no, line, received_at``. A
delivery is one ``(file_name, received_at)`` pair; deliveries of a file
name are ordered by their smallest ``line_id`` and all but the first are
redeliveries. Line 1 of a delivery is its header, and fields bind to
header names by position, so files may list columns in any order.

Fields are split at commas outside double quotes and the quotes removed.
A field is missing when, trimmed of spaces, it is empty or one of the
missing tokens. A data line is valid when it has as many fields as its
header, its key is present, and every present field, trimmed and with
thousands separators removed, is an integer of at most 18 digits.

Everything is expressed with Spark SQL functions: the regular expression
split, header binding by ``array_position`` and validation run inside
generated code, with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microtab.functions.codebooks import ALLUNITS_COLUMNS, OCCUPIED_COLUMNS, PERSON_COLUMNS

# Expected columns of each kind of survey file, in their published order.
KIND_COLUMNS = {
    "occupied": OCCUPIED_COLUMNS,
    "allunits": ALLUNITS_COLUMNS,
    "person": PERSON_COLUMNS,
}

# Text that stands for a missing value (after trimming spaces).
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# One separating comma and the field after it: a run of characters other
# than comma and quote, then any number of quoted sections each followed by
# such a run (a quoted section may run to the end of the line). Applied to
# the line with a comma in front, it yields every field. The quantifiers are
# possessive: they never give characters back, so a line with very many quoted
# sections needs no more stack than a short one.
FIELD_PATTERN = r',([^,"]*+(?:"[^"]*+(?:"|$)[^,"]*+)*+)'

# A present value: optional minus and 1 to 18 digits, after removing commas.
# \z is the very end of the field; $ would let a line terminator follow.
INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"

# Rejection reasons, in the order they are tested.
REASONS = ("field_count", "missing_key", "bad_value")


def file_kind(file_name: Column) -> Column:
    """Text before the first underscore of the file name."""
    return F.substring_index(file_name, "_", 1)


def collection_week(file_name: Column) -> Column:
    """The number after ``_w`` in the file name; null when the name has none."""
    return F.nullif(F.regexp_extract(file_name, r"_w([0-9]+)", 1), F.lit("")).cast("bigint")


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: commas inside double quotes do not split; quotes are removed.

    Most lines hold no quote at all; those take a plain split, and only
    quoted lines run the regular expression.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    quoted = F.transform(raw, lambda f: F.replace(f, F.lit('"'), F.lit("")))
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def is_missing(field: Column) -> Column:
    return F.trim(field).isin(*MISSING_TOKENS)


def integer_text(field: Column) -> Column:
    """Trimmed field without thousands separators."""
    return F.replace(F.trim(field), F.lit(","), F.lit(""))


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: ``file_name, received_at, first_line_id, header, delivery_rank``.

    ``delivery_rank`` is 1 for the first delivery of a file name. The
    aggregation combines map-side, so even a very large delivery collapses
    to one row per task before the shuffle; the window then ranks the few
    deliveries of each file name. Headers are read from first lines alone, as
    an aggregate of text sorts its rows.
    """
    headers = (lines.where(F.col("line_no") == 1).groupBy(F.col("file_name").alias("__file"), F.col("received_at").alias("__at"))
               .agg(F.max("line").alias("header")))
    same = F.col("file_name").eqNullSafe(F.col("__file")) & F.col("received_at").eqNullSafe(F.col("__at"))
    per_delivery = (lines.groupBy("file_name", "received_at").agg(F.min("line_id").alias("first_line_id"))
                    .join(headers, same, "left").drop("__file", "__at"))
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy("first_line_id"))
    return per_delivery.withColumn("delivery_rank", rank)


def is_data_line() -> Column:
    """Whether a line is one of data: not the header and not empty."""
    return (F.col("line_no") > 1) & (F.col("line") != "")


def data_lines(lines: DataFrame, delivery_table: DataFrame) -> DataFrame:
    """Non-empty data lines (line_no > 1) with their delivery's header and rank."""
    data = lines.where(is_data_line())
    return data.join(delivery_table.select("file_name", "received_at", "header", "delivery_rank"),
                     ["file_name", "received_at"], "left")


def parse_lines(data: DataFrame, key: str = "CONTROL") -> DataFrame:
    """Add ``fields``, ``names``, ``valid`` and ``reason`` to data lines with headers."""
    fields = split_fields(F.col("line"))
    names = F.split(F.col("header"), ",", -1)
    key_field = F.get("__fields", F.col("__key") - 1)
    count_ok = F.col("header").isNotNull() & (F.size("__fields") == F.size("__names"))
    key_ok = key_field.isNotNull() & ~is_missing(key_field)
    values_ok = F.forall("__fields", lambda f: is_missing(f) | integer_text(f).rlike(INTEGER_PATTERN))
    reason = (F.when(~count_ok, F.lit(REASONS[0]))
              .when(~key_ok, F.lit(REASONS[1]))
              .when(~values_ok, F.lit(REASONS[2])))
    # A generated column is computed once for each line; a projected one would be copied into every filter that needs it.
    split = data.select("*", names.alias("__names"), F.array_position(names, F.lit(key)).cast("int").alias("__key"),
                        F.explode(F.array(fields)).alias("__fields"))
    return (split.select("*", F.explode(F.array(reason)).alias("reason"))
            .withColumn("valid", F.col("reason").isNull()))


def with_values(parsed: DataFrame) -> DataFrame:
    """Add ``__values``, the fields of valid lines as integers; a missing field is null."""
    values = F.transform("__fields", lambda f: integer_text(f).try_cast("bigint"))
    return parsed.select("*", F.explode(F.array(values)).alias("__values"))


def bind_columns(columns: Sequence[str]) -> list[Column]:
    """Columns of :func:`with_values` rows bound by header name; null where the header lacks the name."""
    return [F.get("__values", F.array_position("__names", F.lit(c)).cast("int") - 1).alias(c) for c in columns]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """All data lines of all deliveries with kind, header binding and validity.

    The delivery table holds one row per delivery, far fewer than lines;
    the join lets Spark broadcast it when small (adaptive execution measures
    it) and otherwise shuffles, splitting a hot delivery across tasks.
    """
    table = deliveries(lines)
    data = data_lines(lines, table).withColumn("kind", file_kind(F.col("file_name")))
    return parse_lines(data)


def typed_records(parsed: DataFrame, kind: str, extra: Sequence[str] = ()) -> DataFrame:
    """Valid lines of one kind as typed records: ``line_id, file_name, *extra, columns``."""
    rows = with_values(parsed.where((F.col("kind") == kind) & F.col("valid")))
    return rows.select("line_id", "file_name", *extra, *bind_columns(KIND_COLUMNS[kind]))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every invalid data line with its reason, raw text unchanged."""
    return (parsed.where(~F.col("valid"))
            .select("line_id", "file_name", "line_no", "reason", "line"))


def header_check(delivery_table: DataFrame) -> DataFrame:
    """Header of each file's first delivery against its kind's expected columns."""
    first = delivery_table.where(F.col("delivery_rank") == 1)
    expected_by_kind = F.create_map(*[x for kind, cols in KIND_COLUMNS.items()
                                      for x in (F.lit(kind), F.array(*[F.lit(c) for c in cols]))])
    kind = file_kind(F.col("file_name"))
    columns = F.split(F.col("header"), ",", -1)
    expected = F.coalesce(F.try_element_at(expected_by_kind, kind), F.array().cast("array<string>"))
    missing = F.filter(F.col("__expected"), lambda x: ~F.array_contains(F.col("columns"), x))
    extra = F.filter(F.col("columns"), lambda x: ~F.array_contains(F.col("__expected"), x))
    reordered = ((F.size(missing) == 0) & (F.size(extra) == 0)
                 & (F.size(F.col("columns")) == F.size(F.col("__expected")))
                 & (F.col("columns") != F.col("__expected")))
    return (first.select("file_name", kind.alias("kind"), columns.alias("columns"), expected.alias("__expected"))
            .select("file_name", "kind", "columns", missing.alias("missing"), extra.alias("extra"),
                    reordered.alias("reordered")))
