"""Comment CSV export files stored as lines: parsing, validation, typing.

The input holds one row per physical line (file_name, line_no, line).  A
file is its lines in line_no order joined by line feeds, a carriage return
ending a line dropped.  Fields are comma-separated; a field in double quotes
may hold commas and line feeds, and a doubled quote inside it is one quote.

A quote opens a quoted field only at the start of a field; elsewhere it is
text, and so is what follows a closing quote.

A line ends a record when no quoted field is open at its end.  Whether one
is depends on the line and on whether one was open before it, so each line
is read for both cases.  Lines are range-partitioned by (file, line), each
partition is summed up for both cases, and the summaries of a file are
chained.  A file of any size is thus split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiscope.session import checkpoint_dir

EXPECTED_FIELDS = 3
HEADER_REPEAT = "header_repeat"
BAD_FIELD_COUNT = "bad_field_count"
BAD_USERID = "bad_userid"
REASONS = (HEADER_REPEAT, BAD_FIELD_COUNT, BAD_USERID)

# A field in quotes with any text after the closing quote; the closing quote is missing where the file ends in a field.
_QUOTED = r'"((?:[^"]++|"")*+)(?:"([^,]*+))?+'
# Each field of a record that was given a leading comma.
_FIELD = rf",({_QUOTED}|[^,]*+)"
# A line, read from the start of a field, whose last field is in quotes that do not close.
_OPEN = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'
# A signed 64-bit decimal integer as the exports write it.
_INTEGER = r"^-?[0-9]+\z"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def physical_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); equal copies count once; CR dropped."""
    return (lines.dropDuplicates(["file_name", "line_no"])
            .select("file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line")))


def _records_ended(lines: DataFrame) -> DataFrame:
    """Add to each line whether it belongs to a record (``_kept``) and how many records ended before it.

    ``_after_0`` and ``_after_1`` tell whether a quoted field is open after
    the line if none or one was open before the partition; ``_ended_0`` and
    ``_ended_1`` count the records that ended up to the line in these cases.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    opens = F.col("line").rlike(_OPEN)
    stays = F.concat(F.lit('"'), "line").rlike(_OPEN)
    staged = (lines.withColumn("_opens", opens.cast("int")).withColumn("_stays", stays.cast("int"))
              .repartitionByRange(n, "file_name", "line_no").withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    upto = Window.partitionBy("_part", "file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    # Some lines end alike in both cases, some keep the case and some turn it over.
    turns = F.sum(((F.col("_opens") == 1) & (F.col("_stays") == 0)).cast("int")).over(upto)
    staged = staged.withColumn("_turns", turns % 2)
    fixed = F.last(F.when(F.col("_opens") == F.col("_stays"), F.col("_opens").bitwiseXOR(F.col("_turns").cast("int"))),
                   ignorenulls=True).over(upto)
    staged = staged.withColumn("_fixed", fixed)
    for case in (0, 1):
        after = F.coalesce("_fixed", F.lit(case)).bitwiseXOR(F.col("_turns").cast("int"))
        staged = staged.withColumn(f"_after_{case}", after)
    for case in (0, 1):
        # Only an empty line outside quotes leaves no open field behind and belongs to no record.
        ends = (F.col(f"_after_{case}") == 0) & (F.col("line") != "")
        staged = staged.withColumn(f"_ended_{case}", F.sum(ends.cast("long")).over(upto))
    sums = staged.groupBy("file_name", "_part").agg(F.max_by(
        F.struct("_after_0", "_after_1", "_ended_0", "_ended_1"), "line_no").alias("_sum"))
    # One summary for each partition of a file, chained in order.
    chained = sums.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("_part", "_sum"))).alias("_sums")).select(
        "file_name", F.inline(F.expr("""
            aggregate(_sums,
                named_struct('open', 0, 'ended', 0L, 'starts', cast(array() AS array<struct<_part: int, _open: int, _before: bigint>>)),
                (s, x) -> named_struct(
                    'open', if(s.open = 0, x._sum._after_0, x._sum._after_1),
                    'ended', s.ended + if(s.open = 0, x._sum._ended_0, x._sum._ended_1),
                    'starts', concat(s.starts, array(named_struct('_part', x._part, '_open', s.open, '_before', s.ended)))),
                s -> s.starts)""")))
    open_after = F.when(F.col("_open") == 0, F.col("_after_0")).otherwise(F.col("_after_1"))
    ended = F.when(F.col("_open") == 0, F.col("_ended_0")).otherwise(F.col("_ended_1"))
    ends = (open_after == 0) & (F.col("line") != "")
    return staged.join(chained, ["file_name", "_part"]).select(
        "file_name", "line_no", "line", ((open_after == 1) | (F.col("line") != "")).alias("_kept"),
        (F.col("_before") + ended - ends.cast("long")).alias("record_no"))


def records(lines: DataFrame) -> DataFrame:
    """CSV records: file_name, record_no (0 is the header), first_line, text."""
    grouped = _records_ended(physical_lines(lines)).where("_kept").groupBy("file_name", "record_no").agg(
        F.min("line_no").alias("first_line"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    return grouped.select("file_name", "record_no", "first_line",
                          F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"))


def split_fields(text: Column) -> Column:
    """The fields of a record: quotes removed, empty unquoted fields null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        inside = F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"')
        return F.when(f == "", F.lit(None).cast("string")).when(
            F.startswith(f, F.lit('"')), F.concat(inside, F.regexp_extract(f, _QUOTED, 2))).otherwise(f)

    return F.transform(raw, unquote)


def scan(lines: DataFrame) -> DataFrame:
    """Every record after the header: file_name, record_no, fields."""
    recs = records(lines)
    return recs.where(F.col("record_no") > 0).select("file_name", "record_no", split_fields(F.col("text"))
                                                      .alias("fields"))


def valid_userid(field: Column) -> Column:
    """Empty or null, or a signed decimal integer within 64 bits."""
    return (field.isNull() | (field == "")
            | (field.rlike(_INTEGER) & F.expr("try_cast(_userid_field AS BIGINT)").isNotNull()))


def validated(lines: DataFrame) -> DataFrame:
    """Records after the header with fields, raw text and a reject reason (null if good)."""
    return _checked(_split_records(lines))


def _split_records(lines: DataFrame) -> DataFrame:
    return records(lines).withColumn("fields", split_fields(F.col("text")))


def _checked(recs: DataFrame) -> DataFrame:
    headers = recs.where(F.col("record_no") == 0).select("file_name", F.col("fields").alias("_header"))
    body = (recs.where(F.col("record_no") > 0).join(headers, "file_name", "left")
            .withColumn("_userid_field", F.get("fields", F.lit(1))))
    reason = (F.when(F.col("fields") == F.col("_header"), F.lit(HEADER_REPEAT))
              .when(F.size("fields") != EXPECTED_FIELDS, F.lit(BAD_FIELD_COUNT))
              .when(~valid_userid(F.col("_userid_field")), F.lit(BAD_USERID)))
    return body.select("file_name", "record_no", "first_line", "text", "fields", reason.alias("reason"))


def good_records(checked: DataFrame) -> DataFrame:
    """Typed rows of good records: file_name, record_no, creator_name, userid, comment."""
    good = checked.where(F.col("reason").isNull())
    return good.select("file_name", "record_no",
                       F.col("fields")[0].alias("creator_name"),
                       F.expr("try_cast(nullif(fields[1], '') AS BIGINT)").alias("userid"),
                       F.col("fields")[2].alias("comment"))


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected records: file_name, record_no, text, reason."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "record_no", "text", "reason")


def quarantine_report(lines: DataFrame, checked: DataFrame) -> DataFrame:
    """Per file: lines, records, good ones and rejects per reason."""
    per_file_lines = physical_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reason").isNull()).alias("n_good"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS])
    out = per_file_lines.join(per_file, "file_name", "left")
    return out.select(
        "file_name", F.col("n_lines").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "n_good")],
        F.coalesce(F.col(f"n_{HEADER_REPEAT}"), F.lit(0)).cast("bigint").alias("n_header_repeat"),
        F.coalesce(F.col(f"n_{BAD_FIELD_COUNT}"), F.lit(0)).cast("bigint").alias("n_bad_fields"),
        F.coalesce(F.col(f"n_{BAD_USERID}"), F.lit(0)).cast("bigint").alias("n_bad_userid"))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Column types a schema-inferring reader would pick: column_index, column_name, inferred_type.

    Types come from the non-empty values of 3-field records that do not
    repeat the header: 'int', 'bigint', 'double', 'boolean' or 'string'.
    """
    recs = _split_records(lines)
    checked = _checked(recs)
    header = (recs.where(F.col("record_no") == 0)
              .agg(F.min_by("fields", "file_name").alias("fields"))
              .select(F.posexplode("fields").alias("_pos", "column_name")))
    values = (checked.where((F.size("fields") == EXPECTED_FIELDS)
                            & (F.col("reason").isNull() | (F.col("reason") != HEADER_REPEAT)))
              .select(F.posexplode("fields").alias("_pos", "v"))
              .where(F.col("v").isNotNull() & (F.col("v") != "")))
    is_int = F.col("v").rlike(_INTEGER)
    flags = values.groupBy("_pos").agg(
        F.bool_and(is_int & F.expr("try_cast(v AS INT)").isNotNull()).alias("_int"),
        F.bool_and(is_int & F.expr("try_cast(v AS BIGINT)").isNotNull()).alias("_bigint"),
        F.bool_and(F.col("v").rlike(_DECIMAL)).alias("_double"),
        F.bool_and(F.lower("v").isin("true", "false")).alias("_boolean"))
    kind = (F.when(F.col("_int"), F.lit("int")).when(F.col("_bigint"), F.lit("bigint"))
            .when(F.col("_double"), F.lit("double")).when(F.col("_boolean"), F.lit("boolean"))
            .otherwise(F.lit("string")))
    return header.join(flags, "_pos", "left").select(
        (F.col("_pos") + 1).cast("int").alias("column_index"), "column_name", kind.alias("inferred_type"))
