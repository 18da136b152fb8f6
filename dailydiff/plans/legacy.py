"""The legacy wide layout: one row per day, one text column of running totals per district.

The legacy transform reads that table, differences every column and exports the
result newest first as CSV; a bulk loader then appends such a CSV into a
fixed-schema table by column position.  Here the wide table is unpivoted to long
form, differenced by the same series-partitioned engine as every feed, and pivoted
back with the input's own column list, so the plan does not grow with the
number of columns and no step runs on a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from dailydiff.functions.values import parse_date_strict, whole_number_or_fail
from dailydiff.operators.grid import cumulative_to_delta
from dailydiff.operators.sinks import write_csv
from dailydiff.plans.tables import Tables
from dailydiff.session import scratch_path

DAY_COLUMN = "date_for"


def measure_columns(wide: DataFrame, day: str = DAY_COLUMN) -> list[str]:
    """Every column after the day column, in input order (read from the schema)."""
    return [c for c in wide.columns if c != day]


def typed_long(wide: DataFrame, day: str = DAY_COLUMN) -> DataFrame:
    """Distinct input rows in long form: date_for (date), code (column name), total.

    Cells are trimmed; null or empty is null; ``104.0`` reads as 104; any other
    text fails the job.
    """
    cols = measure_columns(wide, day)
    distinct = wide.distinct()
    long = distinct.unpivot([day], cols, "code", "raw")
    return long.select(
        F.to_date(F.col(day), "yyyy-MM-dd").alias(day),
        "code",
        whole_number_or_fail("raw", "legacy cell").alias("total"),
    )


def conflicting_days(wide: DataFrame, day: str = DAY_COLUMN) -> DataFrame:
    """Days present with different values (after exact repeats are removed): date_for, versions."""
    return (
        wide.distinct().groupBy(day).agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(parse_date_strict(day).alias(day), "versions")
    )


def legacy_deltas(wide: DataFrame, day: str = DAY_COLUMN) -> DataFrame:
    """Wide non-negative differences, one row per day kept, input column names and order.

    Exact repeats count once; a day present with different values is left out, but a cell
    of it that is not a whole number fails the job as any other does.
    """
    cols = measure_columns(wide, day)
    cells = typed_long(wide, day).groupBy(day, "code").agg(F.count(F.lit(1)).alias("versions"), F.max("total").alias("total"))
    long = cells.where(F.col("versions") == 1).drop("versions").withColumn("_table", F.lit(0))
    deltas = cumulative_to_delta(long, ["_table"], day=day, series="code")
    wide_out = deltas.groupBy(day).pivot("code", cols).agg(F.first("delta"))
    return wide_out.select(day, *[F.col(c).cast("bigint").alias(c) for c in cols])


def read_legacy_wide_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy wide table, typed and in long form, every distinct input row kept."""
    return typed_long(Tables(spark, folder).legacy_wide)


def export_legacy_deltas(wide: DataFrame, path: str, day: str = DAY_COLUMN) -> DataFrame:
    """Write the differences as one UTF-8 header CSV, newest day first; return the left-out days.

    The wide table has one row per day, so it is sorted and written as one file.
    The days left out for carrying two different versions are written beside it
    (``<path>_left_out``), so the report stays with the export.
    """
    out = legacy_deltas(wide, day).orderBy(F.col(day).desc())
    write_csv(out.coalesce(1), path, date_format="yyyy-MM-dd", quote_all=False)
    left_out = conflicting_days(wide, day)
    write_csv(left_out.coalesce(1), f"{path}_left_out", quote_all=False)
    return left_out


def legacy_wide_csv_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Run the legacy transform: export its differences as CSV, newest first; the file read back."""
    wide = Tables(spark, folder).legacy_wide
    path = scratch_path(spark, "legacy_csv")
    export_legacy_deltas(wide, path)
    schema = StructType(
        [StructField(DAY_COLUMN, DateType())] + [StructField(c, LongType()) for c in measure_columns(wide)]
    )
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def positional_schema(n_measures: int, day: str = DAY_COLUMN) -> StructType:
    """The bulk target's fixed schema: the day, then c01 .. cNN as BIGINT."""
    return StructType(
        [StructField(day, DateType())]
        + [StructField(f"c{i:02d}", LongType()) for i in range(1, n_measures + 1)]
    )


def bulk_append_csv(spark: SparkSession, csv_path: str, target_path: str, schema: StructType) -> None:
    """Append a header CSV into the table at ``target_path`` matching columns by position.

    The header line is skipped and the k-th CSV column goes to the k-th target
    column whatever its name.  A blank or malformed cell or a row with the wrong number of
    cells fails the read, and since the write commits only when every task has
    finished, a failed load leaves the table unchanged.
    """
    text = StructType([StructField(field.name, StringType()) for field in schema])
    rows = (
        spark.read.schema(text)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(csv_path)
    )

    def typed(field: StructField) -> Column:
        value = F.col(field.name).try_cast(field.dataType)
        bad = F.concat(F.lit(f"unreadable cell in {field.name}: "), F.coalesce(field.name, F.lit("blank")))
        return F.coalesce(value, F.raise_error(bad).cast(field.dataType)).alias(field.name)

    rows.select(*[typed(field) for field in schema]).write.mode("append").parquet(target_path)


def bulk_append_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Export the legacy differences as CSV and append it twice, by position, into a fixed table."""
    wide = Tables(spark, folder).legacy_wide
    n = len(measure_columns(wide))
    root = scratch_path(spark, "bulk_append")
    csv_path, target = f"{root}/deltas_csv", f"{root}/target"
    export_legacy_deltas(wide, csv_path)
    schema = positional_schema(n)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(target)
    bulk_append_csv(spark, csv_path, target, schema)
    bulk_append_csv(spark, csv_path, target, schema)
    return spark.read.schema(schema).parquet(target)
