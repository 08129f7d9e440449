"""Typed loading, CSV round trips and publishing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from kpiforge.sources.tables import SourceLoadError, conform, read_seed, read_source, write_seed
from kpiforge.sources.schemas import CLAIMS, GEO, RAW_SCHEMAS, ORDER_LINES


@pytest.mark.parametrize("name", sorted(RAW_SCHEMAS))
def test_sources_load_with_declared_types(spark, small, name):
    assert read_source(spark, small, name).schema == RAW_SCHEMAS[name]


def test_uncastable_value_fails_the_source(spark):
    # Made-up claim whose cost is not a number.
    df = spark.createDataFrame(
        [(1, 2, "2024-01-05", "warranty", "replaced", "12.5x")],
        "claim_id long, order_id long, claim_date string, claim_type string, resolution string, cost_to_company string",
    )
    with pytest.raises(SourceLoadError, match="claims"):
        conform(df, CLAIMS, "claims")
    ok = spark.createDataFrame(
        [(1, 2, "2024-01-05", "warranty", "replaced", "12.50")], df.schema
    )
    assert conform(ok, CLAIMS, "claims").first().cost_to_company == Decimal("12.50")


def test_csv_round_trip_keeps_text_nulls_decimals_and_stamps(spark, tmp_path):
    # Made-up geography text with commas, quotes, a newline, accents, a trailing
    # space, an empty string and a NULL.
    geo = spark.createDataFrame([
        (1, "Côte d'Ivoire", 'EMEA, "West"', None),
        (2, "Türkiye ", "line\nbreak", ""),
        (3, "", "APAC", "S3"),
    ], GEO)
    path = str(tmp_path / "geo")
    write_seed(geo, path)
    write_seed(geo, path)
    back = read_seed(spark, path, GEO)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, geo.collect()))
    # Made-up order line with a microsecond landing stamp.
    line = spark.createDataFrame([(1, 2, 3, dt.date(2024, 2, 29), None, 1, 2, Decimal("10.05"), Decimal("4.00"),
                                   Decimal("0.00"), dt.datetime(2024, 3, 1, 1, 2, 3, 456789), "s3://x/y.csv")], ORDER_LINES)
    lpath = str(tmp_path / "lines")
    write_seed(line, lpath)
    assert read_seed(spark, lpath, ORDER_LINES).collect() == line.collect()


def test_writers_replace_only_their_own_output(spark, tmp_path):
    from kpiforge.sources.tables import publish_table, read_table

    df = spark.createDataFrame([(1,)], "x int")
    foreign = tmp_path / "foreign"
    foreign.mkdir()
    (foreign / "notes.txt").write_text("kept")  # made-up file of someone else
    with pytest.raises(FileExistsError):
        write_seed(df, str(foreign))
    with pytest.raises(FileExistsError):
        publish_table(df, str(foreign))
    assert (foreign / "notes.txt").read_text() == "kept"
    own = str(tmp_path / "own")
    publish_table(df, own)
    publish_table(df.union(df), own)
    assert read_table(spark, own).count() == 2


def test_a_write_that_fails_leaves_the_old_table_and_can_be_repeated(spark, tmp_path):
    from pyspark.sql import functions as F

    from kpiforge.sources.tables import publish_table, read_table

    rows = spark.range(100).repartition(4)
    broken = rows.withColumn("id", F.when(F.col("id") == 77, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(1))
    fresh, table, seed = (str(tmp_path / name) for name in ("fresh", "table", "seed"))
    publish_table(rows, table)
    write_seed(rows, seed)
    for write, path in [(publish_table, fresh), (publish_table, table), (write_seed, seed)]:
        with pytest.raises(Exception, match="made to fail"):
            write(broken, path)
    assert read_table(spark, table).count() == 100
    assert read_seed(spark, seed, rows.schema).count() == 100
    for path in (fresh, table):
        publish_table(rows.limit(7), path)
        assert read_table(spark, path).count() == 7
    write_seed(rows.limit(7), seed)
    assert read_seed(spark, seed, rows.schema).count() == 7


def test_numbers_that_would_lose_digits_fail_the_source(spark):
    # Made-up claims with a fractional id and with a cost below a cent.
    for claim_id, cost in [("1.7", "12.50"), ("1", "9.999")]:
        df = spark.createDataFrame([(claim_id, 2, dt.date(2024, 1, 5), "warranty", "replaced", cost)],
                                   "claim_id string, order_id long, claim_date date, claim_type string, resolution string, cost_to_company string")
        for typed in (df, df.selectExpr("cast(claim_id as double) claim_id", "order_id", "claim_date", "claim_type",
                                        "resolution", "cast(cost_to_company as double) cost_to_company")):
            with pytest.raises(SourceLoadError, match="claims"):
                conform(typed, CLAIMS, "claims")
