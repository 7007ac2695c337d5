"""Test that CSV exports load atomically, regardless of input split boundaries. All file contents are synthetic."""

import csv
import io
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from homeward import tables
from homeward.conventions import SourceConventions
from homeward.errors import InputError
from homeward.functions.times import parse_timestamp
from homeward.plans.builds import load_raw, publish_staging
from tests.support import evaluate_column_function, override_spark_conf, make_stays_df

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
# Deliberately malformed CSV contents, mapped to the expected error message.
MALFORMED_CSV_CASES = {
    'a,b\n1,"open\n' + "2,x\n" * 1000: "unclosed or stray quote",
    "a,b\n1,2\n3,4,\n": "record wider than header",
    'a,b\n"1"x,2\n': "stray quote",
    'a,b\n5" nail,2\n3,4" nail\n': "stray quote",
    "\r\n\n": "no header",
    "": "no header",
}


@pytest.mark.parametrize("content", MALFORMED_CSV_CASES, ids=MALFORMED_CSV_CASES.get)
def test_malformed_file_is_reported_and_raw_table_is_unchanged(
    spark, warehouse, tmp_path, content
):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "worse.csv").write_bytes(content.encode())
    before_df = warehouse.replace(tables.RAW_STAYS, spark.range(3))
    with pytest.raises(InputError, match=f"worse.csv: {MALFORMED_CSV_CASES[content]}"):
        load_raw(
            warehouse,
            str(tmp_path),
            SourceConventions(types={"a": "string", "b": "string"}),
        )
    assert warehouse.read(tables.RAW_STAYS).inputFiles() == before_df.inputFiles()


def test_parse_timestamp_with_custom_formats(spark):
    formats = [
        "yyyy-MM-dd'T'HH:mm:ss",
        "yyyy-MM-dd",
        "MM/dd/yyyy hh:mm:ss a",
        "d.M.yyyy H:mm",
    ]
    cases = {
        "2020-03-08T02:30:00": datetime(2020, 3, 8, 2, 30),
        "\xa02017-06-15t10:00:00 ": datetime(2017, 6, 15, 10),
        "2017-06-15": datetime(2017, 6, 15),
        "03/14/2022 04:30:05 PM": datetime(2022, 3, 14, 16, 30, 5),
        "03/14/2022 12:01:00 am": datetime(2022, 3, 14, 0, 1),
        "03/14/2022 12:01:00 PM": datetime(2022, 3, 14, 12, 1),
        "1.12.2021 9:05": datetime(2021, 12, 1, 9, 5),
    }
    unparseable = [
        "2017-06-15 10:00:00",
        "2021-02-29",
        "1677-12-31",
        "2017-06-15T24:00:00",
        "2017-06-15T10:00:00Z",
    ]
    unparseable += [
        "03/14/2022 00:30:00 AM",
        "3/14/2022 04:30:00 PM",
        "2017-6-15",
        "",
        None,
    ]
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = evaluate_column_function(
            spark, lambda text: parse_timestamp(text, formats), [*cases, *unparseable]
        )
    assert parsed == [*cases.values(), *[None] * len(unparseable)]


@pytest.mark.parametrize(
    "time_format", ["yy-MM-dd", "HH:mm", "yyyy-MM-dd hh:mm", "yyyy-MM-dd dd"]
)
def test_parse_timestamp_rejects_unsupported_formats(spark, time_format):
    with pytest.raises(InputError, match="time format"):
        parse_timestamp(lit(""), [time_format])


def test_unparseable_timestamps_are_counted_and_logged(spark, warehouse, caplog):
    iso_intake = {"intake_datetime": "2017-06-15T10:00:00"}
    raw_df = make_stays_df(
        spark,
        iso_intake,
        iso_intake | {"animal_type": "Bird"},
        {"outcome_datetime": " "},
    )
    report = publish_staging(warehouse, raw_df)
    assert report.unreadable_times == {"intake_datetime": 1, "outcome_datetime": 0}
    assert report.source_columns["name"] == "animal_name"
    assert "1 values of intake_datetime fit none" in caplog.text
