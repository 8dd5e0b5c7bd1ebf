"""Tests for strict CSV reads by column name and lossless CSV writes. All data is synthetic."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from playtally.jobs.etl import run_etl
from playtally.schemas import MOVIES_SCHEMA, USERS_SCHEMA, WATCH_LOGS_SCHEMA
from playtally.sources.csv_files import (
    VERBATIM_CSV_FORMAT,
    CsvFormat,
    export_inputs,
    read_csv,
    read_csv_inputs,
    write_csv,
)
from playtally.sources.marts import read_marts
from playtally.sources.tables import read_inputs
from tests.helpers import assert_rows_equal, parse_datetime, configured, make_df

LOG_HEADER = "user_id,movie_id,watch_time,device,timestamp\n"


@pytest.fixture
def read(spark, tmp_path):
    def read_csv_text(text, schema=WATCH_LOGS_SCHEMA, **format_options):
        path = tmp_path / "input.csv"
        path.write_bytes(text.encode())
        return read_csv(spark, str(path), schema, CsvFormat(**format_options)).rows

    return read_csv_text


@pytest.mark.parametrize("extra", ["ignored", '"two\nlines"'])
def test_resolves_columns_by_name_using_first_occurrence(read, extra):
    text = (
        '\ufeffrelease_year,"title",,Genre,movie_id,genre,duration,title\r\n'
        f'2020.0,"Say ""when"", please",x,x,M1,N/A,90d,{extra}\r\n'
        "soon,back\\slash,x,x,M2\r\n"
    )
    expected = [
        ("M1", 'Say "when", please', None, "90d", 2020),
        ("M2", "back\\slash", None, None, None),
    ]
    assert_rows_equal(read(text, MOVIES_SCHEMA), expected)


def test_null_markers_and_time_format_are_configurable(read):
    text = "user_id,name,signup_date,country,age_group\nU1,-,4/29/25,NA,\n"
    users_df = read(
        text, USERS_SCHEMA, missing=["-"], time_formats={"signup_date": "M/d/yy"}
    )
    assert_rows_equal(
        users_df, [("U1", None, parse_datetime("2025-04-29"), "NA", None)]
    )


def test_header_only_file_returns_no_rows(read):
    assert read(LOG_HEADER).collect() == []


def test_missing_file_or_column_fails_fast(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="watch_logs.csv"):
        read_csv_inputs(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns device, timestamp"):
        read("user_id,movie_id,watch_time,Device\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        read("")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("U1,M1,5,TV,yesterday", "unreadable timestamp: yesterday"),
        ("U1,M1,90d,TV,2025-01-01", "unreadable watch_time: 90d"),
        ("U1,M1,5,TV,2025-01-01,surplus", "too many fields"),
        ('U1,M1,5,"TV,2025-01-01\nU2,M1,5,TV,2025-01-01\n', "open quote"),
        ('U1,M1,5,55" or 65",2025-01-01', "stray quote"),
        ("U1,M1,5,TV,2025-01-01\nU1,M1,5,TV,45658", "unreadable timestamp: 45658"),
        ("U1,M1,5,TV,2025-02-29", "unreadable timestamp: 2025-02-29"),
        ("U1,M1,5,TV,2025-01-01 24:00:00", "unreadable timestamp"),
        ("U1,M1,5,TV,2025-01-01\nU1,M1,5,TV,2025/01/01", "unreadable timestamp"),
        ("U1,M1,5,TV,01/13/2025\nU1,M1,5,TV,13/01/2025", "unreadable timestamp"),
    ],
)
def test_malformed_record_raises(spark, read, record, complaint, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises((ValueError, PySparkException), match=complaint):
            read(LOG_HEADER + record).collect()


@pytest.mark.parametrize("device", ["TV", '"two\nlines"'])
def test_directory_read_requires_matching_headers(spark, tmp_path, device):
    for filename in ("a.csv", "b.csv"):
        (tmp_path / filename).write_text(f"{LOG_HEADER}U1,M1,5,{device},2025-01-01\n")
    assert read_csv(spark, str(tmp_path), WATCH_LOGS_SCHEMA).rows.count() == 2

    (tmp_path / "c.csv").write_text(
        "movie_id,user_id,watch_time,device,timestamp\nM1,U1,5,TV,\n"
    )
    with pytest.raises(ValueError, match="header does not conform"):
        read_csv(spark, str(tmp_path), WATCH_LOGS_SCHEMA)


@pytest.mark.parametrize(
    "device",
    ['55", wall', "two\nlines", 'longer\r\n\n"than"\na block' * 60],
    ids=range(3),
)
def test_large_file_splits_into_partitions_with_or_without_multiline_fields(
    spark, read, device
):
    records = (
        'U{},M1,5,"{}",2025-01-01\n'.format(n, device.replace('"', '""'))
        for n in range(60)
    )
    text = LOG_HEADER + "U,M1,5,TV,\n".join(records)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        logs_df = read(text)
        quoted_rows = [
            (f"U{n}", "M1", 5.0, device, parse_datetime("2025-01-01"))
            for n in range(60)
        ]
        assert_rows_equal(logs_df, quoted_rows + [("U", "M1", 5.0, "TV", None)] * 59)
        assert logs_df.select(spark_partition_id()).distinct().count() > 2


@pytest.mark.parametrize("name", ["Ann", "Ann\r\nLee"])
@pytest.mark.parametrize(("first", "later"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_handles_mixed_line_endings_and_blank_lines(read, name, first, later):
    records = [f'U1,"{name}",,UK,18-24', "", "   ", "U2,,,UK,", ",,,,", ""]
    expected = [
        ("U1", name, None, "UK", "18-24"),
        ("U2", None, None, "UK", None),
        (None,) * 5,
    ]
    assert_rows_equal(
        read(",".join(USERS_SCHEMA) + first + later.join(records), USERS_SCHEMA),
        expected,
    )


@pytest.mark.parametrize("ending", ["\n", "\r"])
def test_keeps_data_row_identical_to_header(read, ending):
    assert_rows_equal(
        read((",".join(MOVIES_SCHEMA) + ending) * 2, MOVIES_SCHEMA),
        [(*list(MOVIES_SCHEMA)[:4], None)],
    )


@pytest.mark.parametrize(
    ("texts", "date_format", "last"),
    [
        (["", "2025-03-09 02:30:00.5"], "yyyy-MM-dd", "2025-03-09 02:30:00.5"),
        (["2025/03/09 02:30:00"], "yyyy/MM/dd", "2025-03-09 02:30"),
        (["01/02/2025", "03/04/2025"], "MM/dd/yyyy", "2025-03-04"),
        (
            ["01/02/2025"] * 500 + ["13/02/2025", "03/04/2025"],
            "dd/MM/yyyy",
            "2025-04-03",
        ),
        (["NA", ""], None, None),
    ],
)
def test_infers_date_format_from_all_values(spark, tmp_path, texts, date_format, last):
    path = tmp_path / "logs.csv"
    path.write_text(LOG_HEADER + "".join(f"U1,M1,5,TV,{text}\n" for text in texts))
    logs_df, date_formats = read_csv(spark, str(path), WATCH_LOGS_SCHEMA)
    assert date_formats == {"timestamp": date_format}
    assert logs_df.collect()[-1].timestamp == (last and parse_datetime(last))


def test_etl_infers_each_date_format_and_rejects_malformed_files(spark, tmp_path):
    def run_etl_with_users(*user_lines: str) -> None:
        (tmp_path / "users.csv").write_text(
            "\n".join([",".join(USERS_SCHEMA), *user_lines])
        )
        run_etl(spark, str(tmp_path), target, parse_datetime("2025-04-01"))

    target = str(tmp_path / "marts")
    (tmp_path / "movies.csv").write_text(",".join(MOVIES_SCHEMA))
    (tmp_path / "watch_logs.csv").write_text(
        LOG_HEADER + "U1,M1,5,TV,31/03/2025 10:00:00"
    )
    run_etl_with_users("U1,Ann,03/30/2025,UK,18-24")
    with pytest.raises(ValueError, match="open quote"):
        run_etl_with_users(
            'U1,Bo,03/30/2025,UK,"18-24', *["U2,Cy,03/30/2025,UK,55+"] * 999
        )
    with pytest.raises(PySparkException, match="unreadable signup_date: 45658"):
        run_etl_with_users("U1,Bo,03/30/2025,UK,18-24", "U2,Cy,45658,UK,55+")
    marts = read_marts(spark, target)
    assert_rows_equal(
        marts.user_engagement.select("name", "days_since_signup"), [("Ann", 2)]
    )
    assert_rows_equal(
        marts.watch_summary.select("timestamp"), [(parse_datetime("2025-03-31 10:00"),)]
    )


@pytest.mark.parametrize("block_bytes", [3000, 10**8])
@pytest.mark.parametrize("breaks", ["\n\r", ""], ids=["line breaks", "single lines"])
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, breaks, block_bytes):
    rng = random.Random(3)
    alphabet = [
        '"',
        ",",
        "\\",
        *breaks,
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "é",
        "🎬",
        "\u2028",
        "NA",
    ]

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(5))) or None

    rows = [
        (
            generate_text(),
            generate_text(),
            generate_text(),
            generate_text(),
            rng.choice([None, 0, -7]),
        )
        for _ in range(5000)
    ]
    write_csv(
        make_df(spark, rows, MOVIES_SCHEMA).repartition(3),
        MOVIES_SCHEMA,
        str(tmp_path / "movies"),
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert_rows_equal(
            read_csv(
                spark, str(tmp_path / "movies"), MOVIES_SCHEMA, VERBATIM_CSV_FORMAT
            ).rows,
            rows,
        )


def test_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    minutes = [0.1 + 0.2, 1e-300, 1.2345678901234567e22, float("inf"), float("-inf")]
    rows = [
        ("U1", "M1", value, None, parse_datetime("2025-03-09 02:30:00.000001"))
        for value in minutes
    ]
    write_csv(
        make_df(spark, rows, WATCH_LOGS_SCHEMA),
        WATCH_LOGS_SCHEMA,
        str(tmp_path / "logs"),
    )
    actual = read_csv(
        spark, str(tmp_path / "logs"), WATCH_LOGS_SCHEMA, VERBATIM_CSV_FORMAT
    ).rows.collect()
    assert sorted(map(tuple, actual)) == sorted(rows)


def test_export_overwrites_previous_export(spark, awkward_dir, empty_dir, tmp_path):
    export_inputs(read_inputs(spark, awkward_dir), str(tmp_path))
    export_inputs(read_inputs(spark, empty_dir), str(tmp_path))
    assert [df.count() for df in read_csv_inputs(spark, str(tmp_path))] == [0, 0, 0]
