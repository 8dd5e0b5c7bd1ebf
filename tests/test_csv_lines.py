"""Tests comparing the CSV line parser to a reference state machine on synthetic, mostly malformed lines."""

from itertools import product

from playtally.schemas import CSV_LINES_SCHEMA
from playtally.sources.csv_files import NULL_MARKERS
from playtally.sources.csv_lines import parse_feed, validate_files
from tests.helpers import assert_rows_equal, make_df


def parse_fields(line: str) -> list[str] | None:
    """The fields of a line, or None if it has an open or stray quote."""
    fields, state = [""], "start"
    for character in line:
        match state, character:
            case "quoted", '"':
                state = "closed"
            case ("quoted", _) | ("closed", '"'):
                fields[-1], state = fields[-1] + character, "quoted"
            case _, ",":
                fields, state = [*fields, ""], "start"
            case "start", '"':
                state = "quoted"
            case (_, '"') | ("closed", _):
                return None
            case _:
                fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


def expected_record(line: str) -> tuple:
    fields = parse_fields(line)
    if fields is None:
        return line, "open or stray quote"
    if len(fields) > 3:
        return line, "too many fields"
    return line, *(
        None if field in NULL_MARKERS else field for field in [*fields, "", ""][:3]
    )


def test_parser_matches_reference_on_all_short_lines(spark):
    tokens = ['"', ",", "NA", " ", "\\🎬"]
    lines = [
        "".join(parts)
        for length in range(1, 7)
        for parts in product(tokens, repeat=length)
    ]
    rows = [
        (1, "movies", *numbered_line)
        for numbered_line in enumerate(["genre,movie_id,title", *lines], 1)
    ]
    parsed_df = parse_feed(make_df(spark, rows, CSV_LINES_SCHEMA), "movies")

    expected = [expected_record(line) for line in lines]
    accepted_df = parsed_df.filter("reason IS NULL").select(
        "line", "genre", "movie_id", "title"
    )
    assert_rows_equal(accepted_df, [record for record in expected if len(record) == 4])
    rejected_df = parsed_df.filter("reason IS NOT NULL").select("line", "reason")
    assert_rows_equal(rejected_df, [record for record in expected if len(record) == 2])


def test_empty_first_line_is_invalid_header(spark):
    lines_df = make_df(
        spark, [(1, "users", 1, ""), (1, "users", 2, "U1")], CSV_LINES_SCHEMA
    )
    assert_rows_equal(validate_files(lines_df), [(1, "users", 1, 5, 1, 0, False)])
