"""Tests for keyed pseudonymisation. All numbers, addresses and keys are synthetic."""

import re
from datetime import date, timedelta

import pytest

from playtally.llm import queries
from playtally.llm.feistel import FeistelCipher
from playtally.llm.pseudonyms import pseudonymise, restore, rewrite_pii
from tests.helpers import assert_rows_equal, configured, get_sample_dir, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_documents, prose

TEST_KEY = b"a key for tests"
FORWARDS = FeistelCipher(TEST_KEY)
BACKWARDS = FeistelCipher(TEST_KEY, inverse=True)
VALID_IDENTIFIERS = [
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "NO93 8601 1117 947"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "(202) 555 0143"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.45"),
    ("date", "2000-02-29"),
    ("date", "12/31/1999"),
    ("date", "25/12/1980"),
    ("date", "05-03-1980"),
    ("date", "31.12.2099"),
    ("email", "Jo.Doe+7@example.com"),
]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def pseudonymize_text(text: str) -> str:
    return rewrite_pii(text, FORWARDS)[0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    encrypted = [FORWARDS.number(value, size, "t") for value in range(size)]
    assert sorted(encrypted) == list(range(size))
    assert [BACKWARDS.number(value, size, "t") for value in encrypted] == list(
        range(size)
    )


@pytest.mark.parametrize(("kind", "value"), VALID_IDENTIFIERS)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"é ({value}), and so on."
    masked, spans = rewrite_pii(text, FORWARDS)
    assert value not in masked
    assert shape(masked) == shape(text)
    assert spans == [(3, 3 + len(value), kind)]
    assert rewrite_pii(masked, BACKWARDS) == (text, spans)
    assert rewrite_pii(text, FeistelCipher(b"another key"))[0] != masked


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "DE88370400440532013000",
        "666-05-1120",
        "192.0.2.256",
        "1.2.3.4.5",
        "2001-02-29",
        "13/13/1980",
        "31 Apr 1980",
        "Version 2.0, 15 @ 3.50",
    ],
)
def test_invalid_identifiers_are_unchanged(text):
    assert rewrite_pii(text, FORWARDS) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert (
        pseudonymize_text("+1 (202) 555-0143")[-8:]
        == pseudonymize_text("202-555-0143")[-8:]
    )
    assert pseudonymize_text("JO@Example.com").lower() == pseudonymize_text(
        "jo@example.com"
    )
    year, month, day = pseudonymize_text("2021-03-05").split("-")
    assert pseudonymize_text("3/5/2021") == f"{month}/{day}/{year}"
    assert pseudonymize_text("March 5, 2021").endswith(f" {int(day)}, {year}")
    assert pseudonymize_text("2021-03-05T10:00") == f"{year}-{month}-{day}T10:00"


@pytest.mark.parametrize("word", ["EUR", "BIC X", "BANK", "2024", "A"])
@pytest.mark.parametrize(
    "iban", ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"]
)
def test_iban_match_excludes_trailing_word(iban, word):
    assert pseudonymize_text(iban) != iban
    assert pseudonymize_text(f"{iban} {word}") == f"{pseudonymize_text(iban)} {word}"


@pytest.mark.parametrize(
    "form", ["%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y", "{} %b %Y", "%b {}, %Y"]
)
@pytest.mark.parametrize("case", [str, str.upper])
def test_every_date_in_leap_year_round_trips(form, case):
    days = [date(1980, 1, 1) + timedelta(offset) for offset in range(366)]
    text = "; ".join(case(day.strftime(form).format(day.day)) for day in days)
    masked, spans = rewrite_pii(text, FORWARDS)
    assert len(spans) == len(set(masked.split("; "))) == 366
    assert masked.count("1980") < 10 and masked == case(masked)
    assert rewrite_pii(masked, BACKWARDS)[0] == text


def test_adjacent_identifiers_are_detected_with_correct_spans():
    text = "5 May 2020 +1 (202) 555-0143 4111111111111111 192.0.2.45 jo.7@example.com!!"
    masked, spans = rewrite_pii(text, FORWARDS)
    assert [kind for *_, kind in spans] == ["date", "phone", "card", "ipv4", "email"]
    assert " ".join(masked[start:end] for start, end, _ in spans) + "!!" == masked
    assert rewrite_pii(masked, BACKWARDS)[0] == text


def test_pseudonyms_are_consistent_across_documents_and_offsets(spark):
    docs_df = make_numbered_documents(
        spark, ["pay 4111111111111111", f"{prose(1, 50_000)} 4111111111111111"]
    )
    cards = {
        text[-16:]
        for (text,) in to_tuples(pseudonymise(docs_df, TEST_KEY).select("text"))
    }
    assert cards == {pseudonymize_text("4111111111111111")}


def test_sample_documents_round_trip_exactly(spark):
    data_dir = get_sample_dir("sf0.01")
    with configured(spark, {queries.PSEUDONYM_SECRET_CONF: TEST_KEY.decode()}):
        masked_df = queries.pseudonymised_documents(spark, data_dir)
    original_rows = to_tuples(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    changed_rows = set(to_tuples(masked_df.select("doc_id", "text"))) - set(
        original_rows
    )
    assert len(changed_rows) == masked_df.filter("n_replaced > 0").count() > 20
    assert_rows_equal(
        restore(masked_df, TEST_KEY).select("doc_id", "text"), original_rows
    )


def test_edge_case_rows_and_empty_input_pass_through(odd_docs, no_docs):
    masked_df = pseudonymise(odd_docs, TEST_KEY).select(
        "doc_id", "text", "source", "replaced", "`a.b`"
    )
    assert_rows_equal(masked_df, [(*row, [], "a.b") for row in EDGE_CASE_ROWS])
    assert pseudonymise(no_docs, TEST_KEY).collect() == []
