"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import random
from hashlib import sha256
from string import ascii_letters, digits

import pyarrow as pa
import pytest

from playtally.llm import secret_scan
from playtally.llm.secret_features import extract_candidates, extract_value_features
from tests.helpers import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    SYLLABLES,
    make_numbered_documents,
    prose,
    table,
    with_conflicting_columns,
)

FILES_SCHEMA = "doc_id long, path string, text string"
DICTIONARY = frozenset(["your", "here", "change", *SYLLABLES])


def generate_labelled_files(seed: int, count: int) -> list[tuple]:
    """Generate (id, path, text, is_secret) rows. Non-secrets differ only in value, path or context."""
    rng, files = random.Random(seed), []
    for doc_id in range(count):
        random_token = "".join(
            rng.choices(ascii_letters + digits, k=rng.randint(20, 40))
        )
        placeholder = "_".join(["your", *rng.choices(SYLLABLES[:-2], k=5), "here"])
        path, line, is_secret = rng.choice(
            [
                ("src/app.py", f'token = "{random_token}"', True),
                ("src/app.py", f"Bearer {random_token}", True),
                ("src/app.py", f'token = "{placeholder}"', False),
                ("src/app.py", f"checksum {random_token}", False),
                ("tests/fixtures.py", f'token = "{random_token}"', False),
            ]
        )
        files.append(
            (doc_id, path, f"{prose(doc_id, 5)} {line} {prose(-doc_id, 5)}", is_secret)
        )
    return files


def find_labelled_candidates(spark, files: list[tuple]):
    files_df = table(spark, files, f"{FILES_SCHEMA}, is_secret boolean")
    return secret_scan.find_candidates(files_df).join(
        files_df.select("doc_id", "is_secret"), "doc_id"
    )


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.train_secret_model(
        find_labelled_candidates(spark, generate_labelled_files(0, 400)), DICTIONARY
    )


@pytest.mark.parametrize(
    ("kind", "line", "value"),
    [
        ("cloud_key", "id {}.", "AKIA" + "Q7" * 8),
        ("service_token", "({})", "ghp_" + "a1B2" * 9),
        ("web_token", "{} ", "eyJabcdefgh.ijklmnopq.rst"),
        ("url_password", "db://app:{}@host", "hunter2"),
        ("assignment", 'DB_PASSWORD: "{}",', "hunter2!"),
        (
            "private_key",
            "-----BEGIN EC PRIVATE KEY-----{}-----END",
            "\n" + "Ab3/" * 16 + "\n",
        ),
        ("opaque", "see {} here", "0123456789abcdef0123"),
    ],
)
def test_extracts_candidates_with_offsets(kind, line, value):
    text = "é " + line.format(value)
    [[candidate]] = extract_candidates(pa.array([text]))
    assert candidate[:4] == (
        text.index(value),
        text.index(value) + len(value),
        kind,
        value,
    )


def test_extracts_value_features():
    length, entropy, coverage, *transitions = extract_value_features(
        "Here12xx", DICTIONARY
    )
    assert (length, entropy, coverage) == (8, 2.5, 0.5)
    class_transition_counts = [3, 0, 1, 0] + [1, 0, 0, 0] + [1, 0, 1, 0] + [0, 0, 0, 0]
    assert transitions == [count / 7 for count in [*class_transition_counts, 1, 1]]


def test_detects_held_out_secrets_without_false_positives(spark, model):
    files = generate_labelled_files(1, 300)
    secrets_df = secret_scan.scan_secrets(
        table(spark, files, FILES_SCHEMA), model
    ).select("doc_id")
    assert_rows_equal(secrets_df, [(file[0],) for file in files if file[3]])


def test_handles_edge_case_rows_and_empty_input(spark, model):
    secret = "q8Zr2LxW0pNc7VbT4mHs9KdJ"
    long_text = f'{prose(1, 60_000)} token = "{secret}"'
    files = [(1, None, None), (2, "", ""), (3, "a", prose(2, 50))]
    files += [(None, "src/app.py", long_text)] * 2
    secrets_df = secret_scan.scan_secrets(
        with_conflicting_columns(table(spark, files, FILES_SCHEMA)), model
    )
    expected = (None, long_text.index(secret), sha256(secret.encode()).hexdigest())
    assert_rows_equal(
        secrets_df.select("doc_id", "start", "value_sha256"), [expected] * 2
    )
    null_path_df = secret_scan.find_candidates(
        table(spark, [(1, None, secret)], FILES_SCHEMA)
    )
    assert len(to_tuples(secret_scan.score_candidates(null_path_df, model))) == 1
    assert (
        to_tuples(secret_scan.scan_secrets(table(spark, [], FILES_SCHEMA), model)) == []
    )


def test_keeps_all_candidates_when_training_lacks_both_classes(spark):
    files = generate_labelled_files(2, 20)
    fallback_model = secret_scan.train_secret_model(
        find_labelled_candidates(spark, []), frozenset()
    )
    assert (
        secret_scan.scan_secrets(
            table(spark, files, FILES_SCHEMA), fallback_model
        ).count()
        == 20
    )


def test_dictionary_contains_most_frequent_corpus_words(spark, no_docs):
    docs_df = make_numbered_documents(
        spark, ["Sun, moon; of of of 123 123 123", None, "", "x " * 9000 + "SUN star"]
    )
    assert secret_scan.build_corpus_dictionary(docs_df, size=2) == {"sun", "moon"}
    assert secret_scan.build_corpus_dictionary(no_docs) == frozenset()
