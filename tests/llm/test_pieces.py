"""Tests that encoding matches the SentencePiece library and that decoding round-trips exactly."""

import random
import struct
from dataclasses import replace

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from playtally.llm import pieces, queries
from playtally.llm.piece_model import BPE, UNIGRAM, PieceModel
from playtally.llm.viterbi import Segmenter
from tests.helpers import assert_rows_equal, get_sample_dir, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, table


@pytest.fixture(scope="module")
def model(spark):
    return queries.load_production_tokenizer(spark)


def load_reference_processor(model: PieceModel) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.serialized)


def make_piece_model(
    scores: dict[str, float], model_type: int, kind: int = 1
) -> PieceModel:
    """Build a SentencePiece model with the given pieces and no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, kind: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind),
        )

    entries = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*entry, kind) for entry in scores.items()),
    ]
    return PieceModel.parse(
        b"".join(entries) + encode_field(2, bytes([24, model_type]))
    )


def generate_random_texts(symbols: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(symbols, k=rng.randint(0, 30))) for _ in range(count)]


def test_sample_document_token_ids_match_reference(spark, model):
    data_dir = get_sample_dir("sf0.01")
    docs = to_tuples(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    reference_ids = load_reference_processor(model).encode([text for _, text in docs])
    expected = [(doc[0], ids, len(ids), True) for doc, ids in zip(docs, reference_ids)]
    assert_rows_equal(queries.encoded_documents(spark, data_dir), expected)


def test_edge_case_texts_match_reference_and_round_trip(model):
    symbols = [
        *"aaeeiinnrrstt.=-\n\t\r\0é漢字🙂\U0001fae0",
        " ",
        " ",
        " " * 7,
        "<s>",
        "<0x41>",
    ]
    texts = (
        generate_random_texts(symbols, 2000)
        + generate_random_texts(list(model.ids), 1000)
        + ["a" * 5000]
    )
    ids, _, lossless = pieces.Codec(model).encode_checked(pa.array(texts))
    assert ids.to_pylist() == load_reference_processor(model).encode(texts)
    assert all(lossless.to_pylist())


@pytest.mark.parametrize("remembered_bytes", [0, 20_000, pieces.MAX_CACHE_BYTES])
def test_token_ids_are_independent_of_word_cache_size(model, remembered_bytes):
    codec = pieces.Codec(model, remembered_bytes)
    texts = generate_random_texts([*"aeinst.é🙂  "], 1000)
    for batch in [texts[start : start + 100] for start in range(0, 1000, 50)] + [
        [""],
        texts[-10:],
    ]:
        assert codec.encode(pa.array(batch)).to_pylist() == load_reference_processor(
            model
        ).encode(batch)


def test_word_boundary_marker_encodes_as_space_and_is_flagged_lossy(model):
    ids, _, lossless = pieces.Codec(model).encode_checked(pa.array(["a▁b", "a b"]))
    assert ids[0] == ids[1]
    assert lossless.to_pylist() == [False, True]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(5))
def test_segmentation_matches_reference_for_random_vocabularies(model_type, seed):
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(rng.choices("ab▁", k=rng.randint(2, 4))) for _ in range(40)
    ]
    model = make_piece_model(
        {p: -rng.uniform(1, 9) for p in [*"ab▁", *multi_char_pieces]}, model_type
    )
    texts = generate_random_texts([*"aaabbb ?"], 500)
    processor = load_reference_processor(model)
    actual_ids = pieces.Codec(model).encode(pa.array(texts)).to_pylist()
    # Unigram paths with the same pieces in a different order have equal scores, so ignore order.
    normalise = sorted if model_type == UNIGRAM else list
    assert list(map(normalise, actual_ids)) == list(
        map(normalise, processor.encode(texts))
    )


def test_shared_prefix_is_scored_once():
    lookups = []

    class RecordingDict(dict):
        def get(self, character, default):
            lookups.append(character)
            return super().get(character, default)

    model = make_piece_model(dict.fromkeys("abcd", -1.0), UNIGRAM)
    Segmenter(replace(model, scores=RecordingDict(model.scores))).segment(
        ["abc", "abcd", "abd"]
    )
    assert "".join(lookups) == "abcdd"


def test_edge_case_rows_round_trip(odd_docs, no_docs, model):
    encoded_df = pieces.encode(odd_docs, model).drop("text")
    decoded_df = pieces.decode(encoded_df, model).select(
        "doc_id", "text", "lossless", "row"
    )
    assert_rows_equal(
        decoded_df,
        [(doc_id, text or "", True, "row") for doc_id, text, _ in EDGE_CASE_ROWS],
    )
    assert to_tuples(pieces.decode(pieces.encode(no_docs, model), model)) == []


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_id, bos_id, eos_id = model.ids[" the"], 1, 2
    id_sequences = [
        None,
        [],
        [bos_id, word_id, word_id, eos_id],
        [word_id, None, -1, 10**6],
        [model.byte_ids[0xFF]],
    ]
    decoded_df = pieces.decode(
        table(spark, [(ids,) for ids in id_sequences], "token_ids array<int>"), model
    )
    expected_texts = [None, "", "the the", "the ⁇  ⁇  ⁇ ", "�"]
    assert_rows_equal(decoded_df, zip(id_sequences, expected_texts))


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        make_piece_model({"<mask>": 0.0}, UNIGRAM, kind=4)
