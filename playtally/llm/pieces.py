"""SentencePiece encoding and decoding of documents.

Each task normalises its texts and splits them into words, one batch slice at a time. It segments
the distinct uncached words in a single traversal of their trie, then reassembles the token ids for
each document. No shuffle is needed, and only the vocabulary is sent to the executors.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.llm.batches import with_computed_columns
from playtally.llm.columns import valid_utf8_text
from playtally.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from playtally.llm.viterbi import Segmenter
from playtally.sources import files

# A task clears its segmentation cache once the cached words and token ids exceed this size.
MAX_CACHE_BYTES = 24 * 1024**2


def load_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a unigram or BPE ``.model`` file from any storage that Spark can access."""
    return PieceModel.parse(files.read_bytes(spark, path))


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize documents, adding ``token_ids``, ``n_tokens`` and ``lossless`` columns.

    The ids match the SentencePiece encoder's, without BOS or EOS tokens. ``lossless`` is true if
    decoding them reproduces the text. It is false if normalisation changes the text, if the model
    has no id for a character, or if the text contains the word boundary marker U+2581, which is
    treated as a space.

    Null or empty text produces no tokens. Rows are processed independently, so duplicate rows and
    null ids pass through. Other columns are preserved unless they share an output column's name.
    """
    schema = "token_ids array<int>, n_tokens int, lossless boolean"
    return with_computed_columns(
        docs, valid_utf8_text(), Codec(model).encode_checked, schema
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is null where ``token_ids`` is null.

    Control tokens decode to an empty string, null or out-of-range ids decode as the unknown token,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = Codec(model)
    return with_computed_columns(
        encoded, col("token_ids"), lambda ids: [codec.decode(ids)], "text string"
    )


class Codec:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily in each task."""

    def __init__(self, model: PieceModel, max_cache_bytes: int = MAX_CACHE_BYTES):
        self._model = model
        self._remembered_bytes = max_cache_bytes
        self._forget()

    def encode_checked(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return each text's token ids, its token count, and whether it round-trips losslessly."""
        ids = self.encode(texts)
        return ids, ids.value_lengths(), pc.equal(self.decode(ids), texts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_offsets = self._marked_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        ids_by_text = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )
        return (
            ids_by_text
            if self._model.byte_ids
            else self._fold_unknown_runs(ids_by_text)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        model = self._model
        flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(model.surfaces)),
            flat_ids,
            model.unknown_id,
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        token_bytes = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(flat_ids), mask=ids.is_null()
        )
        texts = (
            (
                None
                if text is None
                else text.removeprefix(self._prefix).decode(errors="replace")
            )
            for text in pc.binary_join(token_bytes, b"").to_pylist()
        )
        return pa.array(texts, pa.string())

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, segmenting and caching any uncached words."""
        if self._words.nbytes + self._ids.nbytes > self._remembered_bytes:
            self._forget()
        hit_mask = pc.is_in(self._words, unique_words)
        cached_words = self._words.filter(hit_mask)
        cached_ids = self._ids.filter(hit_mask)
        new_words = unique_words.filter(
            pc.invert(pc.is_in(unique_words, cached_words))
        ).sort()
        ids, offsets = self._segmenter.segment(new_words.to_numpy(zero_copy_only=False))
        new_ids = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        indices = pc.index_in(unique_words, pa.concat_arrays([cached_words, new_words]))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of words and each text's offset into it.

        Splits where no piece can span the boundary: before word markers and at most punctuation.
        """
        normalised = [self._mark(text) for text in texts.to_pylist()]
        text_starts = np.cumsum([0, *map(len, normalised)])
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._word_breaks[data[:-1], data[1:]]
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start).astype(np.int32)
        buffers = pa.py_buffer(word_starts), pa.py_buffer(data)
        words = pa.StringArray.from_buffers(len(word_starts) - 1, *buffers)
        return words, np.searchsorted(word_starts, text_starts)

    def _mark(self, text: str) -> bytes:
        return (
            self._normaliser.normalize(text).replace(WORD_BOUNDARY_MARKER, " ").encode()
        )

    def _fold_unknown_runs(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown tokens into one, for models without byte fallback."""
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        is_unknown = flat_ids == self._model.unknown_id
        repeat_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        new_offsets = offsets - np.searchsorted(repeat_indices, offsets)
        return pa.ListArray.from_arrays(
            new_offsets, np.delete(flat_ids, repeat_indices)
        )

    @cached_property
    def _word_breaks(self) -> np.ndarray:
        """Mask of byte pairs that occur in no piece and whose second byte starts a character."""
        breaks = np.ones((256, 256), bool)
        breaks[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._model.ids for pair in pairwise(piece.encode())
        }:
            breaks[pair] = False
        return breaks

    @cached_property
    def _normaliser(self) -> sentencepiece.SentencePieceProcessor:
        """Processor used only for the model's built-in normalisation rules, not segmentation."""
        return sentencepiece.SentencePieceProcessor(model_proto=self._model.serialized)

    @cached_property
    def _prefix(self) -> bytes:
        """The dummy prefix space, if any, that the model prepends to every text."""
        return self._mark("a").removesuffix(b"a")

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.binary())
