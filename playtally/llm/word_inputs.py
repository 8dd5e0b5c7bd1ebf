"""Inputs to the toxicity network: sliding windows with word and character n-gram features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.batches import split_words

NGRAM_SIZES = range(3, 7)
# Words and character n-grams are hashed into fixed-size tables to bound the model size.
BUCKET_BITS = 21
EMBEDDING_ROWS = 2**16
EMBEDDING_WIDTH = 6
# Two embeddings, word and n-gram label evidence, and a mask that is 1 for words and 0 for padding.
INPUT_WIDTH = 2 * EMBEDDING_WIDTH + 3
# An odd multiplier with well-mixed bits: 2 ** 32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Windows(NamedTuple):
    """Contiguous spans of words, ordered by source text."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, selection: np.ndarray) -> "Windows":
        """Return the selected windows."""
        return Windows(*(column[selection] for column in self))


class Words(NamedTuple):
    """Tokenized texts: ``tokens`` index into ``vocabulary``, and ``offsets`` into ``tokens``."""

    vocabulary: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words and dictionary-encode them."""
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = np.append(0, np.cumsum(word_lists.value_lengths().fill_null(0)))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def only(self, text_indices: np.ndarray) -> "Words":
        """Return the words of the selected texts, re-encoded with their own vocabulary."""
        parts = [
            self.tokens[self.offsets[i] : self.offsets[i + 1]] for i in text_indices
        ]
        used_ids, tokens = np.unique(np.concatenate(parts), return_inverse=True)
        return Words(
            self.vocabulary.take(used_ids), tokens, np.cumsum([0, *map(len, parts)])
        )

    def windows(self, size: int, stride: int) -> Windows:
        """Return a window every ``stride`` words, aligning each text's last window to its end."""
        word_counts = np.diff(self.offsets)
        max_starts = np.maximum(word_counts - size, 0)
        window_counts = np.where(word_counts > 0, 1 + -(-max_starts // stride), 0)
        text_ids = np.repeat(np.arange(len(word_counts)), window_counts)
        positions = (
            np.arange(len(text_ids))
            - (np.cumsum(window_counts) - window_counts)[text_ids]
        )
        starts = self.offsets[text_ids] + np.minimum(
            positions * stride, max_starts[text_ids]
        )
        return Windows(text_ids, starts, np.minimum(word_counts, size)[text_ids])

    def grid(self, windows: Windows) -> np.ndarray:
        """Return a token matrix of shape (time, window), padding short windows with -1."""
        timesteps = np.arange(windows.lengths.max())[:, None]
        tokens = self.tokens.take(windows.starts + timesteps, mode="clip")
        return np.where(timesteps < windows.lengths, tokens, -1)


class Spelling(NamedTuple):
    """Hash buckets for words and their character n-grams. Bucket 0 marks an absent value."""

    words: np.ndarray
    grams: np.ndarray
    """Indexed by (n-gram size, start position), counting the space before and after each word."""
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "Spelling":
        """Compute the hash buckets for a non-empty vocabulary."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary), " "
        )
        padded = " " + joined[0].as_py() + " " * NGRAM_SIZES.stop
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        sizes = pc.utf8_length(vocabulary).to_numpy() + 1
        ends = np.cumsum(sizes)
        starts, num_chars = ends - sizes, ends[-1]
        remaining_chars = (np.repeat(ends, sizes) - np.arange(num_chars) + 1).astype(
            np.uint32
        )

        hashes = np.zeros(num_chars, np.uint32)
        ngrams = []
        for size in range(1, NGRAM_SIZES.stop):
            hashes = _mix_hashes(hashes + code_points[size - 1 : size - 1 + num_chars])
            if size in NGRAM_SIZES:
                ngrams.append(_hash_to_bucket(hashes) * (remaining_chars >= size))
        positional_hashes = _mix_hashes(
            _mix_hashes(remaining_chars) + code_points[:num_chars]
        )
        words = _hash_to_bucket(
            _mix_hashes(np.add.reduceat(positional_hashes, starts, dtype=np.uint32))
        )
        return cls(words, np.stack(ngrams), starts, sizes)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * HASH_MULTIPLIER
    return (hashes ^ hashes >> 15) * HASH_MULTIPLIER


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> 32 - BUCKET_BITS


class EmbeddingLayer(NamedTuple):
    """The input layer: word and n-gram embeddings, and each bucket's label evidence."""

    words: np.ndarray
    grams: np.ndarray
    evidence: np.ndarray

    def vectors(self, buckets: Spelling) -> np.ndarray:
        """Return one input vector per word, plus a final row of zeros for padding."""
        ngram_sums = sum(
            self.grams.take(ngrams % EMBEDDING_ROWS, axis=0) for ngrams in buckets.grams
        )
        max_evidence = self.evidence[buckets.grams].max(axis=0)
        columns = (
            self.words[buckets.words % EMBEDDING_ROWS],
            np.add.reduceat(ngram_sums, buckets.starts)
            / buckets.sizes[:, None].astype("f4"),
            self.evidence[buckets.words],
            np.maximum.reduceat(max_evidence, buckets.starts),
            np.ones(len(buckets.words), "f4"),
        )
        return np.pad(np.column_stack(columns), [(0, 1), (0, 0)])

    def learn(self, buckets: Spelling, tokens: np.ndarray, updates: np.ndarray) -> None:
        """Apply each token's row of ``updates`` to its word and n-gram embeddings."""
        for dim in range(EMBEDDING_WIDTH):
            word_updates, ngram_updates = (
                np.bincount(tokens, updates[:, index], len(buckets.words))
                for index in (dim, EMBEDDING_WIDTH + dim)
            )
            np.add.at(
                self.words[:, dim],
                buckets.words % EMBEDDING_ROWS,
                word_updates.astype("f4"),
            )
            scaled_updates = np.repeat(
                ngram_updates / buckets.sizes, buckets.sizes
            ).astype("f4")
            for ngrams in buckets.grams:
                np.add.at(self.grams[:, dim], ngrams % EMBEDDING_ROWS, scaled_updates)
        self.grams[0] = 0
