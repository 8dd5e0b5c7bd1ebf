"""Fitting the toxicity network to labelled texts, and scoring texts with it.

Labels belong to documents and the network reads windows, so a document is as toxic as its worst
window, in training as in scoring.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from playtally.llm.gru import Adam, Network, ForwardPass, sigmoid
from playtally.llm.word_inputs import (
    BUCKET_BITS,
    EMBEDDING_ROWS,
    EMBEDDING_WIDTH,
    INPUT_WIDTH,
    EmbeddingLayer,
    Spelling,
    Windows,
    Words,
)

WINDOWS_PER_BATCH = 384
# A bucket's evidence is shrunk as if it had been seen in this many more average documents.
PRIOR_DOCUMENTS = 6


@dataclass(frozen=True)
class TrainingConfig:
    """The shape of the network and the schedule of its training."""

    window_words: int = 128
    stride_words: int = 112
    hidden: int = 12
    steps: int = 200
    documents_per_step: int = 32
    network_rate: float = 0.03
    embedding_rate: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "the stride must be positive and leave no word between two windows"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. It takes about 12 MB, whatever it was fitted to."""

    training: TrainingConfig
    lexicon: EmbeddingLayer
    network: Network

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        toxic: np.ndarray,
        toxic_share: float,
        training: TrainingConfig,
    ) -> "ToxicityModel":
        """Learn from texts and their labels, for a corpus of which ``toxic_share`` is toxic.

        Without words from both labels there is nothing to tell apart, and texts score that share.
        """
        random = np.random.default_rng(training.seed)
        embeddings = np.zeros((2, EMBEDDING_ROWS, EMBEDDING_WIDTH), "f4")
        network = Network.random(
            INPUT_WIDTH, training.hidden, training.window_words, random
        )
        model = cls(
            training,
            EmbeddingLayer(*embeddings, np.zeros(2**BUCKET_BITS, "f4")),
            network,
        )
        words = Words.of(texts)
        has_words = np.diff(words.offsets) > 0
        classes = [np.flatnonzero(has_words & (toxic == label)) for label in (0, 1)]
        if all(map(len, classes)):
            model._train(words, classes, random)
        else:
            network.heads[:] = 0
        # Training shows both labels equally often; this restores their true odds.
        share = np.clip(toxic_share, 1e-6, 1 - 1e-6)
        network.bias[:] += np.log(share / (1 - share))
        return model

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's chance of being toxic and its number of windows; both 0 without words."""
        words = Words.of(texts)
        scores = np.zeros(len(texts))
        windows = words.windows(self.training.window_words, self.training.stride_words)
        if len(windows.texts):
            vectors = self.lexicon.vectors(Spelling.of(words.vocabulary))
            logits = self._logits(words, windows, vectors)
            np.maximum.at(scores, windows.texts, sigmoid(logits.astype(float)))
        return scores, np.bincount(windows.texts, minlength=len(texts))

    def _logits(
        self, words: Words, windows: Windows, vectors: np.ndarray
    ) -> np.ndarray:
        logits = np.empty(len(windows.texts), "f4")
        by_length = np.argsort(windows.lengths, kind="stable")
        for start in range(0, len(logits), WINDOWS_PER_BATCH):
            chosen = by_length[start : start + WINDOWS_PER_BATCH]
            grid = words.grid(windows.take(chosen))
            inputs = vectors.take(grid, axis=0)
            logits[chosen] = ForwardPass(
                self.network, inputs, grid >= 0, learning=False
            ).logits
        return logits

    def _train(
        self, words: Words, classes: list[np.ndarray], random: np.random.Generator
    ) -> None:
        """Descend the cross-entropy of the worst windows, over documents of both labels alike.

        A few hundred labels cannot teach embeddings which word in a long text was the reason, so
        each input also says how strongly the word and its n-grams go with the label. A training
        document sees those figures without its own part in them, as a new document would.
        """
        training = self.training
        clean, toxic = (_document_frequencies(words, texts) for texts in classes)
        share = len(classes[1]) / sum(map(len, classes))
        self.lexicon.evidence[:] = _log_odds_evidence(clean, toxic, share)
        views = [
            replace(
                self,
                lexicon=self.lexicon._replace(
                    evidence=_log_odds_evidence(*counts, share)
                ),
            )
            for counts in ((clean - 1, toxic), (clean, toxic - 1))
        ]
        optimiser = Adam(self.network)
        for step in range(training.steps):
            pace = min(1.0, 2 * (1 - step / training.steps))
            draws = (
                random.choice(texts, training.documents_per_step // 2)
                for texts in classes
            )
            gradients = [
                view._learn(words.only(texts), label, pace * training.embedding_rate)
                for label, (view, texts) in enumerate(zip(views, draws))
            ]
            optimiser.step(
                Network(*map(np.add, *gradients)), pace * training.network_rate
            )

    def _learn(self, words: Words, label: int, embedding_rate: float) -> Network:
        """Move the embeddings for texts of one label, and return the network's gradient."""
        spelling = Spelling.of(words.vocabulary)
        vectors = self.lexicon.vectors(spelling)
        windows = words.windows(self.training.window_words, self.training.stride_words)
        worst_first = np.argsort(-self._logits(words, windows, vectors), kind="stable")
        _, firsts = np.unique(windows.texts[worst_first], return_index=True)
        grid = words.grid(windows.take(worst_first[firsts]))

        present = grid >= 0
        run = ForwardPass(self.network, vectors[grid], present, learning=True)
        errors = (sigmoid(run.logits) - label) / self.training.documents_per_step
        gradient, d_inputs = run.backward(errors)
        self.lexicon.learn(spelling, grid[present], -embedding_rate * d_inputs[present])
        return gradient


def _document_frequencies(words: Words, texts: np.ndarray) -> np.ndarray:
    """In how many of the texts each bucket occurs."""
    counts = np.zeros(2**BUCKET_BITS, "f4")
    for text in texts:
        spelling = Spelling.of(words.only([text]).vocabulary)
        counts[np.append(spelling.words, spelling.grams)] += 1
    counts[0] = 0
    return counts


def _log_odds_evidence(
    clean: np.ndarray, toxic: np.ndarray, share: float
) -> np.ndarray:
    """Half the square of what each bucket adds to the log odds of the toxic label, if anything.

    Squaring keeps the many weak coincidences of a long text from outweighing a few telling words.
    """
    in_toxic = np.maximum(toxic, 0) / (PRIOR_DOCUMENTS * share)
    in_clean = np.maximum(clean, 0) / (PRIOR_DOCUMENTS * (1 - share))
    return np.maximum(np.log1p(in_toxic) - np.log1p(in_clean), 0) ** 2 / 2
