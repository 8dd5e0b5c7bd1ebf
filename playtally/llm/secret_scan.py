"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sha2,
    struct,
    transform,
    zeroifnull,
)

from playtally.llm.batches import (
    Batches,
    iter_slices,
    split_words,
    with_computed_columns,
)
from playtally.llm.columns import bounded_sample, valid_utf8_text
from playtally.llm.secret_features import (
    DICTIONARY_WORD_LENGTHS,
    extract_candidates,
    extract_value_features,
)
from playtally.sources.workspace import materialize

CANDIDATE_FIELDS = (
    "start:int, end:int, kind:string, value:string, before:string, after:string"
)
FEATURE_INPUT_COLUMNS = ["kind", "value", "before", "after", "path"]
CONTEXT_WINDOW_WORDS = 2
CONTEXT_VOCABULARY_SIZE = 100


@dataclass(frozen=True)
class SecretModel:
    """A random forest and its feature vocabularies. Without a forest, all candidates are flagged."""

    dictionary: frozenset[str]
    context_words: list[str]
    forest: RandomForestClassificationModel | None


def scan_secrets(
    docs: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return the findings whose ``probability`` of being a secret is at least the threshold.

    Each has a ``doc_id``, ``path``, ``kind``, and zero-based ``start`` and ``end`` character
    offsets (end-exclusive). The secret itself is omitted; ``value_sha256`` links its occurrences.
    Nulls and duplicates are handled as in ``find_candidates``.
    """
    # Materialize the small candidate set so one Python worker per task can run both steps in turn.
    scored = score_candidates(materialize(find_candidates(docs)), model)
    digest = sha2("value", 256).alias("value_sha256")
    return scored.filter(col("probability") >= threshold).select(
        "doc_id", "path", "kind", "start", "end", digest, "probability"
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Find all candidate secrets in rows of ``doc_id``, ``path`` and ``text``.

    Returns the id and path, the ``start``, ``end``, ``kind`` and ``value``, and the text ``before``
    and ``after`` it. Null or empty text has no candidates, a null path has no tokens, null ids pass
    through, duplicate rows are each reported, and other columns are ignored.
    """
    with_candidates = with_computed_columns(
        docs.select("doc_id", "path", "text"),
        valid_utf8_text(),
        lambda texts: [extract_candidates(texts)],
        f"candidates array<struct<{CANDIDATE_FIELDS}>>",
    )
    return with_candidates.select("doc_id", "path", inline("candidates"))


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add the predicted ``probability`` of being a secret to each row from ``find_candidates``."""
    if model.forest is None:
        return candidates.withColumn("probability", lit(1.0))
    featurized = _with_features(candidates, model.dictionary, model.context_words)
    predictions = model.forest.transform(featurized)
    return predictions.select(
        *candidates.columns, vector_to_array("votes")[1].alias("probability")
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    max_findings: int = 50_000,
    num_trees: int = 30,
) -> SecretModel:
    """Train the random forest on rows from ``find_candidates`` labelled with ``is_secret``.

    Uses a hash-based sample of at most ``max_findings`` rows, after dropping unlabelled rows and
    duplicates. Unless both classes are present, the model flags every candidate.
    """
    label = col("is_secret").cast("double").alias("label")
    labelled = materialize(
        findings.select(*FEATURE_INPUT_COLUMNS, label).dropna(subset="label").distinct()
    )
    sample = materialize(bounded_sample(labelled, max_findings, *labelled.columns))
    if sample.agg(count_distinct("label")).first()[0] < 2:
        return SecretModel(dictionary, [], None)

    token_counts = (
        sample.select(explode(_context_tokens()).alias("word")).groupBy("word").count()
    )
    context_words = _most_frequent_words(token_counts, CONTEXT_VOCABULARY_SIZE)
    examples = materialize(_with_features(sample, dictionary, context_words))
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=12,
        featureSubsetStrategy="onethird",
        probabilityCol="votes",
        seed=0,
    )
    return SecretModel(dictionary, context_words, classifier.fit(examples))


def build_corpus_dictionary(docs: DataFrame, size: int = 50_000) -> frozenset[str]:
    """Return the ``size`` most frequent words of 3 to 12 letters, counted over the full corpus."""
    counts = docs.select(valid_utf8_text()).mapInArrow(
        _count_words, "word string, count long"
    )
    return frozenset(
        _most_frequent_words(
            counts.groupBy("word").agg(F.sum("count").alias("count")), size
        )
    )


def _count_words(batches: Batches) -> Batches:
    word_pattern = (
        rf"^\pL{{{DICTIONARY_WORD_LENGTHS[0]},{DICTIONARY_WORD_LENGTHS[-1]}}}$"
    )
    for batch in batches:
        for texts in iter_slices(batch[0]):
            words, counts = pc.value_counts(split_words(texts).flatten()).flatten()
            word_counts = pa.record_batch({"word": words, "count": counts})
            yield word_counts.filter(pc.match_substring_regex(words, word_pattern))


def _most_frequent_words(counts: DataFrame, size: int) -> list[str]:
    """Return the top words by ``count``, using a histogram to prune rarer ones before sorting."""
    counts = materialize(counts)
    histogram = counts.groupBy("count").agg(count("*").alias("words"))
    cumulative = histogram.withColumn(
        "words", F.sum("words").over(Window.orderBy(desc("count")))
    )
    min_count = (
        cumulative.filter(col("words") >= size).agg(zeroifnull(F.max("count"))).scalar()
    )
    top_words = (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(size)
    )
    return top_words.toArrow()["word"].to_pylist()


def _context_tokens() -> Column:
    """Return tokens for a candidate's kind, path and surrounding words, prefixed by their source."""

    def tokenize(col_name: str) -> Column:
        words = regexp_extract_all(
            lower(valid_utf8_text(col_name)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{col_name}:"), word))

    return concat(
        array(concat(lit("kind:"), valid_utf8_text("kind"))),
        tokenize("path"),
        F.slice(reverse(tokenize("before")), 1, CONTEXT_WINDOW_WORDS),
        F.slice(tokenize("after"), 1, CONTEXT_WINDOW_WORDS),
    )


def _with_features(
    candidates: DataFrame, dictionary: frozenset[str], context_words: list[str]
) -> DataFrame:
    """Add ``features``: the value's character-level features and a 0/1 flag per context word."""

    def featurize(rows: pa.StructArray) -> list[list]:
        values, contexts = (field.to_pylist() for field in rows.flatten())
        features = [
            [
                *extract_value_features(value, dictionary),
                *(float(word in context) for word in context_words),
            ]
            for value, context in zip(values, map(set, contexts))
        ]
        return [features]

    feature_inputs = struct(valid_utf8_text("value"), _context_tokens())
    featurized = with_computed_columns(
        candidates, feature_inputs, featurize, "features array<double>"
    )
    return featurized.withColumn("features", array_to_vector("features"))
