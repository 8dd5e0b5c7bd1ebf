"""Queries that run the corpus operators with production settings on a data directory's tables."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    format_string,
    length,
    sha2,
    zeroifnull,
)

from playtally.llm import content_sort, mixing, pieces, repeats, simhash, toxicity
from playtally.llm.neighbours import find_nearest_neighbours
from playtally.llm.piece_model import PieceModel
from playtally.llm.pseudonyms import pseudonymise
from playtally.llm.url_rules import SiteRule
from playtally.operators.joins import weighed_lookup
from playtally.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.playtally.pseudonymSecret"
DEMO_SECRET = "for trials only"

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
DEDUP_KEEP_POLICY = "largest"
SOURCE_WEIGHTS = 5, 2, 1
MAX_REPETITION = 3
MIN_REPEAT_BYTES = 400
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_production_tokenizer(
    spark: SparkSession, model_dir: str | None = None
) -> PieceModel:
    """Load the production tokenizer, by default from the local directory in ``TOKENIZER_DIR``."""
    model_dir = model_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return pieces.load_model(spark, f"{model_dir}/{PIECE_MODEL_FILE}")


def compute_mixing_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute sampling rates that allocate the corpus size across sources by production weight."""
    weighted_sources = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.compute_repetition_rates(weighted_sources, max_rate=MAX_REPETITION)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the secret from the session config."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET)
    if secret == DEMO_SECRET:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_SECRET_CONF,
        )
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return pseudonymise(docs, secret.encode())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    rates = materialize(compute_mixing_rates(doc_sizes, col("size")))
    copy_counts = (
        mixing.resample_sources(doc_sizes, rates)
        .groupBy("doc_id")
        .agg(count("*").alias("copies"))
    )
    source_rates = weighed_lookup(rates.withColumnRenamed("source", "rated"))
    copies = zeroifnull("copies")
    return (
        doc_sizes.join(copy_counts, "doc_id", "left")
        .join(source_rates, col("source").eqNullSafe(col("rated")))
        .withColumns({"taken": copies * col("size"), "copies": copies})
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    encoded = pieces.encode(
        read_corpus_table(spark, data_dir), load_production_tokenizer(spark)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one with an id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(docs, labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_windows",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return content_sort.find_exact_duplicate_groups(
        read_corpus_table(spark, data_dir), keep=DEDUP_KEEP_POLICY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of repeated bytes and spans removed, and a hash of the rest."""
    deduplicated = repeats.remove_repeats(
        read_corpus_table(spark, data_dir), MIN_REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
