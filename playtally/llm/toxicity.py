"""Toxicity scores from a bidirectional recurrent network over characters and words."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from playtally.llm.batches import with_computed_columns
from playtally.llm.columns import bounded_sample, pack_rows, valid_utf8_text
from playtally.llm.toxicity_model import ToxicityModel, TrainingConfig
from playtally.operators.frames import union_all
from playtally.sources.workspace import materialize

OUTPUT_SCHEMA = "score double, n_windows long"


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 24 * 1024**2,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train the model on documents joined by ``doc_id`` to ``labels`` with ``toxic`` 0 or 1.

    Uses only untruncated texts: a hash-based sample of at most ``max_documents``, totalling at most
    ``max_bytes``. A quarter of the sample is toxic if enough toxic documents exist. Null ids and
    null labels are ignored, an id with both labels is toxic, and texts are deduplicated. With only
    one class present the model always predicts it, and with no labels it always predicts clean.
    """
    doc_labels = materialize(
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    quotas = max_documents - max_documents // 4, max_documents // 4
    sampled_labels = union_all(
        bounded_sample(doc_labels.filter(col("toxic") == label), quota, "doc_id")
        for label, quota in enumerate(quotas)
    )
    examples = materialize(
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
    )
    sizes = (
        examples.select("draw", "size").orderBy("draw").limit(max_documents).toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    within_budget = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    sample = examples.filter(within_budget).toArrow().sort_by("draw")
    toxic_rate = doc_labels.agg(zeroifnull(avg("toxic"))).first()[0]
    texts = sample["text"].combine_chunks()
    sample_labels = sample["toxic"].to_numpy()
    return ToxicityModel.fit(texts, sample_labels, toxic_rate, training)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1: the maximum over each row's ``n_windows`` windows.

    The windows overlap and cover the full text, regardless of length. Text that is null or has no
    words scores 0. Rows are scored independently, so duplicate rows and null ids pass through.
    Other columns never affect the score and are kept unless they share an output column's name.
    """
    return with_computed_columns(docs, valid_utf8_text(), model.score, OUTPUT_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with all their columns unchanged."""
    scored = with_computed_columns(
        pack_rows(docs), valid_utf8_text("row.text"), model.score, OUTPUT_SCHEMA
    )
    return scored.filter(col("score") < threshold).select("row.*")
