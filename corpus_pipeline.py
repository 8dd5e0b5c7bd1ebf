"""Turn raw documents into training tokens: filter toxicity, deduplicate, mix sources, tokenize.

Each stage is written to shared storage and read back by the next. This truncates the lineage, so
losing an executor never triggers recomputation of an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from playtally.llm import content_sort, mixing, pieces, queries, simhash, toxicity
from playtally.session import build_session
from playtally.sources.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labelled corpus. Keep those with no words."""
    training_docs = queries.read_corpus_table(spark, sf_dir)
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(training_docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text is treated as an empty string."""
    return content_sort.drop_exact_duplicates(docs, keep=queries.DEDUP_KEEP_POLICY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the word count."""
    return mixing.resample_sources(
        docs, queries.compute_mixing_rates(docs, mixing.word_count())
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ids, verified by decoding them. Null text yields no tokens."""
    return pieces.encode(docs, queries.load_production_tokenizer(spark)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the tokens, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
