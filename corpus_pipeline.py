"""Pipeline that builds a mixed, tokenized training corpus from raw documents. Part of ``postlens.llm``.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Null and empty texts pass through unless a stage's own
filter removes them, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from postlens.cli import main
from postlens.llm.batches import unique_column_name
from postlens.llm.bpe import encode_documents
from postlens.llm.bpe_codec import Decoder, Encoder
from postlens.llm.jobs import BPE_FILE, TOXICITY_FOLD
from postlens.llm.mixing import mix_sources
from postlens.llm.near_duplicates import drop_near_duplicates
from postlens.llm.secret_scan import redact_secrets
from postlens.llm.tables import read_documents, read_training_labels
from postlens.llm.tokenizer_files import resolve_tokenizer_path
from postlens.llm.toxicity import drop_toxic, train_toxicity_model
from postlens.runtime import timed
from postlens.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_training_labels(spark, sf_dir, TOXICITY_FOLD)),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in text length. No rows are dropped."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_secrets(docs.withColumn(original_length_col, length("text")))
    length_delta = coalesce(length("text") - col(original_length_col), lit(0))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until all are exhausted. No rows are dropped."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``decoded`` (the text decoded from those ids)."""
    tokenizer_path = resolve_tokenizer_path(BPE_FILE)
    return encode_documents(
        docs,
        Encoder(tokenizer_path),
        docs.columns,
        decoder=Decoder(tokenizer_path, readable=True),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", balance_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with timed(name):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def training_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Filter, deduplicate, redact, mix and tokenize the ``documents`` table."""
    return run(spark, tables)


if __name__ == "__main__":
    main(jobs={"run": training_corpus})
