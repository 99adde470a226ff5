"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All
but the last preserve the input columns, regardless of their names. Every stage processes long texts
without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillworks.llm import fertility, packing, secret_scan, simhash, toxicity
from tillworks.llm.queries import severity_model
from tillworks.llm.tables import read_corpus_table
from tillworks.session import ScratchDirectory, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a severity model trained on the labels in `sf_dir`.

    Nothing is dropped if there are no labels. Null and empty texts are kept. Each row is scored on
    its text alone, so duplicate rows and tied scores get the same result, and ids may be null.
    """
    return toxicity.drop_toxic(docs, severity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and per-language token statistic outliers.

    A null or unknown language falls back to the text's script. Rows are evaluated independently, so
    duplicates get the same result, no tie-breaking is needed, and ids may be null.
    """
    return fertility.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest-id document in each near-duplicate cluster.

    Exactly one row per cluster is kept, even with null ids, tied ids or duplicate rows. Null and
    empty texts have a fingerprint of zero, so they fall into the same cluster.
    """
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`.

    All rows are kept, including duplicates and rows with null ids. Null and empty texts are
    unchanged, and overlapping secrets are merged into a single placeholder.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences.

    Returns one row per piece, with its position, token ids and checksum. A null or empty text
    encodes to just the end-of-text token, and duplicate rows are each packed once. Document ids may
    be null, and ties are broken by id.
    """
    pieces = packing.explode_pieces(packing.pack_documents(docs))
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read back, so
    executor loss never recomputes an earlier stage. A checkpoint is deleted once the next one has
    been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, transform in STAGES:
        with ScratchDirectory(spark) as scratch:
            docs = stage(transform(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs
