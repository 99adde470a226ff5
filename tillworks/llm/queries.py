"""Entry points that run each operator on a directory of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    max_by,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillworks.llm import (
    alignment,
    chat,
    fertility,
    fingerprints,
    manifest,
    packing,
    repeated_passages,
    secret_scan,
    sentence_pieces,
    simhash,
    toxicity,
    weak_labels,
)
from tillworks.llm.tables import read_corpus_table
from tillworks.session import stage


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in 1024-token sequences and a checksum of its ids."""
    sequences = packing.pack_documents(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return packing.explode_pieces(sequences).select(
        *("doc_id", "start", "length"),
        crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "sequence_cost"),
    )


def sentencepiece_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    return sentence_pieces.encode_documents(
        read_corpus_table(spark, corpus_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility and quality filter result."""
    evaluated = fertility.evaluate_quality(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    leading_cols = [
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
    ]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def edit_likenesses(docs: DataFrame) -> DataFrame:
    """Return the fingerprint of each `text` and its similarity to `edited_text` and `next_text`."""
    text_cols = {"own": "text", "edited": "edited_text", "next": "next_text"}
    versions = docs.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        *(
            fingerprints.summarize_version(col(text_col)).alias(name)
            for name, text_col in text_cols.items()
        ),
    )
    return versions.select(
        *("doc_id", "n_chars", "edited_sha256"),
        col("own.fingerprint").alias("fingerprint"),
        col("edited.fingerprint").alias("edited_fingerprint"),
        *(
            fingerprints.compare_summaries(col("own"), col(other))["likeness"].alias(
                f"near_{other}"
            )
            for other in ("edited", "next")
        ),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a classifier trained only on heuristic weak labels."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return weak_labels.score_quality(docs, weak_labels.fit_quality_scorer(docs))


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def severity_model(spark: SparkSession, corpus_dir: str) -> toxicity.SeverityModel:
    """Fit a severity model on the corpus's toxicity labels, graded as mild, moderate and severe."""
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_severity_model(docs, labels, split_flagged_into=3)


def toxicity_severities(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is toxic."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return toxicity.score_toxicity(docs, severity_model(spark, corpus_dir))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss text, as parsed back from its training examples."""
    loss_text = chat.extract_trained_text(
        col("text"), col("loss_start"), col("loss_end")
    )
    replies = sort_array(collect_list(struct("n_turns", loss_text.alias("text"))))
    conversations = chat.build_prefix_target_examples(turns).groupBy("conv_id")
    parsed = conversations.agg(
        chat.parse_turns(max_by("text", "n_turns")).alias("turns"),
        array_join(replies["text"], "").alias("loss"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with base-rule match counts and digest."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(
        read_corpus_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def passage_removals(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    deduplicated = repeated_passages.remove_repeated_passages(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return deduplicated.select(
        *("doc_id", "n_bytes"),
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def manifest_audit(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Return each document's manifest entry and whether its received copy passes verification."""
    checked = manifest.verify_rows(stage(manifest.build_manifest(docs)), received)
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    return checked.select(
        *("doc_id", "leaf", "subroot", "root"),
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        *("folded_root", "verified"),
    )


def token_alignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the links by frequency."""
    aligned = alignment.align_tokens(
        read_corpus_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        size("a_ids").cast("long").alias("n_a"),
        size("b_ids").cast("long").alias("n_b"),
        *("n_groups", "links"),
        expr("IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"),
    )
    return alignment.score_links(aligned).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
