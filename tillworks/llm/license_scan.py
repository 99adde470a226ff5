"""Detect the licence of each file in a directory tree using only DataFrame functions.

Headers and licence files are matched to templates by the cosine similarity of sparse TF-IDF
vectors. A single word can change the licence while barely affecting the similarity, so a match must
also agree on names, versions and negations. A file that declares no licence inherits one from the
nearest enclosing directory that has a licence file.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from tillworks.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    DEFAULT_TEMPLATES,
    LICENSE_NAME_WORDS,
    NEGATIONS,
    Template,
)
from tillworks.operators.joins import join_summary, semi_join
from tillworks.session import stage

MIN_SIMILARITY = 0.8
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)^(un)?(licen[cs]e|copying)([-._].*)?$"

_ROUNDING_TOLERANCE = 1e-6
_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_SENTENCE_END_PATTERN = r"[.!?]\s++(?=\p{Lu})"
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:(.*)"
_LINE_WITHOUT_TERMS_PATTERN = r"\n[^\p{L}0-9\n]*\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    *,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return each file's id, path, `license`, `similarity`, `basis` and `stated_in` (a path).

    `basis` is "header", "license file" or "inherited". All four result columns are null for a file
    without a licence. Every line, sentence and paragraph is a candidate header, regardless of its
    position, and a licence file is also matched as a whole. A licence file or SPDX tag that matches
    no template yields `UNRECOGNISED` and does not inherit. IDF is computed over all input files.

    If a file has several matches, or a directory has several licence files, the most similar is
    selected, with ties broken by name. Null and empty texts declare no licence, long texts are not
    truncated, and files with a null path do not inherit. The output has one row per input row,
    including duplicates and rows with a null id.
    """
    if not templates or not 0 < min_similarity <= 1:
        raise ValueError(
            "There must be a template, and min_similarity must be above 0 and up to 1"
        )
    docs_df = (
        files.select(id_col, path_col, text_col)
        .toDF("id", "path", "text")
        .fillna({"text": ""})
    )
    idf_df, default_idf = _compute_idf(docs_df)
    templates_df = stage(_create_templates_df(files.sparkSession, templates))
    vectors_df = stage(_build_template_vectors(templates_df, idf_df, default_idf))
    parsed_df = stage(
        _with_passages(docs_df, _select_anchor_terms(vectors_df, min_similarity))
    )

    passages_df = parsed_df.select("row", explode("passages").alias("passage"))
    distinct_passages_df = passages_df.select("passage").distinct()
    matches_df = _find_best_matches(
        distinct_passages_df, idf_df, templates_df, vectors_df, min_similarity
    )
    file_matches_df = (
        join_summary(
            passages_df.select("row", md5("passage").alias("key")),
            matches_df,
            "key",
            "inner",
        )
        .groupBy("row")
        .agg(F.min("match").alias("match"))
    )
    declares_license = expr("is_license_file OR has_tag")
    fallback_match = when(declares_license, _match_struct(lit(UNRECOGNISED), lit(0.0)))
    file_licenses_df = stage(
        parsed_df.drop("passages")
        .join(file_matches_df, "row", "left")
        .withColumn(
            "match", coalesce("match", fallback_match).withField("path", col("path"))
        )
    )

    resolved_match = coalesce("match", "inherited")
    basis = (
        when(col("is_license_file"), "license file")
        .when(isnotnull("match"), "header")
        .when(isnotnull("inherited"), "inherited")
    )
    return join_summary(
        file_licenses_df, _resolve_inherited_licenses(file_licenses_df), "directory"
    ).select(
        col("id").alias(id_col),
        col("path").alias(path_col),
        resolved_match["license"].alias("license"),
        resolved_match["similarity"].alias("similarity"),
        basis.alias("basis"),
        resolved_match["path"].alias("stated_in"),
    )


def _extract_terms(text: str | Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _extract_distinguishing_terms(text: str | Column) -> Column:
    """Extract the terms on which a passage and a template must agree.

    For an SPDX tag, these are all of its terms except the "-only" or "-or-later" suffix.
    """
    tag = regexp_replace(
        regexp_extract(text, _SPDX_TAG_PATTERN, 1), "-only|-or-later", ""
    )
    # The Lesser General Public License was originally named the Library General Public License.
    terms = _extract_terms(
        regexp_replace(text, r"(?i)library(?=\W++general\W++public)", "lesser")
    )
    keywords = F.filter(
        terms,
        lambda t: t.isin(LICENSE_NAME_WORDS + NEGATIONS) | t.rlike(r"^\d(\.\d+)?$"),
    )
    selected_terms = when(tag != "", _extract_terms(tag)).otherwise(keywords)
    return array_distinct(
        transform(selected_terms, lambda term: regexp_replace(term, r"\.0$", ""))
    )


def _distinguishing_terms_match() -> Column:
    """Check that a passage contains all of a template's distinguishing terms (`telling`).

    If the template names its licence (`is_named`), no extra distinguishing terms are allowed.
    Grant-only templates allow them, since the passage may number its clauses or add a title.
    """
    has_all_terms = size(array_except("telling", "stated")) == 0
    return has_all_terms & (~col("is_named") | (size("stated") == size("telling")))


def _match_struct(license_id: Column, similarity: Column) -> Column:
    """Build a match struct whose sort order puts the best match first."""
    return struct(
        license_id.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED).alias("last_resort"),
        (1 - similarity).alias("distance"),
        license_id.alias("license"),
        similarity.alias("similarity"),
    )


def _compute_idf(docs_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the smoothed `idf` of each `term` in the files, and the default for unseen terms."""
    num_docs = docs_df.count()

    def idf(doc_freq: Column) -> Column:
        return 1 + log((1 + num_docs) / (1 + doc_freq))

    terms_df = docs_df.select(
        explode(array_distinct(_extract_terms("text"))).alias("term")
    )
    return stage(terms_df.groupBy("term").agg(idf(count("*")).alias("idf"))), idf(
        lit(0)
    )


def _create_templates_df(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Create one row per `template` with its `license`, `text`, `telling` terms and `is_named`."""
    entries = array(
        *(array(lit(license_id), lit(text)) for license_id, text in templates)
    )
    is_named = arrays_overlap("telling", lit(LICENSE_NAME_WORDS)) | col("text").rlike(
        _SPDX_TAG_PATTERN
    )
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(entries).alias("template", "entry"))
        .selectExpr("template", "entry[0] AS license", "entry[1] AS text")
        .withColumn("telling", _extract_distinguishing_terms("text"))
        .withColumn("is_named", is_named)
    )


def _build_template_vectors(
    templates_df: DataFrame, idf_df: DataFrame, default_idf: Column
) -> DataFrame:
    """Build TF-IDF vectors: one row per `template` and `term`, with L2-normalized weight `share`."""
    term_counts_df = (
        templates_df.select(
            "template", "license", explode(_extract_terms("text")).alias("term")
        )
        .groupBy("template", "license", "term")
        .count()
    )
    template_idf_df = idf_df.join(broadcast(term_counts_df), "term", "left_semi")
    weight = col("count") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        term_counts_df.join(broadcast(template_idf_df), "term", "left")
        .withColumn("idf", coalesce("idf", default_idf))
        .select("template", "license", "term", "idf", (weight / norm).alias("share"))
    )


def _select_anchor_terms(vectors_df: DataFrame, min_similarity: float) -> list[str]:
    """Select anchor terms for prefix filtering (Bayardo, Ma and Srikant, 2007).

    Each template's most common terms are skipped while their combined norm is too small to reach
    `min_similarity`. Any match must contain a remaining term, so there are no false negatives.
    """
    squared_norms = defaultdict(float)
    anchor_terms = set()
    for row in sorted(vectors_df.collect(), key=lambda row: (row.idf, row.term)):
        squared_norms[row.template] += row.share**2
        if squared_norms[row.template] >= min_similarity**2 - _ROUNDING_TOLERANCE:
            anchor_terms.add(row.term)
    return sorted(anchor_terms)


def _with_passages(docs_df: DataFrame, anchor_terms: list[str]) -> DataFrame:
    """Add a `row` id and `directory`, and reduce each text to `passages` with an anchor term."""

    def has_anchor_term(text: Column) -> Column:
        return arrays_overlap(_extract_terms(text), lit(anchor_terms))

    text = col("text")
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = (
        try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN).eqNullSafe(True)
    )
    dir_parts = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    full_text = array(when(is_license_file, text).otherwise(""))
    delimiters = (
        "\n",
        f"\n|{_SENTENCE_END_PATTERN}",
        _SENTENCE_END_PATTERN,
        _LINE_WITHOUT_TERMS_PATTERN,
    )
    all_passages = array_distinct(
        concat(*(split(text, delimiter) for delimiter in delimiters), full_text)
    )
    return docs_df.select(
        monotonically_increasing_id().alias("row"),
        *("id", "path"),
        array_join(dir_parts, "/").alias("directory"),
        is_license_file.alias("is_license_file"),
        text.rlike(_SPDX_TAG_PATTERN).alias("has_tag"),
        when(has_anchor_term(text), F.filter(all_passages, has_anchor_term)).alias(
            "passages"
        ),
    )


def _find_best_matches(
    passages_df: DataFrame,
    idf_df: DataFrame,
    templates_df: DataFrame,
    vectors_df: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return the `key` and best `match` of each passage that matches at least one template."""
    passages_df = passages_df.withColumn("key", md5("passage"))
    dot_products_df = stage(
        _candidate_dot_products(passages_df, vectors_df, min_similarity)
    )
    norms_df = (
        semi_join(passages_df, dot_products_df, "key")
        .withColumn("stated", _extract_distinguishing_terms("passage"))
        .select("key", "stated", explode(_extract_terms("passage")).alias("term"))
        .join(idf_df, "term")
        .groupBy("key", "stated", "term")
        .agg(F.sum("idf").alias("weight"))
        .groupBy("key", "stated")
        .agg(expr("sqrt(sum(weight * weight)) AS length"))
    )
    similarity = F.round(col("product") / col("length"), 9)
    return (
        dot_products_df.join(norms_df, "key")
        .join(
            broadcast(templates_df.select("template", "telling", "is_named")),
            "template",
        )
        .where((similarity >= min_similarity) & _distinguishing_terms_match())
        .groupBy("key")
        .agg(F.min(_match_struct(col("license"), similarity)).alias("match"))
    )


def _candidate_dot_products(
    passages_df: DataFrame, vectors_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Compute the dot `product` of each passage-template pair that could reach `min_similarity`.

    Only template terms are needed. Any other term has a weight of at least 1, which gives a lower
    bound on the passage's norm and therefore an upper bound on the cosine similarity.
    """
    passage_weights_df = (
        passages_df.select("key", _extract_terms("passage").alias("terms"))
        .withColumn("size", size("terms"))
        .select("key", "size", explode_outer("terms").alias("term"))
        .join(broadcast(vectors_df.select("term", "idf").distinct()), "term")
        .groupBy("key", "size", "term")
        .agg(F.sum("idf").alias("weight"), count("*").alias("times"))
        .groupBy("key", "size")
        .agg(
            expr("sqrt(sum(weight * weight) + size - sum(times)) AS least_length"),
            collect_list(struct("term", "weight")).alias("weights"),
        )
    )
    return (
        passage_weights_df.select("key", "least_length", inline("weights"))
        .join(broadcast(vectors_df), "term")
        .groupBy("key", "least_length", "template", "license")
        .agg(expr("sum(share * weight) AS product"))
        .where(
            col("product")
            >= (min_similarity - _ROUNDING_TOLERANCE) * col("least_length")
        )
    )


def _resolve_inherited_licenses(file_licenses_df: DataFrame) -> DataFrame:
    """Return each `directory`'s `inherited` match, from the nearest licence file in or above it."""
    directory_licenses_df = (
        file_licenses_df.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min("match").alias("match"))
    )
    dir_parts = array_remove(split("directory", "/"), "")
    depths = sequence(lit(0), size(dir_parts))
    ancestors = transform(
        depths, lambda depth: array_join(F.slice(dir_parts, 1, depth), "/")
    )
    ancestors_df = (
        file_licenses_df.select("directory")
        .dropna()
        .distinct()
        .select("directory", posexplode(ancestors).alias("depth", "ancestor"))
    )
    return (
        join_summary(ancestors_df, directory_licenses_df, "ancestor", "inner")
        .groupBy("directory")
        .agg(max_by("match", "depth").alias("inherited"))
    )
