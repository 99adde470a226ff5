from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    create_test_df,
    edge_case_rows,
    wrapped_private_key_samples,
)
from tillworks.llm import fertility, secret_scan, simhash, toxicity
from tillworks.llm.queries import severity_model
from tillworks.llm.tables import CORPUS_TABLES
from tillworks.llm.vocabularies import BYTE_BPE_FILE, read_vocabulary
from tillworks.session import stage


def collect_stage_outputs(spark, docs, data_dir):
    outputs = []
    for _, transform in corpus_pipeline.STAGES:
        outputs.append(docs := stage(transform(spark, docs, data_dir)))
    return outputs


def ids(df) -> set[int]:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_output_matches_its_operator(spark, folders, corpus):
    docs = corpus(size="sf0.01")
    data_dir = folders["sf0.01"]
    non_toxic, high_quality, deduplicated, redacted, packed = collect_stage_outputs(
        spark, docs, data_dir
    )
    assert all(
        df.dtypes == docs.dtypes
        for df in (non_toxic, high_quality, deduplicated, redacted)
    )
    assert (
        ids(docs)
        > ids(non_toxic)
        > ids(high_quality)
        > ids(deduplicated)
        == ids(redacted)
    )

    scored = toxicity.score_toxicity(docs, severity_model(spark, data_dir))
    assert ids(non_toxic) == ids(scored.where("NOT toxic"))
    assert ids(high_quality) == ids(fertility.evaluate_quality(non_toxic).where("kept"))
    assert ids(deduplicated) == {
        row.component_id
        for row in simhash.find_near_duplicate_groups(high_quality).collect()
    }
    ids_with_secrets = ids(
        secret_scan.scan_secrets(deduplicated).where("size(spans) > 0")
    )
    assert (
        ids_with_secrets and ids(redacted.exceptAll(deduplicated)) == ids_with_secrets
    )
    assert secret_scan.scan_secrets(redacted).where("size(spans) > 0").isEmpty()
    assert redacted.where("n_chars != length(text)").isEmpty()

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE_FILE))
    for chunk in packed.orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == dict(redacted.select("doc_id", "text").collect())


def test_private_keys_do_not_leak_into_packed_sequences(spark, folders):
    key_lines, texts = wrapped_private_key_samples()
    docs = create_test_df(spark, list(enumerate(texts)))
    for _, transform in corpus_pipeline.STAGES[-2:]:
        docs = transform(spark, docs, folders["sf0.001"])
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE_FILE))
    token_chunks = (
        np.frombuffer(chunk.token_ids, "<u4").tolist() for chunk in docs.collect()
    )
    decoded = "".join(map(tokenizer.decode, token_chunks))
    assert decoded.count("[REDACTED]") == len(texts)
    assert not any(
        line[i : i + 6] in decoded for line in key_lines for i in range(len(line) - 5)
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, folders):
    rows = [(*row, None, None, None) for row in edge_case_rows()]
    docs = create_test_df(spark, rows, CORPUS_TABLES["documents"])
    *intermediate_dfs, packed = collect_stage_outputs(spark, docs, folders["sf0.001"])
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    assert ids(packed) == {6, 7, None}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in CORPUS_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
