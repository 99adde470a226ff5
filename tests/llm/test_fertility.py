import base64
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import (
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_random_texts,
)
from tillworks.llm import queries
from tillworks.llm.fertility import (
    QualityThresholds,
    QualityRules,
    drop_low_quality,
    fit_thresholds,
    evaluate_quality,
)
from tillworks.llm.sentence_pieces import LibraryPieceCodec
from tillworks.llm.vocabularies import (
    BYTE_BPE_FILE,
    BYTE_RANKS_FILE,
    SENTENCEPIECE_FILE,
    TiktokenEncoder,
    read_vocabulary,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"
COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

# Synthetic prose samples.
ENGLISH_TEXT = """The harbour was quiet when we arrived, and most boats had already gone out for the
night. A woman at the ticket office told us that the last ferry would leave in twenty minutes, so
we bought bread and cheese from a stall and walked along the pier. Gulls followed us all the way,
hoping for crumbs, while lights came on across the bay."""
RUSSIAN_TEXT = """Вечером мы вышли к реке и долго смотрели, как рыбаки собирают сети. Старик рассказал
нам, что раньше здесь стояла мельница, а по субботам шумел большой рынок. Теперь остались только
каменные ступени да несколько яблонь на склоне. Мы купили хлеба, сели на тёплую траву и слушали
его истории, пока над водой не поднялся туман и в окнах не зажёгся свет."""


def reference_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        *(len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or ""))),
        *(
            len(lines) - len(set(lines)),
            n_repeated,
            len(words) < 50 or 2 * n_repeated > len(words),
        ),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rows = edge_case_rows() + list(
        enumerate(generate_random_texts(200, ["a ", "b ", "c\n", "\n", " \n"], 90), 100)
    )
    quality_df = evaluate_quality(create_test_df(spark, rows), lang_col=None)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert sorted_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS).collect()
    ) == sorted_rows(expected)


def test_cached_encoders_match_reference_including_long_whitespace_runs():
    model = read_vocabulary(None, SENTENCEPIECE_FILE)
    byte_bpe = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE_FILE))
    texts = [*generate_random_texts(1000), " " * 1_200_000 + "x"]
    expected = {
        LibraryPieceCodec(model): SentencePieceProcessor(model_proto=model).encode(
            texts
        ),
        TiktokenEncoder(read_vocabulary(None, BYTE_RANKS_FILE)): [
            byte_bpe.encode(text).ids for text in texts
        ],
    }
    for encoder, ids in expected.items():
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == ids


def test_metrics_use_vocabulary_with_fewest_tokens(spark):
    sp_model = SentencePieceProcessor(
        model_proto=read_vocabulary(None, SENTENCEPIECE_FILE)
    )
    byte_bpe = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE_FILE))
    texts = [ENGLISH_TEXT, RUSSIAN_TEXT, None]
    *results, null_row = sorted(
        evaluate_quality(
            create_test_df(spark, [*enumerate(texts)]), lang_col=None
        ).collect()
    )
    for row, text in zip(results, texts):
        ids = min(sp_model.encode(text), byte_bpe.encode(text).ids, key=len)
        collisions = sum(math.comb(count, 2) for count in Counter(ids).values())
        assert (row.n_tokens, row.chars_per_token) == (len(ids), len(text) / len(ids))
        assert 2**row.token_entropy == pytest.approx(
            (math.comb(len(ids), 2) + 1) / (collisions + 1)
        )
    assert [(row.script, row.vocabulary) for row in results] == [
        ("latin", "byte_bpe"),
        ("cyrillic", "sentencepiece"),
    ]
    assert (null_row.chars_per_token, null_row.token_entropy, null_row.kept) == (
        None,
        None,
        False,
    )


def test_thresholds_use_language_and_fall_back_to_script(spark):
    rng = random.Random(0)
    # Deliberately corrupted text.
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(12)).decode() for _ in range(60)
    )
    garbled_text = " ".join(
        word + chr(rng.randrange(0xA000, 0xA400)) for word in ENGLISH_TEXT.split()
    )
    cases = [
        (ENGLISH_TEXT, "en", None),
        (ENGLISH_TEXT, None, None),
        (RUSSIAN_TEXT, "ru", None),
        (ENGLISH_TEXT, "XX", "long tokens"),
        (base64_text, "en", "short tokens"),
        (garbled_text, "en", "byte fallback"),
        (" | ".join(ENGLISH_TEXT.split()), "en", "low entropy"),
        (ENGLISH_TEXT * 2, "en", "repeated words"),
        (None, None, "too few words"),
    ]
    docs = create_test_df(
        spark, [(n, *case[:2]) for n, case in enumerate(cases)], DOCS_WITH_LANG_SCHEMA
    )
    rules = QualityRules(
        language_bands={"xx": QualityThresholds(max_chars_per_token=3)}
    )
    results = sorted(evaluate_quality(docs, rules).collect())
    assert [(row.reject_reason, row.kept) for row in results] == [
        (c[2], not c[2]) for c in cases
    ]
    assert sorted(drop_low_quality(docs, rules).collect()) == sorted(docs.collect())[:3]


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(create_test_df(spark, [], DOCS_WITH_LANG_SCHEMA)).collect()
        == []
    )


def test_thresholds_keep_high_quality_and_reject_most_low_quality_docs(
    spark, folders, corpus
):
    quality_df = queries.quality_verdicts(spark, folders["sf0.01"]).where(
        "NOT base_failed"
    )
    labelled_df = quality_df.join(corpus("labels", "sf0.01"), "doc_id")
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2


def test_fitted_thresholds_generalize_to_held_out_documents(corpus):
    labelled_df = (
        corpus(size="sf0.1").join(corpus("labels", "sf0.1"), "doc_id").repartition(3)
    )
    rules = fit_thresholds(labelled_df.where("quality = 1 AND doc_id % 2 = 0"))
    assert "en" in rules.language_bands and set(rules.script_bands) == {"latin"}

    quality_df = evaluate_quality(
        labelled_df.where("doc_id % 2 = 1"), rules, id_col="quality"
    )
    predictions_df = quality_df.where("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    pass_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_thresholds_are_unchanged_with_too_few_usable_texts(spark):
    rows = [
        (1, ENGLISH_TEXT, "EN"),
        (1, ENGLISH_TEXT, "en"),
        (2, RUSSIAN_TEXT, "ru"),
        (3, None, "ru"),
    ]
    docs = create_test_df(spark, [*rows, (None, "", None)], DOCS_WITH_LANG_SCHEMA)
    initial_rules = QualityRules(
        language_bands={"ru": QualityThresholds(min_entropy=1)}, script_bands={}
    )
    rules = fit_thresholds(docs, ["en", "ru"], initial_rules, min_texts=2)
    assert set(rules.language_bands) == {"en", "ru"} and set(rules.script_bands) == {
        "latin"
    }
    assert rules.language_bands["ru"] == QualityThresholds(min_entropy=1)
    assert fit_thresholds(docs.limit(0), rules=initial_rules) == initial_rules
