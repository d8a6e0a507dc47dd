import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_dataframe,
    extra_columns_preserved,
    random_text,
)
from vendaval.llm import language, queries

LABELLED_DOCUMENTS_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("lang", pa.string()))

# Synthetic languages. The first two share an alphabet, so only longer n-grams distinguish them.
SYLLABLES = {"open": "ba de ki to", "closed": "abb edd ikk ott", "other": "жа ми ло ну"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 30, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    noise_rows = [
        (1, None, "mute"),
        (2, "123", "mute"),
        (None, "unlabelled", None),
        *rows[:1] * 50,
    ]
    return language.fit_language_model(
        create_dataframe(spark, LABELLED_DOCUMENTS_SCHEMA, rows + noise_rows),
        25,
        landmarks=18,
    )


def test_kernel_counts_shared_ngrams_once():
    # Padded with spaces, these have 3 + 4 and 3 + 3 distinct n-grams, of which 2 + 1 are shared.
    spectrum = language.NgramSpectrum(longest=2)
    kernel = spectrum.products(
        pa.array(["ABab", "ac"]), spectrum.unit_columns(pa.array(["ac"]))
    )
    assert kernel.ravel() == pytest.approx([3 / np.sqrt(7 * 6), 1])


def test_classifies_unseen_edge_case_and_long_texts(spark, model):
    rows = [
        (n, random_text(n, 8, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(50, 80)
    ]
    code_switched_text = (
        random_text(0, 500, SYLLABLES["open"][:2])
        + " "
        + random_text(0, 50_000, SYLLABLES["other"])
    )
    rows += [
        (None, code_switched_text, "other"),
        *((1, text, "und") for text in (None, "", "12 + 😀", None)),
    ]
    result = language.identify_languages(
        create_dataframe(spark, LABELLED_DOCUMENTS_SCHEMA, rows), model
    ).collect()
    assert model.languages == ("closed", "open", "other")
    assert len(result) == len(rows) and extra_columns_preserved(result)
    assert all(row.lang_pred == row.lang for row in result)
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1 for row in result
    )


def test_undetermined_and_evenly_mixed_texts_are_rejected(spark, model):
    mixed_text = " ".join(
        random_text(1, 30, syllables) for syllables in SYLLABLES.values()
    )
    docs = create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, random_text(1, 30, SYLLABLES["open"])), (2, mixed_text), (3, "42")],
    )
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = create_dataframe(spark, LABELLED_DOCUMENTS_SCHEMA, [])
    model = language.fit_language_model(empty_df)
    assert language.identify_languages(empty_df, model).isEmpty()
    prediction = language.identify_languages(
        create_dataframe(spark, DOCUMENTS_SCHEMA, [(1, "text")]), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("und", 0)


def test_query_is_accurate_on_held_out_documents(spark, sample_tables, tmp_path):
    docs = pq.read_table(sample_tables / "sf0.01/documents.parquet").to_pylist()
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    }
    masked = [
        doc | {"lang": "leaked"} if doc["doc_id"] in true_labels else doc
        for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked), tmp_path / "documents.parquet")
    result = queries.identify_languages(spark, str(tmp_path)).collect()
    predictions = {row.doc_id: row.lang_pred for row in result if row.held_out}
    assert len(result) == len(docs) and predictions.keys() == true_labels.keys()
    assert (
        np.mean([predictions[doc_id] == lang for doc_id, lang in true_labels.items()])
        > 0.95
    )
