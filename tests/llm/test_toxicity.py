import random

import pytest

from staycast.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["grolp", "snarfix", "blüg", "vrump"]
LABELS = "doc_id long, toxic int"


def make_labelled_texts(seed, count):
    """Yield (doc_id, text, insult) rows, where insult is the single toxic sentence or None."""
    rng = random.Random(seed)
    for doc_id in range(count):
        sentences = [
            random_text(rng, rng.randrange(3, 12), 300)
            for _ in range(rng.randrange(1, 15))
        ]
        insult = (
            f"{random_text(rng, 3, 300)} {rng.choice(INSULTS)}, w1"
            if doc_id % 6 == 0
            else None
        )
        if insult:
            sentences.insert(rng.randrange(len(sentences)), insult)
        yield doc_id, "".join(
            x + rng.choice([". ", "!\n", "? "]) for x in sentences
        ), insult


def train(spark, mislabelled_ids=(), **settings):
    rows = list(make_labelled_texts(1, 600))
    labels = [(n, int(bool(insult) or n in mislabelled_ids)) for n, _, insult in rows]
    labels += [(None, 1), (1, None), (2, 7), (0, 0), labels[3], (9000, 0), (12_345, 1)]
    docs = make_docs_df(
        spark, [row[:2] for row in rows] + edge_case_rows(random.Random(2))
    )
    docs = with_clashing_columns(docs, "toxic")
    return ToxicityModel.train(docs, spark.createDataFrame(labels, LABELS), **settings)


def assert_detects_insults(spark, model):
    rows = list(make_labelled_texts(3, 200))
    scored = {
        row.doc_id: row
        for row in model.score(make_docs_df(spark, [r[:2] for r in rows])).collect()
    }
    for doc_id, text, insult in rows:
        assert scored[doc_id].predicted == bool(insult)
        flagged_sentences = [
            text[span.start : span.end] for span in scored[doc_id].offending
        ]
        assert flagged_sentences == ([insult] if insult else [])


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_learns_toxic_sentences_from_document_labels(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert_detects_insults(
        spark, ToxicityModel.load(spark, str(tmp_path / "model.json"))
    )


def test_training_tolerates_subsampling_and_label_noise(spark):
    assert_detects_insults(spark, train(spark, range(1, 600, 40), max_documents=450))


def test_flags_padded_insult_but_not_edge_case_rows(spark, model):
    rng = random.Random(4)
    padding = ". ".join(random_text(rng, 5, 300) for _ in range(5000))
    rows = [*edge_case_rows(rng), (1, padding), (2, f"{padding}. BLÜG. {padding}")]
    docs = with_clashing_columns(make_docs_df(spark, rows), "predicted")
    scored = model.score(docs).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [2]

    non_toxic_docs = model.drop_toxic(docs)
    assert non_toxic_docs.dtypes == docs.dtypes
    assert non_toxic_docs.filter("score = 'score'").count() == len(rows) - 1


def test_model_trained_on_empty_table_predicts_non_toxic(spark):
    model = ToxicityModel.train(
        make_docs_df(spark, []), spark.createDataFrame([], LABELS)
    )
    assert (
        model.score(make_docs_df(spark, [(1, "grolp. " * 5000)])).first().predicted == 0
    )
    assert model.score(make_docs_df(spark, [])).count() == 0
