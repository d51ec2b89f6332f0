"""Stages of the corpus preparation on small tables made up for the tests."""

from pathlib import Path

import corpus_pipeline
from earshot.session import shared_dir

DOCS = "doc_id long, text string, lang string, n_chars long"


def docs_frame(spark, rows):
    return spark.createDataFrame([(k, t, None, len(t or "")) for k, t in rows], DOCS)


def test_documents_stay_where_no_language_is_tagged(spark):
    docs = docs_frame(spark, [(1, "some words"), (2, "andere Worte"), (3, "12 34 !"), (4, None), (5, "")])
    assert sorted(r.doc_id for r in corpus_pipeline.in_a_wanted_language(spark, docs, "").collect()) == [1, 2]


def test_one_row_of_each_class_stays(spark):
    text, near = " ".join(f"w{k}" for k in range(80)), " ".join(f"w{k}" for k in range(1, 81))
    docs = docs_frame(spark, [(None, text), (5, near), (3, text), (3, text), (None, "all alone here"), (None, "all alone here"), (9, "x y z")])
    kept = corpus_pipeline.one_of_each_near_copy(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "all alone here"), (3, text), (9, "x y z")]


def test_only_wanted_languages_stay(spark, monkeypatch):
    # Made-up languages, told apart by their words.
    one, two = "le chat noir dort ici", "the black cat sleeps here"
    rows = [(k, f"{one if k % 2 else two} " * 5, "fr" if k % 2 else "en", 100) for k in range(40)]
    rows += [(50, one, None, 1), (51, two, None, 1), (52, "12 34", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    assert corpus_pipeline.in_a_wanted_language(spark, docs, "").count() == 42
    monkeypatch.setattr(corpus_pipeline, "WANTED_LANGUAGES", ("fr",))
    kept = {r.doc_id for r in corpus_pipeline.in_a_wanted_language(spark, docs, "").collect()}
    assert kept == {*range(1, 40, 2), 50}


def test_benchmark_items_go_whatever_their_id(spark, tmp_path):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = docs_frame(spark, [(None, item), (4, f"so: {item}"), (4, "a clean text of the same id"), (None, None), (5, "")])
    kept = corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (4, "a clean text of the same id"), (5, "")]


def test_personal_data_is_replaced_and_lengths_follow(spark):
    # A made-up address.
    found = corpus_pipeline.without_personal_data(spark, docs_frame(spark, [(1, "mail a@b.example.org"), (2, "plain"), (3, None)]), "")
    assert sorted(tuple(r)[:2] + (r.n_chars,) for r in found.collect()) == [(1, "mail [email]", 12), (2, "plain", 5), (3, None, None)]


def test_sequences_hold_the_texts(spark):
    texts = [(1, "é" * 20_000), (1, "short"), (1, "short"), (None, "no id"), (7, None)]
    pieces = corpus_pipeline.as_sequences(spark, docs_frame(spark, texts), "").toPandas()
    assert sorted(map(bytes, pieces[pieces.tokens < 9].content)) == [b"", b"no id", b"short", b"short"]
    long = pieces[pieces.tokens > 9].sort_values("piece")
    assert b"".join(map(bytes, long.content)).decode() == "é" * 20_000
    for _, one in pieces.sort_values("position").groupby("bin"):
        assert one.position.tolist() == (one.tokens.cumsum() - one.tokens).tolist()


def test_sequences_are_made_without_a_stored_copy_of_the_texts(spark):
    def stored():
        return {p for p in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet")}

    before = stored()
    assert corpus_pipeline.as_sequences(spark, docs_frame(spark, [(1, "one text"), (2, "another")]), "").count() == 2
    assert stored() == before


def test_all_stages_together(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.count() > 100 and rows.columns[0] == "doc_id" and "content" in rows.columns
