"""Training samples on tables made up for the tests."""

from earshot.llm.samples import labelled_texts


def test_rare_labels_are_in_the_sample(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text",
                                        "case when id in (17, 1800) then 'rare' when id % 3 = 0 then 'a' else 'b' end as lang")
    sample = labelled_texts(docs, docs, "lang", 100)
    assert len(sample) == 100 and sample["label"].value_counts()["rare"] == 2
    assert len(labelled_texts(docs, docs, "text", 100)["label"].unique()) == 3000
