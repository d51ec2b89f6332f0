"""How counted shingles are dealt over tasks, on texts made up for the test."""

from earshot.llm import jaccard_join


def test_credits_of_a_batch_are_spread(spark):
    docs = spark.range(0, 400, 1, 1).selectExpr("id as doc_id", "concat('the same five words here ', id) as text")
    sets = jaccard_join.shingle_sets(docs, 4, 1.0, "doc_id", "text")
    sizes = [len(r["credits"]) for r in jaccard_join._dealt_hashes(sets, 4).collect()]
    assert sum(sizes) == 400 * 16 and max(sizes) < 200 * 16
