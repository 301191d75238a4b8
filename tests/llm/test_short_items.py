"""Benchmark items of fewer words than a shingle."""

from pathcredit.llm import decontamination


def test_short_items_are_found_word_by_word(spark):
    # Made-up items and documents.
    items = spark.createDataFrame([(1, "What is Love"), (2, "love"), (3, " "), (4, None), (5, "one two three four"), (5, "one two three four")], "item_id long, text string")
    texts = ["oh what IS  love then", "what is lovely", "is love what", "one two three", "zero one two three four five", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_contained(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(0, 1, 1.0), (0, 2, 1.0), (2, 2, 1.0), (4, 5, 1.0)]
    assert sorted(r["doc_id"] for r in decontamination.remove_contaminated(docs, items).collect()) == [1, 3, 5, 6]
