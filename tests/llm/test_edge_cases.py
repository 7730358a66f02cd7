"""Few labels and many token files."""

import numpy as np
import pytest

from ergwire.llm import token_files, toxicity


@pytest.mark.parametrize("toxic", [0, 1, 2])
def test_few_toxic_labels_give_low_scores(spark, toxic):
    # Texts made up for the test.
    documents = spark.createDataFrame([(k, f"some plain words number {k}") for k in range(12)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(toxic)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    assert all(row["score"] < 0.1 for row in toxicity.score(documents, model, ["doc_id"]).collect())


def test_starts_follow_the_numbers_of_files(spark, tmp_path):
    # Names as Spark gives them: task, job and number of the file, which grows a digit after 999.
    names = ["part-00000-a-c999.txt", "part-00000-a-c1000.txt", "part-00001-a-c000.txt", "part-100000-a-c000.txt"]
    for key, name in enumerate(names):
        (tmp_path / name).write_bytes(token_files.encode_file([key], [np.arange(key + 2, dtype=np.uint32)]))
    found = token_files.read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row["start"], row["n_tokens"]) for row in found] == [(0, 2), (2, 3), (5, 4), (9, 5)]
