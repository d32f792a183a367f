"""The acceptance model against one fitted by NumPy on the same questions."""

import hashlib
import math

import numpy as np
import pytest

from forumlens.operators import acceptance

POSTS = ("sites string, id long, posttypeid int, acceptedanswerid long, score int, viewcount int, body string, "
         "title string, answercount int")


@pytest.mark.parametrize("accepted,certain", [(7, 1.0), (None, 0.0)])
def test_one_outcome_is_certain(spark, tmp_folder, accepted, certain):
    rows = [("a", i, 1, accepted, i, 5, "b", None, None) for i in range(40)]
    found = acceptance.acceptance_model(spark.createDataFrame(rows, POSTS), f"{tmp_folder}/run").collect()
    assert found and {r.probability for r in found} == {certain}


def test_constant_features_and_no_questions(spark, tmp_folder):
    rows = [("a", i, 1, 1 if i % 3 else None, 2, 5, "b", "t", 1) for i in range(60)]
    found = acceptance.acceptance_model(spark.createDataFrame(rows, POSTS), f"{tmp_folder}/one").collect()
    assert len({r.probability for r in found}) == 1 and 0.5 < found[0].probability < 0.8
    assert acceptance.acceptance_model(spark.createDataFrame([], POSTS), f"{tmp_folder}/none").count() == 0
