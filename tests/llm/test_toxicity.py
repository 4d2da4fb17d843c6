"""Tests for the counterfactual-regularised toxicity classifier. The labelled sentences are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablemill.llm.queries import toxicity_scores
from tablemill.llm.toxicity import generate_counterfactuals
from tests.support import assert_same_rows, table


def scores(model, *texts):
    return model.scores(pa.array(texts)).to_pylist()


def test_counterfactuals_swap_whole_terms_per_sentence(spark):
    docs_df = table(
        spark, [("A Man met a woman! No manners here.",), (None,)], "text string"
    )
    pairs = generate_counterfactuals(docs_df, "text", [("man", "woman")]).collect()
    assert_same_rows(
        pairs,
        [
            ("a man met a woman", "a woman met a woman"),
            ("a man met a woman", "a man met a man"),
        ],
    )
