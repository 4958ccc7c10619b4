"""Deduplicating rows and joining them to a decision table must share a single shuffle of the text data."""

import re

import pytest

from roadwatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from roadwatch.llm.mixing import apply_mix, plan_mix
from roadwatch.session import setting
from tests.llm.corpus import make_document, documents, generate_text
from tests.support.frames import physical_plan


@pytest.fixture
def docs(spark):
    return documents(
        spark, [make_document(seed, generate_text(seed)) for seed in range(8)]
    ).repartition(2)


def count_shuffles_by_key(key, df):
    with setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return len(
            re.findall(rf"hashpartitioning\((?:cast\()?{key}", physical_plan(df))
        )


def test_apply_mix_shuffles_each_join_side_once(docs):
    assert (
        count_shuffles_by_key("mix_key", apply_mix(docs, plan_mix(docs, {"web": 1})))
        == 2
    )


def test_drop_near_duplicates_shuffles_each_join_side_once(docs):
    assert (
        count_shuffles_by_key(
            "identity", drop_near_duplicates(docs, jaccard_join(docs))
        )
        == 2
    )
