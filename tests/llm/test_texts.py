from bisect import bisect_right

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadwatch.llm.tables import collect_at_most, range_index
from roadwatch.llm.texts import chunk_slices, tokenize_lowercase
from tests.llm.corpus import split_lowercase_words

TEXTS = st.lists(st.text("aBÉ \t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenize_splits_on_ascii_whitespace_only(texts):
    words, text_indices = tokenize_lowercase(
        pa.array(["skipped", *texts], pa.binary())[1:]
    )
    expected = [
        (word.encode(), index)
        for index, text in enumerate(texts)
        for word in split_lowercase_words(text)
    ]
    assert list(zip(words.to_pylist(), text_indices, strict=True)) == expected


@settings(deadline=None, database=None)
@given(TEXTS)
def test_chunks_cover_all_rows_and_exceed_limit_by_at_most_one_text(texts):
    chunks = [
        texts[row_slice] for row_slice in chunk_slices(pa.array(texts, pa.binary()), 10)
    ]
    assert sum(chunks, []) == texts
    assert all(chunk and len("".join(chunk[:-1]).encode()) < 10 for chunk in chunks)


@pytest.mark.parametrize("bounds", [[], [3], [1, 4, 4, 9], list(range(2, 9))])
def test_range_index_matches_bisect_right(spark, bounds):
    actual = (
        spark.range(12).select("id", range_index(col("id"), bounds, "long")).collect()
    )
    assert dict(actual) == {value: bisect_right(bounds, value) for value in range(12)}


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")
