import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from roadwatch.functions.text import natural_sort_key, two_decimals
from roadwatch.operators.reports import parse_reports
from tests.support.frames import make_df

# Synthetic input lines, many of them intentionally malformed.
VALID_LINES = {
    "0,1,95,0,1,0,10,100": (0, 1, 95, 0, 1, 0, 10, 100),
    "0, 1 ,+95,\t0,1,-0,010,-100\r": (0, 1, 95, 0, 1, 0, 10, -100),
    '0,1,95,0,1,0,10,100,extra,"a,b",\x00é': (0, 1, 95, 0, 1, 0, 10, 100),
    "-2147483648,2147483647,0,0,0,0,0,"
    + "0" * 50_000
    + "7": (-(2**31), 2**31 - 1, 0, 0, 0, 0, 0, 7),
}
BAD_FIELD_BY_LINE = {
    "": 1,
    " \t ": 1,
    "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos": 1,
    "0;1;95;0;1;0;10;100": 1,
    "0,2147483648,95,0,x,0,10,100": 2,
    "0,1,95.0,0,1,0,10,100": 3,
    "0,1,,0,1,0,10,100": 3,
    "0,1,９５,0,1,0,10,100": 3,
    "0,1,95,1e2,1,0,10,100": 4,
    "0,1,95,0,\x011,0,10,100": 5,
    "0,1,95,0, 1,0,10,100": 5,
    "0,1,95,0,1,- 1,10,100": 6,
    "0,1,95,0,1,+,10,100": 6,
    '0,1,95,0,1,0,"10",100': 7,
    "0,1,95,0,1,0,10": 8,
    "0,1,95,0,1,0,10,1_000": 8,
    "0,1,95,0,1,0,10," + " " * 50_000 + "1x": 8,
}


def parse(spark, lines, strict=False):
    return parse_reports(
        make_df(spark, [(line,) for line in lines], "line string"), strict
    )


@pytest.mark.parametrize("strict", [False, True])
def test_valid_lines_parse_into_fields(spark, strict):
    parsed = {row[0]: row[1:] for row in parse(spark, VALID_LINES, strict).collect()}
    assert parsed == {line: (*fields, None) for line, fields in VALID_LINES.items()}


def test_malformed_lines_return_only_first_bad_field_position(spark):
    parsed = {row[0]: row[1:] for row in parse(spark, BAD_FIELD_BY_LINE).collect()}
    assert parsed == {
        line: (*[None] * 8, bad_field) for line, bad_field in BAD_FIELD_BY_LINE.items()
    }


@pytest.mark.parametrize(
    "use",
    [
        lambda df: df.count(),
        lambda df: df.select("vid").collect(),
        lambda df: df.where("spd < 0").count(),
    ],
    ids=["no column", "another column", "a filter that drops the line"],
)
def test_strict_mode_fails_regardless_of_projection_or_filter(spark, use):
    with pytest.raises(
        SparkRuntimeException, match="malformed report, field 5.*95,0,x"
    ):
        use(parse(spark, [*VALID_LINES, "0,1,95,0,x,0,10,100"], strict=True))


def test_two_decimals_matches_python_formatting(spark):
    speeds = [60.0025, 60.125, 60.375, 61.005, 99.995, 0.004, 1234.5, 4803784098.765]
    formatted = make_df(spark, [(speed,) for speed in speeds], "speed double").select(
        "speed", two_decimals(col("speed"))
    )
    assert dict(formatted.collect()) == {speed: f"{speed:.2f}" for speed in speeds}


def test_natural_sort_key_orders_names_numerically(spark):
    names = ["a2/part-99999", "a2/part-100000", "a10/part-1", "b1"]
    df = make_df(spark, [(name,) for name in sorted(names)], "name string")
    assert [
        row.name for row in df.orderBy(natural_sort_key(col("name"))).collect()
    ] == names
