"""Tests for report line validation, parsing and error classification."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.functions.line_format import line_fault, report_as_line
from milepost.sources.lines import get_invalid_lines, parse_valid_reports
from tests.awkward import BAD_LINES
from tests.files import make_df, collect_sorted

GOOD_LINES = {
    "1,+2,-3,0,4,0,1,9": (1, 2, -3, 0, 4, 0, 1, 9),
    "1,2,3,0,4,0,1,9\r": (1, 2, 3, 0, 4, 0, 1, 9),
    "1,2,3,0,4,0,1,9,": (1, 2, 3, 0, 4, 0, 1, 9),
    '1,2,3,0,4,0,1,9,"\u00f8, x",\r': (1, 2, 3, 0, 4, 0, 1, 9),
    f"-0,{'0' * 40}7,3,0,4,0,1,9": (0, 7, 3, 0, 4, 0, 1, 9),
    f"{2**63 - 1},{2**31 - 1},3,0,4,0,1,9": (2**63 - 1, 2**31 - 1, 3, 0, 4, 0, 1, 9),
    f"{-(2**63)},2,3,0,4,0,1,{-(2**31)}\r": (-(2**63), 2, 3, 0, 4, 0, 1, -(2**31)),
}


def numbered(spark, lines):
    return make_df(spark, enumerate(lines), "seq BIGINT, line STRING")


def reference_parse(line):
    """Return the eight parsed values, or the error reason and field number for an invalid line."""
    fields = line.removesuffix("\r").split(",")[:8]
    if len(fields) < 8:
        return ("blank" if fields == [""] else "too_few_fields", None)
    for field_no, field in enumerate(fields, 1):
        if not re.fullmatch("[+-]?[0-9]+", field):
            return ("not_integer", field_no)
        bound = 2**63 if field_no == 1 else 2**31
        if not -bound <= int(field) < bound:
            return ("overflow", field_no)
    return tuple(map(int, fields))


def parse_with_spark(spark, lines):
    lines_df = numbered(spark, lines)
    reports = collect_sorted(parse_valid_reports(lines_df))
    errors = collect_sorted(
        lines_df.withColumn("fault", line_fault()).dropna().select("seq", "fault.*")
    )
    assert [(seq,) for seq, *_ in errors] == collect_sorted(
        get_invalid_lines(lines_df).select("seq")
    )
    return [row[1:] for row in sorted(reports + errors)]


def test_parses_valid_edge_case_lines(spark):
    assert parse_with_spark(spark, GOOD_LINES) == list(GOOD_LINES.values())


def test_invalid_lines_report_first_parse_error(spark):
    errors = parse_with_spark(spark, BAD_LINES)
    assert errors == [reference_parse(line) for line in BAD_LINES]
    assert dict(errors).keys() == {"blank", "too_few_fields", "not_integer", "overflow"}


def test_report_serialization_round_trips(spark):
    reports = parse_valid_reports(numbered(spark, GOOD_LINES))
    assert collect_sorted(
        parse_valid_reports(reports.select("seq", report_as_line()))
    ) == collect_sorted(reports)


boundary_values = st.builds(
    lambda bound, sign, offset, spec: format(sign * bound + offset, spec),
    st.sampled_from([0, 10**9, 2**31, 10**18, 2**63]),
    st.sampled_from([1, -1]),
    st.integers(-1, 1),
    st.sampled_from(["d", "+d", "030d"]),
)
# Synthetic field values, deliberately malformed.
malformed_values = st.text(
    '0123456789+-., \t\x00\x1f\x7f\x85eL"\u0663\u2028', max_size=4
)


@st.composite
def doubtful_lines(draw):
    fields = ["1"] * draw(st.sampled_from([1, 7, 8, 8, 8, 8, 9]))
    for index in draw(st.lists(st.integers(0, len(fields) - 1), max_size=2)):
        fields[index] = draw(boundary_values | malformed_values)
    return ",".join(fields) + draw(st.sampled_from(["", "\r"]))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(doubtful_lines(), min_size=60, max_size=60))
def test_spark_parser_matches_reference_on_fuzzed_lines(spark, lines):
    assert parse_with_spark(spark, lines) == [reference_parse(line) for line in lines]
