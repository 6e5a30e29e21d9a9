"""CSV field splitting round-trips any fields written with standard CSV quoting."""

import csv
import io
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinerank.functions import columns
from cinerank.functions.columns import csv_fields, finite_double_of, int32_of, int64_of

FIELD = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n\x00"), max_size=12)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=3, max_size=3), min_size=1, max_size=40))
def test_fields_round_trip(spark, rows):
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i INT, line STRING")
    got = df.select("i", csv_fields("line", ["a", "b", "c"]).alias("f")).orderBy("i").collect()
    for row, fields in zip(got, rows):
        want = tuple(f if f != "" else None for f in fields)
        # A line of one empty field is a blank line: all of its fields are missing.
        assert (row.f.a, row.f.b, row.f.c) == want, (_line(fields), row.f)


def test_typed_values(spark):
    texts = ["12", "+12", "012", "-7", "2147483647", "2147483648", "12.5", "0x1F", " 12", "12 ", "", None, "9223372036854775807",
             "9223372036854775808", "1e3", "NaN", "Infinity", "-Infinity", "3.5", ".5", "4.", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    rows = df.select("t", int32_of(F.col("t")).alias("i"), int64_of(F.col("t")).alias("l"), finite_double_of(F.col("t")).alias("d")).collect()
    got = {r.t: (r.i, r.l, r.d) for r in rows}
    assert got["12"] == (12, 12, 12.0) and got["+12"] == (12, 12, 12.0) and got["012"] == (12, 12, 12.0)
    assert got["-7"] == (-7, -7, -7.0)
    assert got["2147483647"][0] == 2147483647 and got["2147483648"][:2] == (None, 2147483648)
    assert got["9223372036854775807"][1] == 9223372036854775807 and got["9223372036854775808"][1] is None
    for t in ["12.5", "0x1F", " 12", "12 ", "", None, "1e3"]:
        assert got[t][:2] == (None, None)
    assert got["12.5"][2] == 12.5 and got["1e3"][2] == 1000.0 and got[".5"][2] == 0.5 and got["4."][2] == 4.0
    for t in ["NaN", "Infinity", "-Infinity", "1e999", "0x1F", " 12", ""]:
        assert got[t][2] is None


def test_lines_of_any_length_parse(spark):
    """Made-up junk: far more commas or quotes than a CSV parser takes."""
    from cinerank.sources.landed import classify_rating_lines

    lines = ["x" + "," * 30_000, "1,2,3.5,1500000000" + "," * 30_000, '1,"' + '""' * 30_000 + '",3,4', "7" * 40_000]
    rows = spark.createDataFrame([("f", i, None, line) for i, line in enumerate(lines)], "file STRING, line_no INT, loaded_at TIMESTAMP, line STRING")
    found = classify_rating_lines(rows).orderBy("line_no").collect()
    assert [r.status for r in found] == ["dropped", "valid", "rejected", "rejected"]
    assert (found[1].user_id, found[1].movie_id, found[1].rating, found[1].ts) == (1, 2, 3.5, 1500000000)
    assert found[0].line == lines[0]


def test_lines_parse_the_same_at_any_length(spark, monkeypatch):
    """Invented lines, all cut behind their first fields or none: closed, unclosed and misplaced quotes."""
    rng = random.Random(4)
    forms = ["".join(rng.choice(['"', '""', ",", "a", "b c", " ", "7"]) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    lines = spark.createDataFrame([(f"1,{form}",) for form in forms] + [(form,) for form in forms], "line string")

    def parsed(limit):
        monkeypatch.setattr(columns, "SURELY_FEW_FIELDS", limit)
        return [(r.line, r.f) for r in lines.select("line", columns.csv_fields("line", ["a", "b", "c", "d"]).alias("f")).collect()]

    short, long_ = parsed(10**6), parsed(0)
    differing = [(a, b) for a, b in zip(short, long_) if a != b]
    assert not differing, differing[:5]


def test_an_unclosed_quote_keeps_a_long_title(spark):
    title = "Orchard, The, " * 3000
    line = spark.createDataFrame([(f'2,"{title}',)], "line string")
    assert line.select(columns.csv_fields("line", ["id", "title", "genres"]).alias("f")).first().f == ("2", title, None)
