"""Reading numbers from raw cells."""

from __future__ import annotations

from shardwise.functions.cells import parse_int


def test_cells_read_as_integers(spark):
    wanted = {
        "12": 12, " 12 ": 12, "12\r\n": 12, "\t3\x0b": 3, "1e3": 1000, ".5": 0, "5.": 5, "+7": 7, "-8.9": -8, "": None, " ": None,
        "NA": None, "?": None, "1 2": None, "1\n2": None, "99999999999": None, "0x1": None, "1d": None, "12 ": None,
    }
    cells = spark.createDataFrame([(c,) for c in [*wanted, None]], "cell string")
    assert {r[0]: r[1] for r in cells.select("cell", parse_int("cell")).collect()} == {**wanted, None: None}
