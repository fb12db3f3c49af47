"""Sector names over several deliveries, against a plain loop."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from laborstats.plans import sector_history
from laborstats.schemas import FILE_LINES
from laborstats.session import new_work_dir
from laborstats.sources import tables
from laborstats.sources.tables import Warehouse

HEADER = "supersector_code\tsupersector_name"


def day(number: int) -> dt.datetime:
    return dt.datetime(2026, 6, number)


def lines(spark, *deliveries: list[str]):
    rows = [("ce.supersector.txt", no, line, day(at)) for at, own in enumerate(deliveries, 1) for no, line in enumerate(own, 1)]
    other = [("ce.supersector.txt.bak", 1, HEADER, day(9)), ("ce.supersector.txt.bak", 2, "10\tOther file", day(9))]
    return spark.createDataFrame(rows + other, FILE_LINES)


def test_names_that_change_return_and_end(spark):
    # Invented deliveries: the third one has its columns in the other order, and the fourth no usable line.
    given = lines(spark, [HEADER, "10\tMining", "20\tBuilding", "30\tTrade"],
                  [HEADER, "10\tMining", "10\tMines", "20\tConstruction", "30\tTrade", "30\tTrade"],
                  ["supersector_name\tsupersector_code", "Building\t20", "\"Mining\"\t10"],
                  [HEADER, "broken"], [HEADER, "10\tMining", "30\tTRADE"])
    warehouse = Warehouse(spark, new_work_dir(spark, "names"))
    got = sorted(map(tuple, sector_history.reload_sector_names(warehouse, given).collect()), key=str)
    assert got == [
        ("10", "Mining", day(1), day(4)), ("10", "Mining", day(5), None),
        ("20", "Building", day(1), day(2)), ("20", "Building", day(3), day(4)), ("20", "Construction", day(2), day(3)),
        ("30", "TRADE", day(5), None), ("30", "Trade", day(1), day(3))]
    assert sorted(map(tuple, warehouse.read("supersectors").collect())) == [("10", "Mining"), ("30", "TRADE")]
    assert [r["line"] for r in warehouse.read("quarantine").collect()] == ["broken"]


def test_history_matches_a_loop_over_deliveries(spark, small_dir):
    given = tables.file_lines(spark, small_dir).unionByName(tables.read_table(spark, small_dir, "sector_file_lines"))
    times = sorted({r["received_at"] for r in given.where("file_name = 'ce.supersector.txt'").collect()})
    names = defaultdict(dict)
    for r in sector_history.parse_deliveries(given).where("reason IS NULL").collect():
        own = names[r["received_at"]]
        own[r["supersector_code"]] = max(r["supersector_name"], own.get(r["supersector_code"], ""))
    want, current = [], {}
    for at in [*times, None]:
        for code in set(current) | set(names[at]):
            name, since = current.get(code, (None, None))
            if name != names[at].get(code) or at is None:
                if name is not None:
                    want.append((code, name, since, at))
                current[code] = (names[at].get(code), at)
    got = sector_history.sector_name_history_job(spark, small_dir).collect()
    assert len(want) > 20 and sorted(map(str, map(tuple, got))) == sorted(map(str, want))
