"""Builds from the agency's semicolon-delimited files, written here from made-up feeds."""

import datetime as dt

import pytest
from hand_fixture import hand_feeds
from skyledger.plans import builds
from skyledger.sources.agency import FILES, file_schema, inspect, read_agency_files
from skyledger.sources.csv import write_csv
from skyledger.sources.raw import SchemaMismatch


def write_files(raw, folder):
    for feed, name in FILES.items():
        write_csv(getattr(raw, feed).select(*[f"`{c}`" for c in file_schema(feed).names]).repartition(2), f"{folder}/{name}")


def test_a_renamed_column_in_any_file_stops_the_build_before_it_writes(spark, tmp_path):
    folder = tmp_path / "files"
    write_files(hand_feeds(spark), str(folder))
    (folder / "hotels.csv" / "part-late.csv").write_text("travelCode;userCode;name;city;days;price;total;date\n1;1;A;B;1;1;1;1/1/2020\n")
    with pytest.raises(SchemaMismatch, match="city"):
        builds.agency_csv_build(spark, str(folder), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_files_are_split_unless_a_field_holds_a_line_break(spark, tmp_path):
    header = "code;company;name;gender;age\n"
    (tmp_path / "plain.csv").write_text(header + '1;"A; ""B""";Ana;female;30\n2;;Rui;;\n')
    (tmp_path / "broken.csv").write_text(header + '1;"A\nB";Ana;female;30\n')
    schema = file_schema("travellers")
    assert [inspect(spark, str(tmp_path / n), schema) for n in ("plain.csv", "broken.csv")] == [False, True]
    for name, company in (("plain.csv", 'A; "B"'), ("broken.csv", "A\nB")):
        folder = tmp_path / name[:-4]
        write_files(hand_feeds(spark), str(folder / "rest"))
        (folder / "rest" / "users.csv" / "part-extra.csv").write_text((tmp_path / name).read_text())
        names = [r.company for r in read_agency_files(spark, str(folder / "rest")).travellers.collect()]
        assert company in names
