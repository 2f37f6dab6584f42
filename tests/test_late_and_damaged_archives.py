"""Archives that land late, out of order or damaged, and look-ups that depend on them."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.test_fixtures import LINE, _quote, _zip
from tickwise.functions.schema import HISTORY_SCHEMA
from tickwise.plans.feature_table import json_records
from tickwise.plans.ingest import ingest_archives
from tickwise.plans.validation import session_quotes
from tickwise.sources.archives import archive_problems, parse_archives, spread_archives
from tickwise.sources.fixed_width import coerce_numeric
from tickwise.sources.history_table import read_history
from tickwise.sources.storage import fresh_path

SCHEMA = "path string, modification_time timestamp, length long, content binary"


def _archive(path, day, close):
    line = LINE[:108] + f"{close:013d}" + LINE[121:]
    content = _zip([("C.TXT", line.encode("latin-1"))])
    return (path, dt.datetime(2025, 3, day), len(content), content)


def test_older_archive_that_lands_later_keeps_the_newer_quote(spark):
    table, quarantine = fresh_path(spark, "history-test"), fresh_path(spark, "quarantine-test")
    for archive, close in ((_archive("b.zip", 12, 1200), 12.0), (_archive("a.zip", 11, 1100), 12.0),
                           (_archive("a2.zip", 12, 1300), 12.0), (_archive("c.zip", 12, 1400), 14.0)):
        ingest_archives(spark, spark.createDataFrame([archive], SCHEMA), table, quarantine)
        assert [r["close"] for r in read_history(spark, table).collect()] == [close], archive[0]


def test_any_damaged_member_is_reported_and_others_load(spark):
    # deliberately corrupted for the test: flipped bytes, an encryption flag, an unknown method
    good = _zip([("C.TXT", (LINE + "\r\n").encode("latin-1") * 50)])
    broken = good[:45] + bytes(b ^ 0xFF for b in good[45:75]) + good[75:]
    central = good.rindex(b"PK\x01\x02")
    locked = bytearray(good)
    locked[6] |= 1
    locked[central + 8] |= 1
    odd = bytearray(good)
    odd[8], odd[central + 10] = 77, 77
    rows = [("good", good), ("broken", broken), ("locked", bytes(locked)), ("odd", bytes(odd))]
    archives = spark.createDataFrame(rows, "path string, content binary")
    assert {r["path"] for r in archive_problems(archives).collect()} == {"broken", "locked", "odd"}
    assert {r["path"] for r in parse_archives(archives).collect()} == {"good"}


def test_archives_are_spread_over_tasks(spark):
    archives = spark.createDataFrame([(f"{i}.zip", b"") for i in range(25)], "path string, content binary").coalesce(1)
    parts = spread_archives(archives).select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1 or spark.sparkContext.defaultParallelism == 1


def test_line_terminator_in_a_number_gives_null(spark):
    df = spark.createDataFrame([("12\u0085",), ("12\n",), ("9" * 25,), ("12",)], "n string")
    assert [r[0] for r in df.select(coerce_numeric(F.col("n"))).collect()] == [None, None, None, 12]


def test_json_records_keep_null_fields(spark):
    df = spark.createDataFrame([("A", None)], "ticker string, company string")
    assert json.loads(json_records(df).first()["record"]) == {"ticker": "A", "company": None}


def test_session_quotes_can_leave_a_session_out(spark):
    days = [dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
    history = spark.createDataFrame([_quote(d, "AB", 1.0) for d in days], HISTORY_SCHEMA)
    assert [r["date"] for r in session_quotes(history, days[0], exclude=True).collect()] == [days[1]]
