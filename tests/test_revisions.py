"""The revision log against a plain version that walks through all deliveries of a quote."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from tests.frames import data_dir
from tickwise import jobs
from tickwise.functions.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from tickwise.plans.revisions import quote_revisions

DAY = dt.date(2025, 3, 10)


def _frame(spark, rows, extra):
    """History rows of (ticker, market, close, volume), with further columns."""
    full = [
        tuple({"date": DAY, "bdi_code": "02", "ticker": t, "market": m, "close": c, "volume": v}.get(name) for name in HISTORY_COLUMNS)
        + tuple(rest)
        for (t, m, c, v), *rest in rows
    ]
    schema = HISTORY_SCHEMA.simpleString()[len("struct<") : -1]
    return spark.createDataFrame(full, ",".join([schema, *extra]))


def test_revisions_equal_a_walk_through_all_versions(spark):
    rng = random.Random(5)
    quote = lambda: (rng.choice("ABCD"), rng.choice(["010", None]), rng.choice([1.0, 2.0, None]), rng.choice([5, 6]))
    stored = {(q[0], q[1]): q for q in (quote() for _ in range(5))}
    files = [(quote(), f"file{rng.randrange(3)}", n) for n in range(25)]
    landed = {"late": dt.datetime(2025, 3, 12), "a": dt.datetime(2025, 3, 11), "b": dt.datetime(2025, 3, 11)}
    archives = [(quote(), path, n, landed[path]) for n in range(25) for path in [rng.choice(list(landed))]]

    versions = {key: [(None, q)] for key, q in stored.items()}
    for rows, names in ((files, ["file0", "file1", "file2"]), (archives, ["a", "b", "late"])):
        for name in names:
            for key, q in {(r[0][0], r[0][1]): r[0] for r in rows if r[1] == name}.items():
                versions.setdefault(key, []).append((name, q))
    expected = set()
    for key, found in versions.items():
        revision = 0
        for (_, old), (source, new) in zip(found, found[1:], strict=False):
            changed = [name for name, i in (("close", 2), ("volume", 3)) if old[i] != new[i]]
            if changed:
                revision += 1
                expected.add((*key, revision, source, ",".join(changed), old[2], new[2], old[3], new[3]))

    nameless = [((None, "010", 1.0, 5), "file0", 90), ((None, "010", 2.0, 5), "file1", 91)]
    got = quote_revisions(
        _frame(spark, [(q,) for q in stored.values()] * 2, []),
        _frame(spark, files + nameless, ["file_name string", "line_no long"]),
        _frame(spark, archives, ["path string", "line_no long", "modification_time timestamp"]),
    )
    rows = got.drop("date", "bdi_code")
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_revisions_of_a_quote_follow_each_other(spark, size):
    chains = defaultdict(list)
    for r in jobs.quote_revisions(spark, data_dir(size)).collect():
        assert r.changed and ("close" in r.changed.split(",")) == (r.old_close != r.new_close)
        chains[r.date, r.ticker, r.bdi_code, r.market].append(r)
    assert chains
    for chain in chains.values():
        chain.sort(key=lambda r: r.revision)
        assert [r.revision for r in chain] == list(range(1, len(chain) + 1))
        assert all((a.new_close, a.new_volume) == (b.old_close, b.old_volume) for a, b in itertools.pairwise(chain))
