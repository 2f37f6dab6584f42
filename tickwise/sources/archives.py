"""Daily ZIP archives as they land: one row per file with its bytes.

Spark's text reader cannot look inside a ZIP, so the member is opened in
Python with ``mapInPandas``: each task handles its own archives, streams the
chosen member through a decoder and yields lines in bounded batches, never
extracting anything to disk. An archive cannot be split, so parallelism is
one task per archive batch; the line parsing itself is the Spark-native
projection of :mod:`tickwise.sources.fixed_width`.

The member read is the first one, in archive order, whose name ends in
``.TXT`` (case-sensitive). Archives that are not readable ZIPs, or have no
such member, yield no lines; :func:`archive_problems` names them with a
reason so that they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.fixed_width import parse_quote_lines

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

MEMBER_SUFFIX = ".TXT"
ENCODING = "latin-1"
CHUNK_BYTES = 4 << 20


def _line_reader(suffix: str, encoding: str, chunk_bytes: int, stamped: bool):
    """Per-task generator of (path, line_no, value[, modification_time]) batches.

    The member is read in chunks through an incremental decoder and split at
    line ends by one regular-expression call per chunk, so no Python loop
    runs per line. A self-contained closure, so Python workers need no import
    of this package.
    """

    def read(frames):
        import codecs
        import io
        import re
        import zipfile

        import numpy as np
        import pandas as pd

        line_end = re.compile(r"\r\n|\n|\r")

        for pdf in frames:
            stamps = pdf["modification_time"] if stamped else [None] * len(pdf)
            for path, content, stamp in zip(pdf["path"], pdf["content"], stamps):
                if content is None:
                    continue
                try:
                    archive = zipfile.ZipFile(io.BytesIO(bytes(content)))
                    members = archive.infolist()
                except Exception:  # named by archive_problems
                    continue
                # the entry, not its name: a later member may have the same one
                member = next((m for m in members if m.filename.endswith(suffix)), None)
                if member is None:
                    continue
                try:
                    # Read the member once to its checksum, so that a member that
                    # breaks off yields no lines at all rather than a prefix.
                    with archive.open(member) as raw:
                        while raw.read(chunk_bytes):
                            pass
                except Exception:  # damaged, encrypted or of an unknown kind
                    continue
                decoder = codecs.getincrementaldecoder(encoding)()
                carry = ""
                done = 0
                with archive.open(member) as raw:
                    while True:
                        chunk = raw.read(chunk_bytes)
                        last = not chunk
                        text = carry + decoder.decode(chunk, final=last)
                        held = ""
                        if not last and text.endswith("\r"):
                            # A CR at the chunk's end may be the first half of CR LF.
                            text, held = text[:-1], "\r"
                        parts = line_end.split(text)
                        if last:
                            lines = parts[:-1] if parts and parts[-1] == "" else parts
                            carry = ""
                        else:
                            lines, carry = parts[:-1], parts[-1] + held
                        if lines:
                            out = pd.DataFrame(
                                {
                                    "path": path,
                                    "line_no": np.arange(done + 1, done + 1 + len(lines), dtype="int64"),
                                    "value": lines,
                                }
                            )
                            if stamped:
                                out["modification_time"] = stamp
                            done += len(lines)
                            yield out
                        if last:
                            break

    return read


def _problem_finder(suffix: str):
    def find(frames):
        import io
        import zipfile

        import pandas as pd

        for pdf in frames:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                if content is None:
                    out.append((path, "no content"))
                    continue
                try:
                    archive = zipfile.ZipFile(io.BytesIO(bytes(content)))
                    members = archive.infolist()
                except Exception as exc:
                    out.append((path, f"not a readable ZIP archive: {exc}"))
                    continue
                member = next((m for m in members if m.filename.endswith(suffix)), None)
                if member is None:
                    names = [m.filename for m in members]
                    out.append((path, f"no member ending in {suffix}; members: {names}"))
                    continue
                try:
                    with archive.open(member) as raw:
                        while raw.read(1 << 20):
                            pass
                except Exception as exc:
                    out.append((path, f"member {member.filename} is unreadable: {exc}"))
            yield pd.DataFrame(out, columns=["path", "reason"])

    return find


def spread_archives(archives: DataFrame) -> DataFrame:
    """Archives dealt over the cluster's cores: few rows, but much work in each."""
    return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism, "path")


def archive_lines(
    archives: DataFrame,
    suffix: str = MEMBER_SUFFIX,
    encoding: str = ENCODING,
    chunk_bytes: int = CHUNK_BYTES,
    stamped: bool = False,
) -> DataFrame:
    """Every line of each archive's chosen member: (path, line_no, value).

    ``line_no`` is 1-based within the member; lines end at CR LF, LF or CR.
    With ``stamped`` the archive's ``modification_time`` is carried along.
    """
    fn = _line_reader(suffix, encoding, chunk_bytes, stamped)
    schema = LINE_SCHEMA
    cols = ["path", "content"]
    if stamped:
        # microseconds as a number, so that no time zone can change the order
        schema = T.StructType(LINE_SCHEMA.fields + [T.StructField("modification_time", T.LongType())])
        cols.append(F.unix_micros("modification_time").alias("modification_time"))
    lines = spread_archives(archives.select(*cols)).mapInPandas(fn, schema)
    if stamped:
        lines = lines.withColumn("modification_time", F.timestamp_micros("modification_time"))
    return lines


def archive_problems(archives: DataFrame, suffix: str = MEMBER_SUFFIX) -> DataFrame:
    """Archives without a usable member, with the reason: (path, reason)."""
    fn = _problem_finder(suffix)
    return spread_archives(archives.select("path", "content")).mapInPandas(fn, PROBLEM_SCHEMA)


def parse_archives(archives: DataFrame, suffix: str = MEMBER_SUFFIX, encoding: str = ENCODING) -> DataFrame:
    """Quote rows of every archive: path, line_no, then the 18 history columns."""
    lines = archive_lines(archives, suffix, encoding)
    return parse_quote_lines(lines, keep=["path", "line_no"])


def read_archives(spark: SparkSession, landing: str, glob: str = "*.zip") -> DataFrame:
    """A landing folder as (path, modification_time, length, content) rows."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(landing)
    )


def stamped_archive_rows(archives: DataFrame, suffix: str = MEMBER_SUFFIX, encoding: str = ENCODING) -> DataFrame:
    """Parsed quote rows with their archive's landing time, for ordered upserts.

    Columns: path, line_no, modification_time, then the 18 history columns.
    """
    lines = archive_lines(archives, suffix, encoding, stamped=True)
    return parse_quote_lines(lines, keep=["path", "line_no", "modification_time"])


__all__ = [
    "archive_lines",
    "archive_problems",
    "parse_archives",
    "read_archives",
    "stamped_archive_rows",
]
