"""SimHash fingerprints of documents, and all fingerprints within a Hamming radius.

Every pair of neighbouring words is a term, weighted by how often it occurs. Each
term's 64-bit hash votes for or against every bit of the fingerprint, so texts that
share most of their terms agree in most bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import numbered, stored

BITS = 64
_PAIR = (1 << 32) | 1
_LOW = (1 << 32) - 1
_BUCKET_ROWS = 4096


def fingerprint_texts(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys`` with ``print``, the fingerprint of ``text`` as a long.

    ``keys`` must tell the rows apart. Two bits' votes are counted in one number, 32
    bits apart, which holds for texts of up to four billion words. A text that is
    NULL or has no word gets 0.
    """
    # the words are a column of their own, so that they are cut once and not for every pair
    blanks = F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    words = df.select(*keys, F.split(blanks, " ").alias("_words"))
    terms = F.transform("_words", lambda w, i: F.when(w != "", F.xxhash64(w, F.get("_words", i + 1))))
    votes = [F.sum(F.shiftright("term", i).bitwiseAND(F.lit(_PAIR))).alias(f"v{i}") for i in range(32)]
    counted = (
        words.select(*keys, F.explode_outer(terms).alias("term")).groupBy(*keys).agg(F.count("term").alias("n"), *votes)
    )
    bits = []
    for i in range(32):
        lower, upper = F.col(f"v{i}").bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(f"v{i}", 32)
        for place, in_favour in ((i, lower), (i + 32, upper)):
            value = 1 << place if place < 63 else -(1 << 63)
            bits.append(F.when(in_favour * 2 > F.col("n"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("print"))


def as_text(value: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / BITS


def _runs(docs: DataFrame, order: list[Column]) -> DataFrame:
    """``docs`` with their ``place`` in ``order``, cut into runs (``bucket``) that each also hold the row after them.

    That row has ``guest`` 1. The last run gets the first row, so that every row
    finds its successor in its own run, however the sort keys are spread.
    """
    placed = numbered(docs, order, "place")
    last = (max(placed.count(), 1) - 1) // _BUCKET_ROWS
    bucket = F.floor(F.col("place") / _BUCKET_ROWS)
    home = F.struct(bucket.alias("bucket"), F.lit(0).alias("guest"))
    visit = F.struct(F.when(bucket == 0, F.lit(last)).otherwise(bucket - 1).alias("bucket"), F.lit(1).alias("guest"))
    runs = F.when(F.col("place") % _BUCKET_ROWS == 0, F.array(home, visit)).otherwise(F.array(home))
    return placed.select("*", F.inline(runs))


def edit_likeness(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """How well fingerprints tell an edited text from another document's.

    The edited text has its last third (rounded down, in code points) replaced by the
    beginning, as long or shorter, of the next document by descending key; after the
    last comes the first. Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A NULL text counts as
    empty, NULL keys come last, and rows with equal keys follow a hash of their
    texts. An empty table gives an empty result.
    """
    body = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")
    )
    order = Window.partitionBy("bucket").orderBy("guest", "place")
    placed = _runs(body, [F.desc_nulls_last("id"), F.xxhash64("text"), F.col("row")]).drop("row")
    n, part = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = placed.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit(""))).withColumn(
        "edited", F.concat(F.substring(F.col("text"), F.lit(1), n - part), F.substring(F.col("next_text"), F.lit(1), part))
    )
    keys = ["bucket", "guest", "place", "id", "n_chars", "edited_sha256"]
    both = edited.select(
        "bucket",
        "guest",
        "place",
        "id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("which", "body"),
    )
    prints = stored(fingerprint_texts(both, "body", [*keys, "which"]), "fingerprints")
    own, changed = (F.max(F.when(F.col("which") == which, F.col("print"))) for which in (0, 1))
    paired = prints.groupBy(*keys).agg(own.alias("own"), changed.alias("edited"))
    beside = paired.withColumn("next", F.lead("own").over(order))
    return beside.where("guest = 0").select(
        F.col("id").alias(key),
        "n_chars",
        "edited_sha256",
        as_text("own").alias("fingerprint"),
        as_text("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
    )


def within_radius(prints: DataFrame, radius: int, column: str = "print") -> DataFrame:
    """All pairs ``a`` < ``b`` of different fingerprints at most ``radius`` bits apart, with their ``distance``.

    The bits are cut into ``radius`` + 2 blocks. Two fingerprints within the radius
    agree in two blocks at least. For each two blocks there is a table in which
    they stand in front, and only rows that agree in front are compared. NULLs take
    no part, equal fingerprints count once.
    """
    if not 0 <= radius <= 30:
        raise ValueError("radius must be from 0 to 30")
    borders = [BITS * i // (radius + 2) for i in range(radius + 3)]
    block = [
        F.shiftrightunsigned(column, low).bitwiseAND(F.lit((1 << high - low) - 1))
        for low, high in zip(borders, borders[1:], strict=False)
    ]
    tables = F.array(
        *(
            F.struct(F.lit(t).alias("table"), block[i].alias("first"), block[j].alias("second"))
            for t, (i, j) in enumerate(combinations(range(radius + 2), 2))
        )
    )
    keyed = prints.select(column).dropna().distinct().select(F.col(column).alias("a"), F.explode(tables).alias("front"))
    return (
        keyed.join(keyed.withColumnRenamed("a", "b"), "front")
        .where("a < b")
        .select("a", "b", F.bit_count(F.expr("a ^ b")).alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )
