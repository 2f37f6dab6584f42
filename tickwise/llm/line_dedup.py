"""Remove lines that appear on many sites: menus, notices, licence lines.

A line's spread is the number of distinct sites that carry it. HyperLogLog
sketches per line hash, merged by aggregation, estimate it for all lines; lines
whose estimate lies near the limit are counted exactly.

A document copied to many sites takes its own sentences with it. So a line must also
stand in many different documents. Each text is known by a fixed-size sample of its
runs of five words, chosen by hash. Each run belongs to one of the texts that have it; a
text that owns less than a third of its sample is a copy and does not count. A page made
mostly of menus still owns what is its own.

Lines of a few words also come up by chance, on more sites the larger the corpus is.
Such a line counts on a site only if a fixed share of the site's texts have it; the
fewer its words, the larger the share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

SKETCH_ERROR = 0.13
_SURE = 4
SAMPLE = 48
RUN_WORDS = 5
#: Share of a site's texts that must have a line of so many words; longer lines need none.
SHORT_LINE_SHARES = {1: 0.02, 2: 0.01, 3: 0.005}
_LOW_BITS = 63


def _text_key(text: str) -> list[Column]:
    """Two independent hashes of a text, which stand for it in joins."""
    return [F.xxhash64(F.col(text)).alias("key_a"), F.xxhash64(F.lit(1), F.col(text)).alias("key_b")]


def _line_hashes(text: str) -> Column:
    """Hashes of the lines of a text; blank lines are NULL."""
    return F.transform(
        F.split(F.col(text), "\n"),
        lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))),
    )


def _samples(docs: DataFrame, text: str) -> DataFrame:
    """``key_a`` and ``sample``, the lowest hashes of a text's runs of words, for every row."""

    def lowest(words: Column) -> Column:
        following = [lambda at, step=step: F.get(words, at + F.lit(step)) for step in range(1, RUN_WORDS)]
        hashes = F.transform(words, lambda word, at: F.xxhash64(word, *(other(at) for other in following)))
        # of a long text only hashes that can be among the lowest are sorted
        highest = 2.0**64 * F.least(F.lit(1.0), 3.0 * SAMPLE / F.size(words)) - 2.0**63
        return F.slice(F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h.cast("double") <= highest))), 1, SAMPLE)

    # a list of one, so that the text is split once and not for every run
    words = F.array(F.transform(F.split(F.trim(F.col(text)), r"\s+"), lambda word: F.xxhash64(word)))
    return docs.select(_text_key(text)[0], F.transform(words, lowest)[0].alias("sample"))


def _in_different_documents(carriers: DataFrame, docs: DataFrame, least: int, text: str) -> DataFrame:
    """The lines of ``carriers`` (``line``, ``key_a``) that stand in at least ``least`` texts that are no copies."""
    # the low bits of a text's key give way to the size of its sample
    high = F.col("key_a").bitwiseAND(F.lit(~_LOW_BITS))
    carriers = carriers.distinct()
    originals = (
        _samples(docs, text)
        .join(carriers.select("key_a").distinct(), "key_a", "left_semi")
        # the outer form, as else the planner tests for empty samples by making each once more
        .select(high.bitwiseOR(F.size("sample").cast("long")).alias("own"), F.explode_outer("sample").alias("run"))
        .where("run is not null")
        .groupBy("run")
        .agg(F.min("own").alias("own"))
        .groupBy("own")
        .agg(F.count(F.lit(1)).alias("new"))
        .where(3 * F.col("new") >= F.col("own").bitwiseAND(F.lit(_LOW_BITS)))
        .select(F.col("own").bitwiseAND(F.lit(~_LOW_BITS)).alias("text"))
    )
    return (
        carriers.select("line", high.alias("text"))
        .join(originals, "text", "left_semi")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") >= least)
        .select("line")
    )


def _chance_lines(common: DataFrame, docs: DataFrame, min_sites: int, text: str, site: str) -> DataFrame:
    """The short lines of ``common`` that too few sites have in two texts and a large enough share of all."""
    texts = docs.where(F.col(site).isNotNull()).select(F.xxhash64(site).alias("site"), _text_key(text)[0], text)
    sizes = texts.groupBy("site").agg(F.approx_count_distinct("key_a").alias("all"))
    line = F.trim("line_text")
    n_words = F.size(F.split(line, r"\s+", max(SHORT_LINE_SHARES) + 1))
    least = F.coalesce(*(F.when(F.col("n_words") == n, F.lit(share)) for n, share in SHORT_LINE_SHARES.items()))
    usual = F.col("texts") >= F.greatest(F.lit(2), F.col("all") * least)
    return (
        texts.select("site", "key_a", F.explode(F.split(F.col(text), "\n")).alias("line_text"))
        .where(line != "")
        .select("site", "key_a", F.xxhash64(line).alias("line"), n_words.alias("n_words"))
        .where(F.col("n_words") <= max(SHORT_LINE_SHARES))
        .join(common.select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line", "site", "n_words")
        .agg(F.count(F.lit(1)).alias("texts"))
        .join(sizes, "site")
        .groupBy("line")
        .agg(F.count_if(usual).alias("sites"))
        .where(F.col("sites") < min_sites)
        .select("line")
    )


def widespread_lines(docs: DataFrame, min_sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """The lines that at least ``min_sites`` distinct sites carry, in as many different documents.

    Columns: ``line`` (hash) and ``home``. Near-copies of one document count as one.
    For a line of up to three words, a site counts only if at least two of its texts and
    the share in ``SHORT_LINE_SHARES`` have the line.
    ``home`` is the hash of the one text that may keep the line. Lines are
    compared without leading and trailing blanks. Blank lines and rows without a
    site do not count.
    """
    lines = (
        docs.where(F.col(site).isNotNull())
        .select(
            F.xxhash64(F.col(site)).alias("site"),
            _text_key(text)[0],
            F.explode(_line_hashes(text)).alias("line"),
        )
        .where(F.col("line").isNotNull())
    )
    spread = stored(
        lines.groupBy("line")
        .agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("key_a").alias("home"))
        .where(F.col("sites") >= min_sites * (1 - _SURE * SKETCH_ERROR)),
        "line-spread",
    )
    sure = F.col("sites") > min_sites * (1 + _SURE * SKETCH_ERROR)
    counted = (
        lines.select("line", "site")
        .join(spread.where(~sure).select("line", "home"), "line")
        .distinct()
        .groupBy("line", "home")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    common = stored(spread.where(sure).select("line", "home").unionByName(counted.select("line", "home")), "common-lines")
    common = stored(
        common.join(_chance_lines(common, docs, min_sites, text, site), "line", "left_anti"), "common-lines"
    )
    carriers = lines.select("line", "key_a").join(common.select("line"), "line", "left_semi")
    return common.join(_in_different_documents(carriers, docs, min_sites, text), "line", "left_semi")


def remove_widespread_lines(
    docs: DataFrame, min_sites: int, text: str = "text", site: str = "source"
) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites carry, in as many different documents.

    One text keeps each such line, so that a document copied to many sites is
    not lost with all its copies. All rows and columns stay; ``lines_removed``
    (replaced if the input has such a column) counts the lines taken out. A text
    made of such lines alone becomes empty, a NULL text stays NULL, and a text
    without such lines stays as it is, byte for byte. Equal texts are cleaned
    alike. An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c != "lines_removed"]
    common = stored(widespread_lines(docs, min_sites, text, site), "widespread-lines")
    found = (
        docs.select(*_text_key(text), F.posexplode(_line_hashes(text)).alias("at", "line"))
        .join(common, "line")
        .where(F.col("key_a") != F.col("home"))
        .groupBy(F.col("key_a").alias("_key_a"), F.col("key_b").alias("_key_b"))
        .agg(F.collect_set("at").alias("_cut"))
    )
    key_a, key_b = _text_key(text)
    joined = docs.select(*columns, key_a.alias("_key_a"), key_b.alias("_key_b")).join(
        found, ["_key_a", "_key_b"], "left"
    )
    kept = F.array_join(
        F.filter(F.split(F.col(text), "\n"), lambda line, at: ~F.array_contains(F.col("_cut"), at)), "\n"
    )
    cleaned = F.when(F.col("_cut").isNull(), F.col(text)).otherwise(kept).alias(text)
    return joined.select(
        *(cleaned if c == text else F.col(c) for c in columns),
        F.coalesce(F.size("_cut"), F.lit(0)).alias("lines_removed"),
    )
