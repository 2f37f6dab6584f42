"""The asset directory: search and paging for whole tables of requests.

The directory is the set of distinct (ticker, company) pairs, both present,
of the feature table, ordered by ticker then company in code-point order.

Paging many requests without pairing every request with every entry:

* Entries get a global rank once, computed in a distributed way (range sort,
  per-partition counts, prefix offsets over the few partitions).
* A request without a search term reads the ranks of its page only: the
  page's rank range is expanded (at most 100 values) and equi-joined.
* A search term matches an entry when the upper-cased ticker or company
  contains it literally. Each distinct term (at least 3 characters) is joined
  to the entries holding its rarest trigram, through a trigram index of the
  entries, and the candidates are then checked with ``contains``. This is
  exact: an entry containing the term contains every three characters of it.
  Matches are ranked per term, and requests read their page by rank.

Argument checks follow the request handler: page (default 1) must be at
least 1, page_size (default 20) between 1 and 100, and a search term trimmed
of blanks and tabs must not have 1 or 2 characters. Refusals are reported
per request in an ``error`` column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import strip
from tickwise.operators.series import number_within
from tickwise.sources.storage import materialize, shared_dir

DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
MIN_TERM_LENGTH = 3


def directory(features: DataFrame) -> DataFrame:
    """Distinct (ticker, company) pairs with both present."""
    return features.select("ticker", "company").dropna().distinct()


def stored_directory(features: DataFrame) -> DataFrame:
    """The directory computed once and checkpointed, for jobs that read it several times.

    The directory has one row per listed asset, far fewer than the feature
    rows it comes from.
    """
    return materialize(directory(features))


def ranked_directory(entries: DataFrame, partitions: int | None = None) -> DataFrame:
    """Entries with ``rank`` 1, 2, ... in (ticker, company) order.

    The entries are range-partitioned and sorted; each row's index within its
    partition comes from its position there, and partition offsets are the
    running sum of the per-partition counts (one small row per partition).
    """
    shared_dir(entries.sparkSession)
    sorted_ = entries.repartitionByRange(*([partitions] if partitions else []), "ticker", "company")
    sorted_ = sorted_.sortWithinPartitions("ticker", "company")
    tagged = sorted_.withColumn("_part", F.spark_partition_id()).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.select(
        "ticker",
        "company",
        (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).cast("long").alias("rank"),
    )


def validated_requests(requests: DataFrame) -> DataFrame:
    """Requests with defaults applied, the refusal reason and the normalised term.

    Columns: request_id, page, page_size, term (NULL for no filter), error.
    """
    page = F.coalesce(F.col("page"), F.lit(DEFAULT_PAGE))
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    trimmed = strip(F.col("search"))
    n = F.length(trimmed)
    error = (
        F.when(page < 1, F.lit("invalid page"))
        .when((size < 1) | (size > MAX_PAGE_SIZE), F.lit("invalid page size"))
        .when((n >= 1) & (n < MIN_TERM_LENGTH), F.lit("invalid search term"))
    )
    term = F.when(n > 0, F.upper(trimmed))
    return requests.select(
        "request_id",
        page.cast("int").alias("page"),
        size.cast("int").alias("page_size"),
        term.alias("term"),
        error.alias("error"),
    )


def _trigrams(text):
    return F.explode(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))),
            lambda i: F.substring(text, i, 3),
        )
    )


def term_matches(entries: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, ticker, company) for every entry matching a distinct term.

    Each term is joined through its rarest trigram (fewest entries holding
    it), so a common prefix shared by a large family of tickers does not pull
    that family in for every term; candidates are then checked with
    ``contains``. Exact: an entry containing the term holds all its trigrams.
    """
    up = entries.select(
        "ticker", "company", F.upper("ticker").alias("_ut"), F.upper("company").alias("_uc")
    )
    index = up.select("ticker", "company", "_ut", "_uc", _trigrams(F.col("_ut")).alias("_g")).unionByName(
        up.select("ticker", "company", "_ut", "_uc", _trigrams(F.col("_uc")).alias("_g"))
    )
    index = index.filter(F.length("_g") == 3).distinct()
    freq = index.groupBy("_g").agg(F.count(F.lit(1)).alias("_f"))
    grams = terms.select("term", _trigrams(F.col("term")).alias("_g")).filter(F.length("_g") == 3)
    grams = grams.join(freq, "_g", "left").withColumn("_f", F.coalesce(F.col("_f"), F.lit(0)))
    rarest = grams.groupBy("term").agg(F.min_by("_g", F.struct("_f", "_g")).alias("_g"))
    cand = rarest.join(index, "_g")
    hit = cand.filter(F.col("_ut").contains(F.col("term")) | F.col("_uc").contains(F.col("term")))
    return hit.select("term", "ticker", "company").distinct()


def _distinct_terms(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("term").isNotNull()).select("term").distinct()


def search_assets(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request with a term: every matching entry."""
    valid = validated_requests(requests).filter(F.col("error").isNull())
    matches = term_matches(stored_directory(features), _distinct_terms(valid))
    return valid.join(matches, "term").select("request_id", "ticker", "company")


RANK_SLICE = 4_096


def _term_counts(entries: DataFrame, valid: DataFrame):
    """Matching entries per distinct term, their counts, and the size of the whole directory."""
    matches = term_matches(entries, _distinct_terms(valid))
    counts = matches.groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    total = entries.agg(F.count(F.lit(1)).alias("all_count"))
    return matches, counts, total


def _ranked_matches(matches: DataFrame, ranked_entries: DataFrame) -> DataFrame:
    """Matches with their rank within the term, in (ticker, company) order.

    The rank is counted from the global directory rank in slices, so a term
    that matches a large part of the directory is not ranked by one task.
    """
    global_rank = ranked_entries.withColumnRenamed("rank", "_grank")
    matches = matches.join(global_rank, ["ticker", "company"])
    return number_within(
        matches, ["term"], F.floor(F.col("_grank") / RANK_SLICE), [F.col("_grank")], "rank"
    ).drop("_grank")


def _with_totals(valid: DataFrame, counts: DataFrame, total: DataFrame) -> DataFrame:
    out = valid.join(counts, "term", "left").join(F.broadcast(total), how="left")
    total_count = F.when(F.col("term").isNull(), F.col("all_count")).otherwise(
        F.coalesce(F.col("term_count"), F.lit(0))
    )
    out = out.withColumn("total_count", total_count.cast("long"))
    pages = F.floor((F.col("total_count") + F.col("page_size") - 1) / F.col("page_size"))
    return out.withColumns(
        {
            "total_pages": pages.cast("long"),
            "has_next": F.col("page") < pages,
            "has_prev": F.col("page") > 1,
        }
    ).drop("term_count", "all_count")


def pagination_summary(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Page metadata of every valid request."""
    entries = stored_directory(features)
    valid = validated_requests(requests).filter(F.col("error").isNull())
    _, counts, total = _term_counts(entries, valid)
    out = _with_totals(valid, counts, total)
    return out.select(
        "request_id", "page", "page_size", "total_count", "total_pages", "has_next", "has_prev"
    )


def _page_bounds(df: DataFrame) -> DataFrame:
    """First and last rank of the requested page (``_hi < _lo`` for an empty page)."""
    page = F.col("page").cast("long")
    size = F.col("page_size").cast("long")
    return df.withColumn("_lo", (page - 1) * size + 1).withColumn(
        "_hi", F.least(page * size, F.col("total_count").cast("long"))
    )


def _page_ranks(df: DataFrame) -> DataFrame:
    """One row per rank on the page; empty pages give no rows."""
    bounded = _page_bounds(df).filter(F.col("_hi") >= F.col("_lo"))
    return bounded.withColumn("rank", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))


def _page_entries(pages: DataFrame, ranked: DataFrame, on: list[str], keys: list[str]) -> DataFrame:
    """``keys`` and ``entries``, the array of entries on each distinct page.

    Many requests ask for the same page (the first one, above all). Its ranks are
    looked up once, and a request then meets one row. A page holds at most
    ``MAX_PAGE_SIZE`` entries.
    """
    entry = F.struct((F.col("rank") - F.col("_lo") + 1).cast("int").alias("position"), "ticker", "company")
    wanted = _page_ranks(pages.select(*keys, "total_count").distinct())
    return wanted.join(ranked, on).groupBy(*keys).agg(F.collect_list(entry).alias("entries"))


def paginate_assets(features: DataFrame, requests: DataFrame) -> DataFrame:
    """One page of the whole directory per request with valid page arguments."""
    entries = stored_directory(features)
    page = F.coalesce(F.col("page"), F.lit(DEFAULT_PAGE))
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    reqs = requests.select(
        "request_id", page.cast("int").alias("page"), size.cast("int").alias("page_size")
    ).filter((F.col("page") >= 1) & (F.col("page_size") >= 1) & (F.col("page_size") <= MAX_PAGE_SIZE))
    total = entries.agg(F.count(F.lit(1)).alias("total_count"))
    keys = ["page", "page_size"]
    pages = _page_entries(reqs.join(F.broadcast(total), how="left"), ranked_directory(entries), ["rank"], keys)
    return reqs.join(pages, keys).select("request_id", F.inline("entries"))


def list_assets(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request answered: the page rows with metadata, or one row saying why not.

    An empty page gives one row with NULL position, ticker and company;
    a refused request gives one row with only request_id and error set.
    """
    entries = stored_directory(features)
    checked = materialize(validated_requests(requests))
    valid = checked.filter(F.col("error").isNull())
    matches, counts, total = _term_counts(entries, valid)
    matches = materialize(matches)
    counts = matches.groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    meta = _with_totals(valid, counts, total)
    ranked = ranked_directory(entries)
    keys = ["term", "page", "page_size"]
    answers = [
        meta.filter("term IS NULL").join(
            _page_entries(meta.filter("term IS NULL"), ranked, ["rank"], keys[1:]), keys[1:], "left"
        ),
        meta.filter("term IS NOT NULL").join(
            _page_entries(meta.filter("term IS NOT NULL"), _ranked_matches(matches, ranked), ["term", "rank"], keys),
            keys,
            "left",
        ),
    ]
    meta_cols = ["page", "page_size", "total_count", "total_pages", "has_next", "has_prev"]
    answered = answers[0].unionByName(answers[1]).select("request_id", *meta_cols, "term", F.inline_outer("entries"))
    page_rows = answered.select(
        "request_id",
        "position",
        "ticker",
        "company",
        *meta_cols,
        F.col("term").alias("search_term"),
        F.lit(None).cast("string").alias("error"),
    )
    refused = checked.filter(F.col("error").isNotNull()).select(
        "request_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("ticker"),
        F.lit(None).cast("string").alias("company"),
        F.lit(None).cast("int").alias("page"),
        F.lit(None).cast("int").alias("page_size"),
        F.lit(None).cast("long").alias("total_count"),
        F.lit(None).cast("long").alias("total_pages"),
        F.lit(None).cast("boolean").alias("has_next"),
        F.lit(None).cast("boolean").alias("has_prev"),
        F.lit(None).cast("string").alias("search_term"),
        "error",
    )
    return page_rows.unionByName(refused)
