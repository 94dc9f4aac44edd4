"""URL filter: a blocked Bloom filter in front of an exact hash join.

Site rules and listed URLs become keys.  A page looks up its own keys in a
Bloom filter of fixed size first; only possible hits take part in the exact
join, which removes the filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.stored import stored
from loanscope.sources import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)

#: Words in host names of sites that carry advertising, gambling or adult content.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

#: Entries for each 64-bit block of the Bloom filter: at 16 bits an entry, it lets about one page in 400 through in vain.
ENTRIES_PER_BLOCK = 4


def url_host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path from the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """Host without ``www.`` and path without its last slash: variants of an address that name one page."""
    return F.concat(F.regexp_replace(host, r"\Awww\.", ""), F.regexp_replace(path, r"/\z", ""))


def _filter_place(key: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a key, and its four bits within the block."""
    block = F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks))
    spread = F.xxhash64(F.lit("bits"), key)
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        place = F.shiftrightunsigned(spread, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return block, bits


def judge_urls(pages: DataFrame, key: str, url: str = "url", rules: tuple[SiteRule, ...] = SITE_RULES,
               listed: DataFrame | None = None) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule``, ``verdict``, ``listed``.

    The longest fitting rule decides.  Without one, a page is blocked when its
    canonical URL is in ``listed`` (a table with one column of canonical URLs,
    of any size), and allowed otherwise.  Null URLs and URLs without a host
    are allowed.  Repeated rows and keys each keep their row.
    """
    spark = pages.sparkSession
    base = (pages.select(F.col(key).alias("page"), F.col(url).alias("url"))
            .select("page", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    entries = spark.createDataFrame(
        [("rule " + r.name, len(r.name), r.name, r.verdict) for r in rules],
        "entry string, size int, rule string, verdict string")
    if listed is not None:
        urls = listed.select(F.concat(F.lit("url "), F.col(listed.columns[0])).alias("entry")).distinct()
        entries = entries.unionByName(urls.select("entry", F.lit(0).alias("size"), F.lit(None).cast("string").alias("rule"),
                                                  F.lit("block").alias("verdict")))
    entries = stored(entries, "entries")
    # A page asks for its canonical URL, and for each shape of rule (labels in the host, length of the path) it fits.
    labels = F.size(F.split("host", r"\.", -1))
    asked = [F.concat(F.lit("url "), canonical_url(F.col("host"), F.col("path")))]
    for n, m in sorted({(r.host.count(".") + 1, len(r.path)) for r in rules}):
        asked.append(F.when((labels >= n) & (F.length("path") >= m),
                            F.concat(F.lit("rule "), F.substring_index("host", ".", -n), F.substring("path", 1, m))))
    # The filter grows with the list.  Stored, it has a known size: Spark sends it to every task only while it is small.
    block, bits = _filter_place(F.col("entry"), entries.count() // ENTRIES_PER_BLOCK + 1)
    bloom = stored(entries.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("mask")), "filter")
    probes = (base.filter(F.col("host") != "").select("host", "path", F.explode(F.array_compact(F.array(*asked))).alias("entry"))
              .select("host", "path", "entry", block.alias("block"), bits.alias("bits")))
    possible = (probes.join(bloom, "block")
                .filter(F.col("mask").bitwiseAND(F.col("bits")) == F.col("bits")).select("host", "path", "entry"))
    best = (possible.join(entries.hint("shuffle_hash"), "entry").groupBy("host", "path")
            .agg(F.max(F.struct("size", "rule", "verdict")).alias("best"),
                 F.bool_or(F.col("entry").startswith("url ")).alias("listed")))
    # Pages without a host fit nothing; left out of the join, they don't meet in one task.
    nothing = base.filter(F.col("host") == "").select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in best.schema if f.name not in base.columns])
    return (base.filter(F.col("host") != "").join(best, ["host", "path"], "left").unionByName(nothing)
            .select(F.col("page").alias(key), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
                    F.coalesce("listed", F.lit(False)).alias("listed")))


def unwanted_urls(pages: DataFrame, url: str = "url") -> DataFrame:
    """Canonical URLs on sites whose host name holds an unwanted word."""
    words = rf"(\A|[.-])({'|'.join(UNWANTED_HOST_WORDS)})([.-]|\z)"
    sites = pages.select(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return sites.filter(F.col("host").rlike(words)).select(canonical_url(F.col("host"), F.col("path")).alias("listed_url"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the site rules and the list of unwanted URLs."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, "page_id", listed=unwanted_urls(pages))
