"""Allow or block web pages by their address.

Site rules decide first. An address without a rule is judged by a weighted
vocabulary: an Aho-Corasick automaton finds all its terms in the whole address in
one pass, a term counts only where it stands as a word of its own, and one
strict term or several different soft ones block the page.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Terms of adult, gambling, spam and advertising sites. One strict term is enough to block.
STRICT_TERMS = ["adult", "casino", "escort", "hentai", "porn", "porno", "spam", "viagra", "xxx"]
# Terms that also stand in harmless addresses.
SOFT_TERMS = ["ads", "bet", "bets", "bonus", "cam", "cheap", "dating", "farm", "free", "jackpot", "nude", "pharmacy", "pills", "poker", "sex", "slots", "track", "win"]
# Verdict, host and path: a rule holds for the host and its subdomains where the path begins as given.
SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of an address; empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, "(?s)://(.*)", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [
        F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(start), F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, site, start in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def vocabulary_verdict(strict: list[str], soft: list[str], soft_limit: int):
    """Pandas UDF over addresses: block or allow by the terms they hold."""

    @F.pandas_udf("string")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = ahocorasick.Automaton()
        for term in [*strict, *soft]:
            terms.add_word(term, term)
        terms.make_automaton()
        weight = dict.fromkeys(soft, 1) | dict.fromkeys(strict, soft_limit)

        def blocked(text: str) -> bool:
            found = set()
            for end, term in terms.iter(text):
                before, after = text[end - len(term) : end - len(term) + 1] if end >= len(term) else "", text[end + 1 : end + 2]
                if not (before.isalnum() or after.isalnum()):
                    found.add(term)
            return sum(weight[term] for term in found) >= soft_limit

        for texts in parts:
            yield texts.map(lambda x: "block" if blocked(x) else "allow")

    return judge


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = SITE_RULES, strict: list[str] = STRICT_TERMS, soft: list[str] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """A verdict for each row of ``pages``: page_id, host, path, rule, verdict.

    ``pages`` needs page_id and url; other columns are ignored. The longest
    fitting site rule decides and is named in ``rule``, for example ``net/``;
    otherwise ``rule`` is null and the vocabulary decides: one of ``strict`` or
    ``soft_limit`` different terms of ``soft`` block, wherever in the url they
    stand. Null urls and urls without ``://`` have empty parts; null ones are
    allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path")).fillna("", ["host", "path"])
    ruled = parts.withColumn("fits", site_rule(F.col("host"), F.col("path"), rules))
    by_terms = vocabulary_verdict(strict, soft, soft_limit)(F.lower("url"))
    return ruled.withColumn("terms", by_terms).select("page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", "terms").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages by their address."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
