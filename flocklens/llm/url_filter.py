"""Allows or blocks web addresses by site rules and by wildcard patterns.

Every rule is a regular expression with literal words that an address must
contain for it to match.  A rule is filed under the one of these words that is
rarest among the addresses at hand; the words of an address then fetch the few
rules worth running.  A common word like ``com`` so costs nothing as long as the
rules that hold it also hold a rarer one.
"""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.llm.shared import stored
from flocklens.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (site rule, verdict): a host with a path prefix; subdomains belong to the host, and the longest fitting rule wins.
SITES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

# Pages without text worth keeping: adverts and trackers, spam shops, gambling, adult sites, accounts and carts, search
# results, feeds and files.  ``||`` is the start of a host or one of its parents, ``^`` a separator or the end, ``*``
# anything, ``|`` an end of the address; ``@@`` marks an exception that outranks all blocking patterns.
PATTERNS = [
    "||ads.", "||ad.", "||adserver.", "||track.", "||tracker.", "||tracking.", "||pixel.", "||doubleclick.",
    "||ads-", "-ads.", "-ads-", "-track.", "-tracker.", "/ads/", "/adserver/", "/banner/", "/pixel.gif", "/beacon^",
    "cheap-pills", "-pills.", "-pharmacy.", "||viagra", "||casino.", "||casino-", "-casino.", "-poker.", "||poker.", "||bet.", "-betting.", "-slots.",
    "||porn.", "||xxx.", "-porn.", "-xxx.", ".xxx/", "||adult.", "-escorts.",
    "/login^", "/signin^", "/logout^", "/register^", "/wp-login.php", "/wp-admin/", "/cart^", "/checkout^", "/my-account^",
    "/search?", "/search/", "?s=", "&sort=", "/calendar/*/day/", "/feed/|", "/rss.xml", "/xmlrpc.php", "replytocom=", "sessionid=", "phpsessid=",
    ".jpg|", ".jpeg|", ".png|", ".gif|", ".css|", ".js|", ".zip|", ".exe|", ".mp4|", ".mp3|",
    "@@/blog/*/login^", "@@||docs.*/search/",
]

RULE_TYPE = "array<struct<rule: string, verdict: string, level: int, regex: string, words: array<string>>>"


def _fixed_words(body: str, bounded_left: bool, bounded_right: bool) -> list[str]:
    """The words of a pattern that stand as whole words in every address it matches."""
    edges = f"{' ' if bounded_left else '*'}{body.translate(str.maketrans(UPPER, LOWER))}{' ' if bounded_right else '*'}"
    return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", edges)


def site_rule(rule: str, verdict: str) -> dict:
    """A rule ``host/path``, to run on the lower-cased host and the path of an address."""
    host, slash, path = rule.partition("/")
    if not host or not slash or verdict not in ("allow", "block"):
        raise ValueError(f"a site rule is host/path with allow or block, got {rule!r}, {verdict!r}")
    regex = r"(?s)^(?:[^/]*\.)?" + re.escape(host.translate(str.maketrans(UPPER, LOWER)) + slash + path)
    return {"rule": rule, "verdict": verdict, "level": 2, "regex": regex, "words": _fixed_words(rule, True, False)}


def pattern_rule(rule: str) -> dict:
    """A wildcard pattern, to run on the whole lower-cased address."""
    allows = rule.startswith("@@")
    body = rule.removeprefix("@@").translate(str.maketrans(UPPER, LOWER))
    start, left = ("", False)
    if body.startswith("||"):
        start, left, body = r"^[^/?#]*://(?:[^/?#]*\.)?", True, body[2:]
    elif body.startswith("|"):
        start, left, body = "^", True, body[1:]
    end, right = (r"\z", True) if body.endswith("|") else ("", False)
    body = body.removesuffix("|")
    if not body.strip("*^"):
        raise ValueError(f"pattern without any text: {rule!r}")
    wild = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|\z)"}
    regex = "(?s)" + start + "".join(wild.get(c) or re.escape(c) for c in body) + end
    return {"rule": rule, "verdict": "allow" if allows else "block", "level": int(allows), "regex": regex, "words": _fixed_words(body, left, right)}


def _lower(text: Column) -> Column:
    """Lower-cases A to Z only."""
    return F.translate(text, UPPER, LOWER)


def _words(address: Column) -> Column:
    """Distinct words of an address, and the empty word, under which rules without any fixed word are filed."""
    return F.array_distinct(F.array_append(F.regexp_extract_all(_lower(address), F.lit("[a-z0-9]+"), F.lit(0)), F.lit("")))


def rule_index(addresses: DataFrame, rules: list[dict]) -> DataFrame:
    """``(word, rule, verdict, level, regex)``: every rule under its rarest word in ``addresses`` (column ``url``).

    The result has one row per rule, whatever the number of addresses.
    """
    table = addresses.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rules)), RULE_TYPE)))
    filed = table.select("rule", "verdict", "level", "regex", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
    seen = addresses.select(F.explode(_words(F.col("url"))).alias("word"))
    counts = seen.join(F.broadcast(filed.select("word").distinct()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)), -F.length("word"), "word")
    return filed.join(counts, "word", "left").groupBy("rule", "verdict", "level", "regex").agg(F.min_by("word", rarity).alias("word"))


def judge_addresses(
    pages: DataFrame, sites: Iterable[tuple[str, str]] = SITES, patterns: Iterable[str] = PATTERNS, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``(id_col, url, host, path, rule, pattern, verdict)`` for every row of ``pages``.

    The longest site rule that fits decides (of equally long ones the last in
    alphabetical order); without one, an exception pattern, then a blocking pattern; without any, the address is allowed.
    ``rule`` or ``pattern`` names what decided.  Host and path are empty, and no
    site rule fits, for an address that is null or has no ``://``.  Repeated rows
    and rows without an id keep their own result row; other columns are ignored.
    The rules are configuration and are broadcast; the addresses never are.
    """
    rules = [site_rule(*s) for s in sites] + [pattern_rule(p) for p in patterns]
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    part = lambda k: F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", k)
    pages = pages.select(F.col(id_col).alias("id"), url.alias("url")).withColumns({"host": _lower(part(1)), "path": part(2)})
    asked = pages.select("url", "host", "path", F.explode(_words(F.col("url"))).alias("word"))
    candidates = asked.join(F.broadcast(rule_index(pages, rules)), "word")
    matched = candidates.where(F.regexp_like(F.when(F.col("level") == 2, F.concat("host", "path")).otherwise(_lower(F.col("url"))), F.col("regex")))
    decided = matched.groupBy("url").agg(F.max(F.struct("level", F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    # As a written table, so that the rows of an address that many pages share can be split over tasks.
    judged = pages.join(stored(decided, "judged-addresses"), "url", "left")
    by_site = F.col("best.level") == 2
    return judged.select(
        F.col("id").alias(id_col), "url", "host", "path", F.when(by_site, F.col("best.rule")).alias("rule"),
        F.when(~by_site, F.col("best.rule")).alias("pattern"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page of ``pages`` may be used, and the rule or pattern that decided."""
    return judge_addresses(read_table(spark, root, "pages")).select("page_id", "host", "path", "rule", "verdict", "pattern")
