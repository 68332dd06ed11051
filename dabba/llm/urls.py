"""Allow and block lists for page addresses."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.rows import read_corpus_table
from dabba.session import shared_dir

# (verdict, host, path): a rule covers the host, its subdomains and every
# path that starts with its own.
DEFAULT_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# A trie of so many rules goes to every executor, where a rule takes well under
# a kilobyte.  Longer lists take one pass over the addresses for each trie.
TRIE_RULES = 500_000


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """A trie over reversed host labels, then path segments.

    A node maps a host label to the next node, ``"/"`` to the paths that start
    there, and in those a segment (with its slash) to the next one.  As a rule's
    path may end inside a segment, the key None holds what such beginnings of
    the next segment mean, by their length: {length: {beginning: (rule, verdict)}}.
    """
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})
        *segments, rest = path.split("/")
        for segment in segments:
            node = node.setdefault(f"{segment}/", {})
        node.setdefault(None, {}).setdefault(len(rest), {}).setdefault(rest, (host + path, verdict))
    return root


def match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that covers the address, and its verdict; (None, None) if none does."""
    best: tuple[str | None, str | None] = (None, None)
    node = trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        inner = node.get("/")
        for i, segment in enumerate(segments):
            if inner is None:
                break
            for length, beginnings in inner.get(None, {}).items():
                found = beginnings.get(segment[:length])
                if found and len(found[0]) > len(best[0] or ""):
                    best = found
            inner = inner.get(f"{segment}/") if i + 1 < len(segments) else None
    return best


def _longest_rules(addresses: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Set rule and verdict where one of ``rules`` is longer than the rule that an address has."""
    trie = addresses.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([match(trie.value, *parts) for parts in zip(hosts, paths)], columns=["rule", "verdict"])

    def rank(rule: str) -> Column:
        return F.struct(F.length(rule), -F.locate("/", F.col(rule)))

    better = F.col("rule").isNull() | (F.col("found.rule").isNotNull() & (rank("found.rule") > rank("rule")))
    return addresses.withColumn("found", verdicts("host", "path")).select(
        "page_id", "host", "path",
        *[F.when(better, F.col(f"found.{name}")).otherwise(F.col(name)).alias(name) for name in ("rule", "verdict")],
    )


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]] = DEFAULT_RULES, otherwise: str = "allow"
) -> DataFrame:
    """One row per page: page_id, host, path, the longest rule that fits, and the verdict.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A to Z lower-cased; the path goes on up to ``?``, ``#`` or the end.
    Both are empty for a null url or one without ``://``.  An address that no
    rule fits gets a null rule and the verdict ``otherwise``.  Of two rules of
    one length, that with the shorter host counts; of equal ones, the first.
    Repeated pages each get their row.
    """

    def part(group: int) -> Column:
        found = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
        return F.coalesce(found, F.lit(""))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    none = F.lit(None).cast("string")
    judged = pages.select(
        "page_id", F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"),
        none.alias("rule"), none.alias("verdict"),
    )
    for number, block in enumerate(batched(rules, TRIE_RULES)):
        if number:
            # An executor holds the trie of one pass at a time.
            shared_dir(pages.sparkSession)
            judged = judged.checkpoint()
        judged = _longest_rules(judged, block)
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def run_judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """The default rules' verdict on every page's url."""
    return judge_urls(read_corpus_table(spark, root, "pages"))
