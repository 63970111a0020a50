"""Judge web pages by the terms and the rules that their addresses match.

An Aho-Corasick automaton finds all terms of a weighted vocabulary in one
pass.  A term counts only when no letter or digit touches it, and once an
address.  A strict term weighs enough to block an address alone; soft terms,
each of which can be harmless on its own, block when several distinct ones
reach that weight together.  Rules for hosts and paths come before the terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package
from eventide.sources.tables import read_table

# (host, path, verdict): the rule fits the host and its subdomains where the path starts so.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# One of these terms in an address is enough to block it.
STRICT = ("porn", "xxx", "hentai", "camgirls", "sexcam", "warez", "keygen", "phishing")
# These also occur in harmless addresses; two different ones block.
SOFT = ("adult", "sex", "nude", "casino", "betting", "poker", "escort", "torrent", "crack",
        "viagra", "dating", "loan")
# Distinct terms of this weight in all block an address.
BLOCK_WEIGHT = 2
TERMS = {**dict.fromkeys(SOFT, 1), **dict.fromkeys(STRICT, BLOCK_WEIGHT)}
# Terms that a vocabulary may have: every task holds all of them.
MOST_TERMS = 200_000

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both are empty without `://` or for null."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(UPPER_TO_LOWER), found[2]) if found else ("", "")


def rule_table(rules=RULES) -> dict[str, list[tuple[str, str, str]]]:
    """Rules by host, each as (path, rule text, verdict)."""
    table: dict[str, list[tuple[str, str, str]]] = {}
    for host, path, verdict in rules:
        table.setdefault(host, []).append((path, host + path, verdict))
    return table


def longest_rule(host: str, path: str, table: dict) -> tuple[str, str] | None:
    """Text and verdict of the longest rule that fits, or None."""
    fitting = []
    while host:
        fitting += [(rule, verdict) for start, rule, verdict in table.get(host, ())
                    if path.startswith(start)]
        host = host.partition(".")[2]
    return max(fitting, key=lambda x: len(x[0]), default=None)


def read_terms(table: DataFrame, most: int = MOST_TERMS) -> dict[str, int]:
    """Whole-number weights by lower-cased term, from a table of (term, weight).

    Rows with a null, an empty term or no positive weight are left out, and a
    repeated term has its largest weight.  More than `most` terms are an error.
    """
    rows = (table.select(F.lower("term").alias("term"), F.col("weight").cast("long").alias("weight"))
            .where("weight > 0 and term != ''").groupBy("term").agg(F.max("weight").alias("weight"))
            .limit(most + 1).collect())
    if len(rows) > most:
        raise ValueError(f"The vocabulary has more than {most} terms")
    return {r["term"]: r["weight"] for r in rows}


def automaton_of(terms: dict[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in terms.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def term_weights(url: str | None, automaton: ahocorasick.Automaton) -> list[int]:
    """Weights of the distinct terms that stand alone in an address."""
    text = (url or "").lower()
    found = {}
    for end, (term, weight) in automaton.iter(text) if len(automaton) else ():
        start = end - len(term) + 1
        if not ((start and text[start - 1].isalnum()) or text[end + 1:end + 2].isalnum()):
            found[term] = weight
    return list(found.values())


def judge_urls(pages: DataFrame, rules=RULES, terms: dict[str, int] = TERMS,
               block_weight: int = BLOCK_WEIGHT) -> DataFrame:
    """page_id, host, path, rule, verdict, strict_hits and soft_hits of every page.

    `terms` gives the weight of each lower-case term; `read_terms` reads them
    from a table.  A null or malformed address has no host and no path, so no
    rule fits it and its terms decide; a null address has none and is allowed.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, automaton = rule_table(rules), automaton_of(terms)
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                weights = term_weights(url, automaton)
                strict = sum(weight >= block_weight for weight in weights)
                blocked = sum(weights) >= block_weight
                rule, verdict = (longest_rule(host, path, table)
                                 or (None, "block" if blocked else "allow"))
                for column, value in zip(out, (host, path, rule, verdict, strict, len(weights) - strict)):
                    column.append(value)
            kinds = [pa.string()] * 4 + [pa.int64()] * 2
            columns = [pa.array(v, k) for v, k in zip(out, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *columns],
                ["page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    return pages.select("page_id", "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, "
               "strict_hits long, soft_hits long")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    ship_package(spark)
    return judge_urls(read_table(spark, sf_dir, "pages"))
