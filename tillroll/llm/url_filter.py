"""Classify pages by URL, applying site rules first and then a weighted term blocklist."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tillroll.llm.batches import ddl_to_arrow_schema, to_record_batch
from tillroll.llm.tables import sanitise_utf8

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match indicates adult, gambling, drug or piracy spam.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sexcam",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Terms that are common on such sites and on link and advertising farms, but also have legitimate uses.
SOFT_TERMS = (
    "ads",
    "adult",
    "backlinks",
    "bet",
    "bets",
    "betting",
    "bonus",
    "cheap",
    "click",
    "crack",
    "dating",
    "erotic",
    "escort",
    "farm",
    "free",
    "hookup",
    "hot",
    "jackpot",
    "loans",
    "lottery",
    "naked",
    "nude",
    "payday",
    "pharmacy",
    "pills",
    "poker",
    "popup",
    "prize",
    "replica",
    "roulette",
    "sex",
    "sexy",
    "slots",
    "spam",
    "torrent",
    "track",
    "tracker",
    "webcam",
    "win",
)

_HITS_SCHEMA = "n_strict long, n_soft long, terms array<string>, weight long"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    strict_terms: Iterable[str] = STRICT_TERMS,
    soft_terms: Iterable[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Classify each row of `pages` as allowed or blocked, without a shuffle. Requires `page_id` and `url` columns.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, and the `verdict`. Ties between rules are broken by
    the longer host, then by preferring block over allow. If no rule matches, the page is blocked when its URL contains
    a strict term or at least `soft_limit` distinct soft terms. The remaining columns describe the term matches: the
    `n_strict` and `n_soft` occurrence counts, the distinct `terms`, and their total `weight`.

    Terms are matched against the full URL after percent-decoding and lowercasing. A match must not be adjacent to a
    letter, so "sex" does not match in "essex".

    A URL that is null or lacks "://" has an empty host and path and matches no rule. Rows with a null or duplicate id
    are each still classified. Other columns are ignored.
    """
    if soft_limit < 1 or any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError("soft_limit must be positive, and a rule must allow or block")
    is_strict = {term.lower(): False for term in soft_terms} | {
        term.lower(): True for term in strict_terms
    }
    hits_schema = ddl_to_arrow_schema(_HITS_SCHEMA)

    def score_urls(batches):
        matcher = _TermMatcher(is_strict, soft_limit)
        for batch in batches:
            hits = to_record_batch(
                [matcher.weigh(url) for url in batch["url"].to_pylist()], hits_schema
            )
            passthrough = batch.drop_columns("url")
            yield pa.record_batch(
                passthrough.columns + hits.columns,
                names=passthrough.column_names + hits.column_names,
            )

    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    url_parts = {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    parsed = pages.select(
        col("page_id").cast("long"), sanitise_utf8("url")
    ).withColumns(url_parts)
    scored = parsed.mapInArrow(
        score_urls, f"page_id long, host string, path string, {_HITS_SCHEMA}"
    )
    term_verdict = when(col("weight") >= soft_limit, BLOCK).otherwise(ALLOW)
    return scored.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", term_verdict).alias("verdict"),
        *hits_schema.names,
    )


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), outcome)

    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict == ALLOW,
        ),
    )
    return coalesce(
        *map(match_rule, ranked_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


class _TermMatcher:
    """An Aho-Corasick matcher over all terms. Soft terms have weight 1, and strict terms have weight `limit`."""

    def __init__(self, is_strict: Mapping[str, bool], limit: int):
        self._is_strict, self._limit = is_strict, limit
        self._automaton = ahocorasick.Automaton()
        for term in is_strict:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def weigh(self, url: str) -> tuple[int, int, list[str], int]:
        padded_url = f"\0{unquote(url).lower()}\0"
        counts = Counter(
            term
            for end_index, term in (
                self._automaton.iter(padded_url) if len(self._automaton) else ()
            )
            if not padded_url[end_index - len(term)].isalpha()
            and not padded_url[end_index + 1].isalpha()
        )
        n_strict = sum(count for term, count in counts.items() if self._is_strict[term])
        weight = sum(self._limit if self._is_strict[term] else 1 for term in counts)
        return n_strict, counts.total() - n_strict, sorted(counts), weight
