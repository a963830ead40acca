"""URL classification by explicit rules, falling back to a weighted term blocklist.

A single Aho-Corasick automaton finds all terms in one pass over a URL, regardless of blocklist
size. Matches count only at word boundaries, so `essex` and `alphabets` are not flagged. Adjacent
terms, as in `freecasino`, act as boundaries for each other. No shuffle is required.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.session import ship_package

ALLOW, BLOCK = "allow", "block"

# The maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_LABELS = 127

# Terms that identify adult, gambling, pharmacy and piracy spam on their own.
STRICT_TERMS = (
    *("porn", "porno", "xxx", "hentai", "camgirl", "camgirls", "sexcam"),
    *("casino", "casinos", "sportsbook"),
    *("viagra", "cialis", "levitra"),
    *("warez", "keygen"),
)

# Terms that also have legitimate uses, weighted by how strongly they indicate spam.
SOFT_TERMS = {
    **dict.fromkeys(
        ("sex", "sexy", "nude", "nudes", "erotic", "escort", "escorts", "fetish"), 0.7
    ),
    **dict.fromkeys(
        ("bet", "bets", "betting", "poker", "slots", "jackpot", "roulette"), 0.7
    ),
    **dict.fromkeys(("pills", "payday", "torrent", "crack", "replica"), 0.7),
    **dict.fromkeys(("spam", "backlinks", "x-rated", "adult-x", "adult-video"), 0.7),
    **dict.fromkeys(
        ("adult", "dating", "webcam", "pharmacy", "meds", "loans", "lottery"), 0.5
    ),
    **dict.fromkeys(
        ("ads", "adserver", "track", "tracker", "popup", "affiliate", "click"), 0.5
    ),
    **dict.fromkeys(
        ("free", "cheap", "win", "bonus", "cash", "prize", "hot", "girls"), 0.3
    ),
    "farm": 0.3,
}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix `path` on `host` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermBlocklist:
    """A blocklist of strict terms and weighted soft terms.

    A URL is blocked if it contains any strict term, or at least `min_soft` distinct soft terms
    with a total weight of at least `min_weight`.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=lambda: SOFT_TERMS)
    min_soft: int = 2
    min_weight: float = 1.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton

    def judge(self, url: str) -> dict:
        """Return the verdict, matched terms and total soft-term weight for a URL."""
        matches = self._terms(unquote(url).lower()) if len(self._automaton) else {}
        strict_terms = sorted(
            term for term, weight in matches.items() if weight is None
        )
        soft_terms = sorted(matches.keys() - strict_terms)
        weight = round(sum(matches[term] for term in soft_terms), 9)
        blocked = strict_terms or (
            len(soft_terms) >= self.min_soft and weight >= self.min_weight
        )
        return {
            "verdict": BLOCK if blocked else ALLOW,
            "strict_terms": strict_terms,
            "soft_terms": soft_terms,
            "soft_weight": weight,
        }

    def _terms(self, text: str) -> dict[str, float | None]:
        """Return term weights for runs of adjacent matches with word boundaries at both ends."""
        raw_matches = self._automaton.iter(text)
        matches = [
            (last + 1 - len(entry[0]), last + 1, entry) for last, entry in raw_matches
        ]
        left_anchored, right_anchored = set(), set()
        for start, end, _ in matches:
            if start in left_anchored or not text[start - 1 : start].isalpha():
                left_anchored.update((start, end))
        for start, end, _ in reversed(matches):
            if end in right_anchored or not text[end : end + 1].isalpha():
                right_anchored.update((start, end))
        return dict(
            entry
            for start, end, entry in matches
            if start in left_anchored and end in right_anchored
        )


_VERDICT_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `verdict` and matched terms for each `url`.

    The host follows the first `://`, with ASCII letters lowercased; the path excludes any query or
    fragment. The matching rule with the longest combined host and path takes precedence. Ties go to
    the longer host, then to the last rule. If no rule matches, the verdict comes from applying the
    blocklist to the whole percent-decoded URL: see `strict_terms`, `soft_terms` and `soft_weight`.

    A URL that is null or lacks `://` has an empty host and path, and null URLs are allowed. Rows
    are classified independently, without deduplication. Existing columns with the same name as an
    output column are overwritten.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    rules_by_host: dict[str, dict[str, str]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host.lower(), {})[rule.path] = rule.verdict
    broadcast_filters = spark.sparkContext.broadcast((rules_by_host, blocklist))

    @F.arrow_udf(from_arrow_type(_VERDICT_TYPE))
    def classify_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        host_rules, term_blocklist = broadcast_filters.value
        rows = zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist(), strict=True)
        results = [
            term_blocklist.judge(url) | _match_longest_rule(host_rules, host, path)
            for url, host, path in rows
        ]
        return pa.array(results, _VERDICT_TYPE)

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    classification = classify_batch(url, host, path)
    result_columns = {name: classification[name] for name in _VERDICT_TYPE.names}
    return pages_df.withColumns({"host": host, "path": path, **result_columns})


def _match_longest_rule(
    rules_by_host: Mapping[str, Mapping[str, str]], host: str, path: str
) -> dict[str, str]:
    """Return the longest matching rule and its verdict, or an empty dict if none matches."""
    labels = host.rsplit(".", _MAX_LABELS)
    domains = (".".join(labels[start:]) for start in range(len(labels)))
    matches = (
        {"rule": domain + prefix, "verdict": verdict}
        for domain in domains
        for prefix, verdict in rules_by_host.get(domain, {}).items()
        if path.startswith(prefix)
    )
    return max(matches, key=lambda match: len(match["rule"]), default={})
