"""Judging URLs by listed hosts and by the words they contain.

An Aho-Corasick automaton finds all terms of a weighted vocabulary in one
pass over a URL. A hit counts only where the term stands alone between
characters that are neither letters nor digits, so ``essex`` holds no hit.
Query parameters that only say where a visitor came from are not looked at.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: One of these is enough to reject a URL.
STRICT_TERMS = (
    # pornography and paid company
    "bdsm", "blowjob", "camgirl", "camgirls", "camsex", "escort", "escorts", "hardcoresex", "hentai", "milf", "porn", "porno",
    "pornos", "pornstar", "pornstars", "sexcam", "sexcams", "sexshop", "xxx",
    # gambling
    "casino", "casinos", "onlinecasino", "sportsbetting",
    # medicines sold without prescription
    "cialis", "levitra", "tramadol", "viagra", "xanax",
    # malware, fraud and stolen goods
    "keygen", "keygens", "malware", "phishing", "spam", "warez",
)

#: Words that also occur in harmless URLs, by how much they say; together they reject one from ``SOFT_LIMIT`` on.
SOFT_TERMS = {
    "adult": 3, "betting": 3, "dating": 3, "erotic": 3, "gambling": 3, "jackpot": 3, "naked": 3, "nude": 3, "nudes": 3,
    "payday": 3, "pills": 3, "poker": 3, "sex": 3, "sexy": 3, "slots": 3, "torrent": 3, "torrents": 3,
    "bet": 2, "bets": 2, "bonus": 2, "cheap": 2, "crack": 2, "cracked": 2, "free": 2, "girls": 2, "hot": 2, "loan": 2,
    "loans": 2, "pharmacy": 2, "popup": 2, "promo": 2, "replica": 2, "serial": 2, "singles": 2, "win": 2, "winner": 2,
    "ad": 1, "ads": 1, "banner": 1, "click": 1, "coupon": 1, "coupons": 1, "deal": 1, "deals": 1, "discount": 1, "download": 1,
    "offer": 1, "offers": 1, "online": 1, "track": 1, "tracker": 1,
}

SOFT_LIMIT = 4

#: Query parameters that name the source of a visit, not the page.
_TRACKING = re.compile(r"(?<=[?&;])(?:utm_\w+|ref|referrer|source|src|campaign|gclid|fbclid|msclkid|mc_[ce]id)=[^&;#]*")

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


class RuleTable:
    """Rules by host and path, so that a URL only meets those of its own host and the domains above it."""

    def __init__(self, rules: Sequence[UrlRule]):
        self._hosts: dict[str, dict[str, UrlRule]] = {}
        self._order = {(r.host, r.path): -k for k, r in reversed(list(enumerate(rules)))}
        for rule in rules:
            self._hosts.setdefault(rule.host, {}).setdefault(rule.path, rule)
        self._lengths = {host: sorted({len(p) for p in paths}, reverse=True) for host, paths in self._hosts.items()}

    def find(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits, by host and path together; of equally long ones the first given."""
        fitting, at = [], 0
        while True:
            domain = host[at:]
            paths = self._hosts.get(domain, {})
            longest = next((paths[path[:n]] for n in self._lengths.get(domain, ()) if path[:n] in paths), None)
            if longest:
                fitting.append(longest)
            at = host.find(".", at) + 1
            if not at:
                return max(fitting, key=lambda r: (len(r.host + r.path), self._order[r.host, r.path]), default=None)


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path, of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:]
    stop = min((i for i in map(path.find, "?#") if i >= 0), default=len(path))
    return rest[:end].translate(_LOWER), path[:stop]


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Mapping[str, int] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Add host, path, rule, verdict, strict_hits and soft_hits to every page.

    The longest fitting rule decides and is named in ``rule``; of rules of one
    length the first given wins. Without one, a URL is blocked if it holds a
    strict term, or several different soft terms whose weights come to
    ``soft_limit`` or more. The hit columns list
    the different terms found, in order. A null URL has an empty host and
    path, no hits, and is allowed. Input columns of the added names are
    replaced; repeated rows each get their own verdict.
    """
    added = T.StructType()
    for name in ("host", "path", "rule", "verdict"):
        added.add(name, "string")
    for name in ("strict_hits", "soft_hits"):
        added.add(name, T.ArrayType(T.StringType()))
    rows = pages.drop(*added.names)
    table = RuleTable(rules)
    terms = {t: "soft" for t in soft} | {t: "strict" for t in strict}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term, kind in terms.items():
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        for batch in batches:
            out: dict[str, list] = {name: [] for name in added.names}
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule = table.find(host, path)
                hits = find_terms(automaton, _TRACKING.sub("", (url or "").translate(_LOWER))) if terms else {}
                found = [[t for t, kind in hits.items() if kind == k] for k in ("strict", "soft")]
                rejected = bool(found[0]) or len(found[1]) > 1 and sum(soft[t] for t in found[1]) >= soft_limit
                out["host"].append(host)
                out["path"].append(path)
                out["rule"].append(rule and rule.host + rule.path)
                out["verdict"].append(rule.verdict if rule else "block" if rejected else "allow")
                out["strict_hits"].append(found[0])
                out["soft_hits"].append(found[1])
            new = [pa.array(out[f.name], pa.string() if f.dataType == T.StringType() else pa.list_(pa.string())) for f in added]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added.names])

    return rows.mapInArrow(run, T.StructType([*rows.schema, *added]))


def find_terms(automaton: ahocorasick.Automaton, text: str) -> dict[str, str]:
    """The different terms that stand between boundaries in ``text``, with their kind."""
    return {
        term: kind
        for end, (term, kind) in automaton.iter(text)
        if not text[end + 1 : end + 2].isalnum()
        and (end < len(term) or not text[end - len(term)].isalnum())
    }
