"""Allow and block lists of wildcard rules, matched by one bit-parallel automaton.

All rules are packed side by side into machine words, a bit for each place in a rule. One
step takes the next byte of every address and moves all rules on at once: shift, mask with
the places that this byte fits, and keep the places where a wildcard waits. The cost
depends on the length of the addresses and the words that the rules fill, not on how many
rules match.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

_SLASH = ord("/")


class Rule(NamedTuple):
    """``pattern`` is a host and the start of a path, such as ``example.org/es/``.

    It fits the host and its subdomains. ``*`` stands for any run of characters (up to the
    first slash while in the host) and ``?`` for any one byte.
    """

    pattern: str
    verdict: str


LANGUAGE_RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)


class Automaton:
    """Masks of all rules, for addresses in the form ``.host/path``."""

    def __init__(self, patterns: Sequence[str]):
        fits: list[np.ndarray] = []  # by place: the bytes that lead to it
        stays: list[np.ndarray] = []  # by place: the bytes that it outlasts
        self.starts, self.ends = [], []
        in_host = np.ones(256, bool)
        in_host[_SLASH] = False
        for pattern in patterns:
            self.starts.append(len(fits))
            fits.append(np.zeros(256, bool))
            stays.append(in_host)  # any subdomain may come first
            slash = False
            for byte in b"." + pattern.encode():
                if byte == ord("*"):
                    stays[-1] = np.ones(256, bool) if slash else in_host
                    continue
                fit = np.zeros(256, bool)
                fit[slice(None) if byte == ord("?") else byte] = True
                if byte == ord("?") and not slash:
                    fit[_SLASH] = False
                slash |= byte == _SLASH
                fits.append(fit)
                stays.append(np.zeros(256, bool))
            stays[-1] = np.ones(256, bool)  # any rest of the path may follow
            self.ends.append(len(fits) - 1)
        self.words = len(fits) // 64 + 1
        self.fits, self.stays = self._pack(fits), self._pack(stays)
        self.begin = self._pack([np.full(1, k in set(self.starts)) for k in range(len(fits))])[0]

    def _pack(self, places: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(places[0]) if places else 256, self.words), np.uint64)
        for k, place in enumerate(places):
            out[:, k // 64] |= place.astype(np.uint64) << np.uint64(k % 64)
        return out

    def matches(self, addresses: Sequence[str]) -> np.ndarray:
        """Which rule (column) fits which address (row)."""
        texts = [a.encode("utf-8", "surrogatepass") for a in addresses]
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        raw = np.frombuffer(b"".join(texts), np.uint8)
        at = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.begin, (len(texts), 1))
        ascending = lengths[order][::-1]
        for step in range(int(lengths.max(initial=0))):
            live = len(texts) - int(np.searchsorted(ascending, step, side="right"))
            byte, now = raw[at[:live] + step], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.fits[byte] | now & self.stays[byte]
        out = np.zeros((len(texts), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            out[order, k] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) == 1
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = LANGUAGE_RULES, id_col: str = "page_id",
               url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge every address by the longest rule that fits it.

    Returns a row per row of ``pages``: the id, ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict`` (``otherwise`` if none fits). Of rules of one length the first
    wins. The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path runs on to ``?``, ``#`` or the end. A null address
    or one without ``://`` has an empty host and path and fits no rule. No rows give no
    rows; other columns are left out.
    """
    automaton = Automaton([r.pattern for r in rules])
    by_length = sorted(range(len(rules)), key=lambda k: (len(rules[k].pattern), -k))

    @F.pandas_udf("int")
    def longest(addresses: pd.Series) -> pd.Series:
        fits, best = automaton.matches(addresses.tolist()), np.zeros(len(addresses), np.int32)
        for k in by_length:
            best[fits[:, k]] = k + 1
        return pd.Series(best)

    url = F.coalesce(F.col(url_col), F.lit(""))
    part = lambda k: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    table = F.array(*(F.struct(F.lit(r.pattern).alias("rule"), F.lit(r.verdict).alias("verdict"))
                      for r in (Rule(None, otherwise), *rules)))
    return (pages.select(F.col(id_col), F.translate(part(1), capitals, capitals.lower()).alias("host"),
                         part(2).alias("path"))
            .withColumn("fit", longest(F.concat(F.lit("."), "host", "path")))
            .withColumn("fit", F.element_at(table, F.col("fit") + 1))
            .select(id_col, "host", "path", "fit.rule", "fit.verdict"))


def judged_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
