"""URL filters: explicit rules first, then a learned verdict on the address itself.

The model is a logistic regression on hashed character n-grams of host and path,
fitted on the driver from a small labelled table of addresses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import BYTE_VALUES, SpanHashes, utf8
from ledgerlens.llm.logistic import fit_logistic, sigmoid

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Hash slots of the model, and the n-gram lengths that fill them.
SLOTS, GRAMS = 1 << 14, (3, 4, 5)

#: Invented addresses to block: gambling, pills, adult pages, trackers, link farms.
UNWANTED = """
casino-royal.test/play  online-casino.test/bonus  luckycasino.test/slots/1  www.casino-spins.test/en/4
best-bets.test/odds  free-bet.test/today  sportsbets.test/live/2  betting-tips.test/en/11.html  bets-now.test/
cheap-meds.test/order  pills-online.test/buy  discount-pills.test/de/8  cheap-viagra.test/en/3  buy-pills.test/fr/1
adult-chat.test/room  xxx-videos.test/watch/9  adult-cams.test/en/5  hot-porn.test/free  sex-dating.test/join
ads-server.test/click  track-ads.test/pixel  adclick-track.test/en/7  click-tracker.test/r?id  popup-ads.test/x
spam-links.test/farm  spam-pages.test/en/9  www.farm-spam.test/de/5  adult-zone.test/en/2  link-farm.test/page/3  seo-spam.test/en/2  spamhost.test/a  article-farm.test/de/4
free-money.test/win  win-prizes.test/claim  easy-loans.test/apply  payday-loan.test/en/6  crypto-win.test/double
warez-crack.test/dl  free-keygen.test/get  torrent-movies.test/hd  replica-watches.test/sale  poker-win.test/table
"""

#: Invented addresses to allow.
WANTED = """
library.test/catalogue/12  www.city-museum.test/en/visit  news.harbour.test/2021/05/flood  blog.gardener.test/roses
university.test/physics/lecture-4.html  m.weather.test/de/week  docs.compiler.test/en/manual/7  recipes.test/bread
www.river-times.test/fr/culture/81  school.test/maths/algebra  hospital.test/en/departments  parliament.test/debates
forum.woodwork.test/topic/993  m.railway.test/es/timetable  encyclopedia.test/en/Glacier  theatre.test/season
www.orchard.test/en/4410.html  bookshop.test/poetry  blog.thinking.test/en/on-letters  history.test/de/1848
archive.test/maps/3  www.thornton.test/en/2290  m.themes.test/fr/771  thatcher.test/en/5121  astronomy.test/moons
nation.test/en/318  www.other.test/de/6004  journal.test/article/10  translation.test/es/1203  station.test/en/88
cinema.test/reviews  www.hendon.test/en/7  birds.test/atlas/finch  theory.test/notes/fields  chess-club.test/games
open-data.test/en/tables  www.sea-life.test/fr/12  old-town.test/de/walks  science-fair.test/en/2  tea-house.test/menu
"""


def labelled_addresses() -> list[tuple[str, str, int]]:
    """(host, path, label) of the addresses above; 1 is unwanted."""
    return [(host, "/" + path, label) for label, table in ((1, UNWANTED), (0, WANTED))
            for host, _, path in (address.partition("/") for address in table.split())]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (host, path) that fits, as host and path joined; else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.lit(h + p))
            for h, p in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every n-gram.  Host and path have slots of their own; the host
    loses its last label, which says where a site is registered, not what it is."""
    hosts = pc.replace_substring_regex(hosts.fill_null(""), r"\.[^.]*$", "")
    rows, slots = [], []
    for salt, column in ((0, hosts), (1, paths.fill_null(""))):
        data, offsets = utf8(pc.binary_join_element_wise("^", column.cast(pa.string()), "$", ""))
        hashes = SpanHashes(BYTE_VALUES[data])
        row = np.repeat(np.arange(len(column)), np.diff(offsets))
        for n in GRAMS:
            h = hashes.windows(n)
            inside = row[: len(h)] == row[n - 1 : n - 1 + len(h)]
            rows.append(row[: len(h)][inside])
            slots.append(((h[inside] >> np.uint64(20)) % np.uint64(SLOTS // 2)).astype(np.int64) + salt * (SLOTS // 2))
    return np.concatenate(rows), np.concatenate(slots)


def fit_addresses(addresses: list[tuple[str, str, int]], ridge: float = 1.0) -> np.ndarray:
    """Weights of the hashed n-grams, intercept last."""
    hosts, paths, labels = zip(*addresses, strict=True)
    x = np.zeros((len(labels), SLOTS))
    x[features(pa.array(hosts, pa.string()), pa.array(paths, pa.string()))] = 1.0
    return fit_logistic(x, np.array(labels), ridge)


def unwanted_score(host: Column, path: Column, weights: np.ndarray) -> Column:
    """A column: how likely an address is unwanted, 0 to 1."""

    @F.arrow_udf("double")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in columns:
            row, slot = features(hosts, paths)
            row, slot = np.divmod(np.unique(row * SLOTS + slot), SLOTS)
            yield pa.array(sigmoid(np.bincount(row, weights[slot], len(hosts)) + weights[-1]))

    return score(host, path)


def url_verdict(url: Column, rules: list[tuple[str, str, str]], weights: np.ndarray, threshold: float = 0.5) -> dict[str, Column]:
    """Columns ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` are (allow or block, host, path).  The longest fitting rule decides,
    else the model; an address without a host has no n-grams to blame and is allowed.
    """
    host, path = host_of(url), path_of(url)
    rule = matching_rule(host, path, [(h, p) for _, h, p in rules])
    ruled = F.coalesce(*[F.when(rule == h + p, F.lit(verdict)) for verdict, h, p in rules], F.lit(None).cast("string"))
    learned = F.when((host != "") & (unwanted_score(host, path, weights) >= threshold), "block").otherwise("allow")
    return {"host": host, "path": path, "rule": rule, "verdict": F.coalesce(ruled, learned)}
