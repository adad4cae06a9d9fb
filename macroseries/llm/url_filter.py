"""URL filtering: explicit rules first, a learned verdict for the rest.

The model is a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .columns import LOWER, UPPER
from .features import char_grams, code_points, counted

SIZES = (2, 3, 4)
# Host and path prefix with the verdict for the host, its subdomains and all paths that start so.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# A small table to learn from: hosts of gambling, adult, advertising, drug and other unsolicited offers, and of
# ordinary sites. Names with hyphens in the first list are made up in the manner of such sites.
UNWANTED = """bet365.com pokerstars.com 888poker.com betfair.com partypoker.com bwin.com unibet.com bovada.lv 1xbet.com
22bet.com betway.com slotomania.com jackpotcity.com spinpalace.com casumo.com leovegas.com betonline.ag sportsbetting.ag
lucky-slots-online.com mega-jackpot-spins.net best-roulette-bonus.com poker-rooms-bonus.net betting-tips-today.info
big-wins-lotto.biz royal-blackjack-club.com online-bingo-bonus.co lotto-winner-claim.com vegas-slots-777.net
pornhub.com xvideos.com xnxx.com xhamster.com redtube.com youporn.com chaturbate.com livejasmin.com stripchat.com
brazzers.com spankbang.com xxx-cams-live.com hot-sex-dating.net nude-webcam-girls.com sexy-singles-tonight.biz
xxx-videos-hd.net porn-tube-max.com escort-girls-city.com erotic-chat-live.info adultery-dating-now.com
doubleclick.net adnxs.com popads.net propellerads.com adsterra.com exoclick.com juicyads.com trafficjunky.net zedo.com
revcontent.com mgid.com adroll.com adform.net adcolony.com admob.com smartadserver.com advertising.com adtech.de
ad-server-media.net click-tracker-pro.com tracking-pixel-cdn.net popunder-traffic.com banner-adserver.net
adclick-redirect.info trk-clicks-media.com ad-tracking-hub.net
viagra-online-rx.com generic-cialis-discount.net canadian-pharmacy-meds.com buy-tramadol-overnight.biz diet-pill-reviews.info
cheapmeds-no-prescription.com weight-loss-miracle-pill.com discount-viagra-shop.net steroids-for-sale.biz xanax-delivery.ru
payday-loans-fast.com quick-cash-advance.net bad-credit-loan-now.biz work-from-home-cash.info make-money-quick.biz
crypto-doubler-invest.com forex-profit-robot.net get-rich-system.info earn-bitcoin-daily.top free4you-gift-cards.top
replica-watches-shop.ru cheapest-replica-handbags.net fake-rolex-outlet.biz designer-outlet-sale.top
cracked-software-download.net warez-full-games.info keygen-serial-crack.ru torrent-movies-hd.top
spammy-backlinks-seo.info link-farms-network.biz buy-backlinks-now.net bulk-email-lists.biz instant-followers-likes.top
prize-winner-survey.top claim-your-iphone.xyz virus-alert-support.xyz""".split()
ORDINARY = """wikipedia.org bbc.co.uk nytimes.com theguardian.com reuters.com apnews.com lemonde.fr spiegel.de elpais.com
zeit.de washingtonpost.com economist.com npr.org cnn.com aljazeera.com nature.com sciencemag.org sciencedirect.com springer.com
arxiv.org jstor.org plos.org ieee.org acm.org mit.edu stanford.edu harvard.edu berkeley.edu ox.ac.uk cam.ac.uk ethz.ch
uni-heidelberg.de tum.de sorbonne-universite.fr uva.nl nasa.gov nih.gov cdc.gov noaa.gov usgs.gov census.gov loc.gov gov.uk
europa.eu un.org who.int worldbank.org imf.org oecd.org unesco.org redcross.org wwf.org greenpeace.org github.com gitlab.com
python.org kernel.org gnu.org debian.org ubuntu.com apache.org postgresql.org rust-lang.org golang.org nodejs.org w3.org
readthedocs.io microsoft.com apple.com ibm.com intel.com oracle.com samsung.com sony.com siemens.com bosch.com toyota.com
volkswagen.de airbus.com boeing.com amazon.com ebay.com etsy.com ikea.com walmart.com target.com costco.com bestbuy.com
booking.com tripadvisor.com airbnb.com lonelyplanet.com lufthansa.com deutsche-bahn.com sncf.com allrecipes.com bonappetit.com
seriouseats.com chefkoch.de marmiton.org imdb.com rottentomatoes.com spotify.com bandcamp.com last.fm goodreads.com
gutenberg.org archive.org openlibrary.org khanacademy.org coursera.org edx.org duolingo.com quora.com reddit.com medium.com
wordpress.com blogspot.com tumblr.com flickr.com vimeo.com youtube.com weather.com wetter.de meteofrance.com espn.com fifa.com
uefa.com olympics.com cricinfo.com mayoclinic.org webmd.com nhs.uk healthline.com metmuseum.org louvre.fr moma.org tate.org.uk
gardenersworld.com townofamherst.org northbay-library.org river-valley-school.edu st-marys-hospital.org old-mill-bakery.com
blue-mountain-hiking.org""".split()
PATHS = ("/", "/en/2041", "/news/2023/05/article.html", "/index.php", "/de/77.html", "/about", "/p/15500/")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z) and path; both empty for null or a URL without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + prefix))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table (``host``, ``path``, ``verdict``) behind the default model."""
    rows = [(sub + name, PATHS[(k + j) % len(PATHS)], verdict)
            for names, verdict in ((UNWANTED, "block"), (ORDINARY, "allow")) for k, name in enumerate(names)
            for j, sub in enumerate(("", "www.", "m.", "blog."))]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


@dataclass(frozen=True)
class UrlModel:
    """``least`` is the score from which on a URL is blocked, in log-odds."""

    weights: np.ndarray
    bias: float
    bits: int
    least: float

    def score(self, features: tuple[np.ndarray, np.ndarray]) -> float:
        ids, values = features
        return float(values @ self.weights[ids]) + self.bias

    def blocks(self, host: str, path: str) -> bool:
        return bool(host) and self.score(url_features(host, path, self.bits)) > self.least


def url_features(host: str, path: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams; the ends of host and path are marked, and the two never share a feature."""
    ids, shares = counted(x for salt, part in enumerate((host, path))
                          for x in char_grams(code_points(f"^{part}$"), SIZES, bits, salt))
    return ids, shares / np.linalg.norm(shares)


def fit_url_model(labelled: DataFrame, bits: int = 16, passes: int = 10, rate: float = 0.1, seed: int = 9,
                  wrongly_blocked: float = 0.02, folds: int = 5) -> UrlModel:
    """Fit on a small table (``host``, ``path``, ``verdict``), which is read whole by the driver. Without
    rows nothing is blocked.

    The score needed to block a URL is what ``wrongly_blocked`` of the ordinary URLs exceed when models judge them that
    have not seen their site.
    """
    rows = sorted((r["host"], r["path"], r["verdict"]) for r in labelled.select("host", "path", "verdict").collect())
    data = [(*url_features(host, path, bits), float(verdict == "block")) for host, path, verdict in rows]
    # A site's subdomains stay in one fold.
    fold = [zlib.crc32(".".join(host.split(".")[-2:]).encode()) % folds for host, _, _ in rows]

    def fit(chosen: list[int]) -> UrlModel:
        weights, squares, bias = np.zeros(1 << bits), np.full(1 << bits, 1e-8), 0.0
        rng = np.random.default_rng(seed)
        for _ in range(passes):
            for k in rng.permutation(chosen):
                ids, values, label = data[k]
                error = 1 / (1 + np.exp(-(values @ weights[ids] + bias))) - label
                step = error * values + 0.01 * weights[ids]
                squares[ids] += step * step
                weights[ids] -= rate * step / np.sqrt(squares[ids])
                bias -= 0.05 * rate * error
        return UrlModel(weights, bias, bits, 0.0)

    unseen = []
    for out in range(folds):
        model = fit([k for k in range(len(data)) if fold[k] != out])
        unseen += [model.score(data[k][:2]) for k in range(len(data)) if fold[k] == out and not data[k][2]]
    if not data:
        return UrlModel(np.zeros(1 << bits), 0.0, bits, np.inf)
    return replace(fit(list(range(len(data)))), least=max(0.0, float(np.quantile(unseen, 1 - wrongly_blocked))) if unseen else 0.0)


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
                 labelled: DataFrame | None = None) -> DataFrame:
    """``host``, ``path``, matching ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides; the model judges the others. It learns from ``labelled`` (``host``,
    ``path``, ``verdict``), by default ``labelled_urls``. Null URLs and URLs without ``://`` have an empty
    host and path and are allowed. A repeated row is judged each time; an empty table gives no row."""
    host, path = host_and_path(F.col("url"))
    rows = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("found", matched_rule(F.col("host"), F.col("path"), rules)))
    model = fit_url_model(labelled_urls(pages.sparkSession) if labelled is None else labelled)

    @F.pandas_udf("string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series(["block" if model.blocks(h, p) else "allow" for h, p in zip(hosts, paths)],
                            dtype="object")

    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.when(F.col("found").isNotNull(), F.col("found.verdict"))
                       .otherwise(judge("host", "path")).alias("verdict"))


def url_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page."""
    return url_verdicts(read_table(spark, tables_dir, "pages"))
