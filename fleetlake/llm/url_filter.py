"""URL filter: explicit rules first, a word model for the rest.

Rules name a host and a path prefix. URLs that no rule fits are judged by
their words: names such as ``cheappills`` are split into the most probable
words (Viterbi search over a unigram model), and a multinomial naive Bayes
model trained on ``LABELLED_URLS`` weighs the words of host and path.

The unigram model comes from a public vocabulary file whose entries ending in
``</w>`` are whole words in order of frequency, so that Zipf's law gives their
probabilities. The file is read once and travels with the tasks.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str]  # "allow" or "block", and host with path prefix such as "example.org/private/"

# Invented example URLs (without scheme), as an editor would label them.
LABELLED_URLS = {
    "block": """
        best-casino.test/slots/free-spins onlinecasino.test/win/jackpot casinobonus.test/play poker-stars.test/bets
        sportsbets.test/odds/free free-betting.test/win lottery-win.test/prize bigwins.test/casino/bonus
        cheap-viagra.test/pills buy-pills.test/cheap/pharmacy discountpharmacy.test/meds dietpills.test/weight-loss
        adserver.test/track/click ads-network.test/banner trackingpixel.test/ads clicktracker.test/track popads.test/ad
        spam-links.test/farm linkfarm.test/seo spammers.test/spam contentfarm.test/clickbait seospam.test/backlinks
        adult-porn.test/xxx adultchat.test/adult freeporn.test/sex xxxvideos.test/nude escorts.test/adult sexcams.test/live
        payday-loans.test/fast/cash quickcash.test/loans fake-rolex.test/replica replicawatches.test/cheap
        free-download-crack.test/keygen torrentwarez.test/crack hackedaccounts.test/cheats malware.test/virus phishing.test/login
    """,
    "allow": """
        daily-news.test/world/politics localnews.test/weather citytimes.test/sports/football science-journal.test/articles
        universitylibrary.test/research/papers opendata.test/docs/guide python-docs.test/reference/tutorial
        cookingblog.test/recipes/bread travel-notes.test/europe/trains gardenclub.test/plants/roses
        history-museum.test/collection/art publicschool.test/teachers/lessons health-service.test/advice/children
        musicschool.test/piano/lessons bookreview.test/fiction/novels filmfestival.test/programme
        citycouncil.test/services/parking bird-watching.test/species physics-forum.test/questions/energy
        software-project.test/blog/release mathworld.test/geometry/circle photo-diary.test/mountains/winter
        family-law.test/guide/contracts economics.test/reports/trade mobile-phones.test/reviews/battery
        gardening.test/archive/spring village.test/history/church weather.test/forecast/rain
        encyclopedia.test/wiki/river dictionary.test/words/origin farmersmarket.test/vegetables englishlessons.test/grammar
    """,
}


def load_word_costs(vocabulary_path: str | None = None) -> dict[str, float]:
    """Negative log probability of each whole word in the vocabulary file.

    ``vocabulary_path`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    ranked = sorted((i, w[:-4]) for w, i in ids.items() if re.fullmatch(r"[a-z]+</w>", w))
    words = [w for _, w in ranked if len(w) > 1 or w in "ai"]
    total = math.log(sum(1 / (rank + 10) for rank in range(len(words))))
    return {w: math.log(rank + 10) + total for rank, w in enumerate(words)}


def split_words(name: str, costs: dict[str, float], longest: int = 24) -> list[str]:
    """The most probable split of a run of letters into words; unknown parts stay whole."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + costs.get(name[start:end], 12.0 + 3.0 * (end - start)), start)
                        for start in range(max(0, end - longest), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


class UrlWordModel:
    """Multinomial naive Bayes over the words of host and path."""

    def __init__(self, costs: dict[str, float], labelled: dict[str, str] | None = None):
        self.costs = costs
        self.words_of_name = lru_cache(1 << 14)(lambda name: split_words(name, costs))
        examples = {label: text.split() for label, text in (labelled or LABELLED_URLS).items()}
        counts = {label: Counter(w for url in urls for w in self.words(*url.partition("/")[::2]))
                  for label, urls in examples.items()}
        known = set(counts["block"]) | set(counts["allow"])
        totals = {label: sum(c.values()) + len(known) for label, c in counts.items()}
        self.prior = math.log(len(examples["block"]) / len(examples["allow"]))
        self.weights = {w: math.log((counts["block"][w] + 1) / totals["block"])
                        - math.log((counts["allow"][w] + 1) / totals["allow"]) for w in known}

    def words(self, host: str, path: str) -> list[str]:
        """Words of the host without its top-level domain, then of the path."""
        names = re.findall(r"[a-z]+", host.rpartition(".")[0] or host) + re.findall(r"[a-z]+", path.lower())
        return [w for name in names for w in self.words_of_name(name)]

    def blocks(self, host: str, path: str) -> bool:
        """True if the words make blocking twice as likely as allowing; words never seen in training say nothing."""
        return self.prior + sum(self.weights.get(w, 0.0) for w in self.words(host, path)) > math.log(2)


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule for the host or a parent domain whose path begins the URL's path."""
    found, at = [], 0
    while host:
        name = host[at:]
        found += [(len(name) + len(prefix), len(name), name + prefix, verdict)
                  for prefix, verdict in rules.get(name, ()) if path.startswith(prefix)]
        at = host.find(".", at) + 1
        if not at:
            break
    return max(found)[2:] if found else None


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], vocabulary_path: str | None = None,
               labelled: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rule`` is the longest rule that fits (the longer host on equal length),
    else null; ``verdict`` is ``allow`` or ``block``, the rule's or else the
    word model's. A URL that is null or has no ``://`` has an empty host and
    path and is allowed. Repeated rows keep their own row. ``labelled`` replaces
    ``LABELLED_URLS``, on which the word model is trained.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, text in rules:
        host, slash, path = text.partition("/")
        by_host.setdefault(host, []).append((slash + path, verdict))
    model_inputs = load_word_costs(vocabulary_path)
    models: list[UrlWordModel] = []

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if not models:
            models.append(UrlWordModel(model_inputs, labelled))
        rows = []
        for host, path in zip(hosts, paths):
            rule = fitting_rule(host, path, by_host)
            rows.append(rule or (None, "block" if models[0].blocks(host, path) else "allow"))
        return pd.DataFrame(rows, columns=["rule", "verdict"], dtype=object)

    return (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("judged", judge("host", "path"))
            .select("page_id", "host", "path", "judged.rule", "judged.verdict"))
