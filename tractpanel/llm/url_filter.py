"""Judge pages by url: fixed rules first, then the reputation of the host.

Page outcomes say which pages turned out bad. Where nobody labelled pages, the
words that set bad documents apart from good ones do. A host with few pages is
shrunk towards its registered domain, the domain towards its suffix, and the
suffix towards all pages, each through a beta-binomial prior whose strength is
estimated from the counts themselves. A host is blocked when even the lower
bound of its bad share is well above that of all pages. Its name has no say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import free_name

#: Second-level labels under which domains are registered, as in ``example.co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

#: Words, and runs of signs that no sentence needs.
WORDS = r"\p{L}{2,}|[#$%&*!?|+=~]{2,}"


def host_of(url: str | Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_of(host: str) -> Column:
    """The registered domain: the last two labels, or three below a country's second-level label."""
    labels = F.split(host, r"\.")
    deep = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL)
    return F.when(deep, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as written, or null.

    A rule such as ``example.com/de/`` fits its host and all subdomains if
    the path starts with the rule's. Rules are a short written list.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(
            F.when(
                ((F.col(host) == name) | F.endswith(F.col(host), F.lit("." + name)))
                & F.startswith(F.col(path), F.lit(slash + rest)),
                F.lit(rule),
            )
        )
    return F.coalesce(*fits, F.lit(None).cast("string"))


def prior_strength(groups: DataFrame) -> float:
    """Strength (a + b) of the beta prior behind groups of ``n`` pages with ``bad`` bad ones, by the method of moments.

    Bounded to 0.5 ... 1000; groups that differ no more than chance allows
    give the upper bound.
    """
    r = groups.agg(
        F.count("*").alias("k"),
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("between"),
    ).first()
    if not r["n"] or r["k"] < 2 or not 0 < r["bad"] < r["n"]:
        return 10.0
    p = r["bad"] / r["n"]
    spread = (r["between"] - r["n"] * p * p) / (p * (1 - p)) - (r["k"] - 1)
    reach = r["n"] - r["nn"] / r["n"] - (r["k"] - 1)
    alike = max(spread, 0.0) / reach if reach > 0 else 0.0
    return min(1000.0, max(0.5, 1 / alike - 1)) if alike > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior bad share per host, from labelled outcomes (``host``, boolean ``bad``).

    Returns ``host``, ``n``, ``bad``, ``mean`` and ``deviation`` of the
    posterior, and ``overall``, the bad share of all pages. Outcomes with a null host or label are left out. Counts are
    summed before any shuffle, so one host may hold any share of the rows.
    They are checkpointed, as labels can be costly and are read several times.
    """
    known = outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull())
    hosts = known.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("int")).alias("bad"))
    hosts = hosts.checkpoint().withColumns({"domain": domain_of("host"), "suffix": F.substring_index("host", ".", -1)})
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    whole = suffixes.agg(*sums).first()
    overall = (whole["bad"] + 0.5) / (whole["n"] + 1) if whole["n"] else 0.5

    # A level's prior leaves out the pages of the group that it is for; they would count twice.
    above = suffixes.select("suffix", F.col("n").alias("all_n"), F.col("bad").alias("all_bad"))
    strength = prior_strength(suffixes)
    prior = (F.col("all_bad") - F.col("bad") + strength * overall) / (F.col("all_n") - F.col("n") + strength)
    domains = domains.join(above, "suffix").select("domain", "suffix", F.col("n").alias("all_n"), F.col("bad").alias("all_bad"), prior.alias("prior"))
    strength = prior_strength(domains.select(F.col("all_n").alias("n"), F.col("all_bad").alias("bad")))
    prior = (F.col("all_bad") - F.col("bad") + strength * F.col("prior")) / (F.col("all_n") - F.col("n") + strength)
    strength = prior_strength(hosts)
    mean = (F.col("bad") + strength * prior) / (F.col("n") + strength)
    return (
        hosts.join(domains, ["domain", "suffix"])
        .withColumn("mean", mean)
        .withColumn("deviation", F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + strength + 1)))
        .select("host", "n", "bad", "mean", "deviation", F.lit(overall).alias("overall"))
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], reputation: DataFrame, url: str = "url", odds: float = 2.0, deviations: float = 2.0) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` maps rules to ``allow`` or ``block``. Where no rule fits, a host
    is blocked if its posterior bad share, less ``deviations`` standard
    deviations, has more than ``odds`` times the odds of all pages. All others
    are allowed, also unknown ones. A null url, or one without ``://``, has an
    empty host and path.
    """
    found = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    found = found.withColumn("rule", matching_rule("host", "path", rules))
    flag = free_name(found, "blocked")
    limit = odds * F.col("overall") / (1 - F.col("overall") + odds * F.col("overall"))
    blocked = reputation.where(F.col("mean") - deviations * F.col("deviation") > limit).select("host", F.lit("block").alias(flag))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.col(flag), F.lit("allow"))
    return found.join(blocked, "host", "left").withColumn("verdict", verdict).drop(flag)


def words_in(text: str) -> Column:
    """The distinct words and sign runs of a text, in small letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0)))


def word_weights(labelled: DataFrame, text: str = "text", bad: str = "bad", words: int = 5_000, fewest: int = 5) -> DataFrame:
    """``word`` and ``weight``: how much its presence in a text speaks for a bad one, as a log-likelihood ratio.

    Learned from labelled texts (boolean ``bad``). Only words in ``fewest``
    texts or more count, and of these the ``words`` with the most to say. The
    empty word stands for the share of bad texts.
    """
    texts = labelled.select(text, F.col(bad).cast("int").alias("y")).where(f"{text} is not null and y is not null")
    of = texts.agg(F.coalesce(F.sum("y"), F.lit(0)).alias("bad"), F.count("*").alias("n")).first()
    n_bad, n_good = of["bad"] + 1, of["n"] - of["bad"] + 1
    found = texts.select("y", F.explode(words_in(text)).alias("word")).groupBy("word").agg(F.sum("y").alias("bad"), F.count("*").alias("n"))
    ratio = F.log((F.col("bad") + 0.5) / n_bad) - F.log((F.col("n") - F.col("bad") + 0.5) / n_good)
    strong = found.where(F.col("n") >= fewest).select("word", ratio.alias("weight"), (F.abs(ratio) * F.sqrt("n")).alias("says"))
    chosen = strong.orderBy(F.desc("says"), "word").limit(words).select("word", "weight")
    return chosen.union(labelled.sparkSession.range(1).select(F.lit(""), F.log(F.lit(n_bad / n_good)))).checkpoint()


def bad_by_words(pages: DataFrame, weights: DataFrame, key: str = "page_id", text: str = "html") -> DataFrame:
    """``key`` and ``bad`` for every page with a text: whether its words weigh towards bad.

    ``weights`` comes from :func:`word_weights`, which bounds its size, so it
    goes to the pages. Weights are added up before any shuffle.
    """
    words = pages.where(F.col(text).isNotNull()).select(key, F.explode(F.array_append(words_in(text), F.lit(""))).alias("word"))
    return words.join(F.broadcast(weights), "word").groupBy(key).agg((F.sum("weight") > 0).alias("bad"))
