"""URL filtering by explicit rules, falling back to the host's empirical Bayes reputation.

Few hosts have enough labelled pages to be scored on their own. A suffix's bad-page rate is therefore
shrunk towards the global rate, a registered domain's towards its suffix's, and a host's towards its
domain's, each using a beta-binomial prior whose strength is estimated from the data. A host is blocked
only if the lower bound on its posterior rate exceeds the threshold.

Pages are counted map-side, and every join is a size-aware lookup join, so no host or suffix is a hot key.

Every page gets a verdict, including those with null or duplicate ids. URLs and pages are not truncated.
Extra columns are dropped. Empty input gives empty output. Without labels, only rules block pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.columns import ascii_lower, bind_once, text_or_empty
from candleworks.operators.joins import lookup_join
from candleworks.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Words that mark a page as gambling, pornography or drug spam.
UNWANTED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "porn",
    "xxx",
    "escorts",
    "viagra",
    "pills",
    "warez",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A public suffix is one label, or two for country-code second-level domains such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}|[^.]*)"
_IP_ADDRESS_PATTERN = r"^(?:[0-9.]+|\[.*\])$"
_LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength, as a pseudo-count of labelled pages.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 100.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` per page.

    ``labels`` has a ``url`` and a boolean ``bad`` per labelled page. Rows with a null label or no
    host are skipped, and duplicate rows are all counted. The longest matching rule applies, with
    ties going to the first. If no rule matches, a page is blocked when its host's bad-page rate
    exceeds ``max_bad_rate`` at the given confidence. A host without labels inherits from its domain.
    A URL that is null or lacks ``://`` has an empty host and path, and is scored by the global rate.
    """
    parsed = pages.select("page_id", *extract_host_and_path("url")).withColumn(
        "site", _normalize_host(F.col("host"))
    )
    site_labels = labels.select(
        _normalize_host(extract_host_and_path("url")[0]).alias("site"), "bad"
    ).where("site != ''")
    reputations = _compute_site_reputations(
        site_labels.unionByName(parsed.select("site"), allowMissingColumns=True),
        confidence,
    )

    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    scored = lookup_join(parsed, reputations, ["site"]).withColumn(
        "decided", F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    )
    reputation_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    rule = F.col("decided")[0].alias("rule")
    verdict = F.coalesce(F.col("decided")[1], reputation_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", rule, verdict, "bad_rate", "bad_rate_low"
    )


def extract_host_and_path(url_column: str) -> tuple[Column, Column]:
    """Extract the host after the first ``://``, with A to Z lowercased, and the path up to ``?`` or ``#``."""
    host, path = (
        F.regexp_extract(text_or_empty(url_column), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def label_pages_by_content(
    pages: DataFrame, unwanted_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Label fetched pages heuristically from their ``url`` and ``html``, for crawls without manual labels.

    A page is ``bad`` if its URL or visible text contains an unwanted word, or if that text is over 10%
    symbols or mostly consecutive duplicate words. A page with no visible words, including null HTML,
    gets a null label.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    )
    page_texts = pages.select(
        "url", F.lower(F.regexp_replace("html", markup_pattern, " ")).alias("text")
    )
    symbol_count = F.regexp_count("text", F.lit(r"[!#$%&*|]"))

    def tokenize_words(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(r"\pL++"), 0)

    def is_bad(words: Column) -> Column:
        repeat_count = F.size(
            F.filter(words, lambda word, pos: word == F.get(words, pos - 1))
        )
        is_low_quality = (symbol_count * 10 > F.length("text")) | (
            repeat_count * 2 > F.size(words)
        )
        all_words = F.concat(tokenize_words(F.lower(text_or_empty("url"))), words)
        return F.when(
            F.size(words) > 0,
            is_low_quality
            | F.exists(all_words, lambda word: word.isin(*unwanted_words)),
        )

    return page_texts.select(
        "url", bind_once(tokenize_words(F.col("text")), is_bad).alias("bad")
    )


def _normalize_host(host: Column) -> Column:
    """Strip the credentials, port and trailing dot so that variants of a host share one reputation."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(?::[0-9]*)?\z", "")


def _compute_site_reputations(labels: DataFrame, confidence: float) -> DataFrame:
    """Compute each site's posterior mean bad-page rate and its lower bound, using the normal approximation."""
    site = F.col("site")
    is_ip_address = F.col("site").rlike(_IP_ADDRESS_PATTERN)
    domain = F.nullif(
        F.regexp_extract(site, rf"(?:^|\.)([^.]+\.{_SUFFIX_PATTERN})\z", 1), F.lit("")
    )
    site_counts = materialize(
        labels.groupBy("site")
        .agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
        .withColumn("domain", F.coalesce(F.when(~is_ip_address, domain), site))
        .withColumn(
            "suffix",
            F.when(is_ip_address, "").otherwise(
                F.regexp_extract("domain", r"(?s)\.(.*)", 1)
            ),
        )
    )
    total_pages, total_bad = (
        total or 0 for total in site_counts.agg(F.sum("pages"), F.sum("bad")).first()
    )
    posteriors = None
    for depth in range(len(_LEVELS)):
        group_keys = list(_LEVELS[: depth + 1])
        level_stats = site_counts.groupBy(*group_keys).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        if posteriors is None:
            level_stats = level_stats.withColumns(
                {"alpha": F.lit(total_bad + 1.0), "weight": F.lit(total_pages + 2.0)}
            )
        else:
            level_stats = lookup_join(level_stats, posteriors, group_keys[:-1])
        # Subtract a node's own pages from its parent's posterior to avoid double counting.
        level_stats = level_stats.withColumn(
            "prior", F.expr("(alpha - bad) / (weight - pages)")
        )
        strength = _estimate_prior_strength(level_stats)
        alpha = F.col("prior") * strength + F.col("bad")
        weight = F.col("pages") + strength
        posteriors = level_stats.select(
            *group_keys, alpha.alias("alpha"), weight.alias("weight")
        )

    rate = F.col("alpha") / F.col("weight")
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        rate * (1 - rate) / (F.col("weight") + 1)
    )
    return posteriors.select(
        "site",
        rate.alias("bad_rate"),
        F.greatest(rate - margin, F.lit(0.0)).alias("bad_rate_low"),
    )


def _estimate_prior_strength(level_stats: DataFrame) -> float:
    """Estimate a level's prior strength by the method of moments: more overdispersion gives a weaker prior."""
    excess_variance = F.expr(
        "pow(bad - pages * prior, 2) / pages - prior * (1 - prior)"
    )
    max_excess_variance = F.expr("(pages - 1) * prior * (1 - prior)")
    correlation = (
        level_stats.where("pages > 1")
        .agg(F.try_divide(F.sum(excess_variance), F.sum(max_excess_variance)))
        .first()[0]
    )
    if correlation is None or correlation <= 0:
        return _MAX_STRENGTH
    return min(max(1 / correlation - 1, _MIN_STRENGTH), _MAX_STRENGTH)
