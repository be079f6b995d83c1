"""URL filtering with built-in Spark functions: explicit rules first, then the host's empirical-Bayes reputation.

Each host, registered domain and public suffix has an unknown rate of bad pages, drawn from a beta
distribution centred on its parent level's rate. The estimate for a host with few labelled pages
therefore depends mostly on its domain, and for a host with many, mostly on its own pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files
from statistics import NormalDist
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.llm.frames import nest_row, nested_literal, unnest_row
from skyloom.parameters import validate_fraction
from skyloom.sources.scratch import materialize, scratch_scope

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.9
# Bounds on the prior strength, as a pseudo-count of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0
# An unmodified copy of the Public Suffix List (publicsuffix.org). Any top-level domain also counts as a suffix.
SUFFIX_LIST = "public_suffix_list.dat"
# Words typical of gambling, adult, pharmacy and link spam.
SPAM_TERMS = (
    "adult",
    "bets",
    "casino",
    "escort",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
RULE_ARRAY_TYPE = "array<struct<verdict: string, host: string, path: string>>"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters; empty if absent."""
    return F.coalesce(
        F.translate(
            F.regexp_extract(url, "://([^/?#]*)", 1), UPPER_CASE, UPPER_CASE.lower()
        ),
        F.lit(""),
    )


def extract_path(url: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def spam_label(terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Weakly label a page as bad if its ``url`` contains a term or its ``html`` two distinct terms; null for null html."""
    pattern = F.lit(
        rf"(?<![a-z])(?:{'|'.join(rf'\Q{term}\E' for term in terms)})(?![a-z])"
    )
    html = F.lower("html")
    # Prefilter by substring so most pages skip the regex.
    is_candidate = (
        sum((html.contains(term).cast("int") for term in terms), F.lit(0)) > 1
    )
    body_matches = is_candidate & (
        F.size(F.array_distinct(F.regexp_extract_all(html, pattern, 0))) > 1
    )
    return F.when(F.isnotnull("html"), F.rlike(F.lower("url"), pattern) | body_matches)


def load_public_suffixes() -> list[str]:
    """Return all rules of the bundled Public Suffix List, including wildcards (``*.``) and exceptions (``!``)."""
    lines = (
        files("skyloom.llm")
        .joinpath(SUFFIX_LIST)
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [
        line.split()[0] for line in lines if line.strip() and not line.startswith("//")
    ]


def _suffix_lengths(public_suffixes: Sequence[str]) -> dict[str, int]:
    """Map each rule's suffix, in Unicode and Punycode, to the number of labels in a matching host's public suffix."""
    lengths = {}
    for rule in public_suffixes:
        labels = rule.removeprefix("!").removeprefix("*.").split(".")
        encoded = [
            label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
            for label in labels
        ]
        for rule_suffix in map(".".join, (labels, encoded)):
            lengths[rule_suffix] = max(
                lengths.get(rule_suffix, 1), rule.count(".") + 1 - rule.startswith("!")
            )
    return lengths


def _with_domain_and_suffix(
    hosts: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``domain`` and ``suffix``, ignoring userinfo, port and trailing dot; an IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")
    lengths = _suffix_lengths(public_suffixes)
    num_labels = F.col("labels")
    hosts = hosts.withColumn("labels", F.lit(1))
    # Longer suffixes are joined later and override shorter ones. The suffix list bounds the size of each broadcast.
    for num_dots in sorted({rule_suffix.count(".") for rule_suffix in lengths}):
        rule_rows = [
            {"ending": rule_suffix, "listed": lengths[rule_suffix]}
            for rule_suffix in lengths
            if rule_suffix.count(".") == num_dots
        ]
        rules = F.broadcast(
            hosts.sparkSession.createDataFrame(pa.Table.from_pylist(rule_rows))
        )
        hosts = hosts.join(
            rules,
            F.substring_index(hostname, ".", -num_dots - 1) == F.col("ending"),
            "left",
        )
        hosts = hosts.withColumn("labels", F.coalesce("listed", num_labels)).drop(
            "ending", "listed"
        )
    is_ip_address = hostname.rlike(r"^(\[.*|[\d.]*)\z")

    def extract_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    domain = F.when(is_ip_address, hostname).otherwise(
        extract_last_labels(num_labels + 1)
    )
    suffix = F.when(is_ip_address, "").otherwise(extract_last_labels(num_labels))
    return hosts.withColumns({"domain": domain, "suffix": suffix}).drop("labels")


def _prior_strength(level_counts: DataFrame) -> float:
    """Estimate the beta prior's alpha + beta by the method of moments, from the dispersion of rates around ``prior``."""
    variance = "prior * (1 - prior)"
    excess_variance, max_excess_variance = level_counts.selectExpr(
        f"sum((pow(bad - labelled * prior, 2) - labelled * {variance}) / pow(greatest(labelled, 1), 2))",
        f"sum(labelled * (labelled - 1.0d) * {variance} / pow(greatest(labelled, 1), 2))",
    ).first()
    if not max_excess_variance:
        return WEAKEST_PRIOR
    return (
        STRONGEST_PRIOR
        if excess_variance <= 0
        else min(
            STRONGEST_PRIOR,
            max(WEAKEST_PRIOR, max_excess_variance / excess_variance - 1),
        )
    )


def _lower_quantile(alpha: Column, beta: Column, confidence: float) -> Column:
    """Estimate the ``1 - confidence`` quantile of a beta distribution with Paulson's cube-root approximation."""
    z = NormalDist().inv_cdf(confidence)
    alpha_term = 1 / (9 * alpha)
    beta_term = 1 / (9 * beta)
    discriminant = (
        (1 - alpha_term) ** 2 * beta_term
        + (1 - beta_term) ** 2 * alpha_term
        - z * z * alpha_term * beta_term
    )
    sqrt_discriminant = F.sqrt(F.greatest(discriminant, F.lit(0.0)))
    root = F.greatest(
        ((1 - alpha_term) ** 2 - z * z * alpha_term)
        / ((1 - alpha_term) * (1 - beta_term) + z * sqrt_discriminant),
        F.lit(0.0),
    )
    return alpha * root**3 / (alpha * root**3 + beta)


def host_reputation(
    pages: DataFrame,
    confidence: float = CONFIDENCE,
    public_suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Return each ``host``'s posterior ``bad_rate`` and its lower bound ``bad_rate_bound`` at the given ``confidence``.

    ``pages`` has a ``url`` and a boolean label ``bad``. Pages with a null label add no evidence, but
    their hosts are still returned, with estimates based on their domains. Suffix rates are shrunk towards
    the global rate, domain rates towards their suffix's, and host rates towards their domain's.
    Pass ``public_suffixes`` to use a newer or custom list instead of :func:`load_public_suffixes`.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError(f"confidence must be from 0.5 to below 1, got {confidence!r}")
    sum_exprs = F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")
    page_labels = pages.select(extract_host("url").alias("host"), "bad").withColumn(
        "bad", F.expr("if(host = '', NULL, bad)")
    )
    counts = page_labels.groupBy("host").agg(
        F.count_if("bad").alias("bad"), F.count("bad").alias("labelled")
    )
    with scratch_scope() as keep:
        hosts = materialize(
            _with_domain_and_suffix(
                counts,
                load_public_suffixes() if public_suffixes is None else public_suffixes,
            )
        )
        num_bad, num_labelled = (value or 0 for value in hosts.agg(*sum_exprs).first())
        level_counts = (
            hosts.groupBy("suffix")
            .agg(*sum_exprs)
            .withColumn("prior", F.lit((num_bad + 0.5) / (num_labelled + 1)))
        )
        for level in ("suffix", "domain", "host"):
            strength = _prior_strength(level_counts)
            rate = (F.col("bad") + strength * F.col("prior")) / (
                F.col("labelled") + strength
            )
            if level != "host":
                # Materialize both sides so adaptive query execution can split a skewed domain with many hosts.
                parents = materialize(level_counts.select(level, rate.alias("prior")))
                children = (
                    hosts
                    if level == "domain"
                    else materialize(hosts.groupBy("suffix", "domain").agg(*sum_exprs))
                )
                level_counts = children.join(parents, level)

        # Adding 0.5 to both parameters, as in Jeffreys' prior, keeps the quantile defined at rates near 0 and 1.
        alpha, beta = (
            proportion * (F.col("labelled") + strength) + 0.5
            for proportion in (rate, 1 - rate)
        )
        lower_bound = F.least(_lower_quantile(alpha, beta, confidence), rate)
        return keep(
            level_counts.select(
                "host", rate.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
            )
        )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be 'allow' or 'block'")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rule_array = nested_literal(
        [rule._asdict() for rule in sorted_rules], RULE_ARRAY_TYPE
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.endswith(
            F.concat(F.lit("."), F.col("url_host")), F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.startswith(F.col("url_path"), rule["path"])

    return F.get(F.filter(rule_array, matches_url), 0)


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule``, host reputation and ``verdict``.

    If no rule matches, a page is blocked when its host's ``bad_rate_bound`` exceeds ``max_bad_rate`` and allowed
    otherwise, including when the host is missing from ``reputation``. Block rules take precedence on equal length.
    A null url, or one without ``://``, has an empty host and path and is allowed. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with an output name are overwritten.
    """
    validate_fraction(max_bad_rate, "max_bad_rate")
    with_rule = nest_row(
        pages, url_host=extract_host("url"), url_path=extract_path("url")
    ).withColumn("longest", _longest_matching_rule(rules))
    with_reputation = with_rule.withColumnsRenamed(
        {"url_host": "host", "url_path": "path"}
    ).join(reputation, "host", "left")
    reputation_verdict = F.when(
        (F.col("bad_rate_bound") > max_bad_rate) & (F.col("host") != ""), "block"
    ).otherwise("allow")
    classified = with_reputation.withColumns(
        {
            "rule": F.concat("longest.host", "longest.path"),
            "verdict": F.coalesce("longest.verdict", reputation_verdict),
        }
    )
    return unnest_row(
        classified, ["host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"]
    )
