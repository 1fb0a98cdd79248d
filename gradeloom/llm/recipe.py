"""Production configuration: corpus mixture weights and URL filter rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.llm.mixing import WILDCARD
from gradeloom.llm.url_filter import ALLOW, BLOCK

# Sources for each curated domain. Unlisted sources are treated as general web text.
DOMAIN_SOURCES = {
    "news": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}
DEFAULT_DOMAIN = "web"

# Sampling weights by domain, then by language within each domain. The main crawl is upweighted.
MIXTURE_WEIGHTS = {
    ("web",): 0.45,
    ("news",): 0.20,
    ("books",): 0.20,
    ("science",): 0.15,
    (WILDCARD, "en"): 0.55,
    (WILDCARD, WILDCARD): 0.15,
    ("web", WILDCARD, "src0"): 3.0,
}

# Site rules, as (pattern, verdict, priority). They take precedence over the keyword rules.
SITE_PRIORITY = 1
SITE_RULES = (
    ("com/", ALLOW, SITE_PRIORITY),
    ("example.com/en/", BLOCK, SITE_PRIORITY),
    ("www.example.com/en/", ALLOW, SITE_PRIORITY),
    ("net/es/", BLOCK, SITE_PRIORITY),
    ("net/fr/", BLOCK, SITE_PRIORITY),
)
# Keywords that flag a host as gambling, adult content, drug spam or advertising.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
URL_RULES = (*SITE_RULES, *((f"*^{word}^*", BLOCK, 0) for word in BLOCKED_HOST_WORDS))


def domain_of(source: Column) -> Column:
    domain_cases = (
        F.when(source.isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*domain_cases, F.lit(DEFAULT_DOMAIN))
