"""Judges urls by listed rules and, beyond them, by a tree of path templates per host.

Path segments that vary (numbers, dates, hashes, and values too rare for their
place) become wildcards, so that urls of one kind share a template.  Templates
form a tree under their host.  Each branch has counts of labelled urls; siblings
whose labelled shares don't differ significantly are merged and judged together.
Shares are smoothed towards the parent branch.  A template is rejected if its purity
of blocked urls is high, both smoothed and among its own labelled urls; one without
labelled urls is allowed.  All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.components import written

#: (verdict, host, path): a rule fits its host and all subdomains, and paths that begin with its path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Segments that name one page rather than a kind of page.
VARIABLE = r"^([0-9]+|[0-9a-fA-F-]{8,}|.*[0-9]{3,}.*|[0-9]{4}-[0-9]{2}(-[0-9]{2})?)(\.[a-zA-Z0-9]{1,5})?$"
WILDCARD = "*"
#: A segment value stays in a template if at least this share of its host's urls have it in this place.
KEPT_SHARE = 0.02
#: How many labelled urls a branch's parent counts for.
PRIOR_URLS = 4.0
#: Blocked share expected where nothing is labelled.
PRIOR_BLOCKED = 0.3
#: Siblings are merged unless their shares are so many standard errors from the parent's.
MERGE_ERRORS = 2.0
REJECTED_FROM = 0.6

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, in lower case; empty without it."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules) -> Column:
    """The longest fitting rule as (rule, verdict), or NULL."""
    ordered = sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1]), reverse=True)
    fitting = [
        F.when(
            ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in ordered
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def path_template(path: Column) -> Column:
    """Segments of a path with wildcards for those that vary."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), F.lit(WILDCARD)).otherwise(s))


def template_verdicts(templates: DataFrame) -> DataFrame:
    """Smoothed purity of each (host, template) with counts n, labelled and blocked.

    Returns host, template and purity, the blocked share expected of its urls: at most
    the share among its own labelled urls, and NULL if it has none.
    """
    # Values too rare for their place are wildcards too.
    places = templates.select("host", "template", "n", "labelled", "blocked", F.posexplode("template").alias("depth", "segment"))
    by_value = places.groupBy("host", "depth", "segment").agg(F.sum("n").alias("n"))
    in_place = by_value.groupBy("host", "depth").agg(F.sum("n").alias("all"))
    common = by_value.join(in_place, ["host", "depth"]).where(F.col("n") / F.col("all") >= KEPT_SHARE)
    kept = common.groupBy("host").agg(F.collect_set(F.struct("depth", "segment")).alias("kept"))
    general = templates.join(kept, "host", "left").select(
        "host", "template", "n", "labelled", "blocked",
        F.transform(
            "template",
            lambda s, i: F.when(
                F.coalesce(F.array_contains("kept", F.struct(i.alias("depth"), s.alias("segment"))), F.lit(False)), s
            ).otherwise(F.lit(WILDCARD)),
        ).alias("general"),
    )
    general = written(general, "url-templates")
    leaves = general.groupBy("host", "general").agg(*(F.sum(c).alias(c) for c in ("n", "labelled", "blocked")))
    # Every shorter prefix of a template is a branch, the empty one the host; the urls of the template itself are a leaf.
    nodes = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("general")))).select(
        "host", "general", "depth", "labelled", "blocked",
        F.slice("general", F.lit(1), F.col("depth")).alias("branch"), (F.col("depth") == F.size("general")).alias("leaf"),
    )
    totals = (F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    branches = nodes.groupBy("host", "depth", "branch", "leaf").agg(*totals).withColumn(
        "parent", F.slice("branch", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0)))
    )
    # Siblings have the same depth and parent.  Their totals are grouped and joined back, so a host of many paths is spread.
    siblings = ["host", "depth", "parent", "leaf"]
    level = branches.groupBy(siblings).agg(F.sum("labelled").alias("all"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.greatest("all", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") > 0) & (
        F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - share) <= MERGE_ERRORS * error
    )
    compared = written(branches.join(level, siblings).withColumn("alike", alike).drop("all", "all_blocked"), "url-branches")
    together = compared.where("alike").groupBy(siblings).agg(F.struct(*totals).alias("together"))
    merged = compared.join(together, siblings, "left").select(
        "host", "branch", "leaf",
        *(F.when(F.col("alike"), F.col(f"together.{c}")).otherwise(F.col(c)).alias(c) for c in ("labelled", "blocked")),
    )
    # From the host down, each branch's share starts from its parent's.
    chain = (
        nodes.select("host", "general", "depth", "branch", "leaf")
        .join(merged, ["host", "branch", "leaf"])
        .groupBy("host", "general")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "labelled", "blocked"))).alias("chain"))
    )
    smoothed = F.aggregate(
        "chain", F.lit(PRIOR_BLOCKED),
        lambda p, b: (b["blocked"] + PRIOR_URLS * p) / (b["labelled"] + PRIOR_URLS),
    )
    own = F.element_at("chain", -1)
    purity = F.when(own["labelled"] > 0, F.least(smoothed, own["blocked"] / own["labelled"]))
    return general.select("host", "template", "general").join(
        chain.select("host", "general", purity.alias("purity")), ["host", "general"]
    ).select("host", "template", "purity")


def judge_urls(pages: DataFrame, rules=RULES, labels: DataFrame | None = None) -> DataFrame:
    """The pages with host, path, rule, verdict and purity.

    ``pages`` has page_id and url.  The longest rule that fits decides; its verdicts
    also label the template tree, which decides the rest.  A NULL url or one without
    ``://`` has an empty host and path and is judged like any other host.

    ``labels`` (page_id, blocked) adds judgements from elsewhere, such as reviews of
    some pages, as evidence on their templates where no rule fits.  A page labelled
    both ways counts as blocked; NULLs count for nothing.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).select(
        "*", longest_rule(F.col("host"), F.col("path"), rules).alias("fit"), path_template(F.col("path")).alias("template")
    )
    blocked = F.col("fit.verdict") == "block"
    evidence = judged
    if labels is not None:
        reviewed = labels.where("page_id is not null").groupBy("page_id").agg(F.max("blocked").alias("reviewed"))
        evidence = judged.join(reviewed, "page_id", "left")
        blocked = F.coalesce(blocked, "reviewed")
    templates = evidence.groupBy("host", "template").agg(
        F.count("*").alias("n"), F.count(blocked).alias("labelled"), F.count_if(blocked).alias("blocked")
    )
    purities = template_verdicts(templates)
    by_tree = F.when(F.col("purity") >= REJECTED_FROM, "block").otherwise("allow")
    return judged.join(purities, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_tree).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity",
    )


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
