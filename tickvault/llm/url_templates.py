"""Judge URLs by fixed rules and, beyond them, by path templates learned per host."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.main_text import extract_main_text
from tickvault.llm.rows import stored

MANY_CHILDREN = 20
SIMILAR = 1.64  # standard errors within which a branch counts as like its siblings
PRIOR_WEIGHT = 1.0
IMPURE = 0.5
BAD_SHARE = 0.02  # of a page's words; single listed words stand in good texts too
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host is the URL's or a parent domain, and whose path starts the URL's."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)

    ranked = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ranked]) if ranked else F.lit(None).cast("string")


def _shape(path: Column) -> Column:
    """The path's segments with digits and long codes as wildcards."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""),
                       lambda s: F.when(F.length(s) > 40, F.lit("*")).otherwise(F.regexp_replace(s, r"[0-9a-fA-F-]{16,}|\d+", "*")))


def learn_templates(urls: DataFrame) -> DataFrame:
    """Smoothed impurity of each URL shape's template, from (host, shape, bad): (host, shape, template, impurity).

    The tree of a host is grown from the top over counted shapes. At every level a segment becomes a
    wildcard if its parent has many rarely seen children, or if its share of bad URLs can't be told
    from that of the whole branch, so alike branches merge. A branch of one shape, or whose URLs are all alike, would
    only get wildcards further down and takes them at once; the others grow until no path has a further
    segment. A template's impurity is its share of bad URLs among labelled ones, smoothed towards that of all URLs.
    """
    def rate(bad: str, known: str) -> Column:
        return F.coalesce(F.try_divide(F.col(bad), F.col(known)), F.lit(0.0))

    shapes = stored(urls.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("bad").alias("known"), F.sum(F.col("bad").cast("long")).alias("bad")).na.fill(0), "url-shapes")
    growing, grown, level = shapes.withColumn("template", F.lit("")), [], 0
    sums = [F.sum(c).alias(c) for c in ("n", "known", "bad")]
    while True:
        settled = growing.groupBy("host", "template").agg(
            ((F.count("*") == 1) | (F.sum("bad") == 0) | (F.sum("bad") == F.sum("n")) | (F.max(F.size("shape")) <= level)).alias("settled"))
        growing = stored(growing.join(settled, ["host", "template"]), "url-branches")
        rest = F.repeat(F.lit("/*"), F.greatest(F.lit(0), F.size("shape") - level))
        grown.append(growing.where("settled").withColumn("template", F.concat("template", rest)).drop("settled"))
        growing = growing.where("not settled").drop("settled")
        if growing.isEmpty():
            break
        tree = growing.withColumn("step", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
        children = tree.groupBy("host", "template", "step").agg(*sums)
        branch = children.groupBy("host", "template").agg(
            F.count("*").alias("children"), *[F.sum(c).alias(f"all_{c}") for c in ("n", "known", "bad")])
        p = rate("all_bad", "all_known")
        error = F.sqrt(p * (1 - p) / F.greatest(F.col("known"), F.lit(1)))
        alike = F.abs(rate("bad", "known") - p) <= SIMILAR * error
        rare = (F.col("children") >= MANY_CHILDREN) & (F.col("n") * F.col("children") <= 2 * F.col("all_n"))
        label = F.when(F.col("step") == "", "").when(rare | alike, "/*").otherwise(F.concat(F.lit("/"), F.col("step")))
        steps = children.join(branch, ["host", "template"]).select("host", "template", "step", label.alias("label"))
        tree = (tree.join(steps, ["host", "template", "step"])
                .withColumn("template", F.concat("template", "label")).drop("step", "label"))
        growing, level = stored(tree, "url-tree"), level + 1
    tree = reduce(DataFrame.unionByName, grown)
    prior = tree.agg(*sums).select(rate("bad", "known")).first()[0]
    pure = tree.groupBy("host", "template").agg(*sums).select(
        "host", "template", ((F.col("bad") + PRIOR_WEIGHT * prior) / (F.col("known") + PRIOR_WEIGHT)).alias("impurity"))
    return tree.join(pure, ["host", "template"]).select("host", "shape", "template", "impurity")


def _speaks_of(text: Column, listed: list[str]) -> Column:
    """Whether listed words make up at least ``BAD_SHARE`` of the text's words."""
    words = F.filter(F.split(F.lower(text), r"(?U)\W+"), lambda w: w != "")
    hits = F.size(F.filter(words, lambda w: w.isin(listed)))
    return (hits > 0) & (hits >= BAD_SHARE * F.size(words))


def judge_urls(pages: DataFrame, rules: dict[str, str], bad_words: list[str], url: str = "url", key: str = "page_id",
               html: str | None = None) -> DataFrame:
    """A verdict for every URL: (key, host, path, rule, template, verdict).

    The longest fitting rule decides. Where none fits, the URL's template does: it is blocked if more
    than half of it, after smoothing, is labelled bad. URLs are labelled bad if their host name has one
    of ``bad_words`` between dots and hyphens or, where ``html`` names the pages' column, if the page's main text
    is full of them. So a bad section of a good host is found, and its pages are blocked whatever each one says.
    URLs without a host have no label and are allowed.
    Null and malformed URLs have an empty host and path.
    """
    link = F.col(f"`{url}`").cast("string")
    names = [F.col(f"`{key}`").alias("key"), url_host(link).alias("host"), url_path(link).alias("path")]
    rows = pages.select(*names, *([F.col(f"`{html}`").alias("html")] if html else []))
    hit = reduce(lambda a, b: a | b, [F.array_contains(F.split("host", "[.-]"), w) for w in bad_words], F.lit(False))
    if html:
        rows = extract_main_text(rows)
        hit = hit | _speaks_of(F.col("text"), bad_words)
    rows = rows.withColumns({"shape": _shape(F.col("path")), "bad": F.when(F.col("host") != "", hit)})
    learned = learn_templates(rows)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = rows.withColumn("rule", rule).join(learned, ["host", "shape"], "left")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", "template", F.coalesce(
        by_rule, F.when((F.col("impurity") > IMPURE) & (F.col("host") != ""), "block").otherwise("allow")).alias("verdict"))
