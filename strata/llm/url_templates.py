"""Judge URLs by a tree of path templates per host, on top of written rules.

Rules settle the URLs they fit, and these serve as labelled examples for the rest. For each host the path
segments form a tree. A segment that few pages share is a variable (an id, a slug) and becomes the
wildcard ``*``. A branch whose labels don't differ significantly from those of the branch above is merged into the
wildcard branch as well. The tree grows until no branch can be split any more. What remains are templates; each gets a share of blocked pages, smoothed toward the branch above,
the host, and all pages, and is rejected when too little of it is pure.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

#: A segment is a name, not a variable, from this many pages on.
NAME_PAGES = 5
#: Standard errors from which on a branch counts as different from the one above.
DIFFERENT = 2.0
PRIOR_PAGES = 5.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    cut = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(cut(1), ascii_uppercase, ascii_lowercase), cut(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``host/path`` that fits, with its verdict, else null.

    A rule fits its host and all subdomains when the path starts with the rule's. Meant for short written lists.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _record(pages: DataFrame, *key: str) -> DataFrame:
    """Pages, labelled pages and blocked pages by key."""
    return pages.groupBy(*key).agg(F.sum("pages").alias("n"), F.sum("labelled").alias("seen"), F.sum("blocked").alias("bad"))


def _smoothed(above: Column) -> Column:
    return (F.col("bad") + PRIOR_PAGES * above) / (F.col("seen") + PRIOR_PAGES)


def grow_templates(pages: DataFrame) -> DataFrame:
    """Templates of pages (host, segments, pages, labelled, blocked): segments, template and its ``risk``.

    ``pages`` has one row per host and path, so a path with very many pages weighs no more than
    others. Level by level, the next segment of each row is kept as a name or joins the wildcard branch. A branch is done when
    its labels all agree or too few of its pages go on; one more segment in their paths is ``*`` and several are ``**``.
    """
    total = pages.agg(F.sum("blocked") / F.sum("labelled")).first()[0]
    rate = staged(_record(pages, "host").select("host", _smoothed(F.lit(0.5 if total is None else total)).alias("risk")), "hosts")
    pages = staged(pages.join(rate, "host").withColumn("template", F.lit("")), "level")
    done, depth, key = [], 0, ["host", "template"]
    while True:
        segment = F.get("segments", F.lit(depth))
        branch = _record(pages.where(segment.isNotNull()), *key, segment.alias("segment"))
        above = branch.groupBy(*key).agg(F.sum("n").alias("all_n"), F.sum("seen").alias("all_seen"), F.sum("bad").alias("all_bad"))
        above = staged(above.where((F.col("all_n") >= NAME_PAGES) & (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_seen"))), "branches")
        left = F.size("segments") - depth
        rest = F.concat("template", F.when(left < 1, "").when(left == 1, "/*").otherwise("/**"))
        if above.isEmpty():
            return reduce(DataFrame.unionByName, [*done, pages.select("host", "segments", rest.alias("template"), "risk")])
        done.append(pages.join(above, key, "left_anti").select("host", "segments", rest.alias("template"), "risk"))
        pooled = (F.col("all_bad") + 1) / (F.col("all_seen") + 2)
        apart = F.abs(F.col("bad") - F.col("seen") * pooled) >= DIFFERENT * F.sqrt(F.col("seen") * pooled * (1 - pooled))
        names = branch.join(above, key).where((F.col("n") >= NAME_PAGES) & apart & (F.col("seen") > 0))
        names = staged(names.select(*key, "segment", F.lit(True).alias("named")), "names")
        joined = pages.join(above.select(*key), key, "left_semi").withColumn("segment", segment).join(names, [*key, "segment"], "left")
        tail = F.when(F.col("segment").isNull(), "").when(F.col("named"), F.concat(F.lit("/"), F.col("segment"))).otherwise("/*")
        joined = staged(joined.withColumn("template", F.concat("template", tail)).select(*pages.columns), "level")
        risks = _record(joined, *key).join(joined.groupBy(*key).agg(F.max("risk").alias("risk")), key)
        pages = joined.drop("risk").join(staged(risks.select(*key, _smoothed(F.col("risk")).alias("risk")), "risks"), key)
        depth += 1


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], reject_from: float = 0.5, id_column: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, template and risk.

    ``rules`` are pairs of ``host/path`` and ``allow`` or ``block``. ``rule`` is the one that decided, else null,
    and then the smoothed share of blocked pages under the template decides: block above ``reject_from``. Null URLs and texts that are no URLs have an empty
    host and path and are judged like a host of their own, by the share of all pages.
    """
    host, path = url_parts(F.col(url))
    pages = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    pages = staged(pages.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)), "urls")
    paths = pages.groupBy("host", "path").agg(F.first("match.verdict").alias("verdict"))
    paths = paths.select("host", F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"), F.col("verdict").isNotNull().cast("int").alias("labelled"), F.coalesce(F.col("verdict") == "block", F.lit(False)).cast("int").alias("blocked"))
    paths = paths.groupBy("host", "segments").agg(F.count("*").alias("pages"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    templates = staged(grow_templates(paths), "templates")
    pages = pages.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).join(templates, ["host", "segments"], "left")
    verdict = F.coalesce(F.col("match.verdict"), F.when(F.col("risk") > reject_from, "block").otherwise("allow"))
    return pages.select("page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "template", "risk")
