"""Allow and block rules for urls, carried over to other addresses of the same page.

Rules name a host and the start of a path. Pages that no rule names take the verdict of their aliases: pages that
redirect to each other, name the same canonical link or differ only in scheme, ``www.``, fragment or tracking parameters
are one group, found as connected components. The rules also hold for addresses that are only linked to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import settle
from paysentry.operators.components import connected_components

#: (action, host, path start) of the rules that page filtering uses when none are given.
DEFAULT_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
                 ("allow", "com", "/fr/"), ("block", "com", "/de/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only tell where a visitor came from.
TRACKING = "(?:utm_[a-z]+|fbclid|gclid|ref)=[^&]*"

#: Up to so many rules go into the plan itself; more are joined.
INLINE_RULES = 50


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; without ``://`` empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses that name the same page."""
    query = F.regexp_extract(url, "(?s)^[^?#]*\\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$")), "&")
    return F.concat(F.regexp_replace(host_of(url), "^www\\.", ""), F.regexp_replace(path_of(url), "/$", ""), F.lit("?"),
                    query)


def resolved(link: Column, base: Column) -> Column:
    """The absolute address of a link on the page ``base``."""
    root = F.regexp_extract(base, "(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path_of(base), "^/|[^/]*$", "")
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(F.startswith(link, F.lit("//")), F.concat(F.regexp_extract(base, "(?s)^(.*?:)//", 1), link))
            .when(F.startswith(link, F.lit("/")), F.concat(root, link))
            .when(F.startswith(link, F.lit("?")), F.concat(root, path_of(base), link))
            .when(F.startswith(link, F.lit("#")), base)
            .otherwise(F.concat(root, F.lit("/"), folder, link)))


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, "/\\.\\.?$", "$0/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: F.when(
        step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(
        F.concat(done, F.array(step))))
    return F.when(path.rlike("/\\.\\.?(/|$)"), F.concat(F.lit("/"), F.array_join(taken, "/"))).otherwise(path)


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect targets and canonical links of pages: the page's canonical address, and the target's with its host and path."""
    html = F.coalesce("html", F.lit(""))
    value = "\\s*=\\s*[\"']?\\s*([^\"'>\\s]+)"
    links = F.array(
        F.regexp_extract(html, "(?is)<link\\b(?=[^>]*\\brel\\s*=\\s*[\"']?canonical\\b)[^>]*?\\shref" + value, 1),
        F.regexp_extract(html, "(?is)<meta\\b(?=[^>]*http-equiv\\s*=\\s*[\"']?refresh\\b)[^>]*?\\burl" + value, 1))
    links = pages.select("url", F.explode(links).alias("link")).where("link <> ''")
    links = links.withColumn("link", resolved(F.col("link"), F.col("url"))).where(F.col("link").contains("://"))
    links = links.withColumn("path", without_dots(path_of(F.col("link"))))
    rest = F.regexp_extract("link", "(?s)^[^?#]*(.*)$", 1)
    target = F.concat(F.lit("http://"), host_of(F.col("link")), "path", rest)
    return links.select(canonical(F.col("url")).alias("page"), canonical(target).alias("address"),
                        host_of(F.col("link")).alias("host"), "path")


def matched_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest fitting rule of each page as rule and action; of equally long ones, one that allows.

    Up to INLINE_RULES rules are compared with each page where it lies. Of more rules, those of each host are looked up once
    and joined to its pages, so a host with any number of pages costs one match."""
    def fits_host(rule_host: Column) -> Column:
        return F.endswith(F.concat(F.lit("."), "host"), F.concat(F.lit("."), rule_host))

    few = rules.select("rule_host", "rule_path", "action").limit(INLINE_RULES + 1).collect()
    if 0 < len(few) <= INLINE_RULES:
        every = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in rule.asDict().items()]) for rule in few])
        return longest_rule(pages.withColumn("rules", F.filter(every, lambda r: fits_host(r["rule_host"]))))
    by_host = rules.groupBy("rule_host").agg(F.collect_list(F.struct("rule_path", "action")).alias("paths"))
    labels = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    hosts = (pages.select("host").distinct().withColumn("rule_host", F.explode(suffixes)).join(by_host, "rule_host")
             .select("host", F.explode("paths").alias("p"), "rule_host").groupBy("host")
             .agg(F.collect_list(F.struct("rule_host", "p.rule_path", "p.action")).alias("rules")))
    return longest_rule(pages.join(hosts, "host", "left"))


def longest_rule(pages: DataFrame) -> DataFrame:
    """Replace ``rules``, the rules for each page's host, by rule and action of the longest whose path fits."""
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(
        (F.length(r["rule_host"]) + F.length(r["rule_path"])).alias("size"), (r["action"] == "allow").alias("allows"),
        F.concat(r["rule_host"], r["rule_path"]).alias("rule"))))
    return (pages.withColumn("longest", longest).drop("rules")
            .withColumns({"rule": F.col("longest.rule"), "action": F.when(F.col("longest.allows"), "allow")
                         .when(F.col("longest").isNotNull(), "block")}).drop("longest"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allow or block every page by its own rule, or else by the rules of its aliases.

    pages: page_id, url and html (other columns are ignored). rules: action (allow or block), rule_host and rule_path; a
    rule fits its host with all subdomains where the path starts with its own. Link targets are aliases too, with or without a row. Returns page_id, host, path, rule (null if
    none fits) and verdict. Without a rule, a page is allowed if any alias is allowed by a rule, blocked if one is blocked,
    and allowed if there is none. Pages with a null url or one without ``://`` have no aliases and are allowed. Every row
    gives one row, repeated ones too; empty tables of pages give none, and without rules everything is allowed.
    """
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         F.when(F.col("url").contains("://"), canonical(F.col("url"))).alias("address"))
    judged = matched_rules(named, rules)
    links = settle(page_links(pages.where(F.col("url").contains("://")).select("url", "html")))
    groups = connected_components(links.select("page", "address")).withColumnRenamed("node", "address")

    def in_groups(addresses: DataFrame) -> DataFrame:
        return addresses.join(groups, "address", "left").withColumn("page", F.coalesce("component", "address"))

    grouped = in_groups(judged)
    targets = in_groups(matched_rules(links.select("address", "host", "path").distinct(), rules))
    known = (grouped.select("page", "action").union(targets.select("page", "action"))
             .where("action is not null and page is not null").groupBy("page")
             .agg(F.min("action").alias("inherited")))  # "allow" sorts before "block"
    return grouped.join(known, "page", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"))


def judged_pages(spark, tables_dir: str) -> DataFrame:
    """Verdict on the url of every row of the ``pages`` table by the default rules."""
    rules = spark.sql("select * from values " + ", ".join(map(str, DEFAULT_RULES)) + " as t(action, rule_host, rule_path)")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
