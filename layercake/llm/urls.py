"""Allow or block web pages by their URLs.

Rules decide first. Pages that no rule fits are judged by a tree of path
templates: on each host, path segments that recur stay, variable ones become
wildcards. The pages that rules decided are the labels. Branches of a host whose
labels do not tell them apart are merged, and a template is blocked if the share
of blocked labels, smoothed towards the same template on all hosts, is at least
one half.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.tables import read_table

#: Verdict by rule, a host with all its subdomains and the start of a path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: A path segment is fixed, whatever its labels, if it has this share of its host's pages at its depth.
FIXED_SHARE = 0.05
#: How many labels the smoothing weighs as much as.
SMOOTHING = 4.0
#: Standard deviations by which a branch must differ to stay on its own.
DISTINCT = 2.0
BLOCK_SHARE = 0.5


def _fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule whose host and path fit ``host`` and ``path``, or null."""
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        name = name.lower()
        return ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in ordered), F.lit(None).cast("string"))


def split_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and the rule's verdict as ``label``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    split = pages.select("page_id", F.translate(F.regexp_extract(url, whole, 1), string.ascii_uppercase,
                                                string.ascii_lowercase).alias("host"),
                         F.regexp_extract(url, whole, 2).alias("path"))
    verdicts = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    return split.withColumn("rule", _fitting_rule(rules)).withColumn("label", verdicts)


def _apart(blocked: str, labelled: str, all_blocked: str, all_labelled: str) -> Column:
    """Whether a branch's labels differ from those of all its siblings together by more than chance."""
    rate = (F.col(all_blocked) + 0.5) / (F.col(all_labelled) + 1)
    expected = F.col(labelled) * rate
    return F.abs(F.col(blocked) - expected) > DISTINCT * F.sqrt(expected * (1 - rate))


def with_templates(split: DataFrame, fixed_share: float = FIXED_SHARE) -> DataFrame:
    """Add ``template``: the path's segments, the variable ones as ``*``.

    A segment without digits is fixed if it holds ``fixed_share`` of its host's pages
    at its depth. A rarer one is fixed too, under its parent segment, if its pages'
    labels tell it apart from its siblings.
    """
    segments = F.split("path", "/")
    steps = F.transform(segments, lambda s, i: F.struct(
        i.alias("depth"), F.coalesce(F.get(segments, i - 1), F.lit("")).alias("parent"), s.alias("segment")))
    paths = split.groupBy("host", "path").agg(F.count("*").alias("pages"), F.count("label").alias("labelled"),
                                              F.count_if(F.col("label") == "block").alias("blocked"))
    nodes = paths.withColumn("step", F.explode(steps)).select("*", "step.*").where("segment <> ''")

    def pooled(*key: str) -> DataFrame:
        return nodes.groupBy("host", "depth", *key).agg(*(F.sum(c).alias("_".join([*key, c]))
                                                         for c in ("pages", "labelled", "blocked")))
    sections = (nodes.groupBy("host", "depth", "parent", "segment")
                .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
                .where(~F.col("segment").rlike("[0-9]")))
    common = (pooled("segment").join(pooled().select("host", "depth", "pages"), ["host", "depth"])
              .select("host", "depth", "segment", (F.col("segment_pages") >= fixed_share * F.col("pages")).alias("common")))
    fixed = (sections.join(common, ["host", "depth", "segment"]).join(pooled("parent"), ["host", "depth", "parent"])
             .where(F.col("common") | _apart("blocked", "labelled", "parent_blocked", "parent_labelled"))
             .select("host", "depth", "parent", "segment"))
    kept = (nodes.join(fixed, ["host", "depth", "parent", "segment"]).groupBy("host", "path")
            .agg(F.collect_list("depth").alias("fixed")))
    named = F.transform(segments, lambda s, i: F.when(
        (s == "") | F.coalesce(F.array_contains("fixed", i), F.lit(False)), s).otherwise("*"))
    return split.join(kept, ["host", "path"], "left").withColumn("template", F.array_join(named, "/")).drop("fixed")


def template_purity(templated: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """``host``, ``template`` and ``block_share``, the smoothed share of blocked labels."""
    blocked, labelled = F.sum((F.col("label") == "block").cast("int")), F.count("label")
    nodes = (templated.groupBy("host", "template").agg(F.coalesce(blocked, F.lit(0)).alias("b"), labelled.alias("n"))
             .withColumn("branch", F.regexp_replace("template", "[^/*]+", "*")))

    def pooled(key: list[str], b: str, n: str) -> DataFrame:
        return nodes.groupBy(*key).agg(F.sum("b").alias(b), F.sum("n").alias(n))
    everywhere = nodes.agg(((F.sum("b") + 1) / (F.sum("n") + 2)).alias("base"))
    same = pooled(["template"], "tb", "tn").join(F.broadcast(everywhere), how="inner", on=F.lit(True)).select(
        "template", ((F.col("tb") + smoothing * F.col("base")) / (F.col("tn") + smoothing)).alias("usual"))
    siblings = nodes.join(pooled(["host", "branch"], "sb", "sn"), ["host", "branch"])
    judged = siblings.withColumn("apart", _apart("b", "n", "sb", "sn"))
    merged = judged.where("not apart").groupBy("host", "branch").agg(F.sum("b").alias("mb"), F.sum("n").alias("mn"))
    b, n = (F.when(F.col("apart"), F.col(own)).otherwise(F.col(pool)) for own, pool in (("b", "mb"), ("n", "mn")))
    return (judged.join(merged, ["host", "branch"], "left").join(same, "template")
            .select("host", "template", ((b + smoothing * F.col("usual")) / (n + smoothing)).alias("block_share")))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``block_share`` of every row.

    The host is lower-cased in A-Z only; a null url or one without ``://`` has an
    empty host and path. ``rule`` is null where no rule fits; the verdict is then
    the template's. Repeated rows are judged one by one. Other columns are not read.
    """
    templated = with_templates(split_urls(pages, rules))
    judged = templated.join(template_purity(templated), ["host", "template"], "left")
    learned = F.when(F.col("block_share") >= BLOCK_SHARE, F.lit("block")).otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("label", learned).alias("verdict"), "template",
                         "block_share")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, source_dir, "pages"))
