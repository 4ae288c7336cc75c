"""Judge web addresses by written rules, and by a tree of path templates learned per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.operators.broadcast import bounded_broadcast

ALLOW, BLOCK = "allow", "block"
STORED_LEVELS = 4


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; '' if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; '' if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[tuple[str, str]], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    Rules are pairs such as ``("block", "example.com/en/")``: they fit that host and all its
    subdomains where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for judged, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, _, rule_path = text.partition("/")
        fits = ((F.col(host) == rule_host) | F.col(host).endswith(f".{rule_host}")) & F.col(path).startswith(f"/{rule_path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def with_templates(pages: DataFrame, least_share: float = 0.02, least_rows: int = 5) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) with ``parent`` and ``template``, from a tree per host.

    Level by level, a path segment stays as it is where at least ``least_rows`` pages and a
    ``least_share`` of those at its node have it; others become a wildcard that keeps only their
    form (digits to ``#``, letters to ``a``). This goes on as long as any node has ``least_rows``
    pages with further segments; what lies below is one wildcard.
    """
    parts = F.split(F.regexp_replace("path", "^/", ""), "/")
    out, level = pages.withColumns({"_parts": parts, "parent": F.lit(""), "template": F.lit("")}), 0
    while True:
        out = out.withColumn("_part", F.get("_parts", F.lit(level)))
        counts = out.where("_part IS NOT NULL").groupBy("host", "template", "_part").agg(F.count("*").alias("n"))
        nodes = bounded_broadcast(counts.groupBy("host", "template").agg(F.sum("n").alias("of")).where(F.col("of") >= least_rows))
        if nodes.isEmpty():
            break
        literal = counts.where(F.col("n") >= least_rows).join(nodes, ["host", "template"]).where(F.col("n") >= least_share * F.col("of"))
        literal = bounded_broadcast(literal.select("host", "template", "_part", F.lit(True).alias("_literal")))
        form = F.regexp_replace(F.regexp_replace("_part", r"\p{L}+", "a"), r"[0-9]+", "#")
        kept = F.when(F.col("_literal"), F.concat(F.lit("/"), "_part")).otherwise(F.concat(F.lit("/*"), form))
        out = out.join(literal, ["host", "template", "_part"], "left")
        there = F.col("_part").isNotNull()
        out = out.withColumn("parent", F.when(there, F.col("template")).otherwise(F.col("parent")))
        out = out.withColumn("template", F.when(there, F.concat("template", kept)).otherwise(F.col("template"))).drop("_literal")
        level += 1
        if level % STORED_LEVELS == 0:
            out = stored(out, "templates")
    deeper = F.size("_parts") > level
    out = out.withColumn("parent", F.when(deeper, F.col("template")).otherwise(F.col("parent")))
    return out.withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("_parts", "_part")


def template_purity(pages: DataFrame, smoothing: float = 5.0, z: float = 1.96) -> DataFrame:
    """Per ``host`` and ``template``: ``bad_share``, the smoothed share of bad pages among those labelled.

    ``bad`` is 1, 0 or null in each page. Sibling templates whose labelled shares do not differ
    significantly (two-proportion test at ``z``) are merged and share their counts; those without
    labels stay apart. ``smoothing`` further good pages are added to each, so that no template is
    judged bad without evidence.
    """
    found = pages.groupBy("host", "parent", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    labelled = F.col("n") > 0
    order = Window.partitionBy("host", "parent", labelled).orderBy(F.col("k") / F.greatest("n", F.lit(1)), "template")
    last_k, last_n = F.lag("k").over(order), F.lag("n").over(order)
    pooled = (F.col("k") + last_k) / (F.col("n") + last_n)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / last_n))
    apart = last_n.isNull() | ~labelled | ((F.col("k") / F.col("n") - last_k / last_n) > z * spread)
    branch = F.sum(F.when(apart, 1).otherwise(0)).over(order)
    merged = Window.partitionBy("host", "parent", labelled, "_branch")
    share = F.sum("k").over(merged) / (F.sum("n").over(merged) + smoothing)
    return found.withColumn("_branch", branch).select("host", "template", share.alias("bad_share"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], most_bad: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``template``, ``bad_share``.

    A page that a rule fits has the rule's verdict. For the others the tree decides: a template
    is blocked where its smoothed share of bad pages exceeds ``most_bad``. Pages are labelled by
    ``bad`` (1, 0, null) if the table has it, else by the rules. Columns of ``pages`` with the names
    of the new ones are replaced. A null address, or one without
    ``://``, has an empty host and path and is judged as such.
    """
    taken = ("host", "path", "rule", "verdict", "parent", "template", "bad_share")
    out = pages.drop(*taken).withColumns({"host": url_host("url"), "path": url_path("url")})
    rule, verdict = matching_rule(rules)
    out = out.withColumns({"rule": rule, "_ruled": verdict})
    if "bad" not in pages.columns:
        out = out.withColumn("bad", (F.col("_ruled") == BLOCK).cast("int"))
    out = with_templates(out)
    out = out.join(bounded_broadcast(template_purity(out)), ["host", "template"], "left")
    learned = F.when(F.col("bad_share") > most_bad, BLOCK).otherwise(ALLOW)
    return out.withColumn("verdict", F.coalesce("_ruled", learned)).drop("_ruled", "parent")
