"""URL filtering by a fixed rule list and by association rules mined from it.

URLs that a listed rule decides are the labelled examples.  FP-growth finds which
combinations of URL tokens go with a verdict; rules with enough support and
confidence judge the URLs that no listed rule covers, through an inverted index
from token to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.storage import Scratch
from shardwise.session import read_table, sized_broadcast

# (verdict, host and path): a rule fits its host with all subdomains, and paths that begin with its path.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"

_VERDICT = "verdict="
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: list[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest listed rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens() -> Column:
    """Labels of the host and segments of the path, with digits folded, so that page numbers are one token."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.isin("host:", "path:")))


def inseparable_tokens(examples: DataFrame, min_support: float) -> dict[str, str]:
    """Frequent tokens that stand in exactly the same examples as another one, and the first token of each such group.

    A host's labels or a site's fixed path segments always come together.  Mined one by one, every
    subset of them would be a rule of its own.  Frequent tokens are at most the mean number of tokens
    of a URL divided by ``min_support``, however many URLs there are.
    """
    tokens = examples.select("tokens", "verdict", F.xxhash64("tokens", "verdict").cast("decimal(20,0)").alias("example"))
    places = tokens.select(F.explode("tokens").alias("token"), "example").groupBy("token").agg(
        F.count("*").alias("n"), F.sum("example").alias("sum"), F.sum(F.xxhash64("example").cast("decimal(20,0)")).alias("sum_again")
    )
    groups = (
        places.where(F.col("n") >= min_support * examples.count()).groupBy("n", "sum", "sum_again")
        .agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    )
    return {token: row["tokens"][0] for row in groups.collect() for token in row["tokens"][1:]}


def mine_rules(
    examples: DataFrame, scratch: Scratch, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules mined from rows with ``tokens`` and ``verdict``, by token: token, first, id, needs, verdict, confidence, support.

    Tokens that always come together are mined as the ``first`` of them.  Rule ``id`` fits a URL
    that has tokens of ``needs`` such groups.
    """
    others = inseparable_tokens(examples, min_support)
    single = F.array_except("tokens", F.lit(list(others)).cast("array<string>"))
    baskets = examples.select(F.concat(single, F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.element_at("consequent", 1)
    rules = scratch.table(
        model.associationRules.where(F.startswith(verdict, F.lit(_VERDICT))).withColumn("id", F.monotonically_increasing_id())
        .select("id", F.array_sort("antecedent").alias("tokens"), F.substring(verdict, len(_VERDICT) + 1, 100).alias("verdict"), "confidence", "support"),
        "rules",
    )
    # A rule that is no surer than the same one with a token less never decides.
    one_less = rules.select("id", "verdict", "confidence", F.explode(F.transform("tokens", lambda x: F.array_remove("tokens", x))).alias("fewer"))
    wider = rules.select(F.col("tokens").alias("fewer"), "verdict", F.col("confidence").alias("sure"))
    idle = one_less.join(wider, ["fewer", "verdict"]).where(F.col("sure") >= F.col("confidence")).select("id")
    rules = rules.join(idle, "id", "left_anti").select("id", F.size("tokens").alias("needs"), F.explode("tokens").alias("first"), "verdict", "confidence", "support")
    alike = scratch.spark.createDataFrame(list(others.items()), "token string, first string")
    return rules.withColumn("token", F.col("first")).unionByName(rules.join(F.broadcast(alike), "first"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``rule`` is the longest listed rule that fits.  Without one it is null, and
    the surest mined rule that fits decides, or the default verdict.  A null URL
    or one without ``://`` has an empty host and path.  Rows that repeat page_id
    and URL come out once.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    scratch = Scratch(pages.sparkSession)
    judged = (
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("listed", listed_rule(rules)).withColumn("tokens", url_tokens())
    )
    examples = judged.where("listed is not null").select("tokens", "listed.verdict")
    index = sized_broadcast(mine_rules(examples, scratch))
    key = ["page_id", "host", "path", "listed"]
    tokens = F.when(F.col("listed").isNull(), F.col("tokens")).otherwise(F.array().cast("array<string>"))
    met = (
        judged.select(*key, F.explode_outer(tokens).alias("token")).join(index, "token", "left")
        .groupBy(*key, "id").agg(F.countDistinct("first").alias("has"), *(F.first(c).alias(c) for c in ("verdict", "confidence", "support", "needs")))
    )
    surest = F.max(F.when(F.col("has") == F.col("needs"), F.struct("confidence", "support", "verdict")))
    return met.groupBy(*key).agg(surest.alias("mined")).select(
        "page_id", "host", "path", "listed.rule", F.coalesce("listed.verdict", "mined.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page, by its URL."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
