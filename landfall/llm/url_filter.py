"""URL filtering: explicit rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (2, 4)
LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, rest, 1), *LETTERS), F.regexp_extract(url, rest, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a URL, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the longest comes last and so is asked first
        rule_host, slash, rest = rule.partition("/")
        own = (host == rule_host) | host.endswith(f".{rule_host}")
        fits = F.when(own & path.startswith(slash + rest), F.lit(rule)).otherwise(fits)
    return fits


def _letters(urls: DataFrame) -> DataFrame:
    """Characters of host and path; digits count alike, since most are page numbers."""
    plain = F.regexp_replace(F.concat_ws(" ", F.lit(""), "host", "path", F.lit("")), "[0-9]+", "0")
    return urls.withColumn("_letters", F.split(plain, ""))


def train_url_model(labelled: DataFrame) -> PipelineModel | str:
    """Fit on ``labelled`` (host, path, verdict: allow or block).

    With one verdict only, that verdict is the model; without rows it is ``allow``.
    """
    verdicts = [row["verdict"] for row in labelled.select("verdict").where("verdict is not null").distinct().collect()]
    if len(verdicts) < 2:
        return verdicts[0] if verdicts else "allow"
    stages = []
    for n in GRAMS:
        stages += [NGram(n=n, inputCol="_letters", outputCol=f"_grams{n}"),
                   HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"_grams{n}", outputCol=f"_hashed{n}")]
    stages += [VectorAssembler(inputCols=[f"_hashed{n}" for n in GRAMS], outputCol="_features"),
               LogisticRegression(featuresCol="_features", labelCol="_blocked", probabilityCol="_chance", rawPredictionCol="_raw",
                                  predictionCol="_predicted", regParam=0.001, maxIter=40)]
    rows = labelled.where("verdict is not null").withColumn("_blocked", (F.col("verdict") == "block").cast("double"))
    return Pipeline(stages=stages).fit(_letters(rows))


def model_verdicts(urls: DataFrame, model: PipelineModel | str) -> DataFrame:
    """``urls`` (host, path) with columns blocked_chance and model_verdict."""
    if isinstance(model, str):
        chance = F.lit(float(model == "block"))
        return urls.withColumn("blocked_chance", chance).withColumn("model_verdict", F.lit(model))
    chance = vector_to_array("_chance")[1]
    return model.transform(_letters(urls)).select(
        *urls.columns, chance.alias("blocked_chance"), F.when(chance > 0.5, "block").otherwise("allow").alias("model_verdict"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, examples: int = 5000) -> DataFrame:
    """Judge every URL of ``pages`` (page_id, url): page_id, host, path, rule, verdict, blocked_chance.

    ``rules`` maps ``host/path`` to allow or block. Where no rule fits, the model decides.
    Without a ``labelled`` table (url, verdict), the model learns from at most ``examples`` of the
    URLs that rules judge, chosen by a hash of the URL. Null and malformed URLs have an
    empty host and path and are judged by the model like any other.
    """
    def parts(rows: DataFrame, *columns: str) -> DataFrame:
        host, path = url_parts(F.col("url"))
        return rows.select(*columns, host.alias("host"), path.alias("path"))

    judged = parts(pages, "page_id").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    judged = judged.withColumn("_by_rule", by_rule)
    if labelled is None:
        learned = (judged.where("rule is not null").select("host", "path", F.col("_by_rule").alias("verdict"))
                   .distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(examples))
    else:
        learned = parts(labelled, "verdict")
    return model_verdicts(judged, train_url_model(learned)).select(
        "page_id", "host", "path", "rule", F.coalesce("_by_rule", "model_verdict").alias("verdict"), "blocked_chance")
