"""URL filter: host and path rules, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host
and path. It learns from a small table of labelled urls. All work on urls
is done by Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import table
from tessera.operators.storage import new_location

ALLOW, BLOCK = "allow", "block"
#: Labelled urls that the classifier learns from, at most.
LABELLED_URLS = 20_000
NGRAM = 3
FEATURES = 1 << 14

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host: what follows the first :// up to / ? # or the end; path: from there up to ? or #.
_PARTS = r"(?s)^(?:(?!://).)*+://([^/?#]*+)([^?#]*+)"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def split_urls(pages: DataFrame) -> DataFrame:
    """`pages` with `host` (A-Z lower-cased) and `path` of `url`.

    Both are empty for a null url or one without ://.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = F.regexp_extract(url, _PARTS, 1), F.regexp_extract(url, _PARTS, 2)
    return pages.withColumns({"host": F.translate(host, _UPPER, _LOWER), "path": path})


def _longest_rule(rules: tuple[Rule, ...]) -> Column:
    """The rule that fits host and path with the longest text, as a struct; null if none does."""
    fitting = []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        host = F.col("host")
        fits = (host == rule.host) | host.endswith("." + rule.host)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting.append(F.when(fits & F.col("path").startswith(rule.path), found))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _ngrams(text: Column, mark: str) -> Column:
    """Character n-grams of a text with its ends marked; `mark` tells hosts from paths."""
    letters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    last = F.greatest(F.size(letters) - (NGRAM - 1), F.lit(1))
    return F.transform(
        F.sequence(F.lit(1), last),
        lambda i: F.concat(F.lit(mark), *[F.coalesce(F.get(letters, i + k - 1), F.lit("")) for k in range(NGRAM)]),
    )


def _features(pages: DataFrame) -> DataFrame:
    grams = F.concat(_ngrams(F.col("host"), "h"), _ngrams(F.col("path"), "p"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features")
    return hashing.transform(pages.withColumn("ngrams", grams)).drop("ngrams")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`pages` (any columns with `url`) with host, path, rule, verdict and blocked_score.

    The longest fitting rule decides. Where none fits, rule is null and the
    classifier decides: block from a score of 0.5. labelled: `url` and
    `verdict`, of which at most LABELLED_URLS different ones are used, chosen by a
    hash of the url. Without labels, or with labels of one kind, that kind (or allow) is
    the classifier's verdict. Existing columns of these names are replaced.
    """
    sample = (
        labelled.filter(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", (F.col("verdict") == BLOCK).cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(LABELLED_URLS)
    )
    examples = _features(split_urls(sample)).select("label", "features").cache()
    kinds = [r.label for r in examples.select("label").distinct().collect()]
    columns = ["host", "path", "rule", "verdict", "blocked_score"]
    ruled = split_urls(pages.drop(*columns)).withColumn("found", _longest_rule(rules))
    if len(kinds) == 2:
        # A fitted model holds on to the session, which tasks cannot receive; a stored one does not.
        stored = f"{new_location(pages.sparkSession, 'url_model')}/model"
        LogisticRegression(regParam=1e-4, maxIter=50).fit(examples).save(stored)
        model = LogisticRegressionModel.load(stored)
        scored = model.transform(_features(ruled))
        score = vector_to_array("probability")[1]
    else:
        scored, score = ruled, F.lit(kinds[0] if kinds else 0.0)
    examples.unpersist()
    learned = F.when(score >= 0.5, BLOCK).otherwise(ALLOW)
    kept = [F.col(f"`{c}`") for c in pages.drop(*columns).columns]
    return scored.select(
        *kept,
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"),
        score.alias("blocked_score"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict for every page's url; the classifier learns from pages that the rules cover."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    labelled = split_urls(pages).withColumn("verdict", _longest_rule(RULES).verdict)
    return judge_urls(pages, labelled).drop("url")
