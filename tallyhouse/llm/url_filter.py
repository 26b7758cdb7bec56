"""URL classification using host and path rules, falling back to logistic regression on hashed n-grams.

Parsing, rules and the fitted model are all column expressions, so classification is a single scan with no shuffle
and no Python on the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import empty_if_null

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 50_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )

    def __str__(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Logistic regression parameters: one weight per n-gram hash bucket, plus the intercept."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that the URL should be blocked."""
        # One string that Spark constant-folds into an array is far cheaper to send than a literal per weight.
        weights = split(lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        buckets = _ngram_buckets(host, path, len(self.weights))
        margin = aggregate(
            buckets, lit(self.intercept), lambda acc, bucket: acc + get(weights, bucket)
        )
        return 1 / (1 + exp(-margin))


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased) and the path (up to
    ``?`` or ``#``). Both are empty if the URL is null or has no ``://``. The host retains any port or username.
    """
    host, path = (
        regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_buckets: int = 1 << 16,
    reg_param: float = 0.0005,
) -> UrlModel:
    """Fit a logistic regression on the presence of hashed character n-grams in the host and path.

    Args:
        labelled_urls: ``url`` and the boolean label ``blocked``. Rows with a null label are ignored. With only one
            class, the model always predicts that class. With no labelled rows, it allows every URL.
        max_examples: Maximum number of rows in the random training sample.
        reg_param: Regularization strength. Half of the penalty is L1, which gives uninformative n-grams zero weight.
    """
    train = labelled_urls.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna(subset="label")
    sample = train.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    num_examples, num_blocked = sample.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_blocked in (0, num_examples):
        return UrlModel(
            [0.0], math.log((num_blocked + 1) / (num_examples - num_blocked + 1))
        )

    ngrams = _ngram_buckets(*parse_host_and_path("url"), num_buckets).cast(
        "array<string>"
    )
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=num_buckets
    )
    lr = LogisticRegression(
        regParam=reg_param,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    vectorizer_model, lr_model = (
        Pipeline(stages=[vectorizer, lr])
        .fit(sample.select(ngrams.alias("grams"), "label"))
        .stages
    )
    weights = dict(
        zip(
            map(int, vectorizer_model.vocabulary),
            lr_model.coefficients.toArray().round(6).tolist(),
        )
    )
    return UrlModel(
        [weights.get(bucket, 0.0) for bucket in range(num_buckets)], lr_model.intercept
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Classify every (``page_id``, ``url``) row, including duplicates and rows with nulls.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (the longest matching rule, or null), ``verdict`` and the model's
        ``block_probability``. The verdict comes from the matching rule, with block rules winning ties on length.
        If no rule matches, the URL is blocked when ``block_probability`` exceeds 0.5.
    """
    host, path = col("host"), col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        rule_result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(rule.fits(host, path), rule_result)

    parsed = pages.select("page_id", *parse_host_and_path("url")).toDF(
        "page_id", "host", "path"
    )
    scored = parsed.withColumns(
        {"winner": best_match, "block_probability": model.block_probability(host, path)}
    )
    verdict = coalesce(
        "winner.verdict", when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        verdict.alias("verdict"),
        "block_probability",
    )


def _ngram_buckets(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct n-gram hash buckets. Host and path n-grams are hashed in separate namespaces."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        ngrams = (
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)
            for length in _NGRAM_LENGTHS
        )
        return transform(
            concat(*ngrams),
            lambda ngram: pmod(F.hash(lit(namespace), ngram), lit(num_buckets)),
        )

    padded_host = concat(lit("."), host, lit("."))
    return array_distinct(
        concat(hash_ngrams("host", padded_host), hash_ngrams("path", lower(path)))
    )
