"""Allow or block URLs using explicit rules, with gradient-boosted trees as the fallback."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    from_json,
    length,
    lit,
    log2,
    pmod,
    regexp_extract,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from repotide.llm.expressions import count_matches, let, safe_ratio, array_sum
from repotide.runtime import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"
_EXAMPLES_PER_TASK = 25_000
# Suffixes are hashed into this many buckets to bound the size of the model's lookup table.
_SUFFIX_BUCKETS = 4096


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A GBT model (None if training saw fewer than two classes) and its feature statistics."""

    trees: GBTClassificationModel | None
    blocked_share: float
    suffix_statistics: Column

    def score(self, pages: DataFrame) -> DataFrame:
        """Add a ``block_score`` in [0, 1]. A null ``url`` is scored as an empty string."""
        if self.trees is None:
            return pages.withColumn("block_score", lit(self.blocked_share))
        features_df = pages.select(
            struct("*").alias("row"), _build_features(self.suffix_statistics)
        )
        scored_row = col("row").withField(
            "block_score", vector_to_array("probability")[1]
        )
        return (
            self.trees.transform(features_df)
            .select(scored_row.alias("row"))
            .select("row.*")
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and has its ASCII letters lowercased. If ``url`` is null or
    has no ``://``, host and path are empty. Ties in rule length go to the rule listed first.
    """
    host, path = col("host"), col("path")
    rule_name = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = rule_name.when(matches, str(rule))
        verdict = verdict.when(matches, rule.verdict)
    parsed = pages.withColumns({"host": _extract_host(), "path": _extract_url_part(2)})
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 200_000,
    n_trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train a URL classifier on rows whose ``verdict`` is allow or block, ignoring the rest.

    Suffix statistics are computed over all labelled rows. The trees are fitted on at most
    ``max_examples`` distinct rows, sampled by hash. With no examples, the model allows every URL.
    """
    label = (col("verdict") == "block").cast("double").alias("label")
    valid_df = labelled.filter(col("verdict").isin("allow", "block")).select(
        _url_or_empty(), label
    )
    bucket_counts = (
        valid_df.select("label", explode(array(*_suffix_buckets())).alias("slot"))
        .groupBy("slot")
        .agg(count("*"), F.sum("label"))
        .collect()
    )
    n_suffixes = sum(n for _, n, _ in bucket_counts)
    block_rate = sum(n_blocked for *_, n_blocked in bucket_counts) / max(n_suffixes, 1)
    lookup_table = [[0.0, block_rate]] * _SUFFIX_BUCKETS
    for bucket, n, n_blocked in bucket_counts:
        # Smooth with ten pseudo-counts at the global rate to limit target leakage on rare suffixes.
        lookup_table[bucket] = [
            n / n_suffixes,
            (n_blocked + 10 * block_rate) / (n + 10),
        ]
    statistics = from_json(lit(str(lookup_table)), "array<array<double>>")
    if block_rate in (0.0, 1.0):
        return UrlModel(None, block_rate, statistics)

    sort_keys = [xxhash64("url"), "url", "label"]
    sample = valid_df.distinct().orderBy(*sort_keys).limit(max_examples)
    n_partitions = (
        min(n_suffixes // len(_suffix_buckets()), max_examples) // _EXAMPLES_PER_TASK
        + 1
    )
    examples = sample.repartition(n_partitions).select(
        "label", _build_features(statistics)
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    return UrlModel(
        classifier.fit(materialize(examples, "urls")), block_rate, statistics
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None = None
) -> DataFrame:
    """Apply the rules, add ``block_score``, and use the model's ``verdict`` where no rule matches.

    By default the model is trained on the URLs that match a rule. Rows are scored independently
    without a shuffle, so skewed hosts and duplicate rows need no special handling.
    """
    with_rules = apply_rules(pages, rules)
    scored = (model or train_url_model(with_rules)).score(with_rules)
    prediction = when(col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", coalesce("verdict", prediction))


def _url_or_empty() -> Column:
    return coalesce("url", lit("")).alias("url")


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(_url_or_empty(), _URL_PARTS_PATTERN, group_index)


def _extract_host() -> Column:
    return translate(
        _extract_url_part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def _suffix_buckets() -> list[Column]:
    """Return hash buckets for the host's last one, two and three labels and the file extension."""
    suffixes = [substring_index(_extract_host(), ".", -n) for n in (1, 2, 3)]
    suffixes.append(regexp_extract(_extract_url_part(2), r"\.([A-Za-z0-9]{1,8})$", 1))
    return [
        pmod(F.hash(lit(suffix_type), suffix), lit(_SUFFIX_BUCKETS))
        for suffix_type, suffix in enumerate(suffixes)
    ]


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character."""

    def compute_entropy(value: Column) -> Column:
        def entropy_term(character: Column) -> Column:
            probability = 1 - length(replace(value, character)) / length(value)
            return let(probability, lambda p: -p * log2(p))

        terms = transform(array_distinct(split(value, "")), entropy_term)
        return when(value != "", array_sum(terms, "double")).otherwise(0.0)

    return let(text, compute_entropy)


def _build_features(suffix_statistics: Column) -> Column:
    url = _url_or_empty()
    host = _extract_host()
    path = _extract_url_part(2)
    query = _extract_url_part(3)
    features = [
        *[length(text) for text in (url, host, path, query)],
        *[
            safe_ratio(count_matches(text, "[0-9]"), length(text))
            for text in (url, host, path)
        ],
        *[_entropy(text) for text in (url, host, path)],
        count_matches(path, "[^/]+"),
        count_matches(host, "[^.]+"),
        count_matches(host, "-"),
        count_matches(query, "[^&;]+"),
        count_matches(url, "%"),
        url.startswith("https:"),
        *[F.ascii(substring(path, position, 1)) for position in range(2, 6)],
        *[
            suffix_statistics[bucket][stat_idx]
            for bucket in _suffix_buckets()
            for stat_idx in (0, 1)
        ],
    ]
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return vector.alias("features")
