"""Detect synonymous issue labels, such as ``bug`` and ``kind/defect``.

To avoid pairwise label comparisons, each discriminative title word is assigned to the most frequent
label associated with it (its ``owner``), and a title's *topic* is the owner of its words. Every
other label is then scored against the topics of its own titles, using the log odds of three signals:

- its titles have that topic at the same rate as the owner's titles;
- it replaces the owners and their synonyms on an issue instead of co-occurring with them;
- its name shares a word with the owner's name.

Issues with the same title have a combined weight of one, so mirrored and renumbered issues add no
evidence. A rare label has little evidence, so it only matches when all signals agree.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    struct,
    trim,
    when,
)

from repotide.functions.fields import tokenize_title
from repotide.functions.numbers import total
from repotide.operators.graphs import resolve_chains
from repotide.operators.upsert import keep_latest_per_key
from repotide.runtime import materialize

# With enough issues even weak associations are significant, so also require a minimum effect size:
# the lift of each of a label's words, and their combined excess occurrences per title.
MIN_LIFT = 1.5
MIN_EXCESS_WORDS = 0.4
# Expected rate at which an issue has two category labels (those distinguishable by title).
KIND_COOCCURRENCE_RATE = 0.05
MAX_SHARED_REPO_FRACTION = 0.25
_ISSUE_KEY = ["repo", "number"]


def group_label_synonyms(issues: DataFrame) -> DataFrame:
    """Return each lowercased ``label`` with its group's ``canonical_label`` and its issue count.

    Names that differ only in spaces, hyphens or underscores are normalized to one term. A term is
    merged into a more frequent one if its ``affinity``, the estimated probability that they are
    synonyms, exceeds 0.5. ``affinity`` is null for labels that were not merged into another term.
    """
    label_uses = materialize(_get_label_uses(issues), "label-uses")
    links = materialize(
        _drop_cooccurring_links(_find_synonym_links(label_uses), label_uses),
        "label-links",
    )
    roots = resolve_chains(
        links.select(col("term").alias("node"), col("owner").alias("next"))
    )
    label_counts = label_uses.groupBy("term", "label").agg(count("*").alias("n_issues"))
    top_label = min_by("label", struct(-col("n_issues"), "label"))
    canonical_labels = label_counts.groupBy(col("term").alias("root")).agg(
        top_label.alias("canonical_label")
    )
    return (
        label_counts.join(links, "term", "left")
        .join(roots.select(col("node").alias("term"), "end"), "term", "left")
        .withColumn("root", coalesce("end", "term"))
        .join(canonical_labels, "root")
        .select(
            "label",
            "canonical_label",
            "n_issues",
            F.round("affinity", 6).alias("affinity"),
        )
    )


def _get_label_uses(issues: DataFrame) -> DataFrame:
    """Return one row per issue and label ever applied to it, with the tokenized title."""
    term = trim(regexp_replace("label", r"[\s_-]+", " "))
    return (
        issues.select("*", explode("labels.name").alias("name"))
        .dropna(subset="name")
        .groupBy(*_ISSUE_KEY, lower("name").alias("label"))
        .agg(F.max(struct("fetched_at", "title"))["title"].alias("title"))
        .select(
            *_ISSUE_KEY,
            "label",
            term.alias("term"),
            tokenize_title("title").alias("words")
        )
    )


def _find_synonym_links(label_uses: DataFrame) -> DataFrame:
    """Link each term to its most likely synonym among more frequent terms, keeping links acyclic.

    Lookup tables are materialized so that adaptive query execution (AQE) can split skewed keys.
    """
    by_title = label_uses.select(*_ISSUE_KEY, "words").distinct().groupBy("words")
    title_weights = materialize(by_title.agg((1 / count("*")).alias("share")), "titles")
    term_uses = (
        label_uses.select(*_ISSUE_KEY, "term", "words")
        .distinct()
        .join(title_weights, "words")
    )
    term_counts = materialize(
        term_uses.groupBy("term").agg(_weighted_title_count().alias("uses")), "terms"
    )
    term_uses = materialize(term_uses.join(term_counts, "term"), "term-uses")
    n_titles = max(title_weights.count(), 1)
    # Correct for multiple comparisons: with more terms, some score higher purely by chance.
    prior_penalty = math.log(term_counts.count() + 2)
    title_scores = materialize(
        _score_title_evidence(term_uses, n_titles, prior_penalty), "label-topics"
    )

    # The second pass rescores all terms, treating first-pass synonyms as category terms too.
    owners = category_terms = title_scores.select(col("owner").alias("term"))
    for _ in range(2):
        substitution_scores = _score_substitution_evidence(
            term_uses, category_terms, n_titles
        )
        # Cap the substitution evidence so that it cannot produce a link on its own.
        log_odds = (
            col("evidence") + least("alone", lit(prior_penalty)) - prior_penalty - 1.5
        )
        scored = title_scores.join(substitution_scores, "term").select(
            "term", "owner", log_odds.alias("odds")
        )
        links = materialize(
            keep_latest_per_key(scored.filter("odds > 0"), ["term"], ["odds"]),
            "label-links",
        )
        category_terms = owners.union(links.select("term"))
    return links.select(
        "term", "owner", (1 / (1 + exp(-col("odds")))).alias("affinity")
    )


def _score_title_evidence(
    term_uses: DataFrame, n_titles: int, prior_penalty: float
) -> DataFrame:
    """Compute title and name log odds per term and more frequent topic ``owner`` of its titles."""
    topic_scores = (
        term_uses.select("words", explode("words").alias("word"))
        .distinct()
        .join(_assign_words_to_terms(term_uses, n_titles), "word")
        .groupBy("words", "owner")
        .agg(F.round(F.sum("weight"), 6).alias("pull"))
    )
    topics = materialize(
        keep_latest_per_key(topic_scores, ["words"], ["pull"]), "title-topics"
    )
    topic_counts = (
        term_uses.join(topics, "words")
        .groupBy("term", "uses", "owner")
        .agg(_weighted_title_count())
    )
    owner_rates = topic_counts.filter("term = owner").selectExpr(
        "owner", "uses AS owner_uses", "(count + 1) / (uses + 2) AS rate"
    )
    base_rates = topics.groupBy("owner").agg(
        (count("*") / (n_titles + 1)).alias("chance")
    )
    owners = materialize(
        owner_rates.join(base_rates, "owner").filter("rate > chance"), "topic-owners"
    )
    title_score = _log_likelihood_ratio(col("count"), col("rate"), col("chance"))
    name_score = when(
        arrays_overlap(_label_stem("term"), _label_stem("owner")), prior_penalty
    ).otherwise(0.0)
    return (
        topic_counts.join(owners, "owner")
        .filter(struct("uses", "term") < struct("owner_uses", "owner"))
        .select("term", "owner", (title_score + name_score).alias("evidence"))
    )


def _assign_words_to_terms(term_uses: DataFrame, n_titles: int) -> DataFrame:
    """Return each discriminative ``word`` with its ``owner`` term and its log lift as ``weight``."""
    word = explode("words").alias("word")
    by_word = term_uses.select("words").distinct().select(word).groupBy("word")
    base_rates = materialize(
        by_word.agg((count("*") / n_titles).alias("chance")), "title-words"
    )
    counts = (
        term_uses.select("*", word)
        .groupBy("term", "uses", "word")
        .agg(_weighted_title_count())
    )
    rate = col("count") / col("uses")
    base_rate = col("chance")
    # Excess count in standard deviations. The square root stabilizes the variance for rare words.
    z_score = 2 * (sqrt("count") - sqrt(col("uses") * base_rate))
    # There can be many rare terms, so the largest z-score expected by chance is higher for them.
    noise_threshold = sqrt(2 * log(n_titles / col("uses")))
    is_significant = (z_score >= greatest(noise_threshold, lit(2.0))) & (
        rate >= MIN_LIFT * base_rate
    )
    assigned = keep_latest_per_key(
        counts.join(base_rates, "word").filter(is_significant),
        ["word"],
        ["uses", "term"],
    )
    excess = assigned.groupBy("term").agg(F.sum(rate - base_rate).alias("excess"))
    selected = assigned.join(excess.filter(col("excess") >= MIN_EXCESS_WORDS), "term")
    weight = log(rate / base_rate).alias("weight")
    return materialize(
        selected.select("word", col("term").alias("owner"), weight), "owned-words"
    )


def _score_substitution_evidence(
    term_uses: DataFrame, category_terms: DataFrame, n_titles: int
) -> DataFrame:
    """Compute log odds (``alone``) from how rarely a term co-occurs with a more frequent category."""
    category_uses = term_uses.join(category_terms, "term", "left_semi")
    base_rate = (
        category_uses.select(*_ISSUE_KEY, "share")
        .distinct()
        .agg(_weighted_title_count())
        .first()[0]
        / n_titles
    )
    base_rate = min(max(base_rate, KIND_COOCCURRENCE_RATE), 1 - KIND_COOCCURRENCE_RATE)
    top_categories = category_uses.groupBy(*_ISSUE_KEY).agg(
        F.max(struct("uses", "term")).alias("leading")
    )
    n_cooccurring = _weighted_title_count(struct("uses", "term") < col("leading"))
    score = _log_likelihood_ratio(
        n_cooccurring, lit(KIND_COOCCURRENCE_RATE), lit(base_rate)
    ).alias("alone")
    return (
        term_uses.join(top_categories, _ISSUE_KEY, "left")
        .groupBy("term", "uses")
        .agg(score)
    )


def _drop_cooccurring_links(links: DataFrame, label_uses: DataFrame) -> DataFrame:
    """Drop links between labels that are often used in the same repo.

    A repo that uses both labels treats them as distinct, like ``bug`` and ``crash``.
    """
    term_repos = label_uses.select("term", "repo").distinct()
    owner_repos = term_repos.toDF("owner", "repo").withColumn("uses_both", lit(True))
    return (
        term_repos.join(links, "term")
        .join(owner_repos, ["owner", "repo"], "left")
        .groupBy(*links.columns)
        .agg((count("uses_both") / count("*")).alias("shared_repos"))
        .filter(col("shared_repos") <= MAX_SHARED_REPO_FRACTION)
        .drop("shared_repos")
    )


def _weighted_title_count(condition: Column | None = None) -> Column:
    """Sum a group's title weights, rounded so the result does not depend on summation order."""
    weight = col("share") if condition is None else when(condition, col("share"))
    return F.round(total(weight), 9).alias("count")


def _log_likelihood_ratio(
    hits: Column, synonym_rate: Column, base_rate: Column
) -> Column:
    """Return the binomial log-likelihood ratio of the two rates, given ``hits`` out of ``uses``."""
    misses = col("uses") - hits
    return hits * log(synonym_rate / base_rate) + misses * log(
        (1 - synonym_rate) / (1 - base_rate)
    )


def _label_stem(col_name: str) -> Column:
    """Extract the first three letters of a label's last word. Earlier words are only qualifiers."""
    return regexp_extract_all(col_name, lit(r"(?<!\p{L})(\p{L}{3})\p{L}*+\P{L}*+$"), 1)
