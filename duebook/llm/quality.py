"""Document quality rules and host-level quality filtering.

A host that mostly publishes low-quality content is rejected with all its documents, including those
that pass the rules. Raw failure rates would reject a host based on a single page, so they are
shrunk toward a beta prior estimated from all hosts. All logic uses DataFrame expressions. Text is
read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    text_or_empty,
    split_words,
)
from duebook.sources.scratch import materialize

_WINDOW_WORDS = 3

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0

# A host is a hot key if it has more than 1 / _MAX_HOT_HOSTS of all documents, so the number of hot
# hosts is always below this value.
_MAX_HOT_HOSTS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality rules. A document exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    min_word_length: int = 2
    max_word_length: int = 15

    def failed(self) -> Column:
        """Return the names of the rules a document fails, based on its metric columns."""
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        violations = {
            "too_short": n_words < self.min_words,
            "repeated_phrases": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "repeated_lines": (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            ),
            "word_length": ~word_chars.between(
                self.min_word_length * n_words, self.max_word_length * n_words
            ),
        }
        return F.array_compact(
            F.array(*(F.when(cond, name) for name, cond in violations.items()))
        )


class BetaPrior(NamedTuple):
    """The expected failure rate of an unseen host, and its weight as a document pseudo-count."""

    mean: float
    strength: float


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics computed over the full text.

    The fields count words (``n_words``), code points in words (``word_chars``), characters in
    ``#*$%&|<>`` (``n_symbols``), lines containing a word (``n_lines``), such lines that duplicate
    an earlier one (``n_dup_lines``), and words covered by a repeated trigram (``n_repeat_words``).
    """

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda tokens: let(content_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Entries have the form "word word word position", so sorting makes equal trigrams adjacent.
    """

    def build_entry(i: Column) -> Column:
        ngram = (tokens[i + offset] for offset in range(_WINDOW_WORDS))
        return F.concat_ws(" ", *ngram, i.cast("string"))

    def find_duplicates(entries: Column) -> Column:
        return let(
            F.transform(
                entries, lambda entry: F.substring_index(entry, " ", _WINDOW_WORDS)
            ),
            lambda ngrams: F.filter(
                entries,
                lambda _, i: (ngrams[i] == F.get(ngrams, i - 1))
                | (ngrams[i] == F.get(ngrams, i + 1)),
            ),
        )

    def get_word_positions(entry: Column) -> Column:
        start = F.substring_index(entry, " ", -1).cast("int")
        return F.sequence(start, start + _WINDOW_WORDS - 1)

    starts = F.sequence(F.lit(0), F.size(tokens) - _WINDOW_WORDS)
    duplicates = let(F.sort_array(F.transform(starts, build_entry)), find_duplicates)
    covered_positions = F.array_distinct(
        F.flatten(F.transform(duplicates, get_word_positions))
    )
    return F.when(F.size(tokens) > _WINDOW_WORDS, F.size(covered_positions)).otherwise(
        0
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to ``host_failures / host_docs`` using the method of moments.

    Hosts are weighted equally so that a large one cannot dominate the prior. The maximum strength
    is used if sampling noise explains all the variance or there is too little data to estimate it.
    """
    failure_rate = F.col("host_failures") / F.col("host_docs")
    moments = host_stats.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("host_docs"))
    )
    mean, variance, mean_inverse_size = moments.first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return quality metrics, host-level results and a ``kept`` flag for each row of ``docs``.

    The output columns are ``doc_id``, ``host``, the ``text_metrics`` fields, ``failed_rules``,
    ``host_docs``, ``host_failures``, ``host_rate`` (the smoothed failure rate), ``host_rejected``
    (that rate exceeds ``max_host_rate``) and ``kept`` (the document passes every rule and its host
    is not rejected).

    Null text is treated as empty, so it fails as too short. Documents with a null host are
    aggregated together, but are excluded from the prior and from host-level rejection. Duplicate
    rows are counted separately, null ids are preserved, and other columns are ignored.
    """
    doc_metrics = materialize(
        docs.select(
            "doc_id",
            (F.col(host) if isinstance(host, str) else host)
            .cast("string")
            .alias("host"),
            text_metrics(text_or_empty("text")).alias("measures"),
        ).select("doc_id", "host", "measures.*")
    ).withColumn("failed_rules", rules.failed())
    has_failures = F.size("failed_rules") > 0
    has_host = F.col("judged_host").isNotNull()
    host_stats = materialize(
        doc_metrics.groupBy(F.col("host").alias("judged_host")).agg(
            F.count("*").alias("host_docs"),
            F.count_if(has_failures).alias("host_failures"),
        )
    )
    mean, strength = fit_prior(host_stats.where(has_host))
    smoothed_rate = (F.col("host_failures") + mean * strength) / (
        F.col("host_docs") + strength
    )
    host_results = host_stats.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_rejected": has_host & (smoothed_rate > max_host_rate),
        }
    )
    return _join_host_results(doc_metrics, host_results).withColumn(
        "kept", ~has_failures & ~F.col("host_rejected")
    )


def _join_host_results(doc_metrics: DataFrame, host_results: DataFrame) -> DataFrame:
    """Join on host, broadcasting the few hot hosts so only other hosts' documents are shuffled."""
    same_host = F.col("host").eqNullSafe(F.col("judged_host"))
    is_hot = F.col("host_docs") * _MAX_HOT_HOSTS > doc_metrics.count()
    hot_hosts = F.broadcast(host_results.where(is_hot))
    non_hot_docs = doc_metrics.join(hot_hosts, same_host, "left_anti").join(
        host_results.where(~is_hot), same_host
    )
    return (
        doc_metrics.join(hot_hosts, same_host)
        .unionByName(non_hot_docs)
        .drop("judged_host")
    )
