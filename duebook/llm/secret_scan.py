"""Detection of keys, tokens and passwords in text, with a random forest to filter false positives.

A high-recall pattern matches every long token and quoted value, so most candidates are checksums,
identifiers, placeholders or long words. A forest trained on labelled findings classifies them by
length, character transitions, dictionary coverage, path and context keywords. The scan uses only
DataFrame expressions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.columns import count_matches, let, text_or_empty
from duebook.llm.forest import Forest

# Eight or more characters between quotes, or sixteen or more from the Base64 and URL-safe alphabets.
CANDIDATE_PATTERN = r"""(?<=["'])[^\s"']{8,}+(?=["'])|[A-Za-z0-9+/_-]{16,}+={0,2}"""

# Words that commonly appear in identifiers and placeholders.
COMMON_WORDS = tuple("""
    abstract access account add api application auth base buffer build cache change check class
    client code config connection content context controller count create data default delete
    document dummy element error event example factory field file find format function get handler
    here http index info input insert instance item key length list listener load local manager max
    message method model module name new node number object option order output page password path
    placeholder provider public query read remove replace request resource response result sample
    secret server service session set size source state status string system table test text the
    this time token type update user value version view with write your
    """.split())

# Context keywords that suggest a credential or a benign value, respectively.
_SECRET_KEYWORDS = "token|secret|passw|pwd|credential|bearer|auth|key"
_BENIGN_KEYWORDS = (
    "sha|md5|hash|checksum|digest|commit|revision|etag|uuid|example|sample|dummy"
)

# Patterns that categorise paths by their typical file contents.
_PATH_PATTERNS = {
    "in_samples": r"(^|[/_.-])(tests?|specs?|fixtures?|examples?|samples?|docs?|readme)([/_.-]|$)",
    "in_settings": r"config|settings|credentials|secrets|\.(env|ini|properties|toml|ya?ml)$",
    "in_generated": r"(^|/)(vendor|node_modules|dist)/|[.-]lock\b|\.(sum|map|min\.js)$",
}

_CONTEXT_CHARS = 48
_SHORTEST_WORD, _LONGEST_WORD = 3, 12
_FINDING_COLUMNS = ("candidate", "before", "after", "path")


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def frequent_words(docs: DataFrame, top_n: int) -> list[str]:
    """Return the ``top_n`` most frequent lowercase words in ``text``, to extend a dictionary."""
    word_pattern = rf"(?<!\p{{L}})[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?!\p{{L}})"
    words = F.explode(
        F.regexp_extract_all(text_or_empty("text"), F.lit(word_pattern), 0)
    )
    counts = docs.select(words.alias("word")).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(top_n)]


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Return one row per ``CANDIDATE_PATTERN`` match in the full ``text``, to label or score.

    The output columns are ``doc_id``, ``path``, ``candidate``, its ``start`` and exclusive ``end``
    as code point offsets, and the context immediately ``before`` and ``after`` it.
    """
    text = text_or_empty("text")

    def build_rows(matches: Column, gaps: Column) -> Column:
        def build_row(end: Column, i: Column) -> Column:
            left_context = F.concat_ws(
                "", F.get(gaps, i - 1), F.get(matches, i - 1), gaps[i]
            )
            right_context = F.concat_ws(
                "", gaps[i + 1], F.get(matches, i + 1), F.get(gaps, i + 2)
            )
            return F.struct(
                matches[i].alias("candidate"),
                (end - F.length(matches[i])).cast("long").alias("start"),
                end.cast("long").alias("end"),
                F.right(left_context, F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(right_context, F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(_prefix_sums(segment_lengths), build_row)

    rows = let(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(
                F.split(text, CANDIDATE_PATTERN), lambda gaps: build_rows(matches, gaps)
            ),
        ),
    )
    return docs.select(
        "doc_id", F.col(path_col).cast("string").alias("path"), F.inline(rows)
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending to an array would be quadratic."""
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int")),
        values,
        lambda acc, step: F.transform(
            acc,
            lambda x, i: x + F.zeroifnull(F.get(acc, i - F.pow(2, step).cast("int"))),
        ),
    )


def finding_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build named feature columns from ``candidate``, ``before``, ``after`` and ``path``."""
    candidate, before, after, path = map(text_or_empty, _FINDING_COLUMNS)
    length = F.greatest(F.length(candidate), F.lit(1))
    preceding_word = F.lower(F.regexp_extract(before, r"([\w-]+)\W*$", 1))
    context = F.lower(F.concat_ws(" ", before, after))

    def match_ratio(pattern: str) -> Column:
        return count_matches(candidate, pattern) / length

    features = {
        "length": length,
        "class_changes": match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "letter_digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_ratio("[a-z](?=[A-Z])"),
        "vowel_changes": match_ratio("(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "separators": match_ratio("[/_.-]"),
        "dictionary_coverage": _count_dictionary_chars(F.lower(candidate), dictionary)
        / length,
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "named_secret": preceding_word.rlike(_SECRET_KEYWORDS),
        "named_harmless": preceding_word.rlike(_BENIGN_KEYWORDS),
        "secret_cues": count_matches(context, _SECRET_KEYWORDS),
        "harmless_cues": count_matches(
            context, rf"(?<![a-z])(?:{_BENIGN_KEYWORDS})(?![a-z])"
        ),
        **{
            name: F.lower(path).rlike(pattern)
            for name, pattern in _PATH_PATTERNS.items()
        },
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _count_dictionary_chars(text: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters of lowercase ``text`` that are covered by a dictionary word."""
    lengths = F.lit(list(range(_SHORTEST_WORD, _LONGEST_WORD + 1)))

    def get_covered_positions(letters: Column, i: Column) -> Column:
        prefixes = F.transform(lengths, lambda length: F.left(letters, length))
        longest_match = F.array_max(
            F.filter(prefixes, lambda prefix: prefix.isin(*dictionary))
        )
        return F.sequence(i + 1, i + F.length(longest_match))

    lookaheads = F.regexp_extract_all(
        text, F.lit(f"(?=([a-z]{{0,{_LONGEST_WORD}}}))"), 1
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(lookaheads, get_covered_positions)))
        )
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = COMMON_WORDS,
    max_examples: int = 20_000,
    n_trees: int = 32,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train a model on rows in the ``find_candidates`` format with a boolean ``is_secret`` label.

    At most ``max_examples`` distinct findings are sampled by hash. Unlabelled rows are ignored, and
    nulls in other columns are treated as empty strings.
    """
    labelled = findings.select(
        *_FINDING_COLUMNS, F.col("is_secret").cast("double").alias("label")
    )
    deduplicated = labelled.where(F.col("label").isNotNull()).distinct()
    hash_ordered = deduplicated.orderBy(
        F.xxhash64(F.lit(seed), *labelled.columns), *labelled.columns
    )
    features = finding_features(dictionary)
    examples = hash_ordered.limit(max_examples).withColumns(features)
    return SecretModel(
        Forest.fit(examples, list(features), n_trees, max_depth, seed), dictionary
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_col: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Return ``find_candidates`` rows with a ``score`` and ``is_secret`` (``score >= threshold``).

    Null or empty text has no candidates, and a null path matches no path category. Duplicate rows
    are reported separately, null ids are preserved, and other columns are ignored. A model trained
    on no findings filters nothing out: it scores every candidate 1.
    """
    candidates = find_candidates(docs, path_col)
    score = F.coalesce(model.forest.vote(), F.lit(1.0)).alias("score")
    scored = candidates.withColumns(finding_features(model.dictionary))
    scored = scored.select(*candidates.columns, score)
    return scored.withColumn("is_secret", F.col("score") >= threshold)
