"""Secret scanning: a broad regex finds candidates, and a random forest filters out false positives.

The forest is trained with Spark ML and compiled to a single SQL expression, so a scan is a projection of built-in
functions. It needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    lit,
    log2,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from riskward.llm.frames import bind, with_struct_fields

REDACTION = "[SECRET]"

# A candidate is a complete PEM block or JWT, a value of at least 8 characters after an assignment, or any run of
# at least 20 base64 characters.
_ASSIGNMENT_PREFIX = r"""[=:] ?["']?"""
_PADDING = r"""(?:==?(?![\w"']))?"""
_PEM_BLOCK = r"-----BEGIN [A-Z ]++-----(?:[^-]++|-(?!-))*+-----END [A-Z ]++-----"
_JWT = r"eyJ[\w-]++\.[\w-]++\.[\w-]++"
_VALUE = r"""[^\s"',;=:/][^\s"',;=]{7,}+"""
_BASE64_RUN = r"[\w+/-]{20,}+"
# Standalone candidates start with ten characters in this range. Checking that first skips three alternatives for most words.
_MIN_LENGTH_LOOKAHEAD = "(?=[+-z]{10})"
CANDIDATE_PATTERN = f"{_ASSIGNMENT_PREFIX}(?:{_PEM_BLOCK}|{_VALUE}{_PADDING})|{_MIN_LENGTH_LOOKAHEAD}(?:{_PEM_BLOCK}|{_JWT}|{_BASE64_RUN}{_PADDING})"

# Number of characters on each side of a candidate that are searched for context keywords.
CONTEXT_CHARS = 32

# Words that are common in identifiers, placeholders and paths but rare in random keys.
DICTIONARY = tuple(
    """access account and api application auth change class client code config content create data default dummy
    enter env environ error example fake file for from function get goes handler here http index info input insert
    item key list local main manager message model name none not null number object page pass password path
    placeholder private public redacted replace request required response result sample secret server service set
    settings string system test text that the this time token type undefined update user value version with your
    """.split()
)

# Key prefixes used by well-known services.
KEY_PREFIX = r"^(AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(live|test)_|sk-|hf_|npm_|eyJ)"

# Keywords that indicate a credential, and keywords that indicate a likely false positive.
SECRET_WORDS = (
    "token|secret|passw(or)?d|passphrase|pwd|key|auth|authorization|bearer|credentials?"
)
HARMLESS_WORDS = r"sha-?\d*|md5|checksum|commit|revision|etag|digest|integrity|hash|uuid|(?<![a-z])id"


def extract_finding_features(
    candidate: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> dict[str, Column]:
    """Return the classifier's feature columns for a finding. No argument may be null."""
    length = greatest(F.length(candidate), lit(1))
    dictionary_pattern = "|".join(
        re.escape(word) for word in sorted(dictionary, key=len, reverse=True)
    )
    char_classes = translate(
        candidate, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
    )

    def matched_fraction(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(candidate, pattern, "")) / length

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)({keywords})(\W+(is|was))?\W*$")

    return {
        "length": length,
        "class_transitions": regexp_count(char_classes, lit(r"(.)(?!\1|$)")) / length,
        "digit_transitions": regexp_count(char_classes, lit("0(?=[aA])|[aA](?=0)"))
        / length,
        "repeated_characters": regexp_count(candidate, lit(r"(.)(?=\1)")) / length,
        "digits": matched_fraction("[0-9]"),
        "separators": matched_fraction("[-_./]"),
        "dictionary_coverage": matched_fraction(f"(?i){dictionary_pattern}"),
        "key_prefix": candidate.rlike(KEY_PREFIX)
        | candidate.rlike("^-----BEGIN [A-Z ]*PRIVATE KEY"),
        "armoured": candidate.startswith("-----BEGIN "),
        "url_password": before.rlike(r"://[^\s/@]*:$") & candidate.contains("@"),
        "settings_path": path.rlike(
            r"(?i)\.env|conf|credential|secret|\.(ya?ml|ini|properties)$"
        ),
        "sample_path": path.rlike("(?i)test|example|sample|fixture|docs?/"),
        "secret_word_before": is_preceded_by(SECRET_WORDS),
        "harmless_word_before": is_preceded_by(HARMLESS_WORDS),
        "sample_word_near": concat(before, after).rlike(
            "(?i)example|sample|dummy|fake|placeholder"
        ),
        "assigned": before.rlike(f"{_ASSIGNMENT_PREFIX}$"),
        "quoted": after.rlike("""^["']"""),
    }


def _feature_array(*args) -> Column:
    return array(
        *(
            feature.cast("double")
            for feature in extract_finding_features(*args).values()
        )
    )


@dataclass(frozen=True)
class SecretForest:
    """Random forest for secret detection. Each tree is a leaf vote (0 or 1) or ``(feature index, threshold, left, right)``."""

    trees: tuple
    dictionary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        num_trees: int = 21,
        max_depth: int = 8,
        seed: int = 0,
    ) -> SecretForest:
        """Train on all reviewed findings: ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

        Unlabelled rows are dropped and null strings are treated as empty. With no labelled rows, there are no known
        false positives, so the model reports every candidate.
        """
        candidate, before, after, path = (
            nvl(name, lit("")) for name in ("candidate", "before", "after", "path")
        )
        before = F.right(before, lit(CONTEXT_CHARS))
        after = F.left(after, lit(CONTEXT_CHARS))
        features = array_to_vector(
            _feature_array(candidate, before, after, path, dictionary)
        ).alias("features")
        training_df = findings.select(
            features, col("is_secret").cast("double").alias("label")
        ).dropna(subset="label")
        if training_df.isEmpty():
            return cls((1.0,), tuple(dictionary))
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        tree_dumps = (
            iter(tree.toDebugString.splitlines()[1:])
            for tree in classifier.fit(training_df).trees
        )
        return cls(tuple(map(_parse_tree, tree_dumps)), tuple(dictionary))

    def score(
        self, candidate: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the fraction of trees that classify a finding as a secret."""
        votes_sql = " + ".join(map(_tree_to_sql, self.trees))
        score_lambda = expr(f"features -> ({votes_sql}) / {len(self.trees)}")
        features = _feature_array(candidate, before, after, path, self.dictionary)
        return call_function("transform", array(features), score_lambda)[0]


def _parse_tree(lines: Iterator[str]) -> tuple | float:
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return float(line.split()[-1])
    left = _parse_tree(lines)
    next(lines)
    return int(split[1]), float(split[2]), left, _parse_tree(lines)


def _tree_to_sql(tree: tuple | float) -> str:
    if isinstance(tree, float):
        return f"{tree}D"
    feature, threshold, left, right = tree
    return f"if(features[{feature}] <= {threshold!r}D, {_tree_to_sql(left)}, {_tree_to_sql(right)})"


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Score every candidate in each full text, and redact those scoring at least ``threshold``.

    Adds ``n_candidates``, ``n_secrets``, ``secrets`` (``start`` and exclusive ``end`` in code points, and ``score``)
    and ``redacted_text``, in which each secret is replaced by ``REDACTION``. ``path_col`` holds the file path or
    source name; null is treated as empty. A null or empty text has no candidates and is returned unchanged. There is
    no limit on text length or on the number of candidates.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))
    path = coalesce(col(path_col).cast("string"), lit("")) if path_col else lit("")

    def scan_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return bind(
            gaps,
            lambda gaps: bind(
                _score_candidates(matches, gaps, path, forest),
                lambda f: build_result(f, gaps),
            ),
        )

    def build_result(findings: Column, gaps: Column) -> Column:
        def is_secret(finding: Column) -> Column:
            return finding["score"] >= threshold

        def redact_finding(finding: Column) -> Column:
            return concat(
                finding["gap"],
                when(is_secret(finding), REDACTION).otherwise(finding["candidate"]),
            )

        n_secrets = size(F.filter(findings, is_secret)).cast("long")
        redacted = concat(
            array_join(transform(findings, redact_finding), ""), element_at(gaps, -1)
        )
        return struct(
            size(findings).cast("long").alias("n_candidates"),
            n_secrets.alias("n_secrets"),
            F.filter(_with_offsets(findings), is_secret).alias("secrets"),
            when(n_secrets > 0, redacted)
            .otherwise(col(text_col))
            .alias("redacted_text"),
        )

    # Exploding a single-element array stops Spark from inlining the scan into every filter and field that uses it.
    return with_struct_fields(
        docs,
        explode(
            transform(
                array(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)), scan_matches
            )
        ),
    )


def _score_candidates(
    matches: Column, gaps: Column, path: Column, forest: SecretForest
) -> Column:
    """Return each match's ``gap`` (the text since the previous candidate), ``candidate`` and ``score``."""

    def parse_match(match: Column, index: Column) -> Column:
        gap = concat(gaps[index], regexp_extract(match, f"^{_ASSIGNMENT_PREFIX}", 0))
        return struct(
            gap.alias("gap"),
            regexp_replace(match, f"^{_ASSIGNMENT_PREFIX}", "").alias("candidate"),
            F.right(gap, lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    def add_score(finding: Column) -> Column:
        return finding.withField(
            "score",
            forest.score(
                finding["candidate"], finding["before"], finding["after"], path
            ),
        )

    return transform(transform(matches, parse_match), add_score)


def _with_offsets(findings: Column) -> Column:
    """Compute each finding's offsets. The prefix sum doubles its stride at each step, so it scales to many findings."""

    def prefix_sum_step(sums: Column, step: Column) -> Column:
        return transform(
            sums,
            lambda x, i: x + nvl(get(sums, i - F.pow(2, step).cast("int")), lit(0)),
        )

    def to_span(finding: Column, end: Column) -> Column:
        start = end - F.length(finding["candidate"])
        return struct(
            start.alias("start"), end.alias("end"), finding["score"].alias("score")
        )

    lengths = transform(
        findings, lambda f: (F.length(f["gap"]) + F.length(f["candidate"])).cast("long")
    )
    steps = sequence(lit(0), log2(size(findings) + 1).cast("int"))
    return zip_with(
        findings,
        aggregate(steps, lengths.cast("array<long>"), prefix_sum_step),
        to_span,
    )
