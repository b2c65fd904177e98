"""Credential detection: a high-recall regex extracts candidates, and a random forest filters out false positives.

The forest is trained on labelled findings and compiled to a single SQL expression. A scan therefore uses only
built-in functions, runs row by row with no shuffle, and takes time linear in the text length.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    inline_outer,
    left,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from drawlake.llm.tables import bounded_sample, unpack_row, pack_row
from drawlake.storage import materialize

MASK = "[SECRET]"
CONTEXT_CHARS = 48

_SHORTEST_WORD, _LONGEST_WORD = 3, 12

# Words common in placeholders and identifiers, which a prose-only corpus would miss.
_CODE_WORDS = (
    "access account api auth change client config default dummy env environ example false get here insert key "
    "name none null password placeholder private redacted replace sample secret string test todo token true user "
    "value your"
).split()

# Publicly documented prefixes of common access keys, and context keywords that suggest what a value is.
_KEY_PREFIXES = r"^(AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|eyJ|-----BEGIN)"
_SECRET_WORDS = "(secret|token|key|pass(word|wd|phrase)?|pwd|credentials?|auth|bearer)"
_HARMLESS_WORDS = r"(commit|sha\d*|md5|hash|digest|checksum|etag|integrity|uuid|(\b|_)id|revision|version|order)"
_PLACEHOLDER_WORDS = r"\b(example|sample|dummy|fake|placeholder)\b(?!\.\w)"
_PATH_CATEGORY_PATTERNS = (
    "test|example|sample|mock|fixture|docs?/|readme",
    r"\.env|conf|secret|credential|deploy",
    r"lock|\.sum",
)

# A candidate is a private key block, any long token, or a value after = or : that has 8+ characters or follows a
# secret keyword. Whitespace runs are matched possessively and only from their start, which keeps the scan linear.
_NAME_END = r"""["']?[ \t]*+"""
_ASSIGNMENT_PREFIX = r"""[=:](?:[=>]{1,2}(?=[ \t"']))?+[ \t]*+["']?"""
_VALUE_CHAR = r"""[!-~&&[^"',;]]"""
_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_LONG_VALUE = rf"{_ASSIGNMENT_PREFIX}(?!//|-----){_VALUE_CHAR}{{8,}}+"
# Short values and token padding must not consume the separator that precedes the next value.
_SHORT_VALUE = (
    rf"(?<=[a-zA-Z])(?={_NAME_END}[=:])(?<=(?i:{_SECRET_WORDS})){_NAME_END}{_ASSIGNMENT_PREFIX}"
    rf"(?!//|{_VALUE_CHAR}{{8}}){_VALUE_CHAR}{{1,7}}(?<![=:])"
)
_TOKEN = rf"""(?<![\w+/-])[\w+/-]{{16,}}+(?:(?<!(?i:{_SECRET_WORDS}))={{1,2}}+(?!["']?{_VALUE_CHAR}{{8}}))?"""
_CANDIDATE = "|".join((_KEY_BLOCK, _LONG_VALUE, _SHORT_VALUE, _TOKEN))


@dataclass(frozen=True)
class SecretForest:
    """A trained forest: the word dictionary for its features, and one SQL expression per tree over feature array ``f``."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]

    def scores(self, features_col: str) -> Column:
        """Return the mean prediction for each feature array in ``features_col``. With no trees, every score is 1."""
        score_sql = (
            f"({' + '.join(self.trees)}) / {len(self.trees)}" if self.trees else "1D"
        )
        return expr(f"transform({features_col}, f -> {score_sql})")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, the ``findings`` at or above the threshold, ``n_secrets``, and the ``redacted`` text.

    Each finding has a 1-based ``start`` and a ``length`` in code points, and a ``score``. Null ``text`` has no
    candidates and stays null; a null path is treated as empty. Identical rows get identical results.
    """
    df = _with_candidates(docs, path_col)
    df = df.withColumn("features", _features("candidates", forest.dictionary))
    df = df.withColumn("score", forest.scores("features"))
    scored_candidates = zip_with(
        "candidates",
        "score",
        lambda candidate, score: candidate.withField("score", score),
    )
    df = df.withColumn("judged", scored_candidates)

    def redact_segment(gap: Column, finding: Column) -> Column:
        return concat_ws(
            "",
            gap,
            finding.lead,
            when(finding.score >= threshold, MASK).otherwise(finding.candidate),
        )

    secrets = F.filter("judged", lambda finding: finding.score >= threshold)
    return unpack_row(
        df,
        n_candidates=F.size("judged"),
        n_secrets=F.size(secrets),
        findings=transform(
            secrets,
            lambda finding: struct(
                finding.start.alias("start"),
                F.length(finding.candidate).alias("length"),
                finding.score.alias("score"),
            ),
        ),
        redacted=when(
            col("row.text").isNotNull(),
            array_join(zip_with("gaps", "judged", redact_segment), ""),
        ),
    )


def list_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per ``candidate`` for labelling, with its ``doc_id``, ``start``, ``path`` and surrounding text."""
    return (
        _with_candidates(docs, path_col)
        .select("row.doc_id", inline_outer("candidates"))
        .dropna(subset="start")
    )


def build_corpus_dictionary(docs: DataFrame, size: int = 4096) -> tuple[str, ...]:
    """Return the top ``size`` lowercase words by document frequency (ties alphabetical), plus common code words."""
    word_pattern = (
        rf"(?<![\p{{L}}\d])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![\p{{L}}\d])"
    )
    words = docs.select(
        explode(array_distinct(regexp_extract_all("text", lit(word_pattern), 0))).alias(
            "word"
        )
    )
    top_words = words.groupBy("word").count().orderBy(desc("count"), "word").limit(size)
    return tuple(
        sorted({*_CODE_WORDS, *top_words.agg(collect_list("word")).first()[0]})
    )


def train_secret_forest(
    findings: DataFrame,
    dictionary: tuple[str, ...],
    max_findings: int = 20_000,
    num_trees: int = 32,
    max_depth: int = 9,
    seed: int = 0,
) -> SecretForest:
    """Train on at most ``max_findings`` rows of ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

    Rows without a candidate or label are ignored, and other nulls are treated as empty strings. Each leaf
    predicts the fraction of its training rows that are secrets.
    """
    if not dictionary or not all(re.fullmatch("[a-z]+", word) for word in dictionary):
        raise ValueError("The dictionary must consist of words of the letters a to z")
    context_cols = [
        coalesce(name, lit("")).alias(name) for name in ("before", "after", "path")
    ]
    labelled = findings.filter((col("candidate") != "") & col("is_secret").isNotNull())
    sample = bounded_sample(
        labelled.select("candidate", *context_cols, "is_secret"), max_findings, seed
    )
    sample = sample.select(
        array(struct("*")).alias("one"), col("is_secret").cast("double").alias("label")
    )
    sample = materialize(
        sample.select(_features("one", dictionary)[0].alias("features"), "label"),
        "findings",
    )
    if sample.isEmpty():
        return SecretForest(dictionary, ())
    estimator = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    )
    model = estimator.fit(
        sample.withColumn("features", array_to_vector(col("features")))
    )
    return SecretForest(
        dictionary,
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        ),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a tree's debug string to nested SQL ``IF`` expressions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(f[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def _with_candidates(docs: DataFrame, path_col: str) -> DataFrame:
    """Pack each row and add its ``candidates`` and the ``gaps`` of text before, between and after them."""
    text = coalesce("text", lit(""))
    df = docs.select(
        pack_row(),
        coalesce(col(path_col).cast("string"), lit("")).alias("path"),
        regexp_extract_all(text, lit(_CANDIDATE), 0).alias("matches"),
    )
    text = coalesce("row.text", lit(""))
    df = df.withColumn(
        "gaps",
        when(F.size("matches") > 0, split(text, _CANDIDATE)).otherwise(array(text)),
    )
    end_offsets = _prefix_sums(
        transform(
            "matches", lambda match, i: F.length(col("gaps")[i]) + F.length(match)
        )
    )

    def build_candidate(end_offset: Column, i: Column) -> Column:
        match = col("matches")[i]
        gaps = col("gaps")
        prefix_pattern = f"^{_NAME_END}{_ASSIGNMENT_PREFIX}"
        prefix = regexp_extract(match, prefix_pattern, 0)
        candidate = regexp_replace(match, prefix_pattern, "")
        # Include the previous match in the context, since a long setting name is itself a candidate.
        left_context = concat_ws("", get("matches", i - 1), gaps[i], prefix)
        # Collapse alignment whitespace, which would otherwise push the setting name out of the context window.
        left_context = regexp_replace(left_context, r"[ \t]{2,}+", " ")
        return struct(
            (end_offset - F.length(candidate) + 1).alias("start"),
            prefix.alias("lead"),
            candidate.alias("candidate"),
            right(left_context, lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            "path",
        )

    return df.withColumn("candidates", transform(end_offsets, build_candidate))


def _prefix_sums(lengths: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending one sum at a time would copy the array each time."""

    def scan_step(sums: Column, step: Column) -> Column:
        return transform(
            sums,
            lambda value, i: value
            + zeroifnull(get(sums, i - F.pow(2, step).cast("int"))),
        )

    return aggregate(
        sequence(lit(0), log2(F.size(lengths) + 1).cast("int")), lengths, scan_step
    )


def _features(candidates_col: str, dictionary: tuple[str, ...]) -> Column:
    """Build a numeric feature array for each candidate in ``candidates_col``."""

    def extract_features(finding: Column, dictionary_chars: Column) -> Column:
        value = finding.candidate
        length = F.length(finding.candidate)
        left_context = lower(finding.before)
        context = lower(concat_ws(" ", finding.before, finding.after))
        char_codes = transform(split(value, ""), lambda char: F.ascii(char))
        code_deltas = zip_with(
            char_codes,
            F.slice(char_codes, 2, length),
            lambda code, next_code: next_code - code,
        )

        def match_ratio(pattern: str) -> Column:
            return regexp_count(value, lit(pattern)) / length

        transition_features = [
            match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
            match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
            F.size(F.filter(code_deltas, lambda delta: delta.between(0, 1))) / length,
        ]
        char_features = [
            match_ratio("[0-9]"),
            match_ratio("[-_./]"),
            value.rlike("^[0-9a-fA-F]+$"),
            value.rlike(_KEY_PREFIXES),
        ]
        context_flags = [
            left_context.rlike(rf"{_SECRET_WORDS}\W*(is\W+)?$"),
            left_context.rlike(rf"{_HARMLESS_WORDS}\W*(is\W+)?$"),
            left_context.rlike(f"{_ASSIGNMENT_PREFIX}$"),
            context.rlike(_SECRET_WORDS),
            context.rlike(_PLACEHOLDER_WORDS),
        ]
        path_flags = [
            lower(finding.path).rlike(pattern) for pattern in _PATH_CATEGORY_PATTERNS
        ]
        features = (
            length,
            *transition_features,
            *char_features,
            dictionary_chars / length,
            *path_flags,
            *context_flags,
        )
        return array(*[feature.cast("double") for feature in features])

    return zip_with(
        candidates_col,
        _count_dictionary_chars(candidates_col, dictionary),
        extract_features,
    )


def _count_dictionary_chars(candidates_col: str, dictionary: tuple[str, ...]) -> Column:
    """Count the characters in each candidate that are covered by a dictionary word."""
    longest_word_sql = f"""array_max(filter(
        transform(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), size -> left(ahead, size)),
        word -> word IN ({", ".join(map(repr, dictionary))})
    ))"""
    return expr(f"""transform({candidates_col}, found -> aggregate(
            transform(
                regexp_extract_all(lower(found.candidate), '(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).', 1),
                ahead -> coalesce(length({longest_word_sql}), 0)
            ),
            named_struct('covered', 0, 'reach', 0),
            (so_far, word_length) -> named_struct(
                'covered', so_far.covered + int(greatest(so_far.reach, word_length) > 0),
                'reach', greatest(so_far.reach, word_length) - 1
            ),
            whole -> whole.covered
        ))""")
