"""Detect and redact credentials: a broad regex finds candidates and a random forest filters out false positives.

The scan is a single projection of Spark SQL functions, with no Python on the executors and no shuffle.

Any value assigned to a name ending in a secret keyword is a candidate, regardless of length or spacing. A quoted
value ends at the closing quote on the same line. An unquoted value ends at the next whitespace, quote or assignment.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.reuse import prevent_filter_pushdown
from caseload.llm.forest import Forest

MASK = "[SECRET]"
MAX_EXAMPLES = 100_000
CONTEXT_CHARS = 40

# Words commonly found in placeholders and identifiers.
DICTIONARY = """
access account admin api app application array auth base buffer build cache change class client cloud code common
config connection content context controller create current data database default delete demo description dev
document domain dummy element enter env environ error event example exception factory fake false field file format
function get handler header here hidden host http index input insert instance interface internal item java key list
load local login main manager message method model module name none null number object option org output package
param pass password path placeholder private prod project property provider public read redacted replace request
required resource response result sample secret server service session set settings source src static storage store
string system test text the this todo token true type undefined update url user util value variable version view
with write your
""".split()
# Credential prefixes used by well-known services.
ISSUER_PREFIXES = r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|eyJ|-----BEGIN"
PASSWORD_WORDS = r"pass(?:word|wd|phrase)?|pwd"
KEY_WORDS = rf"{PASSWORD_WORDS}|secret|token|key|credentials?|auth|bearer|basic"
SECRET_WORDS = rf"{KEY_WORDS}|://[^\s:/]+"
HARMLESS_WORDS = r"sha\d*|md5|hash|checksum|digest|commit|revision|etag|integrity|id|version|public.key|path|class"
PLACEHOLDER_WORDS = r"example|sample|dummy|placeholder|fake|replace|e\.g\."
SAMPLE_PATHS = r"test|spec|example|sample|fixture|mock|docs?/|readme|\.md$|\.lock$"
SETTINGS_PATHS = r"\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.ini$|\.properties$|\.pem$"

_KEY_LABEL = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# The header lines of an encrypted key contain hyphens. A truncated key ends at its last long line of base64.
_KEY_BLOCK = rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}|(?:\s++[\w+/=]{{32,}}+)++)"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/]{1,64}:)[!-~&&[^@/]]{4,}+(?=@)"
_AFTER_KEY_WORD = rf"(?<=(?i:{KEY_WORDS}))"
# An assignment operator after a keyword starts a new candidate, so no other match may consume it.
_NO_KEY_ASSIGNMENT = rf"(?!(?=[=:](?!//|[=:])){_AFTER_KEY_WORD})"
_ASSIGNED_VALUE = rf"""(?<=[=:][ \t]{{0,3}}["']?|[Bb]earer |: Basic )(?!//|=)(?:{_NO_KEY_ASSIGNMENT}[!-~&&[^"'`,;]]){{8,}}+"""
_LONG_TOKEN = rf"""[\w+/-]{{20,}}+(?:\.[\w-]{{10,}}+){{0,4}}+(?:{_NO_KEY_ASSIGNMENT}={{1,2}}+(?![!-~&&[^"',;]]))?"""
# The keyword-value separator. It is the regex's only capture group, because a lookbehind would limit the spacing.
_ASSIGNMENT_PREFIX = (
    rf"""(?<=[A-Za-z])(?=["'\]]{{0,2}}+\h*+[=:]){_AFTER_KEY_WORD}"""
    r"""(["'\]]{0,2}+\h*+(?>=>|:=|[=:](?!//|[=:]))\h*+["'`]?+)"""
)
_QUOTED = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.)++(?={quote})" for quote in "\"'`"
)
_UNQUOTED = (
    rf"""(?:{_NO_KEY_ASSIGNMENT}[^\s"'`,;]|[,;]++(?=[^\s"'`])(?![\w.-]++[=:]))++"""
)
_KEYWORD_ASSIGNMENT = (
    rf"{_ASSIGNMENT_PREFIX}(?:{_KEY_BLOCK}|{_URL_PASSWORD}|{_QUOTED}|{_UNQUOTED})"
)
# Each branch starts with two cheap lookarounds that reject most positions early.
_CANDIDATE = rf"{_KEYWORD_ASSIGNMENT}|(?<![\w+/-])(?=[!-~]{{8}})(?:{_KEY_BLOCK}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
_SUM_CHUNK_SIZE = 128
_CONTEXT_BYTES = 4 * CONTEXT_CHARS


def extract_features(finding: Column, path: Column) -> dict[str, Column]:
    """Return the classifier features for a (value, before, after) struct found in the file at ``path``."""
    value = finding["value"]
    length = F.greatest(F.length(finding["value"]), F.lit(1))
    before, after, path = (
        F.lower(F.coalesce(part, F.lit("")))
        for part in (finding["before"], finding["after"], path)
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    return {
        "length": length,
        "class_transitions": F.regexp_count(
            value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        )
        / length,
        "digit_transitions": F.regexp_count(
            value, F.lit("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])")
        )
        / length,
        "vowel_transitions": F.regexp_count(
            value, F.lit("(?i)[aeiou][b-df-hj-np-tv-z]")
        )
        / length,
        "same_transitions": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "hexadecimal": match_ratio("[0-9a-fA-F]"),
        "brackets": match_ratio(r"[<>{}()\[\]]"),
        "separators": match_ratio("[-_./]"),
        "blanks": match_ratio(" "),
        "dictionary_coverage": match_ratio(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "issuer_prefix": value.rlike(f"(?:^|[ ,;])(?:{ISSUER_PREFIXES})"),
        "sample_path": path.rlike(SAMPLE_PATHS),
        "settings_path": path.rlike(SETTINGS_PATHS),
        "secret_word_before": before.rlike(rf"(?:{SECRET_WORDS})(?: is)?\W{{0,8}}\z"),
        "password_word_before": before.rlike(
            rf"(?:{PASSWORD_WORDS})(?: is)?\W{{0,8}}\z"
        ),
        "harmless_word_before": before.rlike(
            rf"(?<![a-z])(?:{HARMLESS_WORDS})\W{{0,8}}\z"
        ),
        "hedge_word_near": F.concat_ws(" ", before, after).rlike(
            rf"(?<![\w@.])(?:{PLACEHOLDER_WORDS})(?![\w.])"
        ),
    }


def train_secret_filter(
    findings: DataFrame,
    num_trees: int = 24,
    max_depth: int = 10,
    max_examples: int = MAX_EXAMPLES,
) -> Forest:
    """Train a random forest on labelled ``find_candidates`` rows: value, before, after, path and boolean is_secret.

    Uses at most ``max_examples`` rows, sampled by hash. Rows with a null value or label are dropped.
    """
    features = _build_feature_vector(
        F.struct("value", "before", "after"), F.col("path")
    )
    examples = findings.dropna(subset=["value", "is_secret"])
    examples = examples.select(
        features.alias("features"), F.col("is_secret").cast("boolean").alias("label")
    )
    return Forest.train(examples, num_trees, max_depth, max_examples)


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate for review: doc_id, path, start, value, and the context before and after it."""
    candidate_array = _with_candidates(F.col("text"), lambda _, candidates: candidates)
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col(path_col).cast("string").alias("path"),
        F.inline(candidate_array),
    )


def scan_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Return one row per input row: doc_id, n_candidates, n_secrets, secrets, and the text with secrets masked.

    ``path_col`` is the column holding each document's source path. A candidate is classified as a secret when the
    fraction of trees voting for it exceeds ``threshold``. Each secret is reported as zero-based character offsets
    (start inclusive, end exclusive) and its vote fraction. Its value is never returned.

    Null text has no candidates and stays null. A null path is treated as empty. Duplicate rows are scanned
    independently. Empty input returns no rows.
    """
    scan = prevent_filter_pushdown(
        _scan(F.col("text"), F.col(path_col), forest, threshold)
    ).alias("scan")
    return docs.select(F.col("doc_id").cast("long"), scan).select(
        "doc_id",
        "scan.n_candidates",
        F.size("scan.secrets").cast("long").alias("n_secrets"),
        "scan.secrets",
        "scan.text",
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Mask secrets in the ``text`` column as ``scan_secrets`` does, preserving all rows and other columns."""
    temp_col = f"scan_{uuid4().hex}"
    scanned = docs.withColumn(
        temp_col,
        prevent_filter_pushdown(
            _scan(F.col("text"), F.col(path_col), forest, threshold)
        ),
    )
    return scanned.withColumn("text", F.col(temp_col)["text"]).drop(temp_col)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _build_feature_vector(finding: Column, path: Column) -> Column:
    return F.array(
        *(
            feature.cast("double")
            for feature in extract_features(finding, path.cast("string")).values()
        )
    )


def _cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, using chunk totals to avoid re-summing every prefix in full."""

    def sum_range(values: Column, offset: Column, count: Column) -> Column:
        # Spark's slice would copy the whole array each time.
        elements = F.transform(
            F.array_repeat(offset, count), lambda start, i: values[start + i]
        )
        return F.aggregate(elements, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def sum_prefix(sums: Column, index: Column) -> Column:
        full_chunks = (index / _SUM_CHUNK_SIZE).cast("int")
        remainder = index % _SUM_CHUNK_SIZE
        return sum_range(sums, F.lit(0), full_chunks) + sum_range(
            numbers, index - remainder, remainder + 1
        )

    chunk_sizes = F.array_repeat(
        F.lit(_SUM_CHUNK_SIZE), (F.size(numbers) / _SUM_CHUNK_SIZE).cast("int")
    )
    chunk_sums = F.transform(
        chunk_sizes,
        lambda size, chunk_index: sum_range(numbers, chunk_index * size, size),
    )
    return _let(
        chunk_sums,
        lambda sums: F.transform(numbers, lambda _, index: sum_prefix(sums, index)),
    )


def _with_candidates(text: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Split ``text`` into alternating gaps and candidates, gap first, and return ``body(gaps, candidates)``."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def apply_body(prefixes: Column, values: Column, gaps: Column) -> Column:
        def get_ends(length_fn: Callable[[Column], Column]) -> Column:
            return _let(
                F.transform(
                    values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                _cumulative_sum,
            )

        def build_candidates(lookup: Column) -> Column:
            # Slicing by character offset would rescan the text from the start for every candidate.
            def slice_bytes(start: Column, end: Column) -> Column:
                start = F.greatest(start, F.lit(0))
                return F.substring(
                    lookup["bytes"], (start + 1).cast("int"), (end - start).cast("int")
                ).cast("string")

            def build_candidate(value: Column, i: Column) -> Column:
                end = lookup["byte_ends"][i]
                start = end - F.octet_length(value) - F.octet_length(prefixes[i])
                # Collapse whitespace so that padding cannot push the keyword out of the context window.
                before = F.concat(
                    slice_bytes(start - _CONTEXT_BYTES, start),
                    F.regexp_replace(prefixes[i], r"\h+", " "),
                )
                return F.struct(
                    (lookup["ends"][i] - F.length(value)).alias("start"),
                    value.alias("value"),
                    F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                    F.substring(
                        slice_bytes(end, end + _CONTEXT_BYTES), 1, CONTEXT_CHARS
                    ).alias("after"),
                )

            return F.transform(values, build_candidate)

        lookup = F.struct(
            text.cast("binary").alias("bytes"),
            get_ends(F.length).alias("ends"),
            get_ends(F.octet_length).alias("byte_ends"),
        )
        return _let(
            _let(lookup, build_candidates), lambda candidates: body(gaps, candidates)
        )

    def process_matches(matches: Column) -> Column:
        def split_text(prefixes: Column) -> Column:
            gaps = F.when(F.size(matches) > 0, F.split(text, _CANDIDATE, -1)).otherwise(
                F.array(text)
            )
            values = F.zip_with(
                matches,
                prefixes,
                lambda match, prefix: F.substr(match, F.length(prefix) + 1),
            )
            return F.array(
                prefixes,
                values,
                F.zip_with(
                    gaps, prefixes, lambda gap, prefix: F.concat_ws("", gap, prefix)
                ),
            )

        prefixes = F.when(
            F.size(matches) > 0, F.regexp_extract_all(text, F.lit(_CANDIDATE), 1)
        ).otherwise(matches)
        return _let(
            _let(prefixes, split_text),
            lambda parts: apply_body(parts[0], parts[1], parts[2]),
        )

    return _let(F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), process_matches)


def _scan(text: Column, path: Column, forest: Forest, threshold: float) -> Column:
    def build_result(gaps: Column, candidates: Column, scores: Column) -> Column:
        def to_span(candidate: Column, score: Column) -> Column:
            end = candidate["start"] + F.length(candidate["value"])
            return F.struct(
                candidate["start"].alias("start"),
                end.alias("end"),
                score.alias("votes"),
            )

        def redact_candidate(candidate: Column, index: Column) -> Column:
            return F.concat(
                F.when(scores[index] > threshold, MASK).otherwise(candidate["value"]),
                gaps[index + 1],
            )

        masked = F.concat(
            gaps[0], F.array_join(F.transform(candidates, redact_candidate), "")
        )
        return F.struct(
            F.size(candidates).cast("long").alias("n_candidates"),
            F.filter(
                F.zip_with(candidates, scores, to_span),
                lambda span: span["votes"] > threshold,
            ).alias("secrets"),
            F.when(F.array_max(scores) > threshold, masked)
            .otherwise(text.cast("string"))
            .alias("text"),
        )

    def classify_candidates(gaps: Column, candidates: Column) -> Column:
        votes = F.transform(
            F.transform(
                candidates, lambda finding: _build_feature_vector(finding, path)
            ),
            forest.votes,
        )
        return _let(votes, lambda scores: build_result(gaps, candidates, scores))

    return _with_candidates(text, classify_candidates)
