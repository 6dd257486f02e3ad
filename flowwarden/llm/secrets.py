"""Secret detection in text, using only built-in Spark functions.

Three regex rules match known secret formats. Other secrets are detected by Shannon entropy: a window slides over every
long run of one character class, and its character counts are updated incrementally at each step. An allow list then
suppresses high-entropy false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    conv,
    desc,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    overlay,
    regexp_extract,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from flowwarden.functions.evaluation import evaluate_once
from flowwarden.llm.spans import find_matches

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_SHORTEST_ASSIGNED, _SHORTEST_BY_RULE = 6, 20
RULES = {"assign": _ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
ENTROPY = "entropy"


class CharacterClass(NamedTuple):
    """A set of ASCII ``characters`` whose runs are flagged if any ``window`` reaches ``bits`` entropy per character."""

    name: str
    characters: str
    window: int
    bits: float


CHARACTER_CLASSES = (
    CharacterClass("base16", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("upper36", "0-9A-Z", 20, 3.5),
    CharacterClass("lower36", "0-9a-z", 20, 3.6),
    CharacterClass("base64", "0-9A-Za-z+/_-", 20, 3.8),
)


@dataclass(frozen=True)
class AllowList:
    """Known false positives: literal ``values``, and regexes matched against the value or the text preceding it."""

    values: Sequence[str] = ()
    patterns: Sequence[str] = (
        r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # a UUID
        r"(?i)example|placeholder|changeme|redacted|xxxxxx|abcdefgh|01234567|12345678",
        r"^[^A-Za-z]+$",  # a number or date
        r"^(?:[A-Z]?[a-z]{2,}+|[+/_-]|(?<![^+/_-])(?:[A-Z]++|[a-z]?[0-9]++|[a-z])(?![^+/_-]))++[0-9]{0,4}$",  # words
    )
    contexts: Sequence[str] = (
        r"(?i)\b(sha-?\d+|md5|checksum|digest|commit|integrity|etag)\W{0,4}$",
        r";base64,$",
    )

    def allows(self, value: Column, before: Column) -> Column:
        """Return whether the value or its preceding text matches the allow list."""
        matches = [*map(value.rlike, self.patterns), *map(before.rlike, self.contexts)]
        return array_contains(array(value.isin(*self.values), *matches), True)


def peak_entropy(codes: Column, window_size: Column) -> Column:
    """Return the maximum entropy, in bits per character, over a sliding window of ASCII codes.

    The entropy is ``log2(window_size) - sum(n * log2(n)) / window_size`` over the character counts. Each step updates
    two counts, and so two terms of the sum. Counts are stored as the bytes of a binary value, so ``window_size`` must
    not exceed 255.
    """

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def apply_update(state: Column, update: Column) -> Column:
        position = update["code"] + 1
        old_count = conv(F.hex(substring(state["counts"], position, 1)), 16, 10).cast(
            "int"
        )
        new_count = old_count + update["by"]
        new_sum = state["sum"] + entropy_term(new_count) - entropy_term(old_count)
        return struct(
            overlay(state["counts"], unhex(F.hex(new_count)), position).alias("counts"),
            new_sum.alias("sum"),
            when(update["full"], least(new_sum, state["least"]))
            .otherwise(state["least"])
            .alias("least"),
        )

    def build_updates(code: Column, index: Column) -> Column:
        increment = struct(
            code.alias("code"),
            lit(1).alias("by"),
            (index + 1 >= window_size).alias("full"),
        )
        decrement = struct(
            get(codes, index - window_size).alias("code"),
            lit(-1).alias("by"),
            lit(False).alias("full"),
        )
        return when(index >= window_size, array(decrement, increment)).otherwise(
            array(increment)
        )

    initial_state = struct(lit(bytes(128)), lit(0), lit(None)).cast(
        "struct<counts:binary, sum:double, least:double>"
    )
    min_sum = aggregate(
        flatten(transform(codes, build_updates)), initial_state, apply_update
    )["least"]
    return F.round(log2(window_size) - min_sum / window_size, 6)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``start``, ``end`` and, for kind "entropy", peak ``entropy``.

    ``RULES`` findings span their whole match, may overlap each other, and are never suppressed. An entropy finding
    spans its whole character run, and is dropped if it is contained in another finding or an allow-listed run.

    Null or empty texts and rows with a null id produce no findings. Findings from duplicate rows are deduplicated.
    Other columns are ignored, and the secret values are not returned.
    """
    patterns = RULES | {
        char_class.name: f"[{char_class.characters}]{{{char_class.window},}}"
        for char_class in classes
    }
    # Most texts have no long run of any class, so prefilter for all classes with a single scan.
    min_run_length = min(
        [_SHORTEST_BY_RULE, *(char_class.window for char_class in classes)]
    )
    has_run = evaluate_once(col("text").rlike(f"[!-~]{{{min_run_length}}}")).alias(
        "has_run"
    )
    texts = docs.dropna(subset="doc_id").select("doc_id", "text", has_run)
    prefilters = dict.fromkeys(patterns, col("has_run"))
    prefilters["assign"] = col("text").contains(":") | col("text").contains("=")

    kind, value = col("kind"), col("value")
    window_size = coalesce(
        *(when(kind == char_class.name, char_class.window) for char_class in classes),
        lit(None).cast("int"),
    )
    min_entropy = coalesce(
        *(when(kind == char_class.name, char_class.bits) for char_class in classes),
        lit(None).cast("double"),
    )
    by_rule = kind.isin(*RULES)
    is_allowed = col("harmless")
    codes = when(~by_rule & ~is_allowed, transform(split(value, ""), F.ascii))
    findings = (
        find_matches(texts, patterns, prefilters)
        .filter(
            (kind != "assign")
            | (length(regexp_extract(value, _ASSIGNMENT, 2)) >= _SHORTEST_ASSIGNED)
        )
        .withColumn("harmless", ~by_rule & allowed.allows(value, col("before")))
        .withColumn("codes", evaluate_once(codes))
        .withColumn("entropy", evaluate_once(peak_entropy(col("codes"), window_size)))
        .filter(by_rule | is_allowed | (col("entropy") >= min_entropy))
        .select("doc_id", "kind", "start", "end", "entropy", "harmless")
    )
    outermost_first = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), desc(by_rule), desc("entropy")
    )
    max_previous_end = F.max("end").over(
        outermost_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        findings.withColumn(
            "enclosed", coalesce(max_previous_end >= col("end"), lit(False))
        )
        .filter(by_rule | ~is_allowed & ~col("enclosed"))
        .select(
            "doc_id",
            when(by_rule, kind).otherwise(ENTROPY).alias("kind"),
            "start",
            "end",
            "entropy",
        )
        .distinct()
    )
