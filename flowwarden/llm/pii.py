"""PII detection by bootstrapping from strict rules, using only built-in Spark functions.

Rule matches are the seeds. Their surrounding words become context patterns, such as "call me at _". Patterns and the
candidate identifiers that occur in them form a bipartite graph over which confidence is propagated, as in Snowball
(Agichtein and Gravano, 2000). Candidates that match no rule are reported if they occur in trusted patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    forall,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    mode,
    nullif,
    regexp_replace,
    reverse,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from flowwarden.functions.evaluation import evaluate_once
from flowwarden.llm.spans import find_matches
from flowwarden.operators.skew import fits_broadcast, lookup_join
from flowwarden.workspace import checkpoint, step_store

# Lookbehinds and possessive quantifiers do not change the matches. They prevent quadratic backtracking and stack
# overflows on long runs.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Candidate identifiers: an obfuscated email address, grouped digits, or a token containing a digit, @ or underscore.
_CANDIDATE = (
    r"(?<![\w@.+-])(?:"
    r"[\w.+-]++\x20?[(\[]at[)\]]\x20?[\w-]++(?:(?:\x20?[(\[]dot[)\]]\x20?|\.)[\w-]++)++"
    r"|(?:[+(]?[0-9](?:[\x20()./-]{0,2}[0-9])++|(?=[A-Za-z.+-]*+[0-9@_])[\w@])[\w@]*+(?:[.:+/-]++[\w@]++)*+)"
)
_CANDIDATE_CHARS = 6, 64
_NON_LETTERS = r"[^\p{L}]+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    A pattern is eligible if at least ``min_specificity`` of its corpus occurrences are adjacent to a candidate
    identifier, which excludes "the _". It is trusted if at least ``min_support`` distinct known identifiers occur in it
    and its confidence (the smoothed mean over its instances) is at least ``min_confidence``. Each of up to ``steps``
    iterations adds the instances of trusted patterns to the known set, scaling their confidence by ``decay`` to limit
    semantic drift.
    """

    steps: int = 3
    min_specificity: float = 0.05
    min_support: int = 3
    min_confidence: float = 0.5
    decay: float = 0.9


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string has a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(kind == "email", True)
        .when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255),
        )
        .when(kind == "card", length(digits).between(13, 19) & passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(length(value).between(*_CANDIDATE_CHARS))
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Return the same-line unigram and bigram on each side of a match, with an underscore as its placeholder."""
    left, right = lower(substring_index(before, "\n", -1)), lower(
        substring_index(after, "\n", 1)
    )
    left, right = (
        array_remove(split(side, _NON_LETTERS), "") for side in (left, right)
    )
    first = get(right, 0)
    second = get(right, 1)
    space = lit(" ")
    left_unigram = concat(try_element_at(left, lit(-1)), lit(" _"))
    right_unigram = concat(lit("_ "), first)
    bigrams = concat(try_element_at(left, lit(-2)), space, left_unigram), concat(
        right_unigram, space, second
    )
    return array_compact(array(left_unigram, right_unigram, *bigrams))


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return seed mentions with their ``kind``, and candidates that overlap no seed with a null ``kind``."""
    prefiltered_docs = docs.filter(col("text").rlike(r"[0-9@_]|[(\[]at[)\]]"))
    matches = (
        find_matches(prefiltered_docs, RULES | {"candidate": _CANDIDATE})
        .filter(_is_valid(col("kind"), col("value")))
        .select(
            "doc_id",
            nullif("kind", lit("candidate")).alias("kind"),
            "start",
            "end",
            xxhash64(lower("value")).alias("instance"),
            _context_patterns(col("before"), col("after")).alias("patterns"),
        )
    )
    is_seed = col("kind").isNotNull()
    doc_window = Window.partitionBy("doc_id")
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        matches.withColumn("overlaps", overlaps)
        .filter(is_seed | ~col("overlaps"))
        .drop("overlaps")
    )


def _select_specific_patterns(
    docs: DataFrame, occurrences: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet ``min_support`` in distinct instances and ``min_specificity`` over the corpus."""
    patterns = checkpoint(
        occurrences.groupBy("pattern")
        .agg(count("*").alias("strings"), F.sum("times").alias("times"))
        .filter(col("strings") >= settings.min_support)
        .select(
            "pattern",
            "times",
            xxhash64(split(btrim("pattern", lit("_ ")), " ")).alias("phrase"),
        )
    )
    pattern_ngrams = patterns.select("phrase").distinct()
    bigrams = arrays_zip("words", F.slice("words", 2, size("words")))
    hashes = xxhash64("word"), xxhash64("word", coalesce("following", lit(" ")))
    ngrams = (
        docs.select(evaluate_once(split(lower("text"), _NON_LETTERS)).alias("words"))
        .select(inline(bigrams).alias("word", "following"))
        .select(explode(array(*hashes)).alias("phrase"))
    )
    if fits_broadcast(pattern_ngrams):
        ngrams = ngrams.join(broadcast(pattern_ngrams), "phrase", "semi")
    pattern_counts = patterns.join(ngrams.groupBy("phrase").count(), "phrase")
    return pattern_counts.filter(
        col("times") >= settings.min_specificity * col("count")
    ).select("pattern")


def _run_bootstrap_step(
    edges: DataFrame, known_instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Run one iteration: score patterns from the known instances, then score instances from the trusted patterns."""
    trusted_patterns = checkpoint(
        lookup_join(edges, known_instances, "instance", "left")
        .groupBy("pattern")
        .agg(
            mode("kind", deterministic=True).alias("kind"),
            (F.sum("confidence") / (count("*") + 1)).alias("confidence"),
            count("confidence").alias("support"),
        )
        .filter(
            (col("support") >= settings.min_support)
            & (F.round("confidence", 9) >= settings.min_confidence)
        )
    )
    # A unigram and the bigram containing it are not independent evidence, but the left and right contexts are.
    by_side = lookup_join(edges, trusted_patterns, "pattern").groupBy(
        "instance", startswith("pattern", lit("_"))
    )
    best = col("best")
    confidence = settings.decay * (1 - F.product(1 - best["confidence"]))
    return (
        by_side.agg(F.max(struct("confidence", "kind")).alias("best"))
        .groupBy("instance")
        .agg(
            F.max(best)["kind"].alias("kind"),
            F.round(confidence, 6).alias("confidence"),
        )
    )


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``kind``, ``start``, ``end``, ``confidence`` and a ``by_rule`` flag.

    ``RULES`` matches have confidence 1 and are validated: IP octets must be at most 255, card numbers need 13 to 19
    digits and a valid Luhn checksum, and phone numbers need 9 to 15 digits. Invalid matches are dropped without
    retrying their substrings. A bootstrapped span never overlaps a rule match, and takes the most common kind of its
    highest-confidence pattern.

    Null or empty texts and rows with a null id produce no spans. Spans from duplicate rows are deduplicated, and
    duplicate texts do not increase a pattern's support. Other columns are ignored. Identifiers are shuffled only as
    hashes.
    """
    docs = docs.select("doc_id", "text").dropna()
    with step_store(docs.sparkSession) as store:
        mentions = store(_find_mentions(docs))
        occurrences = mentions.select(explode("patterns").alias("pattern"), "instance")
        occurrences = store(
            occurrences.groupBy("pattern", "instance").agg(count("*").alias("times"))
        )
        edges = store(
            lookup_join(
                occurrences.drop("times"),
                store(_select_specific_patterns(docs, occurrences, settings)),
                "pattern",
            )
        )

        rule_spans = mentions.dropna(subset="kind").withColumn("confidence", lit(1.0))
        known_instances = seeds = store(
            rule_spans.groupBy("instance", "confidence").agg(
                F.min("kind").alias("kind")
            )
        )
        for _ in range(settings.steps):
            inferred_instances = _run_bootstrap_step(
                edges, known_instances, settings
            ).join(seeds, "instance", "anti")
            previous_count, known_instances = known_instances.count(), store(
                seeds.unionByName(inferred_instances)
            )
            if known_instances.count() == previous_count:
                break

        inferred_spans = lookup_join(
            mentions.filter(isnull("kind")).drop("kind"), known_instances, "instance"
        )
        spans = rule_spans.withColumn("by_rule", lit(True)).unionByName(
            inferred_spans.withColumn("by_rule", lit(False))
        )
        return checkpoint(
            spans.select(
                "doc_id", "kind", "start", "end", "confidence", "by_rule"
            ).distinct()
        )
