"""Toxicity scoring by fuzzy lexicon matching, using each hit's context to distinguish quotation from abuse.

Obfuscated words ("1d!ooot") are normalized and matched within a small edit distance. A hit contributes its term's
weight, scaled down if it is misspelt, quoted or reported speech, and scaled up if it addresses the reader. Training on
labelled documents extends the lexicon with words and stems in any language and fits the weights of all terms.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    desc,
    explode,
    least,
    length,
    lit,
    log,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from flowwarden.functions.numbers import total
from flowwarden.llm.arrays import (
    sort_unique_lists,
    lengths_to_offsets,
    sigmoid,
    concat_ranges,
    to_struct_array,
    to_list_array,
)
from flowwarden.llm.frames import join_by_id, sample_by_id
from flowwarden.llm.lexicon import SUFFIX_WILDCARD, MAX_TERM_LENGTH, LexiconTrie
from flowwarden.llm.words import (
    TokenizedTexts,
    byte_class,
    iter_chunk_slices,
    in_byte_class,
    is_alphanumeric,
    apply_text_udf,
    sanitize_utf8,
)
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import checkpoint

pickle_module_by_value(__name__)

# Common English, German, French and Spanish insults that seed the lexicon.
SEED_TERMS = (
    "asshole bastard bitch cretin dickhead dumbass halfwit idiot imbecile jackass moron scumbag stupid "
    "arschloch dummkopf schwachkopf vollidiot "
    "abruti connard crétin imbécile salaud "
    "cabrón estúpido gilipollas idiota imbécil pendejo"
).split()
_SEED_WEIGHT, _SEED_BIAS = 5.0, -2.0

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_INNER_SYMBOLS = byte_class("@$!*")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")

# Hit multipliers for edit distances 0, 1 and 2, followed by the context multipliers.
_WEIGHT_BY_EDIT_DISTANCE = np.array([1.0, 0.7, 0.5])
_QUOTED, _REPORTED, _AIMED = 0.2, 0.35, 1.5
_QUOTE_BYTES, _CUE_BYTES = 160, 32
_OPENING_QUOTE = re.compile(
    r"(?:(?<!\w)[\"'](?=\w|\Z)|[“„«‘])(?:[^\"'“”„«»‘’\n]|(?<=\w)['’](?=\w))*\Z"
    r"|(?:^|\n)>[^\n]*\Z"
)
_CLOSING_QUOTE = re.compile(r"[^\n]*?[\"'“”»’](?!\w)")
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|writes|quoted?|(?:was|were|been|being) called|called (?:me|him|her|them|us)"
    r"|the (?:word|term|slur|insult)|not an?|sagte|schrieb|das wort|le mot|a dit|dijo|la palabra)\b"
)
_SECOND_PERSON = re.compile(
    r"\b(?:you|your|yourself|du bist|ihr seid|tu es|vous êtes|tú eres|sois)\b"
)

_HITS_SCHEMA = "words long, hits array<struct<term: int, strength: double>>"
# Stem length bounds, and the minimum number of distinct characters that must follow a stem in mostly toxic words.
_SHORTEST_STEM = 4
_LONGEST_STEM = 11
_FEWEST_BRANCHES = 3
_FIT_STEPS = 400
_SPARSITY, _SHRINKAGE = 0.5, 0.05
_LABEL_NOISE = 0.005
# Leaving abuse in the training data costs more than dropping a clean document.
_FALSE_NEGATIVE_COST = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: log odds are ``bias``, plus hits times their term ``weights``, minus ``dilution`` for length."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, _SEED_WEIGHT)
    )
    bias: float = _SEED_BIAS
    dilution: float = 0.0


def _obfuscated_word_mask(data: bytes) -> np.ndarray:
    """Return a mask of word bytes: alphanumerics, up to two symbols between them, and a leading dollar sign."""
    in_word = is_alphanumeric(data)
    is_symbol = in_byte_class(data, _INNER_SYMBOLS)
    positions = np.flatnonzero(is_symbol)
    positions = positions[in_word[positions + 1]]
    double = positions[is_symbol[positions - 1] & in_word[positions - 2]]
    single = positions[
        in_word[positions - 1] | (np.frombuffer(data, np.uint8)[positions] == ord("$"))
    ]
    in_word[np.concatenate([single, double, double - 1])] = True
    return in_word


def _build_vocabulary(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, list[str]]:
    """Return the tokenized texts, each token's vocabulary index, and the deobfuscated vocabulary."""
    words = TokenizedTexts(pc.utf8_lower(texts), _obfuscated_word_mask)
    encoded = words.strings().dictionary_encode()
    # Mask purely numeric tokens so they are not decoded as leetspeak.
    distinct = pc.if_else(
        pc.ascii_is_decimal(encoded.dictionary), "#", encoded.dictionary
    )
    normalized = _REPEATED_CHARS.sub(
        r"\1",
        "\n".join(distinct.to_numpy(False))
        .encode()
        .translate(_LEETSPEAK_TABLE)
        .decode(),
    )
    return (
        words,
        encoded.indices.to_numpy(),
        normalized.split("\n") if normalized else [],
    )


def context_factor(before: str, after: str) -> float:
    """Return a hit's context multiplier, given the lowercase text before and after it."""
    opening = _OPENING_QUOTE.search(before)
    cue_window = before[-_CUE_BYTES:].rpartition("\n")[2]
    quoted = opening and (
        opening[0].lstrip().startswith(">") or _CLOSING_QUOTE.match(after)
    )
    reported = _REPORTED_SPEECH.search(cue_window)
    if quoted or reported:
        return (_QUOTED if quoted else 1.0) * (_REPORTED if reported else 1.0)
    return (
        _AIMED if _SECOND_PERSON.search(f"{cue_window} {after[:_CUE_BYTES]}") else 1.0
    )


def _find_lexicon_hits(trie: LexiconTrie, texts: pa.Array) -> pa.StructArray:
    """Return each text's word count and hit strength per term. Strength grows sublinearly with repeated hits."""
    words, word_ids, vocabulary = _build_vocabulary(texts)
    matches = trie.matches(vocabulary)
    matched_word_ids, terms, edits = matches[:, np.argsort(matches[0], kind="stable")]
    counts = np.bincount(matched_word_ids, minlength=len(vocabulary))
    hit_positions = np.flatnonzero(counts[word_ids])
    text_ids = np.searchsorted(words.offsets, hit_positions, "right") - 1

    starts = words.starts[hit_positions]
    ends = words.ends[hit_positions]
    context_starts = np.maximum(starts - _QUOTE_BYTES, words.bounds[text_ids])
    context_ends = np.minimum(ends + _QUOTE_BYTES, words.bounds[text_ids + 1])
    factors = [
        context_factor(
            words.data[left:start].decode(errors="ignore"),
            words.data[end:right].decode(errors="ignore"),
        )
        for left, start, end, right in np.column_stack(
            [context_starts, starts, ends, context_ends]
        ).tolist()
    ]

    terms_per_hit = counts[word_ids[hit_positions]]
    match_ids = concat_ranges(
        lengths_to_offsets(counts)[word_ids[hit_positions]], terms_per_hit
    )
    pairs, pair_ids = np.unique(
        np.repeat(text_ids, terms_per_hit) << 32 | terms[match_ids], return_inverse=True
    )
    strengths = np.bincount(
        pair_ids,
        np.repeat(factors, terms_per_hit) * _WEIGHT_BY_EDIT_DISTANCE[edits[match_ids]],
    ).astype(float)
    hits = to_struct_array(
        term=pairs.astype(np.int32), strength=np.minimum(strengths, np.sqrt(strengths))
    )
    return to_struct_array(
        words=words.counts,
        hits=to_list_array(hits, np.bincount(pairs >> 32, minlength=len(texts))),
    )


def _length_feature(word_counts: np.ndarray) -> np.ndarray:
    """Return a length feature that is near 0 for a single sentence and grows logarithmically."""
    return np.log1p(word_counts / 20)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[chunk] for chunk in iter_chunk_slices(batch["text"])):
            words, word_ids, vocabulary = _build_vocabulary(rows["text"])
            word_ids, offsets = sort_unique_lists(word_ids, words.offsets)
            is_toxic = np.repeat(rows["toxic"].to_numpy(False), np.diff(offsets))
            count = partial(np.bincount, minlength=len(vocabulary))
            counts = {
                "toxic": count(word_ids[is_toxic]),
                "clean": count(word_ids[~is_toxic]),
            }
            yield pa.record_batch({"word": pa.array(vocabulary, pa.string()), **counts})


def _find_branching_stems(words: DataFrame) -> DataFrame:
    """Return the stems at which mostly toxic words diverge, with counts summed over all words sharing each stem.

    An insult with many inflections or compounds is rare in each form. Its stem pools them and covers unseen forms.
    """
    toxic = col("toxic")
    clean = col("clean")
    word = col("word")
    stem_length = col("letters")
    stem_lengths = sequence(
        lit(_SHORTEST_STEM), least(length(word) - 1, lit(_LONGEST_STEM))
    )
    branches = size(
        collect_set(when(toxic > clean, substring(word, stem_length + 1, 1)))
    )
    return (
        words.filter(length(word) > _SHORTEST_STEM)
        .withColumn("letters", explode(stem_lengths))
        .groupBy(concat(F.left(word, stem_length), lit(SUFFIX_WILDCARD)).alias("word"))
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            branches.alias("branches"),
        )
        .filter(col("branches") >= _FEWEST_BRANCHES)
        .drop("branches")
    )


def _find_candidate_terms(labelled: DataFrame, base_rate: float) -> list[str]:
    """Return the words and stems that occur in more toxic than clean labelled documents, by descending evidence."""
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = (toxic + base_rate) / (toxic + clean + 1)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    words = checkpoint(
        labelled.select(sanitize_utf8("text").alias("text"), "toxic")
        .mapInArrow(_count_words, "word string, toxic long, clean long")
        .filter(length("word") <= MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    candidates = words.unionByName(_find_branching_stems(words)).filter(toxic > clean)
    return [
        row.word
        for row in candidates.orderBy(
            desc(log_likelihood_ratio), length("word"), xxhash64("word")
        ).collect()
    ]


def _fit(terms: Sequence[str], num_seeds: int, sample: pa.Table) -> ToxicityModel:
    """Fit a logistic regression with non-negative weights using resilient backpropagation (Rprop).

    Seed terms are regularized toward their default weight and all other terms toward 0. This eliminates words that
    merely appear in heavily duplicated abuse, since the toxic terms already explain those documents. The model allows
    for some label noise, so an unexplained toxic label does not inflate the weights of that document's words.
    """
    hits = pc.list_flatten(sample["hits"])
    labels = sample["toxic"].to_numpy()
    rows = pc.list_parent_indices(sample["hits"]).to_numpy()
    columns, values = (
        pc.struct_field(hits, name).to_numpy() for name in ("term", "strength")
    )
    lengths = _length_feature(sample["words"].to_numpy())
    dense_features = np.stack([np.ones(len(labels)), lengths.mean() - lengths])
    costs = np.where(labels, _FALSE_NEGATIVE_COST, 1.0)

    is_seed = np.arange(len(terms)) < num_seeds
    priors = np.append(is_seed * _SEED_WEIGHT, [_SEED_BIAS, 0])
    l1_penalty = np.append(~is_seed * _SPARSITY, [0, 0])
    lower_bounds = np.append(np.zeros(len(terms)), [-np.inf, 0])
    weights, step_sizes, prev_signs = (
        priors.copy(),
        np.full(len(priors), 0.05),
        np.zeros(len(priors)),
    )
    for _ in range(_FIT_STEPS):
        logits = (
            np.bincount(rows, values * weights[columns], len(labels))
            + weights[-2:] @ dense_features
        )
        probs = sigmoid(logits)
        noisy_probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * probs
        errors = (
            costs
            * (noisy_probs - labels)
            * probs
            * (1 - probs)
            / (noisy_probs * (1 - noisy_probs))
        )
        gradient = np.append(
            np.bincount(columns, values * errors[rows], len(terms)),
            dense_features @ errors,
        )
        signs = np.sign(gradient + l1_penalty + _SHRINKAGE * (weights - priors))
        signs[(weights <= lower_bounds) & (signs > 0)] = 0
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 0.5
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        weights = np.maximum(weights - step_sizes * prev_signs, lower_bounds)

    *weights, bias, dilution = weights.round(3).tolist()
    lexicon = {
        term: weight for term, weight in zip(terms, weights, strict=True) if weight > 0
    }
    # Cap the bias so a text with no hits is never classified as toxic, regardless of class balance.
    return ToxicityModel(
        lexicon, min(round(bias + dilution * float(lengths.mean()), 3), -0.5), dilution
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    *,
    sample_size: int = 10_000,
) -> ToxicityModel:
    """Train a lexicon model on the documents in ``labels``, which maps ``doc_id`` to ``toxic`` (1 or 0).

    Words and stems are counted over all labelled documents, and those in more toxic than clean ones are added to the
    seeds. Weights are fitted on a sample of at most ``sample_size`` documents. Null labels and IDs are ignored, and a
    document is toxic if any of its labels is. If either class is missing, the model contains only the seeds.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = checkpoint(labels.join(docs.select("doc_id"), "doc_id", "semi"))
    num_docs, num_toxic = labels.agg(
        F.count("*"), total(col("toxic").cast("int"))
    ).first()
    seeds = list(dict.fromkeys(seeds))
    if not 0 < num_toxic < num_docs:
        return ToxicityModel(dict.fromkeys(seeds, _SEED_WEIGHT))

    texts = docs.select("doc_id", "text")
    terms = list(
        dict.fromkeys(
            [
                *seeds,
                *_find_candidate_terms(join_by_id(texts, labels), num_toxic / num_docs),
            ]
        )
    )
    features = apply_text_udf(
        partial(_find_lexicon_hits, LexiconTrie(terms)), _HITS_SCHEMA
    )
    sample = texts.join(broadcast(sample_by_id(labels, sample_size)), "doc_id")
    sample = sample.select("doc_id", "toxic", features.alias("found")).groupBy(
        "doc_id", "toxic"
    )
    sample = sample.agg(F.max("found").alias("found")).select(
        "doc_id", "toxic", "found.*"
    )
    return _fit(terms, len(seeds), sample.toArrow().sort_by("doc_id").combine_chunks())


def score_toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a struct column with the full text's toxicity ``score`` (0 to 1) and the matched lexicon ``terms``.

    Texts with no hits, including null and empty ones, score below 0.5.
    """
    terms = list(model.weights)
    weights = np.array(list(model.weights.values()), float)
    trie = LexiconTrie(terms)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        word_counts, hits = _find_lexicon_hits(trie, texts).flatten()
        term_ids, strengths = (column.to_numpy() for column in hits.flatten().flatten())
        hit_scores = np.bincount(
            hits.value_parent_indices().to_numpy(),
            strengths * weights[term_ids],
            len(texts),
        )
        logits = (
            model.bias
            + hit_scores
            - model.dilution * _length_feature(word_counts.to_numpy())
        )
        hit_terms = pa.array(terms, pa.string()).take(term_ids)
        return to_struct_array(
            score=sigmoid(logits),
            terms=to_list_array(hit_terms, hits.value_lengths().to_numpy()),
        )

    return apply_text_udf(score_batch, "score double, terms array<string>", text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5) -> DataFrame:
    """Return the rows that score below ``cutoff``, with all columns. Each row is scored on its own text only."""
    return docs.filter(score_toxicity(model)["score"] < cutoff)
